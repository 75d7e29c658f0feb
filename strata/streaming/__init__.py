"""Incremental jobs on Structured Streaming: sources are folders of Parquet files that keep
receiving new files; results are kept in versioned stored tables (see
:class:`strata.operators.upsert.VersionedTable`) updated from each micro-batch, so a
restarted job resumes from its checkpoint and a replayed micro-batch changes nothing."""

from strata.streaming.jobs import (
    StreamPaths,
    comment_stream_clean,
    judgment_stream_tally,
    play_stream_team_yards,
    read_store,
    review_stream_daily_counts,
    word_count_stream,
)

__all__ = [
    "StreamPaths",
    "comment_stream_clean",
    "judgment_stream_tally",
    "play_stream_team_yards",
    "read_store",
    "review_stream_daily_counts",
    "word_count_stream",
]
