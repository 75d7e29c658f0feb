"""Command-line entry points.

    python -m strata.cli list
    python -m strata.cli run NAME --tables DIR --out DIR [--format parquet|csv]
    python -m strata.cli top-actors-in-genre --catalog DIR [--genre Sci-Fi] [--k 10] --out DIR
    python -m strata.cli similar-pages --tables DIR --index DIR [--page ID] [--k 10] --out DIR
    python -m strata.cli build-catalog --movies JSONL --out DIR
    python -m strata.cli word-count --text PATH --out DIR
    python -m strata.cli ngram-lengths --tsv PATH --out DIR
    python -m strata.cli crowd-labels --results CSV [--encoding ISO-8859-1] --out DIR

``run`` executes one batch job over a folder of Parquet tables and stores its result; the
other commands run the file-reading jobs. The session comes from ``spark-submit`` (or a
local one when run directly).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata.plans import (
    adhoc, audit, businesses, comments, consensus, guide, labels, learn, movies, ngrams, plays, reviews, text, web,
)

# Batch jobs over a folder of Parquet tables: name -> function of (spark, tables_dir).
JOBS = {
    "avg_stars_by_category": businesses.run_avg_stars_by_category,
    "neighborhood_stats": businesses.run_neighborhood_stats,
    "business_snapshot_merge": businesses.run_business_snapshot_merge,
    "category_pairs": businesses.run_category_pairs,
    "city_category_review_stars": reviews.run_city_category_review_stars,
    "business_review_summary": reviews.run_business_review_summary,
    "approx_users_per_city": reviews.run_approx_users_per_city,
    "approx_review_length_quantiles": reviews.run_approx_review_length_quantiles,
    "review_ingest": reviews.run_review_ingest,
    "cities_per_user_all": reviews.run_cities_per_user_all,
    "cities_per_user_good": reviews.run_cities_per_user_good,
    "cities_per_user_bad": reviews.run_cities_per_user_bad,
    "user_city_histograms": reviews.run_user_city_histograms,
    "positive_words": reviews.run_positive_words,
    "negative_words": reviews.run_negative_words,
    "sentiment_vocabulary": reviews.run_sentiment_vocabulary,
    "user_activity": reviews.run_user_activity,
    "review_votes_by_stars": reviews.run_review_votes_by_stars,
    "category_year_ratings": reviews.run_category_year_ratings,
    "business_rating_drift": reviews.run_business_rating_drift,
    "comment_pages_flatten": comments.run_comment_pages_flatten,
    "clean_comments": comments.run_clean_comments,
    "comment_total": comments.run_comment_total,
    "comment_sample": comments.run_comment_sample,
    "comment_store_upsert": comments.run_comment_store_upsert,
    "comment_collection": comments.run_comment_collection,
    "post_reaction_totals": comments.run_post_reaction_totals,
    "post_comment_counts": comments.run_post_comment_counts,
    "comment_reply_latency": comments.run_comment_reply_latency,
    "vote_tally": labels.run_vote_tally,
    "agreement_rates": labels.run_agreement_rates,
    "majority_labels": labels.run_majority_labels,
    "worker_agreement": labels.run_worker_agreement,
    "attack_comment_classifier": learn.run_attack_comment_classifier,
    "review_star_classifier": learn.run_review_star_classifier,
    "movie_catalog_build": movies.run_movie_catalog_build,
    "top_genres": movies.run_top_genres,
    "movies_per_year": movies.run_movies_per_year,
    "movies_in_genre": movies.run_movies_in_genre,
    "top_actors_since": movies.run_top_actors_since,
    "costar_pairs": movies.run_costar_pairs,
    "top_actors_in_genre": movies.run_top_actors_in_genre,
    "movie_report": movies.run_movie_report,
    "genre_year_ratings": movies.run_genre_year_ratings,
    "actor_genre_counts": movies.run_actor_genre_counts,
    "costar_components": movies.run_costar_components,
    "actor_separation": movies.run_actor_separation,
    "mean_yard_margin": plays.run_mean_yard_margin,
    "run_pass_ratio": plays.run_run_pass_ratio_job,
    "top_penalized_players": plays.run_top_penalized_players,
    "pass_attempts": plays.run_pass_attempts,
    "completion_rate": plays.run_completion_rate,
    "touchdown_rate": plays.run_touchdown_rate,
    "plays_report": plays.run_plays_report,
    "passer_report": plays.run_passer_report,
    "team_game_totals": plays.run_team_game_totals,
    "passer_game_stats": plays.run_passer_game_stats,
    "passer_season_stats": plays.run_passer_season_stats,
    "word_count": text.run_word_count,
    "most_used_word": text.run_most_used_word,
    "bigram_count": text.run_bigram_count,
    "approx_distinct_words": text.run_approx_distinct_words,
    "heavy_hitter_words": text.run_heavy_hitter_words,
    "avg_word_length_by_year": ngrams.run_avg_word_length_by_year,
    "year_series_parse": ngrams.run_year_series_parse,
    "ngram_top_per_year": ngrams.run_ngram_top_per_year,
    "ngram_year_totals": ngrams.run_ngram_year_totals,
    "page_titles": web.run_page_titles,
    "scoped_headings": web.run_scoped_headings,
    "headings_after_skip": web.run_headings_after_skip,
    "table_rows": web.run_table_rows,
    "page_links": web.run_page_links,
    "linked_cell": web.run_linked_cell,
    "page_extract": web.run_page_extract,
    "link_in_degree": web.run_link_in_degree,
    "link_rank": web.run_link_rank,
    "parameterized_sql": adhoc.run_parameterized_sql,
    "business_history": businesses.run_business_history,
    "business_keywords": reviews.run_business_keywords,
    "reviewer_cohorts": reviews.run_reviewer_cohorts,
    "city_guide": guide.run_city_guide,
    "review_bursts": guide.run_review_bursts,
    "business_recommendations": guide.run_business_recommendations,
    "crowd_consensus": consensus.run_crowd_consensus,
    "annotated_comments": consensus.run_annotated_comments,
    "annotation_batches": consensus.run_annotation_batches,
    "worker_speed_outliers": consensus.run_worker_speed_outliers,
    "comment_attack_scores": learn.run_comment_attack_scores,
    "team_power_ratings": plays.run_team_power_ratings,
    "ngram_shares": ngrams.run_ngram_shares,
    "collocations": text.run_collocations,
    "page_word_index": web.run_page_word_index,
    "crawl_frontier": web.run_crawl_frontier,
    "data_audit": audit.run_data_audit,
}


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from strata.session import local_session

    return local_session()


def _store(df, out: str, fmt: str) -> None:
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").option("escape", '"').csv(out)
    else:
        writer.parquet(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    top = sub.add_parser("top-actors-in-genre")
    top.add_argument("--catalog", required=True)
    top.add_argument("--genre", default="Sci-Fi")
    top.add_argument("--k", type=int, default=10)
    top.add_argument("--out", required=True)
    similar = sub.add_parser("similar-pages")
    similar.add_argument("--tables", required=True)
    similar.add_argument("--index", required=True)
    similar.add_argument("--page", type=int)
    similar.add_argument("--k", type=int, default=10)
    similar.add_argument("--out", required=True)
    cat = sub.add_parser("build-catalog")
    cat.add_argument("--movies", required=True)
    cat.add_argument("--out", required=True)
    wc = sub.add_parser("word-count")
    wc.add_argument("--text", required=True)
    wc.add_argument("--out", required=True)
    ng = sub.add_parser("ngram-lengths")
    ng.add_argument("--tsv", required=True)
    ng.add_argument("--out", required=True)
    cl = sub.add_parser("crowd-labels")
    cl.add_argument("--results", required=True)
    cl.add_argument("--encoding", default="UTF-8")
    cl.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = _session()
    if args.command == "run":
        _store(JOBS[args.name](spark, args.tables), args.out, args.format)
    elif args.command == "top-actors-in-genre":
        result = movies.top_actors_in_genre(movies.read_catalog(spark, args.catalog), args.genre, args.k)
        _store(result, args.out, "csv")
    elif args.command == "similar-pages":
        _store(web.run_similar_pages(spark, args.tables, args.page, args.k, args.index), args.out, "csv")
    elif args.command == "build-catalog":
        movies.build_movie_catalog(spark, args.movies, args.out)
    elif args.command == "word-count":
        text.count_words_in_text(spark, args.text, args.out)
    elif args.command == "ngram-lengths":
        ngrams.average_length_job(spark, args.tsv, args.out)
    elif args.command == "crowd-labels":
        labels.crowd_label_job(spark, args.results, args.out, args.encoding)
    return 0


if __name__ == "__main__":
    sys.exit(main())
