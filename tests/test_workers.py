"""Python work on the executors must not need the package installed where workers run:
a fresh process outside the repository, with the package only on the driver's path, runs
the HTML parse and the heavy-hitter counts."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from strata.session import local_session
from strata.plans import text, web
spark = local_session(cores=2, shuffle_partitions=2, app="strata-worker-check")
print(web.run_page_titles(spark, {tables!r}).count(), text.run_heavy_hitter_words(spark, {tables!r}).count())
"""


def test_executor_functions_ship_by_value():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    with tempfile.TemporaryDirectory(prefix="strata-worker-") as cwd:
        out = subprocess.run(
            [sys.executable, "-c", SCRIPT.format(repo=repo, tables=tables)],
            cwd=cwd, env=env, capture_output=True, text=True, timeout=600,
        )
    assert out.returncode == 0, out.stderr[-2000:]
    titles, words = map(int, out.stdout.strip().splitlines()[-1].split())
    assert titles > 0 and words > 0
