import datetime as dt
import os

import pytest

from tidewater.operators import patterns
from tidewater.plans import pageviews as pv
from tests.oracle import assert_same, duck

CASES = [
    (pv.browser_switch_job, pv.BROWSER_SWITCH_SQL),
    (pv.browser_switch_nonoverlapping_job, pv.BROWSER_SWITCH_NONOVERLAPPING_SQL),
    (pv.browser_switch_counts_job, pv.BROWSER_SWITCH_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pattern_jobs_match_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), duck(d), sql)


BASE = dt.datetime(2026, 6, 1, 0, 0, 0)
SCHEMA = "url string, user_id string, browser string, ts timestamp, arrival_ts timestamp"


def views(spark, rows):
    out = []
    for i, (b, sec) in enumerate(rows):
        t = BASE + dt.timedelta(seconds=sec)
        out.append((f"/p{i}.html", "u1", b, t, t))
    return spark.createDataFrame(out, SCHEMA)


def pairs(df):
    return sorted(((r.ts1 - BASE).total_seconds(), (r.ts2 - BASE).total_seconds()) for r in df.collect())


def test_overlap_and_bound(spark):
    v = views(spark, [("chrome", 0), ("firefox", 0.4), ("safari", 0.8), ("chrome", 1.8)])
    assert pairs(patterns.adjacent_change(v)) == [(0, 0.4), (0.4, 0.8)]
    assert pairs(patterns.adjacent_change_nonoverlapping(v)) == [(0, 0.4)]


def test_adjacency_and_nulls(spark):
    assert pairs(patterns.adjacent_change(views(spark, [("chrome", 0.1), ("chrome", 0.2), ("safari", 0.3)]))) == [(0.2, 0.3)]
    assert pairs(patterns.adjacent_change(views(spark, [("chrome", 0), (None, 0.1), ("safari", 0.2)]))) == []


def test_runs_across_bucket_edges(spark):
    # a run of alternating browsers 0.3 s apart crossing several minute boundaries
    rows = [("chrome" if i % 2 == 0 else "firefox", 58 + 0.3 * i) for i in range(430)]
    v = views(spark, rows)
    all_pairs = pairs(patterns.adjacent_change(v))
    assert len(all_pairs) == 429
    kept = pairs(patterns.adjacent_change_nonoverlapping(v))
    assert kept == all_pairs[::2]
    small = pairs(patterns.adjacent_change_nonoverlapping(v, bucket="2 seconds"))
    assert small == kept
