import datetime as dt
import os
import tempfile

from tidewater.operators import lateness, windows
from tidewater.sources.topics import SCHEMAS, stream_table
from tidewater.streaming import jobs
from pyspark.sql import functions as F

# an instant that is a multiple of ten minutes
T0 = dt.datetime(2026, 6, 1, 0, 0, 0)


def at(sec):
    return T0 + dt.timedelta(seconds=sec)


def secs(t):
    return (t - T0).total_seconds()


def views(spark, times, urls=None):
    urls = urls or [f"/{i}.html" for i in range(len(times))]
    rows = [(u, "u1", "chrome", at(s), at(s)) for s, u in zip(times, urls)]
    return spark.createDataFrame(rows, SCHEMAS["page_views"])


def test_tumble_edge(spark):
    got = windows.assign_tumble(views(spark, [4.999, 5]), "ts", "5 seconds").orderBy("ts").collect()
    assert [(secs(r.window_start), secs(r.window_end), secs(r.window_time)) for r in got] == [(0, 5, 4.999), (5, 10, 9.999)]


def test_null_url_counts_as_row_not_value(spark):
    got = windows.tumble_count(views(spark, [1.1, 1.2], ["/a.html", None]), "ts", "1 second").collect()
    assert [(secs(r.window_start), r.view_count) for r in got] == [(1, 1)]


def test_hop(spark):
    got = windows.hop_count(views(spark, [1, 6, 11]), "ts", "10 seconds", "5 seconds").collect()
    assert sorted((secs(r.window_start), r.view_count) for r in got) == [(-5, 1), (0, 2), (5, 2), (10, 1)]


def test_cumulate(spark):
    v = views(spark, [1, 6, 11])
    marks = windows.cumulate_marks(v, "ts", "5 seconds", "15 seconds").collect()
    assert sorted((secs(r.window_end), r.view_count) for r in marks) == [(5, 1), (10, 2), (15, 3)]
    by_start = windows.cumulate_by_start(v, "ts", "5 seconds", "15 seconds").collect()
    assert [(secs(r.window_start), r.view_count) for r in by_start] == [(0, 6)]


def test_updating_count_keeps_late_rows(spark):
    root = tempfile.mkdtemp(prefix="run-")
    land = os.path.join(root, "views")
    for i, times in enumerate([[0.5, 1.5], [20], [21], [0.7]]):
        rows = [(f"/{i}.html", "u", "chrome", at(s), at(100 * i)) for s in times]
        spark.createDataFrame(rows, SCHEMAS["page_views"]).coalesce(1).write.mode("append").parquet(land)
    stream = stream_table(spark, land, "page_views", max_files_per_trigger=1).withWatermark("ts", "5 seconds")
    counts = stream.groupBy(F.window("ts", "1 second").start.alias("window_start")).agg(F.count("url").alias("view_count"))
    got = jobs.maintain_aggregate(spark, counts, ["window_start"], ["view_count"], os.path.join(root, "job"), "late_counts")
    assert {secs(r.window_start): r.view_count for r in got.collect()} == {0: 2, 1: 1, 20: 1, 21: 1}


def test_per_row_watermark(spark):
    # arrival order: ts 0.5 and 1.5 first, then 20, 21, then a row at 0.7
    rows = [("/a", "u", "b", at(s), at(a)) for s, a in [(0.5, 0), (1.5, 0), (20, 1), (21, 2), (0.7, 3)]]
    df = spark.createDataFrame(rows, SCHEMAS["page_views"])
    late = lateness.late_rows(df).collect()
    assert [(secs(r.ts), secs(r.watermark)) for r in late] == [(0.7, 16)]
    closed = {secs(r.window_start): r.view_count for r in lateness.closed_window_count(df).collect()}
    assert closed == {0: 1, 1: 1, 20: 1, 21: 1}


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from tidewater.plans import carts, pageviews
    from tests.oracle import rows_of_spark

    jobs_ = [carts.cart_state_as_of_job, pageviews.top_urls_per_hour_job, pageviews.floor_count_job]
    utc = [rows_of_spark(j(spark, sf001), j(spark, sf001).columns) for j in jobs_]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [rows_of_spark(j(spark, sf001), j(spark, sf001).columns) for j in jobs_]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
