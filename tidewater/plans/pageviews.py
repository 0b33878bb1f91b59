"""Page view jobs: window counts, rankings, summaries and lateness.

Event time is ``ts``; processing time is ``arrival_ts``, the time a view
reached the system, stored so that processing-time windows are reproducible.
Each ``*_job(spark, data_dir)`` returns its result as a DataFrame; the
``*_SQL`` constants state the same result in SQL over the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_micros, floor_time
from tidewater.operators import lateness, patterns, sessions, summaries, windows
from tidewater.session import job_dir
from tidewater.sources.sinks import write_table_once
from tidewater.sources.topics import read_table


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")


def floor_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per second of event time by flooring ts; null times form one group."""
    return windows.floor_count(_views(spark, data_dir), "ts", "1 second")


FLOOR_COUNT_SQL = """
SELECT date_trunc('second', ts) AS window_start, COUNT(url) AS view_count
FROM page_views GROUP BY 1
"""


def tumble_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per 1-second tumbling window of event time, every row counted however late."""
    return windows.tumble_count(_views(spark, data_dir), "ts", "1 second")


TUMBLE_COUNT_SQL = """
SELECT date_trunc('second', ts) AS window_start, COUNT(url) AS view_count
FROM page_views WHERE ts IS NOT NULL GROUP BY 1
"""


def arrival_tumble_1s_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per 1-second tumbling window of processing (arrival) time."""
    return windows.tumble_count(_views(spark, data_dir), "arrival_ts", "1 second")


ARRIVAL_TUMBLE_1S_SQL = """
SELECT date_trunc('second', arrival_ts) AS window_start, COUNT(url) AS view_count
FROM page_views GROUP BY 1
"""


def arrival_tumble_5s_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per 5-second tumbling window of processing time."""
    return windows.tumble_count(_views(spark, data_dir), "arrival_ts", "5 seconds")


ARRIVAL_TUMBLE_5S_SQL = """
SELECT time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start, COUNT(url) AS view_count
FROM page_views GROUP BY 1
"""


def window_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view with its 1-second processing-time window attached."""
    return windows.assign_tumble(_views(spark, data_dir), "arrival_ts", "1 second")


WINDOW_ROWS_SQL = """
SELECT url, user_id, browser, ts, arrival_ts,
       date_trunc('second', arrival_ts) AS window_start,
       date_trunc('second', arrival_ts) + INTERVAL 1 SECOND AS window_end,
       date_trunc('second', arrival_ts) + INTERVAL 999 MILLISECOND AS window_time
FROM page_views
"""


def hop_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views in 10-second windows advancing every 5 seconds of processing time."""
    return windows.hop_count(_views(spark, data_dir), "arrival_ts", "10 seconds", "5 seconds")


HOP_COUNT_SQL = """
WITH w AS (
  SELECT time_bucket(INTERVAL 5 SECOND, arrival_ts) AS s, url FROM page_views
  UNION ALL
  SELECT time_bucket(INTERVAL 5 SECOND, arrival_ts) - INTERVAL 5 SECOND, url FROM page_views)
SELECT s AS window_start, COUNT(url) AS view_count FROM w GROUP BY 1
"""


def cumulate_marks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views at the 5, 10 and 15 second marks of each 15-second processing-time period."""
    return windows.cumulate_marks(_views(spark, data_dir), "arrival_ts", "5 seconds", "15 seconds")


CUMULATE_MARKS_SQL = """
WITH r AS (
  SELECT time_bucket(INTERVAL 15 SECOND, arrival_ts) AS s, arrival_ts, url FROM page_views),
m AS (SELECT s, s + INTERVAL 5 SECOND * k AS e, arrival_ts, url FROM r, (VALUES (1), (2), (3)) v(k))
SELECT s AS window_start, e AS window_end, COUNT(url) AS view_count
FROM m WHERE arrival_ts < e GROUP BY 1, 2
"""


def cumulate_by_start_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulating windows of 5-second steps up to 15 seconds, grouped by start only."""
    return windows.cumulate_by_start(_views(spark, data_dir), "arrival_ts", "5 seconds", "15 seconds")


CUMULATE_BY_START_SQL = """
WITH r AS (
  SELECT time_bucket(INTERVAL 15 SECOND, arrival_ts) AS s, arrival_ts, url FROM page_views),
m AS (SELECT s, s + INTERVAL 5 SECOND * k AS e, arrival_ts, url FROM r, (VALUES (1), (2), (3)) v(k))
SELECT s AS window_start, COUNT(url) FILTER (WHERE arrival_ts < e) AS view_count
FROM m GROUP BY 1
"""


def per_url_minute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per url and minute of event time."""
    v = _views(spark, data_dir).where(F.col("url").isNotNull())
    return windows.tumble_count(v, "ts", "1 minute", value=None, name="views", keys=["url"])


PER_URL_MINUTE_SQL = """
SELECT date_trunc('minute', ts) AS window_start, url, COUNT(*) AS views
FROM page_views WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2
"""


def per_browser_minute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct users per browser and minute of event time."""
    v = _views(spark, data_dir).where(F.col("ts").isNotNull())
    return v.groupBy(floor_time("ts", "1 minute").alias("window_start"), "browser").agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("user_id").alias("users")
    )


PER_BROWSER_MINUTE_SQL = """
SELECT date_trunc('minute', ts) AS window_start, browser, COUNT(*) AS views, COUNT(DISTINCT user_id) AS users
FROM page_views WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def top_urls_per_hour_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most viewed urls of each event-time hour: top ten plus ties with the tenth."""
    v = _views(spark, data_dir).where(F.col("url").isNotNull())
    counts = windows.tumble_count(v, "ts", "1 hour", value=None, name="views", keys=["url"])
    return summaries.top_k_with_ties(counts, ["window_start"], "url", "views", k=k, rank_name="url_rank")


TOP_URLS_PER_HOUR_SQL = """
WITH c AS (
  SELECT date_trunc('hour', ts) AS window_start, url, COUNT(*) AS views
  FROM page_views WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY window_start ORDER BY views DESC) AS INTEGER) AS url_rank FROM c)
SELECT * FROM r WHERE url_rank <= 10
"""


def distinct_users_per_minute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per event-time minute (HyperLogLog++, ~1% error)."""
    v = _views(spark, data_dir).where(F.col("ts").isNotNull())
    return v.groupBy(floor_time("ts", "1 minute").alias("window_start")).agg(
        F.count(F.lit(1)).alias("views"), summaries.approx_distinct("user_id").alias("users")
    )


def arrival_lag_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles (0.5, 0.95, 0.99) of arrival delay per arrival hour, to size a watermark."""
    v = _views(spark, data_dir).where(F.col("ts").isNotNull())
    lag = ((epoch_micros("arrival_ts") - epoch_micros("ts")) / F.lit(1_000_000.0)).alias("lag_s")
    q = v.select(floor_time("arrival_ts", "1 hour").alias("window_start"), lag).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("row_count"), summaries.approx_quantiles("lag_s", [0.5, 0.95, 0.99]).alias("q")
    )
    return q.select(
        "window_start",
        "row_count",
        F.col("q")[0].alias("p50_s"),
        F.col("q")[1].alias("p95_s"),
        F.col("q")[2].alias("p99_s"),
    )


def heavy_hitter_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding more than 1% of all page views, with their view counts."""
    return summaries.heavy_hitters(_views(spark, data_dir), "user_id", 0.01)


HEAVY_HITTER_USERS_SQL = """
SELECT user_id, COUNT(*) AS views FROM page_views WHERE user_id IS NOT NULL GROUP BY 1
HAVING COUNT(*) > 0.01 * (SELECT COUNT(*) FROM page_views WHERE user_id IS NOT NULL)
"""


def late_pageviews_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Views that arrive after their 1-second window was closed by the 5-second watermark.

    The late rows are written to a side table, so they are kept rather than
    lost; the job returns that table.
    """
    side = job_dir(spark, "late_pageviews", run)
    write_table_once(lateness.late_rows(_views(spark, data_dir)), side)
    return spark.read.parquet(side)


_WATERMARK_CTE = """
WITH a AS (SELECT arrival_ts, MAX(ts) AS m FROM page_views GROUP BY 1),
p AS (SELECT arrival_ts, MAX(m) OVER (ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM a),
v AS (SELECT page_views.*, p.before - INTERVAL 5 SECOND AS watermark FROM page_views JOIN p USING (arrival_ts)),
f AS (SELECT *, COALESCE(ts IS NOT NULL AND date_trunc('second', ts) + INTERVAL 1 SECOND <= watermark, false) AS late FROM v)
"""

LATE_PAGEVIEWS_SQL = _WATERMARK_CTE + "SELECT url, user_id, browser, ts, arrival_ts, watermark FROM f WHERE late"


def late_row_rate_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: all views, views too late for the watermark, views without event time."""
    return lateness.lateness_by_hour(_views(spark, data_dir))


LATE_ROW_RATE_HOURLY_SQL = _WATERMARK_CTE + """
SELECT date_trunc('hour', arrival_ts) AS window_start, COUNT(*) AS row_count,
       SUM(CASE WHEN late THEN 1 ELSE 0 END) AS late_rows,
       SUM(CASE WHEN ts IS NULL THEN 1 ELSE 0 END) AS null_ts_rows
FROM f GROUP BY 1
"""


def tumble_count_closed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-second event-time counts emitted once on close, without rows that came too late."""
    return lateness.closed_window_count(_views(spark, data_dir))


TUMBLE_COUNT_CLOSED_SQL = _WATERMARK_CTE + """
SELECT date_trunc('second', ts) AS window_start, date_trunc('second', ts) + INTERVAL 1 SECOND AS window_end,
       COUNT(url) AS view_count
FROM f WHERE ts IS NOT NULL AND NOT late GROUP BY 1, 2
"""


def browser_switch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive views of one user where the browser changes within a second (overlapping)."""
    return patterns.adjacent_change(_views(spark, data_dir))


_SWITCH_CTE = """
WITH o AS (
  SELECT user_id, browser, ts, LEAD(browser) OVER w AS browser2, LEAD(ts) OVER w AS ts2,
         ROW_NUMBER() OVER w AS rn
  FROM page_views WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, arrival_ts NULLS FIRST, browser NULLS FIRST, url NULLS FIRST)),
f AS (
  SELECT *, COALESCE(browser IS NOT NULL AND browser2 IS NOT NULL AND browser <> browser2
                     AND epoch_us(ts2) - epoch_us(ts) < 1000000, false) AS m
  FROM o)
"""

BROWSER_SWITCH_SQL = _SWITCH_CTE + """
SELECT user_id, browser AS browser1, browser2, ts AS ts1, ts2 FROM f WHERE m
"""


def browser_switch_nonoverlapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser changes within a second, resuming after each match so no view is in two matches."""
    return patterns.adjacent_change_nonoverlapping(_views(spark, data_dir))


BROWSER_SWITCH_NONOVERLAPPING_SQL = _SWITCH_CTE + """,
g AS (SELECT *, SUM(CASE WHEN m THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY rn) AS grp FROM f),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, grp ORDER BY rn) AS pos FROM g WHERE m)
SELECT user_id, browser AS browser1, browser2, ts AS ts1, ts2 FROM p WHERE pos % 2 = 1
"""


def browser_switch_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick browser changes per user and hour: a sign of shared or automated accounts."""
    return patterns.match_counts(patterns.adjacent_change(_views(spark, data_dir)))


BROWSER_SWITCH_COUNTS_SQL = _SWITCH_CTE + """
SELECT date_trunc('hour', ts) AS window_start, user_id, COUNT(*) AS switches,
       COUNT(DISTINCT (browser, browser2)) AS distinct_pairs
FROM f WHERE m GROUP BY 1, 2
"""


def pageview_sessions_job(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Each user's visits, separated by half an hour without a view, with length, views, and entry and exit pages."""
    views = sessions.with_session_start(read_table(spark, data_dir, "page_views").select("user_id", "url", "ts", "arrival_ts"), "user_id", "ts", gap)
    order = F.struct("ts", "arrival_ts", "url")  # nulls come first
    return views.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count("*").alias("views"),
        F.count_distinct("url").alias("pages"),
        F.min_by("url", order).alias("entry_url"),
        F.max_by("url", order).alias("exit_url"),
    )


PAGEVIEW_SESSIONS_SQL = """
WITH v AS (
  SELECT *, LAG(ts) OVER (PARTITION BY user_id ORDER BY ts, arrival_ts, url NULLS FIRST) AS before
  FROM page_views WHERE ts IS NOT NULL AND user_id IS NOT NULL),
s AS (
  SELECT *, SUM(CASE WHEN before IS NULL OR ts - before >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY ts, arrival_ts, url NULLS FIRST ROWS UNBOUNDED PRECEDING) AS visit
  FROM v),
o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, visit ORDER BY ts, arrival_ts, url NULLS FIRST) AS n,
         COUNT(*) OVER (PARTITION BY user_id, visit) AS last
  FROM s)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS views, COUNT(DISTINCT url) AS pages,
       MAX(url) FILTER (n = 1) AS entry_url, MAX(url) FILTER (n = last) AS exit_url
FROM o GROUP BY user_id, visit
"""
