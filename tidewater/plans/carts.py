"""Cart jobs over the ``cart_adds`` and ``cart_removals`` topics.

Each ``*_job(spark, data_dir)`` reads the tables under ``data_dir`` and
returns the job's result as a DataFrame.  Jobs whose purpose includes writing
a table write it under the session's shared checkpoint folder and return what
was written.  The ``*_SQL`` constants state the same results in plain SQL over
the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import floor_time, utc_instant
from tidewater.operators import deltas
from tidewater.session import job_dir
from tidewater.sources.sinks import append_once, read_loaded
from tidewater.sources.topics import read_table

DEFAULT_CART = 4399999999990001
DEFAULT_AS_OF = "2026-06-01 12:00:00"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "cart_adds"), read_table(spark, data_dir, "cart_removals")


def merged_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The add and remove topics as one stream of ADD / REMOVE actions (batch form)."""
    adds, removes = _inputs(spark, data_dir)
    return deltas.tag_actions(adds, removes)


def cart_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cart contents: +1 per add, -1 per remove, positive totals kept."""
    adds, removes = _inputs(spark, data_dir)
    return deltas.cart_state(adds, removes)


CART_STATE_SQL = """
SELECT cart_id, item_id, SUM(delta) AS quantity FROM (
  SELECT cart_id, item_id, 1 AS delta FROM cart_adds
  UNION ALL
  SELECT cart_id, item_id, -1 AS delta FROM cart_removals) d
GROUP BY cart_id, item_id
HAVING SUM(delta) > 0
"""


def cart_state_one_cart_job(spark: SparkSession, data_dir: str, cart: int = DEFAULT_CART) -> DataFrame:
    """Contents of one cart; the cart filter reaches both topic scans."""
    adds, removes = _inputs(spark, data_dir)
    return deltas.cart_state(adds, removes, cart=cart)


CART_STATE_ONE_CART_SQL = f"""
SELECT cart_id, item_id, SUM(delta) AS quantity FROM (
  SELECT cart_id, item_id, 1 AS delta FROM cart_adds WHERE cart_id = {DEFAULT_CART}
  UNION ALL
  SELECT cart_id, item_id, -1 AS delta FROM cart_removals WHERE cart_id = {DEFAULT_CART}) d
GROUP BY cart_id, item_id
HAVING SUM(delta) > 0
"""


def cart_state_from_merged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents rebuilt from the merged actions stream instead of the two topics."""
    return deltas.cart_state_from_actions(merged_actions(spark, data_dir))


def cart_hidden_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose adds minus removes is zero or less: removes without a matching add."""
    adds, removes = _inputs(spark, data_dir)
    return deltas.hidden_lines(adds, removes)


CART_HIDDEN_LINES_SQL = """
SELECT cart_id, item_id, SUM(a) AS adds, SUM(r) AS removes, SUM(a) - SUM(r) AS quantity FROM (
  SELECT cart_id, item_id, 1 AS a, 0 AS r FROM cart_adds
  UNION ALL
  SELECT cart_id, item_id, 0 AS a, 1 AS r FROM cart_removals) d
GROUP BY cart_id, item_id
HAVING SUM(a) - SUM(r) <= 0
"""


def cart_state_as_of_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, run: str | None = None) -> DataFrame:
    """Snapshot of the contents as of an arrival time, written as a snapshot table.

    The snapshot compacts the delta log up to ``as_of``; later deltas can be
    applied on top of it.  The load id is the cut-off, so re-running the same
    snapshot replaces it rather than adding a second copy.
    """
    adds, removes = _inputs(spark, data_dir)
    snap = deltas.cart_state_as_of(adds, removes, utc_instant(as_of))
    path = job_dir(spark, "cart_snapshots", run)
    load = as_of.replace(" ", "T").replace(":", "")
    append_once(snap, path, load)
    return read_loaded(spark, path, snap.schema).where(F.col("load_id") == load).select("cart_id", "item_id", "quantity")


CART_STATE_AS_OF_SQL = f"""
SELECT cart_id, item_id, SUM(delta) AS quantity FROM (
  SELECT cart_id, item_id, 1 AS delta FROM cart_adds WHERE arrival_ts <= TIMESTAMPTZ '{DEFAULT_AS_OF}+00'
  UNION ALL
  SELECT cart_id, item_id, -1 AS delta FROM cart_removals WHERE arrival_ts <= TIMESTAMPTZ '{DEFAULT_AS_OF}+00') d
GROUP BY cart_id, item_id
HAVING SUM(delta) > 0
"""


def items_per_cart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of add events per cart over all time."""
    adds = read_table(spark, data_dir, "cart_adds")
    return deltas.count_per_key(adds, "cart_id")


ITEMS_PER_CART_SQL = "SELECT cart_id, COUNT(*) AS item_count FROM cart_adds GROUP BY cart_id"


def items_per_cart_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add events per cart in 5-second tumbling windows of arrival time."""
    adds = read_table(spark, data_dir, "cart_adds")
    return deltas.count_per_window(adds, "cart_id", "arrival_ts", "5 seconds")


ITEMS_PER_CART_WINDOW_SQL = """
SELECT time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrival_ts) + INTERVAL 5 SECOND AS window_end,
       cart_id, COUNT(*) AS item_count
FROM cart_adds GROUP BY 1, 2, 3
"""


def cart_adds_per_item_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per item and hour of arrival: add events and distinct carts."""
    adds = read_table(spark, data_dir, "cart_adds")
    return adds.groupBy(floor_time("arrival_ts", "1 hour").alias("window_start"), "item_id").agg(
        F.count(F.lit(1)).alias("adds"), F.countDistinct("cart_id").alias("carts")
    )


CART_ADDS_PER_ITEM_HOURLY_SQL = """
SELECT date_trunc('hour', arrival_ts) AS window_start, item_id,
       COUNT(*) AS adds, COUNT(DISTINCT cart_id) AS carts
FROM cart_adds GROUP BY 1, 2
"""


def cart_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert / update / delete changelog of cart contents, one event at a time."""
    adds, removes = _inputs(spark, data_dir)
    return deltas.changelog(adds, removes)


CART_CHANGELOG_SQL = """
WITH ev AS (
  SELECT 'add' AS source, msg_partition, msg_offset, cart_id, item_id, arrival_ts, 1 AS delta FROM cart_adds
  UNION ALL
  SELECT 'remove', msg_partition, msg_offset, cart_id, item_id, arrival_ts, -1 FROM cart_removals),
run AS (
  SELECT *, SUM(delta) OVER (PARTITION BY cart_id, item_id
             ORDER BY arrival_ts, source, msg_partition, msg_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS new_q
  FROM ev),
ops AS (
  SELECT source, msg_partition, msg_offset, '+I' AS op, cart_id, item_id, new_q AS quantity, arrival_ts AS event_time
  FROM run WHERE new_q - delta <= 0 AND new_q > 0
  UNION ALL
  SELECT source, msg_partition, msg_offset, '-U', cart_id, item_id, new_q - delta, arrival_ts
  FROM run WHERE new_q - delta > 0 AND new_q > 0
  UNION ALL
  SELECT source, msg_partition, msg_offset, '+U', cart_id, item_id, new_q, arrival_ts
  FROM run WHERE new_q - delta > 0 AND new_q > 0
  UNION ALL
  SELECT source, msg_partition, msg_offset, '-D', cart_id, item_id, new_q - delta, arrival_ts
  FROM run WHERE new_q - delta > 0 AND new_q <= 0)
SELECT * FROM ops
"""


DEFAULT_DAY_END = "2026-06-02 00:00:00"


def cart_abandonment_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_DAY_END, idle: str = "1 hour") -> DataFrame:
    """Lines still in a cart at the end of the day that nobody touched for at least an hour.

    A line is in the cart when its adds minus removes up to ``as_of`` is
    positive; it is abandoned when its last add or remove came ``idle`` or
    more before ``as_of``.  Returns the line, its quantity, the last event
    time and the idle time in whole minutes.
    """
    adds, removes = _inputs(spark, data_dir)
    return deltas.idle_lines(adds, removes, utc_instant(as_of), idle)


CART_ABANDONMENT_SQL = f"""
WITH e AS (
  SELECT cart_id, item_id, 1 AS delta, arrival_ts FROM cart_adds WHERE arrival_ts <= TIMESTAMPTZ '{DEFAULT_DAY_END}+00'
  UNION ALL
  SELECT cart_id, item_id, -1, arrival_ts FROM cart_removals WHERE arrival_ts <= TIMESTAMPTZ '{DEFAULT_DAY_END}+00'),
l AS (SELECT cart_id, item_id, SUM(delta) AS quantity, MAX(arrival_ts) AS last_event_time FROM e GROUP BY 1, 2)
SELECT cart_id, item_id, quantity, last_event_time,
       CAST(floor((epoch_us(TIMESTAMPTZ '{DEFAULT_DAY_END}+00') - epoch_us(last_event_time)) / 60000000) AS BIGINT) AS idle_minutes
FROM l
WHERE quantity > 0 AND epoch_us(TIMESTAMPTZ '{DEFAULT_DAY_END}+00') - epoch_us(last_event_time) >= 3600000000
"""
