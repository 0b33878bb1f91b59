"""Counts per event-time window, each given out once when a watermark closes the window.

The watermark trails the greatest event time among all rows that arrived
earlier.  Files may be read in any order, so it can't follow the order of
reading.  A micro-batch therefore adds up two mergeable tables: rows per window
and second of arrival, and the greatest event time per second of arrival.  The
watermark that each second of arrival met is the running maximum over the
seconds before it, whatever was read first.

A window is final once the watermark had passed it at an arrival time that no
further file can hold rows of.  Final windows are written once and their state
is dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import back, floor_time, micros, shift
from tidewater.operators.scan import running_aggregate
from tidewater.streaming.updating import BATCH, HORIZON, latest_snapshot, log_updates, read_log

STATE = "window_start timestamp, arrived timestamp, n long, newest timestamp"


def partial_counts(rows: DataFrame, event_col: str, arrival_col: str, window: str, value: str) -> DataFrame:
    """Per window and second of arrival: non-null values and the greatest event time."""
    keys = [floor_time(event_col, window).alias("window_start"), floor_time(arrival_col, "1 second").alias("arrived")]
    return rows.where(F.col(event_col).isNotNull()).groupBy(*keys).agg(F.count(value).alias("n"), F.max(event_col).alias("newest"))


def count_to(log: str, event_col: str, arrival_col: str, window: str, value: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that logs each micro-batch's partial counts."""
    write = log_updates(log)
    return lambda batch, batch_id: write(partial_counts(batch, event_col, arrival_col, window, value), batch_id)


def with_watermark(parts: DataFrame, delay: str) -> DataFrame:
    """Add to partial counts the watermark that their second of arrival met; null before any."""
    seconds = parts.groupBy("arrived").agg(F.max("newest").alias("newest")).withColumn("minute", floor_time("arrived", "1 minute"))
    met = running_aggregate(seconds, [], "minute", ["arrived"], "newest", "before", how="max", frame="rows_before")
    return parts.join(met.select("arrived", back("before", delay).alias("watermark")), "arrived")


def counts_in_time(parts: DataFrame, window: str, delay: str, name: str) -> DataFrame:
    """Counts per window without the rows that arrived after the watermark had closed it."""
    end = shift("window_start", window)
    met = with_watermark(parts, delay)
    in_time = met.where((F.col("n").isNotNull()) & (F.col("watermark").isNull() | (end > F.col("watermark"))))
    return in_time.groupBy("window_start").agg(F.sum("n").alias(name)).select("window_start", end.alias("window_end"), name)


def _open_parts(spark: SparkSession, log: str, state: str) -> DataFrame:
    """Partial counts of the windows that are not final yet."""
    schema = spark.createDataFrame([], STATE).schema
    rest, upto = latest_snapshot(spark, state)
    logged = read_log(spark, log, schema)
    if rest is None:
        return logged.drop(BATCH)
    return rest.unionByName(logged.where(F.col(BATCH) > upto).drop(BATCH))


def close_windows(spark: SparkSession, root: str, window: str, delay: str, file_delay: str, name: str) -> None:
    """Write out the windows that are final, once, and keep the partial counts of the others.

    ``file_delay`` is how far the arrival times in a file may lie behind those
    in files read before it.
    """
    log, state = root + "/partial", root + "/open"
    last = read_log(spark, log, spark.createDataFrame([], STATE).schema).agg(F.max(BATCH)).first()[0]
    if last is None or latest_snapshot(spark, state)[1] == last:
        return
    parts = _open_parts(spark, log, state)
    newest_arrival = parts.agg(F.unix_micros(F.max("arrived"))).first()[0]
    if newest_arrival is None:
        return
    settled = F.timestamp_micros(F.lit(newest_arrival - micros(file_delay)))
    # the greatest event time that had arrived by then closes windows for all rows still to come
    limit = parts.where(F.col("arrived") < settled).agg(F.unix_micros(F.max("newest"))).first()[0]
    final = F.lit(False) if limit is None else F.unix_micros(shift("window_start", window)) <= limit - micros(delay)
    log_updates(root + "/closed")(counts_in_time(parts, window, delay, name).where(final), last)
    left = parts.where(~final & F.col("n").isNotNull())
    if limit is not None:  # a row without a count keeps the watermark where it was
        mark = [F.lit(None).alias("window_start"), back(settled, "1 second").alias("arrived"), F.lit(None).alias("n"), F.timestamp_micros(F.lit(limit)).alias("newest")]
        left = left.unionByName(spark.range(1).select(*mark))
    left.write.mode("overwrite").parquet(f"{state}/{HORIZON}={last}")


def closed_counts(spark: SparkSession, root: str, window: str, delay: str, name: str, ended: bool) -> DataFrame:
    """Counts of all windows that are final; with ``ended`` also of those still open, which are not written."""
    rest = counts_in_time(_open_parts(spark, root + "/partial", root + "/open"), window, delay, name)
    done = read_log(spark, root + "/closed", rest.schema).drop(BATCH)
    return done.unionByName(rest) if ended else done
