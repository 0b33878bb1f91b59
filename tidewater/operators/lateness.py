"""Event-time watermarks replayed row by row, and the rows they make late.

A stream's watermark trails the greatest event time seen so far by a delay.
Replayed in arrival order, a row's watermark is the greatest event time among
rows that arrived strictly earlier, minus the delay; a row whose event-time
window ends at or before it arrives after its window was closed.

The greatest-earlier-time is a prefix maximum over the whole stream in
arrival order.  It is computed with :func:`running_aggregate`, split into
10-millisecond buckets of arrival time, so even a burst of arrivals is spread
over many small tasks; the carry between buckets is summed per hour and then
across hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_micros, floor_time, from_micros, micros
from tidewater.operators.scan import running_aggregate


def with_watermark_per_row(
    df: DataFrame,
    event_col: str = "ts",
    arrival_col: str = "arrival_ts",
    delay: str = "5 seconds",
    bucket: str = "10 milliseconds",
    out: str = "watermark",
) -> DataFrame:
    """Add each row's watermark: max event time of strictly earlier arrivals - delay."""
    staged = (
        df.withColumn("_arr", epoch_micros(arrival_col))
        .withColumn("_ev", epoch_micros(event_col))
        .withColumn("_abkt", floor_time(arrival_col, bucket))
    )
    run = running_aggregate(staged, [], "_abkt", [F.col("_arr")], "_ev", "_maxev", how="max", frame="before", range_col="_arr")
    return run.withColumn(out, from_micros(F.col("_maxev") - F.lit(micros(delay)))).drop("_arr", "_ev", "_abkt", "_maxev")


def late_flag(event_col: str, window: str, watermark_col: str = "watermark"):
    """True when the row's event-time window ends at or before its watermark."""
    end = epoch_micros(floor_time(event_col, window)) + F.lit(micros(window))
    return F.coalesce(F.col(event_col).isNotNull() & (end <= epoch_micros(watermark_col)), F.lit(False))


def late_rows(df: DataFrame, event_col: str = "ts", arrival_col: str = "arrival_ts", delay: str = "5 seconds", window: str = "1 second") -> DataFrame:
    """Rows that arrive after their window was closed, with the watermark they met."""
    marked = with_watermark_per_row(df, event_col, arrival_col, delay)
    return marked.where(late_flag(event_col, window))


def closed_window_count(
    df: DataFrame,
    event_col: str = "ts",
    arrival_col: str = "arrival_ts",
    delay: str = "5 seconds",
    window: str = "1 second",
    value: str = "url",
    name: str = "view_count",
) -> DataFrame:
    """Window counts emitted once on close: late rows (per-row rule) are left out."""
    marked = with_watermark_per_row(df.where(F.col(event_col).isNotNull()), event_col, arrival_col, delay)
    kept = marked.where(~late_flag(event_col, window))
    start = floor_time(event_col, window)
    return kept.groupBy(start.alias("window_start")).agg(F.count(value).alias(name)).select(
        "window_start",
        from_micros(epoch_micros("window_start") + F.lit(micros(window))).alias("window_end"),
        name,
    )


def lateness_by_hour(df: DataFrame, event_col: str = "ts", arrival_col: str = "arrival_ts", delay: str = "5 seconds", window: str = "1 second") -> DataFrame:
    """Per arrival hour: all rows, rows too late for the watermark, rows without event time."""
    marked = with_watermark_per_row(df, event_col, arrival_col, delay)
    return marked.groupBy(floor_time(arrival_col, "1 hour").alias("window_start")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(late_flag(event_col, window).cast("long")).alias("late_rows"),
        F.sum(F.col(event_col).isNull().cast("long")).alias("null_ts_rows"),
    )
