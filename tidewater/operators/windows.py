"""Tumbling, hopping and cumulating windows, with and without grouping.

Windows are epoch-aligned and half-open (see :mod:`tidewater.functions.time`).
Counting operators aggregate first and expand afterwards: rows are counted
per slide (hop) or step (cumulate) bucket with a partial/final aggregate, and
only the small table of bucket counts is expanded into the overlapping
windows.  Raw rows are therefore shuffled once, as partial aggregates, no
matter how many windows each row belongs to.

Counts follow SQL: ``count(col)`` counts non-null values, and a window is
present when it holds at least one row, even if all of its values are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import back, col_of, epoch_micros, floor_time, from_micros, micros, shift

MILLI = 1_000


def assign_tumble(df: DataFrame, time_col: str, size: str, keep_null_times: bool = False) -> DataFrame:
    """Every row with its window: window_start, window_end, window_time (end - 1 ms).

    Rows with a null time have no window and are dropped unless
    ``keep_null_times`` is set.
    """
    start = floor_time(time_col, size)
    out = df if keep_null_times else df.where(F.col(time_col).isNotNull())
    return (
        out.withColumn("window_start", start)
        .withColumn("window_end", shift("window_start", micros(size)))
        .withColumn("window_time", back("window_end", MILLI))
    )


def _counted(value: str | Column | None) -> Column:
    return F.count(F.lit(1)) if value is None else F.count(col_of(value))


def floor_count(df: DataFrame, time_col: str, unit: str = "1 second", value: str | None = "url", name: str = "view_count") -> DataFrame:
    """Count per floored time; null times form one group with a null start."""
    return df.groupBy(floor_time(time_col, unit).alias("window_start")).agg(_counted(value).alias(name))


def tumble_count(
    df: DataFrame,
    time_col: str,
    size: str,
    value: str | None = "url",
    name: str = "view_count",
    keys: Sequence[str] = (),
    with_end: bool = False,
) -> DataFrame:
    """Count per tumbling window (and optional keys); null times are dropped."""
    rows = df.where(F.col(time_col).isNotNull())
    out = rows.groupBy(floor_time(time_col, size).alias("window_start"), *keys).agg(_counted(value).alias(name))
    if with_end:
        out = out.select("window_start", shift("window_start", micros(size)).alias("window_end"), *keys, name)
    return out


def _bucket_counts(df: DataFrame, time_col: str, step: str, value: str | None) -> DataFrame:
    rows = df.where(F.col(time_col).isNotNull())
    return rows.groupBy(epoch_micros(floor_time(time_col, step)).alias("_b")).agg(
        _counted(value).alias("_c"), F.count(F.lit(1)).alias("_rows")
    )


def hop_count(df: DataFrame, time_col: str, size: str, slide: str, value: str | None = "url", name: str = "view_count") -> DataFrame:
    """Count per hopping window of length ``size`` every ``slide``.

    A row at ``t`` is in every window [s, s + size) with s a multiple of
    ``slide`` and s <= t; ``size`` must be a multiple of ``slide``.
    """
    size_us, slide_us = micros(size), micros(slide)
    if size_us % slide_us:
        raise ValueError("hop size must be a multiple of the slide")
    n = size_us // slide_us
    buckets = _bucket_counts(df, time_col, slide, value)
    starts = F.explode(F.array(*[F.col("_b") - F.lit(k * slide_us) for k in range(n)])).alias("_s")
    expanded = buckets.select(starts, "_c", "_rows")
    return (
        expanded.groupBy("_s")
        .agg(F.sum("_c").alias(name), F.sum("_rows").alias("_rows"))
        .where(F.col("_rows") > 0)
        .select(from_micros(F.col("_s")).alias("window_start"), F.col(name).cast("bigint").alias(name))
    )


def cumulate_marks(df: DataFrame, time_col: str, step: str, size: str, value: str | None = "url", name: str = "view_count") -> DataFrame:
    """Counts at each step mark of a cumulating window.

    Periods are [s, s + size) with s a multiple of ``size``; their windows are
    [s, s + step), [s, s + 2 step), ... [s, s + size).  One row per
    (window_start, window_end) whose window holds a row.
    """
    step_us, size_us = micros(step), micros(size)
    if size_us % step_us:
        raise ValueError("cumulate size must be a multiple of the step")
    n = size_us // step_us
    buckets = _bucket_counts(df, time_col, step, value)
    period = F.col("_b") - F.pmod(F.col("_b"), F.lit(size_us))
    j = ((F.col("_b") - period) / F.lit(step_us)).cast("int")
    # a bucket at step j contributes to the marks j+1 .. n of its period
    ends = F.explode(F.sequence(j + 1, F.lit(n))).alias("_m")
    expanded = buckets.select(period.alias("_p"), ends, "_c", "_rows")
    return (
        expanded.groupBy("_p", "_m")
        .agg(F.sum("_c").alias(name), F.sum("_rows").alias("_rows"))
        .where(F.col("_rows") > 0)
        .select(
            from_micros(F.col("_p")).alias("window_start"),
            from_micros(F.col("_p") + F.col("_m") * F.lit(step_us)).alias("window_end"),
            F.col(name).cast("bigint").alias(name),
        )
    )


def cumulate_by_start(df: DataFrame, time_col: str, step: str, size: str, value: str | None = "url", name: str = "view_count") -> DataFrame:
    """Cumulating windows grouped by their shared start only.

    Each row counts once per window of its period that contains it, so a row
    in step j of n counts n - j times.
    """
    step_us, size_us = micros(step), micros(size)
    n = size_us // step_us
    buckets = _bucket_counts(df, time_col, step, value)
    period = F.col("_b") - F.pmod(F.col("_b"), F.lit(size_us))
    j = ((F.col("_b") - period) / F.lit(step_us)).cast("long")
    return (
        buckets.groupBy(period.alias("_p"))
        .agg(F.sum(F.col("_c") * (F.lit(n) - j)).alias(name))
        .select(from_micros(F.col("_p")).alias("window_start"), F.col(name).cast("bigint").alias(name))
    )
