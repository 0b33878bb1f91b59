"""Running (prefix) aggregates that stay parallel on hot keys.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to
one task, so a key holding a third of the data holds a third of the job.
Here each key is also split by a coarse time bucket that is monotone in the
ordering.  Each (key, bucket) is scanned on its own; a small table of bucket
totals gives every bucket the aggregate of all buckets before it, which is
joined back.  The result is exact, and the widest task is one bucket of one
key instead of the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import floor_time

_AGGS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "max": (F.max, lambda a, b: F.greatest(a, b)),
}


def null_safe_join_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column | None:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def _bucket_carry(totals: DataFrame, keys: list[str], bucket: str, how: str, coarse: str) -> DataFrame:
    """Per (keys, bucket): the aggregate of all earlier buckets of the same keys."""
    agg_fn, combine = _AGGS[how]
    staged = totals.withColumn("_period", floor_time(bucket, coarse))
    earlier = Window.partitionBy(*keys, "_period").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    within = staged.withColumn("_within", agg_fn("_bucket_total").over(earlier))
    periods = staged.groupBy(*keys, "_period").agg(agg_fn("_bucket_total").alias("_period_total"))
    before = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_period").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # one row per key and period: the only step that may see a whole key
    period_carry = periods.select(*keys, "_period", agg_fn("_period_total").over(before).alias("_before"))
    cond = null_safe_join_condition(within, period_carry, keys + ["_period"])
    joined = within.join(period_carry, cond, "left").select(*[within[c] for c in keys], within[bucket], within["_within"], period_carry["_before"])
    return joined.select(*keys, bucket, combine(F.col("_before"), F.col("_within")).alias("_carry"))


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str | Column],
    value: str,
    out: str,
    how: str = "sum",
    frame: str = "rows",
    range_col: str | None = None,
    coarse: str = "1 hour",
) -> DataFrame:
    """Add ``out``: the ``how`` of ``value`` over earlier rows of the same key.

    ``bucket`` must never decrease along ``order`` within a key.  With
    ``frame="rows"`` the current row is included (a running total); with
    ``frame="rows_before"`` only the rows before it in ``order``; with
    ``frame="before"`` only rows whose ``range_col`` (a long) is strictly
    smaller are included, so ties with the current row are left out.

    ``bucket`` is a timestamp column; the carry into each bucket is itself
    computed in two levels (buckets within a ``coarse`` period, then periods),
    so no step ever puts more than one row per period in a single task.
    """
    agg_fn, combine = _AGGS[how]
    keys = list(keys)
    # one column that is never null: the window and the join back can share its partitioning
    place = F.struct(*keys, bucket)
    part = Window.partitionBy("_place")
    if frame == "rows":
        w = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    elif frame == "rows_before":
        w = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    elif frame == "before":
        if range_col is None:
            raise ValueError("frame='before' needs range_col")
        w = part.orderBy(range_col).rangeBetween(Window.unboundedPreceding, -1)
    else:
        raise ValueError(f"unknown frame {frame!r}")
    inner = df.withColumn("_place", place).withColumn("_inner", agg_fn(value).over(w))

    totals = df.groupBy(*keys, bucket).agg(agg_fn(value).alias("_bucket_total"))
    carry = _bucket_carry(totals, keys, bucket, how, coarse)

    joined = inner.join(carry.select(place.alias("_place"), "_carry"), "_place", "left")
    return joined.select(*df.columns, combine(F.col("_carry"), F.col("_inner")).alias(out))


def previous_row(df: DataFrame, keys: Sequence[str], time_col: str, tiebreak: Sequence[str], cols: Sequence[str], out: str, bucket: str = "5 seconds") -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the row just before, per key, in (time, tiebreak) order.

    The latest earlier row is the running maximum of (time, tiebreak, cols)
    over the rows before, so the scan splits by ``bucket`` like any running
    aggregate; ``out`` is null on a key's first row.
    """
    order_cols = [F.unix_micros(F.col(time_col)).alias("_t"), *[F.col(c) for c in tiebreak]]
    staged = df.withColumn("_prev_v", F.struct(*order_cols, *[F.col(c) for c in cols])).withColumn("_pbkt", floor_time(time_col, bucket))
    order = [F.col(time_col), *[F.col(c) for c in tiebreak]]
    run = running_aggregate(staged, keys, "_pbkt", order, "_prev_v", "_prev", how="max", frame="rows_before")
    return run.withColumn(out, F.when(F.col("_prev").isNotNull(), F.struct(*[F.col(f"_prev.{c}").alias(c) for c in cols]))).drop(
        "_prev", "_prev_v", "_pbkt"
    )
