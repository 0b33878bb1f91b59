"""Consecutive-event patterns: row A directly followed by row B within a bound.

Per key, rows are put in order and each row A is paired with the next row B;
the pair matches when a step condition holds (here: both values non-null and
different) and B comes less than ``within`` after A.

A window partitioned by key alone puts a hot key (a crawler, say) in one
task.  Rows are instead partitioned by (key, time bucket), with buckets much
wider than ``within``.  The rows in the first ``within`` of each bucket are
also copied into the previous bucket as look-ahead rows; they sort after all
of that bucket's own rows, so ``lead`` gives every row its true successor,
including the last row of a bucket.  Only a ``within / bucket`` share of rows
is copied.

Non-overlapping matching (resume after B) keeps the 1st, 3rd, 5th ... match
of each run of consecutive matches.  A run can cross buckets, so each bucket
reports how its rows end (how many trailing matches, whether every row
matched), and a scan over that small per-bucket table tells each bucket the
length of the run entering it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_micros, floor_time, micros


def _ordered_pairs(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak: Sequence[str],
    value: str,
    within: str,
    bucket: str,
) -> tuple[DataFrame, list[Column]]:
    within_us, bucket_us = micros(within), micros(bucket)
    if within_us > bucket_us:
        raise ValueError("bucket must be at least as wide as the time bound")
    rows = df.where(F.col(time_col).isNotNull()).withColumn("_bkt", epoch_micros(floor_time(time_col, bucket)))
    real = rows.withColumn("_ghost", F.lit(False))
    lookahead = (
        rows.where(epoch_micros(time_col) - F.col("_bkt") < F.lit(within_us))
        .withColumn("_bkt", F.col("_bkt") - F.lit(bucket_us))
        .withColumn("_ghost", F.lit(True))
    )
    order = [F.col(time_col).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    # one column that is never null: later steps and joins can share the window's partitioning
    w = Window.partitionBy("_place").orderBy(*order)
    both = real.unionByName(lookahead).withColumn("_place", F.struct(key, "_bkt"))
    paired = (
        both.withColumn("_next_value", F.lead(value).over(w))
        .withColumn("_next_time", F.lead(time_col).over(w))
        .withColumn("_rn", F.row_number().over(w))
    )
    step = (
        F.col(value).isNotNull()
        & F.col("_next_value").isNotNull()
        & (F.col(value) != F.col("_next_value"))
        & (epoch_micros("_next_time") - epoch_micros(time_col) < F.lit(within_us))
    )
    flagged = paired.where(~F.col("_ghost")).withColumn("_match", F.coalesce(step, F.lit(False)))
    return flagged, order


def _matches_out(df: DataFrame, key: str, time_col: str, value: str, names: Sequence[str]) -> DataFrame:
    v1, v2, t1, t2 = names
    return df.where(F.col("_match")).select(
        key,
        F.col(value).alias(v1),
        F.col("_next_value").alias(v2),
        F.col(time_col).alias(t1),
        F.col("_next_time").alias(t2),
    )


def adjacent_change(
    df: DataFrame,
    key: str = "user_id",
    time_col: str = "ts",
    tiebreak: Sequence[str] = ("arrival_ts", "browser", "url"),
    value: str = "browser",
    within: str = "1 second",
    bucket: str = "10 seconds",
    names: Sequence[str] = ("browser1", "browser2", "ts1", "ts2"),
) -> DataFrame:
    """Every A-then-B pair per key where ``value`` changes and B is under ``within`` after A.

    Matches overlap: a match's B can be the next match's A.  Rows with a null
    time are ignored; a null key forms one group.
    """
    flagged, _ = _ordered_pairs(df, key, time_col, tiebreak, value, within, bucket)
    return _matches_out(flagged, key, time_col, value, names)


def adjacent_change_nonoverlapping(
    df: DataFrame,
    key: str = "user_id",
    time_col: str = "ts",
    tiebreak: Sequence[str] = ("arrival_ts", "browser", "url"),
    value: str = "browser",
    within: str = "1 second",
    bucket: str = "10 seconds",
    names: Sequence[str] = ("browser1", "browser2", "ts1", "ts2"),
) -> DataFrame:
    """Like :func:`adjacent_change`, but scanning resumes after each match's B."""
    flagged, order = _ordered_pairs(df, key, time_col, tiebreak, value, within, bucket)
    w = Window.partitionBy("_place").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = flagged.withColumn("_last_miss", F.max(F.when(~F.col("_match"), F.col("_rn"))).over(w))

    per_bucket = flagged.groupBy("_place").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.when(~F.col("_match"), F.col("_rn"))).alias("_miss")
    )
    per_bucket = per_bucket.select("_place.*", "_n", "_miss")
    full = F.col("_miss").isNull()
    per_bucket = per_bucket.withColumn("_full", full).withColumn(
        "_trail", F.col("_n") - F.coalesce(F.col("_miss"), F.lit(0))
    )
    prior = Window.partitionBy(key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumn("_fsum", F.sum(F.when(F.col("_full"), F.col("_n")).otherwise(0)).over(upto))
    carry = per_bucket.select(
        F.struct(key, "_bkt").alias("_place"),
        (
            F.coalesce(F.last(F.when(~F.col("_full"), F.col("_trail")), ignorenulls=True).over(prior), F.lit(0))
            + F.coalesce(F.sum(F.when(F.col("_full"), F.col("_n")).otherwise(0)).over(prior), F.lit(0))
            - F.coalesce(F.last(F.when(~F.col("_full"), F.col("_fsum")), ignorenulls=True).over(prior), F.lit(0))
        ).alias("_carry"),
    )
    joined = staged.where(F.col("_match")).join(carry, "_place", "left")
    position = F.when(F.col("_last_miss").isNull(), F.col("_rn") + F.coalesce(F.col("_carry"), F.lit(0))).otherwise(
        F.col("_rn") - F.col("_last_miss")
    )
    kept = joined.where(F.pmod(position, F.lit(2)) == 1)
    return _matches_out(kept, key, time_col, value, names)


def match_counts(matches: DataFrame, key: str = "user_id", time_col: str = "ts1", window: str = "1 hour", pair: Sequence[str] = ("browser1", "browser2")) -> DataFrame:
    """Matches per key and window of the first event, with distinct value pairs."""
    return matches.groupBy(floor_time(time_col, window).alias("window_start"), key).agg(
        F.count(F.lit(1)).alias("switches"), F.countDistinct(*pair).alias("distinct_pairs")
    )
