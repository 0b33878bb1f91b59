"""Interval (band) joins: equal keys and times within a band of each other.

On bounded data a band join on the key alone pairs every row of a key with
every other before the time filter, which explodes on hot keys.  Here the
left side gets a time bucket as wide as the band, and each right row is
copied to the buckets its band can reach (its own and its neighbours).  The
equi-join runs on (key, bucket) and the exact band test runs as a residual
filter, so each qualifying pair is produced exactly once and a hot key is
spread over its time buckets.

On streams, :func:`band_join_stream` states the same join with watermarks on
both sides, so Spark can drop join state once it can no longer match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_micros, floor_time, micros
from tidewater.operators.scan import running_aggregate


def _bucketed(left: DataFrame, right: DataFrame, lt: str, rt: str, band_us: int) -> tuple[DataFrame, DataFrame]:
    width = F.lit(band_us)
    lb = F.floor(epoch_micros(lt) / width)
    rb = F.floor(epoch_micros(rt) / width)
    left_b = left.withColumn("_bkt", lb)
    right_b = right.withColumn("_rb", rb).withColumn("_bkt", F.explode(F.array(F.col("_rb") - 1, F.col("_rb"), F.col("_rb") + 1))).drop("_rb")
    return left_b, right_b


def band_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    band: str = "1 minute",
    how: str = "inner",
) -> DataFrame:
    """Pairs with ``left_key == right_key`` and |left_time - right_time| <= band, ends included.

    Column names of the two sides must not collide (rename first).  Null keys
    never match.  ``how`` may be ``inner`` or ``left_semi``.
    """
    band_us = micros(band)
    lb, rb = _bucketed(left, right, left_time, right_time, band_us)
    lt, rt = epoch_micros(lb[left_time]), epoch_micros(rb[right_time])
    cond = (
        (lb[left_key] == rb[right_key])
        & (lb["_bkt"] == rb["_bkt"])
        & (lt >= rt - F.lit(band_us))
        & (lt <= rt + F.lit(band_us))
    )
    joined = lb.join(rb, cond, how)
    if how == "left_semi":
        return joined.drop("_bkt")
    return joined.drop(lb["_bkt"]).drop(rb["_bkt"])


def band_join_stream(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    band: str = "1 minute",
    delay: str = "5 seconds",
) -> DataFrame:
    """The same join on two streams, both watermarked so join state is evicted."""
    lw = left.withWatermark(left_time, delay)
    rw = right.withWatermark(right_time, delay)
    b = F.expr(f"INTERVAL {micros(band) // 1_000_000} SECONDS")
    cond = (lw[left_key] == rw[right_key]) & (lw[left_time] >= rw[right_time] - b) & (lw[left_time] <= rw[right_time] + b)
    return lw.join(rw, cond, "inner")


def matched_flags(
    left: DataFrame,
    id_cols: Sequence[str],
    sides: Sequence[tuple[str, DataFrame, str, str, str, str]],
    band: str = "1 minute",
) -> DataFrame:
    """For each left row, one boolean per side: does any row of it match in the band?

    ``sides`` holds (flag_name, right, left_key, right_key, left_time,
    right_time).  Each flag comes from a semi join reduced to the left ids.
    """
    out = left
    for flag, right, lk, rk, lt, rt in sides:
        hits = band_join(left.select(*id_cols, lk, lt), right.select(rk, rt), lk, rk, lt, rt, band, "left_semi")
        hits = hits.select(*id_cols).distinct().withColumn(flag, F.lit(True))
        out = out.join(hits, list(id_cols), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    tiebreak: Sequence[str] = (),
    bucket: str = "5 seconds",
) -> DataFrame:
    """Each left row with the latest right row of the same key at or before its time (or nulls).

    Both sides go into one stream ordered per key by time, right rows before
    left rows on equal times; every left row takes the running maximum of
    (time, ``tiebreak``, ``right_cols``) over the right rows before it.  The
    running maximum is split by ``bucket`` of time (see
    :func:`tidewater.operators.scan.running_aggregate`), so a key with most of
    the rows is still spread over tasks.  Null keys never match.
    """
    payload = F.struct(
        epoch_micros(F.col(right_time)).alias("_t"), *[F.col(c) for c in tiebreak], *[F.col(c) for c in right_cols]
    )
    value_type = right.select(payload.alias("v")).schema["v"].dataType
    left_cols = left.columns
    lside = left.select(
        *[F.col(c) for c in left_cols],
        F.col(left_key).alias("_k"),
        F.col(left_time).alias("_time"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(value_type).alias("_v"),
    )
    rside = right.where(F.col(right_key).isNotNull()).select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_cols],
        F.col(right_key).alias("_k"),
        F.col(right_time).alias("_time"),
        F.lit(0).alias("_side"),
        payload.alias("_v"),
    )
    both = lside.unionByName(rside).withColumn("_bkt", floor_time("_time", bucket))
    order = [F.col("_time"), F.col("_side")]
    run = running_aggregate(both, ["_k"], "_bkt", order, "_v", "_latest", how="max")
    matched = run.where(F.col("_side") == 1)
    return matched.select(
        *[F.col(c) for c in left_cols],
        *[F.when(F.col("_k").isNotNull(), F.col(f"_latest.{c}")).alias(c) for c in right_cols],
    )
