"""Ordered output with a dense, 1-based position column.

A position over a total order normally needs a single-partition window.
Instead the rows are range-partitioned and sorted (``orderBy``), written as a
checkpoint so every later read sees the same partitions, and numbered in two
steps: a row's index inside its partition (from ``monotonically_increasing_id``,
which packs the partition id into its upper bits) plus the row count of all
earlier partitions, taken from a table with one row per partition.

The join with that small table is a map-side broadcast join, so the result
keeps the sorted partitions in order: collecting it yields rows by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import reliable_checkpoint

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: Sequence[Column], name: str = "row_position") -> DataFrame:
    """Sort by ``order`` and add ``name``: each row's 1-based place in that order."""
    ordered = reliable_checkpoint(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    staged = ordered.withColumn("_part", part).withColumn("_local", local)
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    # one row per partition of the ordered data: bounded by the partition count
    numbered = staged.join(F.broadcast(offsets), "_part")
    pos = (F.col("_base") + F.col("_local") + F.lit(1)).cast("bigint").alias(name)
    return numbered.select(pos, *[c for c in df.columns])
