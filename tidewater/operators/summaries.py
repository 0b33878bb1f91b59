"""Rankings and bounded-error summaries for high-volume dashboards.

* :func:`top_k_with_ties` ranks values per group in two phases so that a
  group with millions of distinct values is never ranked in one task.
* :func:`approx_distinct`, :func:`approx_quantiles` use Spark's HyperLogLog++
  and Greenwald-Khanna style sketches, merged map-side.
* :func:`heavy_hitters` finds keys above a share of all rows from a partial
  aggregate, without collecting anything to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    counts: DataFrame,
    group: Sequence[str],
    item: str,
    score: str,
    k: int = 10,
    rank_name: str = "rank",
    salts: int = 64,
) -> DataFrame:
    """Keep rows whose rank (1 + number of items in the group with a higher score) is <= k.

    Phase one ranks within (group, hash(item) mod ``salts``) and keeps each
    sub-group's top k with ties; every item of the final answer survives it,
    and any survivor outside the answer still sees at least k better
    survivors.  Phase two ranks the few survivors per group exactly.
    """
    group = list(group)
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64(F.col(item)), F.lit(salts)))
    sub = Window.partitionBy(*group, "_salt").orderBy(F.col(score).desc())
    survivors = salted.withColumn("_r", F.rank().over(sub)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(F.col(score).desc())
    return survivors.withColumn(rank_name, F.rank().over(final).cast("int")).where(F.col(rank_name) <= k)


def approx_distinct(col: str, rsd: float = 0.01):
    """Distinct non-null values, HyperLogLog++ with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(col, rsd).cast("bigint")


def approx_quantiles(col: str, probs: Sequence[float], accuracy: int = 10_000):
    """Quantiles with rank error about 1/accuracy of the row count."""
    return F.percentile_approx(col, list(probs), accuracy)


def heavy_hitters(df: DataFrame, key: str, share: float, name: str = "views") -> DataFrame:
    """Keys holding more than ``share`` of all rows with a non-null key, with their counts.

    Counts come from a partial + final aggregate, so a key holding a third of
    the rows costs one row per map task in the shuffle.  The total is a
    scalar subquery evaluated once.
    """
    rows = df.where(F.col(key).isNotNull())
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return per_key.where(F.col(name) > F.lit(share) * total).select(key, name)
