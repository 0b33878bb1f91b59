"""Cart state from add and remove deltas.

An add weighs +1 and a remove -1.  Totals are summed per (cart, item) and the
cart holds the pairs whose total is positive.  Totals are never clamped, so a
remove that arrives before its add, or a surplus remove, cancels a later add.
Null keys group like any other value.

All aggregates here are plain ``groupBy`` sums, which Spark splits into a
map-side partial aggregate and a final one, so a hot cart or item costs one
row per map task in the shuffle, not one row per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import floor_time, micros, shift, utc_instant
from tidewater.operators.scan import running_aggregate

CART_KEYS = ("cart_id", "item_id")
ADD = "ADD"
REMOVE = "REMOVE"


def tag_actions(adds: DataFrame, removes: DataFrame, columns: Sequence[str] = ("msg_partition", "msg_offset", "cart_id", "item_id")) -> DataFrame:
    """Merge the add and remove streams into one stream tagged ADD / REMOVE.

    A bag union: every record gives one row, duplicates kept, no order across
    the two inputs.  Works on streaming inputs too.
    """
    cols = list(columns)
    return adds.select(F.lit(ADD).alias("action"), *cols).unionByName(
        removes.select(F.lit(REMOVE).alias("action"), *cols)
    )


def weighted(adds: DataFrame, removes: DataFrame, keys: Sequence[str] = CART_KEYS, extra: Sequence[str] = ()) -> DataFrame:
    """One row per event with ``delta`` +1 for adds and -1 for removes."""
    cols = [*keys, *extra]
    return adds.select(*cols, F.lit(1).cast("bigint").alias("delta")).unionByName(
        removes.select(*cols, F.lit(-1).cast("bigint").alias("delta"))
    )


def weighted_actions(actions: DataFrame, keys: Sequence[str] = CART_KEYS, action_col: str = "action") -> DataFrame:
    """Weights of a merged, tagged stream; any other action weighs nothing."""
    a = F.col(action_col)
    delta = F.when(a == ADD, F.lit(1)).when(a == REMOVE, F.lit(-1)).cast("bigint")
    return actions.select(*keys, delta.alias("delta")).where(F.col("delta").isNotNull())


def totals(deltas: DataFrame, keys: Sequence[str] = CART_KEYS) -> DataFrame:
    """Unfiltered total per key; the input of both state and its changelog."""
    return deltas.groupBy(*keys).agg(F.sum("delta").alias("quantity"))


def positive(total: DataFrame) -> DataFrame:
    """Keep lines that are in the cart (HAVING COALESCE(SUM(q), 0) > 0)."""
    return total.where(F.coalesce(F.col("quantity"), F.lit(0)) > 0)


def cart_state(adds: DataFrame, removes: DataFrame, keys: Sequence[str] = CART_KEYS, cart: int | None = None) -> DataFrame:
    """Current contents: (cart_id, item_id, quantity) with positive totals.

    ``cart`` restricts to one cart; the filter is applied to both inputs, so
    it reaches both Parquet scans as a pushed filter.
    """
    if cart is not None:
        adds = adds.where(F.col("cart_id") == F.lit(cart))
        removes = removes.where(F.col("cart_id") == F.lit(cart))
    return positive(totals(weighted(adds, removes, keys), keys))


def cart_state_from_actions(actions: DataFrame, keys: Sequence[str] = CART_KEYS) -> DataFrame:
    """Current contents from one merged stream of ADD / REMOVE actions."""
    return positive(totals(weighted_actions(actions, keys), keys))


def cart_state_as_of(adds: DataFrame, removes: DataFrame, as_of: Column | str, time_col: str = "arrival_ts") -> DataFrame:
    """Contents from the events that arrived at or before ``as_of`` (text is read as UTC)."""
    t = utc_instant(as_of) if isinstance(as_of, str) else as_of
    return cart_state(adds.where(F.col(time_col) <= t), removes.where(F.col(time_col) <= t))


def idle_lines(adds: DataFrame, removes: DataFrame, as_of: Column, idle: str, time_col: str = "arrival_ts", keys: Sequence[str] = CART_KEYS) -> DataFrame:
    """Lines in the cart at ``as_of`` whose last add or remove came at least ``idle`` before it.

    Only events at or before ``as_of`` count.  One partial/final aggregate per
    line gives both the total and the last event time.
    """
    cut = adds.where(F.col(time_col) <= as_of), removes.where(F.col(time_col) <= as_of)
    d = weighted(cut[0], cut[1], keys, [time_col])
    lines = d.groupBy(*keys).agg(F.sum("delta").alias("quantity"), F.max(time_col).alias("last_event_time"))
    idle_us = F.unix_micros(as_of) - F.unix_micros(F.col("last_event_time"))
    return (
        lines.where((F.col("quantity") > 0) & (idle_us >= F.lit(micros(idle))))
        .withColumn("idle_minutes", F.floor(idle_us / F.lit(60_000_000)).cast("bigint"))
    )


def hidden_lines(adds: DataFrame, removes: DataFrame, keys: Sequence[str] = CART_KEYS) -> DataFrame:
    """Lines whose total is zero or negative, with their add and remove counts."""
    d = weighted(adds, removes, keys)
    agg = d.groupBy(*keys).agg(
        F.sum(F.when(F.col("delta") > 0, 1).otherwise(0)).cast("bigint").alias("adds"),
        F.sum(F.when(F.col("delta") < 0, 1).otherwise(0)).cast("bigint").alias("removes"),
    )
    return agg.withColumn("quantity", F.col("adds") - F.col("removes")).where(F.col("quantity") <= 0)


def count_per_key(df: DataFrame, key: str | Sequence[str], name: str = "item_count") -> DataFrame:
    """Running count of events per key over all time."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_per_window(df: DataFrame, key: str, time_col: str, size: str, name: str = "item_count") -> DataFrame:
    """Count of events per key in tumbling windows of ``time_col``."""
    start = floor_time(time_col, size)
    out = df.groupBy(start.alias("window_start"), F.col(key)).agg(F.count(F.lit(1)).alias(name))
    return out.select(
        "window_start", shift("window_start", micros(size)).alias("window_end"), key, name
    )


def events(adds: DataFrame, removes: DataFrame, keys: Sequence[str] = CART_KEYS, time_col: str = "arrival_ts") -> DataFrame:
    """Adds (+1) and removes (-1) with their source and topic position.  Works on streaming inputs too."""
    pos = ["msg_partition", "msg_offset", time_col]
    a = adds.select(*keys, *pos, F.lit("add").alias("source"), F.lit(1).cast("bigint").alias("delta"))
    return a.unionByName(removes.select(*keys, *pos, F.lit("remove").alias("source"), F.lit(-1).cast("bigint").alias("delta")))


def changelog(adds: DataFrame, removes: DataFrame, keys: Sequence[str] = CART_KEYS, time_col: str = "arrival_ts") -> DataFrame:
    """Changelog of cart contents as adds and removes are applied one at a time; see :func:`log_changes`."""
    return log_changes(events(adds, removes, keys, time_col), keys, time_col)


def log_changes(
    changes: DataFrame,
    keys: Sequence[str] = CART_KEYS,
    time_col: str = "arrival_ts",
    bucket: str = "5 seconds",
    opening: DataFrame | None = None,
) -> DataFrame:
    """Changelog of cart contents as :func:`events` are applied one at a time.

    Events are applied per (cart, item) in order of arrival time, then adds
    before removes, then topic position.  A line is visible while its total is
    positive.  Each event emits ``+I`` when the line appears, ``-U`` / ``+U``
    when a visible total changes, ``-D`` when it disappears, and nothing while
    it stays hidden.  Folding the log gives :func:`cart_state`.

    The running total is computed with :func:`running_aggregate`, split by
    ``bucket`` of arrival time, so one very busy line does not serialize the
    job.  ``opening`` holds the totals that lines start from (zero if absent).
    """
    if opening is not None:  # applied like an event before all others: no time and the smallest source name
        start = opening.select(*keys, F.lit("").alias("source"), F.col("quantity").alias("delta"))
        changes = changes.unionByName(start, allowMissingColumns=True)
    changes = changes.withColumn("_bucket", floor_time(time_col, bucket))
    order = [F.col(time_col), F.col("source"), F.col("msg_partition"), F.col("msg_offset")]
    run = running_aggregate(changes, keys, "_bucket", order, "delta", "_total", how="sum")
    new = F.col("_total")
    old = F.col("_total") - F.col("delta")
    entry = F.struct
    ops = F.when(
        (old <= 0) & (new > 0), F.array(entry(F.lit("+I").alias("op"), new.alias("q")))
    ).when(
        (old > 0) & (new > 0),
        F.array(entry(F.lit("-U").alias("op"), old.alias("q")), entry(F.lit("+U").alias("op"), new.alias("q"))),
    ).when((old > 0) & (new <= 0), F.array(entry(F.lit("-D").alias("op"), old.alias("q"))))
    exploded = run.where(ops.isNotNull() & (F.col("source") != "")).select(
        "source", "msg_partition", "msg_offset", *keys, F.col(time_col).alias("event_time"), F.explode(ops).alias("c")
    )
    return exploded.select(
        "source",
        "msg_partition",
        "msg_offset",
        F.col("c.op").alias("op"),
        *keys,
        F.col("c.q").alias("quantity"),
        "event_time",
    )


def fold_changelog(log: DataFrame, keys: Sequence[str] = CART_KEYS) -> DataFrame:
    """Apply a changelog: +1 weight for +I/+U rows, -1 for -U/-D, summed as quantity.

    Every -U/-D retracts an earlier +I/+U of the same line, so the sum of
    signed quantities per line is its final visible quantity.
    """
    sign = F.when(F.col("op").isin("+I", "+U"), 1).otherwise(-1)
    return (
        log.groupBy(*keys)
        .agg(F.sum(sign * F.col("quantity")).alias("quantity"))
        .where(F.col("quantity") > 0)
    )
