"""Stream operators that need more than an aggregate, run on each micro-batch.

* :func:`log_changes_to` emits the insert / update / delete changelog of cart
  contents.  The total of every line is kept as an update log in buckets of
  its key; a micro-batch reads the buckets of the lines it touches.
* :func:`switches_to` finds consecutive events per key whose value changes
  within a bound.  A row that is read late takes back the match it comes
  between and may add new ones, so files may be read in any order.
* :func:`ordered_to` releases a topic's records in the order of closed windows.
  A window closes when every partition has been read without a gap past its
  end, so files may be read in any order and no record is dropped.

Each returns a function for ``foreachBatch`` that applies the batch operator to
the new rows and what earlier micro-batches left, so a busy key is split by
time as in a batch job.  Results and what is left are written under the id of
the micro-batch: a repeated one reads the same state and replaces its own files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.time import micros
from tidewater.operators import deltas
from tidewater.operators.ordering import with_position
from tidewater.operators.patterns import adjacent_change
from tidewater.operators.scan import null_safe_join_condition
from tidewater.operators.windows import assign_tumble
from tidewater.streaming.delta_join import HOUR, stored_hours
from tidewater.streaming.updating import BATCH, HORIZON, compact, current, latest_snapshot, log_updates

Step = Callable[[DataFrame, int], None]
START = -(1 << 62)  # before any event time
BLOCK = 1024  # offsets checked for gaps together
KEY_BUCKET, KEY_BUCKETS = "key_bucket", 16  # folders of line totals
FOLD_EVERY = 50  # micro-batches between snapshots of the line totals
PROGRESS = "partition int, next_offset long, read_to long, released long"


def log_changes_to(table: str, totals: str, snapshot: str, keys: Sequence[str] = deltas.CART_KEYS) -> Step:
    """Write the changelog of a stream of :func:`tidewater.operators.deltas.events` to ``table``."""
    bucket = F.pmod(F.hash(*keys), F.lit(KEY_BUCKETS))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = batch.select(*keys).distinct()
        buckets = [r[0] for r in touched.select(bucket).distinct().collect()]  # at most ``KEY_BUCKETS``
        schema = deltas.totals(batch, keys).withColumn(KEY_BUCKET, bucket).schema
        if batch_id % FOLD_EVERY == 0:
            fold_totals(spark, totals, snapshot, schema, keys, before=batch_id)
        known = current(spark, totals, [*keys, KEY_BUCKET], ["quantity"], F.col(KEY_BUCKET).isin(buckets), snapshot, schema, before=batch_id).drop(KEY_BUCKET)
        opening = known.join(touched, null_safe_join_condition(known, touched, keys), "left_semi")
        log_updates(table)(deltas.log_changes(batch, keys, opening=opening), batch_id)
        both = opening.withColumnRenamed("quantity", "delta").unionByName(batch.select(*keys, "delta"))
        log_updates(totals, [KEY_BUCKET])(deltas.totals(both, keys).withColumn(KEY_BUCKET, bucket).repartition(KEY_BUCKET), batch_id)

    return step


def fold_totals(spark: SparkSession, totals: str, snapshot: str, schema: T.StructType, keys: Sequence[str] = deltas.CART_KEYS, before: int | None = None) -> None:
    """Fold the logged totals into a snapshot with one folder per bucket of keys."""
    if KEY_BUCKET not in schema.names:
        schema = T.StructType([*schema.fields, T.StructField(KEY_BUCKET, T.IntegerType())])
    compact(spark, totals, snapshot, [*keys, KEY_BUCKET], ["quantity"], schema, by=[KEY_BUCKET], before=before)


def _waiting(spark: SparkSession, state: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Rows that the micro-batch before ``batch_id`` left."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{state}/{HORIZON}={batch_id - 1}")


def switches_to(table: str, state: str, within: str = "1 second", time_col: str = "ts", key: str = "user_id") -> Step:
    """Log how each micro-batch changes the keys' quick value changes: ``change`` is +1 for a new match, -1 for one taken back.

    Rows are kept by hour.  A new row can only alter matches whose rows lie
    within the bound of it, so those places are matched without and with the
    new rows, and the difference is logged.
    """
    at, width = F.unix_micros(time_col), micros(within)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.where(F.col(time_col).isNotNull()).withColumn("hour", F.floor(at / HOUR))
        log_updates(state + "/newest")(new.agg(F.max(time_col).alias("newest")), batch_id)
        kept = new.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        kept.partitionBy("hour", BATCH).parquet(state + "/rows")
        near = F.sequence(*(F.floor((at + side * 2 * width) / HOUR) for side in (-1, 1)))
        hours = [r[0] for r in new.select(F.explode(near)).distinct().collect()]
        rows = stored_hours(spark, state + "/rows", state + "/rows", hours, new.schema).withColumn("place", F.floor(at / width))
        find = partial(adjacent_change, key=key, time_col=time_col, within=within)
        if rows.where(F.col(BATCH) < batch_id).isEmpty():  # nothing to revise
            log_updates(table)(find(rows).withColumn("change", F.lit(1).cast("long")), batch_id)
            return
        places = F.explode(F.array(*(F.col("place") + d for d in (-1, 0, 1)))).alias("place")
        touched = rows.where(F.col(BATCH) == batch_id).select(key, places).distinct()
        around = rows.join(touched, null_safe_join_condition(rows, touched, [key, "place"]), "left_semi")
        after = find(around).withColumn("change", F.lit(1))
        changes = after.unionByName(find(around.where(F.col(BATCH) < batch_id)).withColumn("change", F.lit(-1)))
        matches = [c for c in after.columns if c != "change"]
        log_updates(table)(changes.groupBy(*matches).agg(F.sum("change").alias("change")).where("change != 0"), batch_id)

    return step


def standing_matches(log: DataFrame) -> DataFrame:
    """The matches that a log of changes leaves, each as often as it was found."""
    matches = [c for c in log.columns if c not in ("change", BATCH)]
    times = log.groupBy(*matches).agg(F.sum("change").cast("int").alias("times")).where("times > 0")
    return times.select(*matches, F.explode(F.array_repeat(F.lit(0), F.col("times")))).select(*matches)


def _in_order(rows: DataFrame, time_col: str, size: str, order: Sequence[str], released: int) -> DataFrame:
    sort = [F.col("window_time"), *(F.col(c).asc_nulls_first() for c in order)]
    placed = with_position(assign_tumble(rows, time_col, size), sort)
    return placed.withColumn("row_position", F.col("row_position") + released)


def _progress(spark: SparkSession, state: str, batch_id: int | None = None) -> tuple[dict[int, tuple[int, int]], int]:
    """Per partition the first offset not read yet and the time read up to; and how many rows were released."""
    if batch_id is not None and batch_id < 0:
        return {}, 0
    path = f"{state}/progress"
    rows = (latest_snapshot(spark, path)[0] if batch_id is None else spark.read.schema(PROGRESS).parquet(f"{path}/{HORIZON}={batch_id}")).collect()
    return {r["partition"]: (r["next_offset"], r["read_to"]) for r in rows if r["partition"] is not None}, max(r["released"] for r in rows)


def read_without_gap(rows: DataFrame, time_col: str, known: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
    """How far every partition has been read from its beginning: the next offset, and the time of the record before it.

    ``known`` is the answer before ``rows`` came.  Offsets are compared in
    blocks, so only one row a block is ordered within a partition.
    """
    start = F.coalesce(*(F.when(F.col("msg_partition") == p, F.lit(at)) for p, (at, _) in known.items()), F.lit(0))
    fresh = rows.select("msg_partition", "msg_offset", F.unix_micros(time_col).alias("t"), start.alias("start")).where(F.col("msg_offset") >= F.col("start"))
    block = F.floor(F.col("msg_offset") / BLOCK)
    blocks = fresh.groupBy("msg_partition", "start", block.alias("block")).agg(
        F.countDistinct("msg_offset").alias("n"), F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high"), F.max("t").alias("t")
    )
    whole = (F.col("low") == F.greatest("start", F.col("block") * BLOCK)) & (F.col("high") - F.col("low") + 1 == F.col("n"))
    earlier = Window.partitionBy("msg_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    unbroken = F.coalesce(F.min(whole & (F.col("high") == (F.col("block") + 1) * BLOCK - 1)).over(earlier), F.lit(True))
    in_place = F.col("block") - F.floor(F.col("start") / BLOCK) == F.count("*").over(earlier)
    reached = blocks.withColumn("reached", whole & unbroken & in_place).where("reached")
    far = reached.groupBy("msg_partition").agg(F.max("high").alias("high"), F.max("t").alias("t")).collect()  # one row a partition
    return known | {r["msg_partition"]: (r["high"] + 1, max(r["t"], known.get(r["msg_partition"], (0, START))[1])) for r in far}


def ordered_to(table: str, state: str, time_col: str, size: str, order: Sequence[str], partitions: int) -> Step:
    """Write a topic's records to ``table`` as windows close, ordered by window and ``order``, with a running position.

    ``partitions`` is how many partitions the topic has, each with offsets from
    0 and times that never fall.  Where offsets are missing for good, windows
    stay open, and their records wait.
    """
    at, length = F.unix_micros(time_col), micros(size)
    end = at - F.pmod(at, F.lit(length)) + length

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known, released = _progress(spark, state, batch_id - 1)
        waiting = _waiting(spark, state + "/rows", batch_id, batch.schema)
        rows = waiting.unionByName(batch)
        read = read_without_gap(rows, time_col, known)
        upto = min(t for _, t in read.values()) if len(read) >= partitions else START
        closed = rows.where(end <= upto)
        log_updates(table)(_in_order(closed, time_col, size, order, released), batch_id)
        rows.where(end > upto).write.mode("overwrite").parquet(f"{state}/rows/{HORIZON}={batch_id}")
        progress = [(None, None, None, released + closed.count()), *((p, *x, 0) for p, x in read.items())]
        spark.createDataFrame(progress, PROGRESS).coalesce(1).write.mode("overwrite").parquet(f"{state}/progress/{HORIZON}={batch_id}")

    return step


def waiting_in_order(spark: SparkSession, state: str, time_col: str, size: str, order: Sequence[str]) -> DataFrame | None:
    """The records of windows still open, in order, for an input that has ended."""
    rows, _ = latest_snapshot(spark, state + "/rows")
    if rows is None:
        return None
    return _in_order(rows, time_col, size, order, _progress(spark, state)[1])
