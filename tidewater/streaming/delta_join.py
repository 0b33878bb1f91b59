"""Joins of streams whose records may be read in any order.

A stream join that drops state behind a watermark loses matches when an older
file lands after a newer one.  Here every record that was read stays in a table
laid out by side and hour.  A micro-batch joins its new records with each other
and with stored ones of the same and the neighbouring hours, so each match
appears in the micro-batch that brings its last record, exactly once, and the
work of a micro-batch depends on the hours it touches, not on the history.

Hours older than any file that may still land are never read again; the folder
of such an hour can be archived or deleted while the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.time import micros
from tidewater.sources.sinks import path_exists
from tidewater.streaming.updating import BATCH, log_updates

HOUR = micros("1 hour")
Join = Callable[..., DataFrame]


def tagged_sides(sides: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One stream of the records of all ``sides`` (stream and time column each), every side in a column of its own."""
    parts = []
    for name, (stream, time_col) in sides.items():
        columns = [F.struct("*").alias(n) if n == name else F.lit(None).cast(s.schema).alias(n) for n, (s, _) in sides.items()]
        hour = F.floor(F.unix_micros(time_col) / HOUR).alias("hour")
        parts.append(stream.where(F.col(time_col).isNotNull()).select(F.lit(name).alias("side"), hour, *columns))
    return reduce(DataFrame.unionByName, parts)


def matches_of_new(join: Join, old: list[DataFrame], new: list[DataFrame]) -> DataFrame:
    """The rows of ``join`` over old and new records that need a new one.

    Each is found once, through the first side that brings a new record.
    """
    both = [a.unionByName(b) for a, b in zip(old, new)]
    return reduce(DataFrame.unionByName, [join(*old[:k], new[k], *both[k + 1 :]) for k in range(len(new))])


def stored_hours(spark: SparkSession, state: str, folder: str, hours: Iterable[int], schema: T.StructType) -> DataFrame:
    """The stored records of some hours under ``folder``, with the id of the micro-batch that brought them."""
    folders = [f"{folder}/hour={h}" for h in hours]
    folders = [f for f in folders if path_exists(spark, f)]
    schema = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", state).parquet(*folders)


def join_to(join: Join, names: list[str], state: str, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function over :func:`tagged_sides` that hands the new matches of each micro-batch to ``write``.

    ``join`` takes one table a side, in the order of ``names``, and may only
    match records at most an hour apart.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # a repeated micro-batch replaces its own files
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("side", "hour", BATCH).parquet(state)
        touched = {r["hour"] for r in batch.select("hour").distinct().collect()}
        near = sorted({h + d for h in touched for d in (-1, 0, 1)})
        rows = {n: stored_hours(spark, state, f"{state}/side={n}", near, batch.schema) for n in names}
        old = [rows[n].where(F.col(BATCH) < batch_id).select(f"{n}.*") for n in names]
        new = [rows[n].where(F.col(BATCH) == batch_id).select(f"{n}.*") for n in names]
        write(matches_of_new(join, old, new), batch_id)

    return step


def write_matches(path: str, shape: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Append each micro-batch's matches, shaped as records, to the table or topic folder at ``path``."""
    write = log_updates(path)
    return lambda matches, batch_id: write(shape(matches), batch_id)
