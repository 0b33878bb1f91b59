"""Updating results kept as a table: a log of changed rows plus its current view.

Streaming aggregates in update mode emit, per micro-batch, the rows whose
value changed, but never a delete.  :func:`log_updates` writes each batch's
changed rows to a log partitioned by batch id; a retried batch overwrites its
own partition, so the log is exactly-once.  :func:`current` reads the latest
value per key, then applies the visibility filter (for example "total > 0"),
so a key whose value falls out of the result disappears from the view even
though no delete was ever emitted, also after a restart.  :func:`compact`
folds the log into a snapshot so reads stay proportional to the state, not
to the history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.sinks import fs_path, path_exists

BATCH = "batch_id"
HORIZON = "horizon"


def log_updates(path: str, by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows to the log at ``path``, in a folder per value of ``by``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH, *by)
            .parquet(path)
        )

    return write


def latest(log: DataFrame, keys: Sequence[str], values: Sequence[str], version: str = BATCH) -> DataFrame:
    """The newest row per key of an update log, by batch id or by a ``version`` that the rows carry."""
    newest = F.max_by(F.struct(*values), F.col(version)).alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_snapshot(spark: SparkSession, snapshot: str, schema: T.StructType | None = None) -> tuple[DataFrame | None, int | None]:
    """The newest complete snapshot version and the last batch id folded into it."""
    if not path_exists(spark, snapshot):
        return None, None
    fs, place = fs_path(spark, snapshot)
    names = [f.getPath().getName() for f in fs.listStatus(place)]
    done = [int(n.partition("=")[2]) for n in names if n.startswith(f"{HORIZON}=") and path_exists(spark, f"{snapshot.rstrip('/')}/{n}/_SUCCESS")]
    if not done:
        return None, None
    reader = spark.read if schema is None else spark.read.schema(logged(schema))
    return reader.parquet(f"{snapshot.rstrip('/')}/{HORIZON}={max(done)}"), max(done)


def logged(schema: T.StructType) -> T.StructType:
    """A result's columns and the id of the micro-batch."""
    return T.StructType([f for f in schema.fields if f.name != BATCH] + [T.StructField(BATCH, T.LongType())])


def read_log(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The update log; with the result's ``schema``, a log with no rows yet reads as empty."""
    if schema is None:
        return spark.read.parquet(path)
    full = logged(schema)
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def _merged_log(spark: SparkSession, path: str, snapshot: str | None, schema: T.StructType | None = None, before: int | None = None) -> DataFrame:
    log = read_log(spark, path, schema)
    if before is not None:
        log = log.where(F.col(BATCH) < F.lit(before))
    if snapshot is None:
        return log
    snap, horizon = latest_snapshot(spark, snapshot, schema)
    if snap is None:
        return log
    return snap.unionByName(log.where(F.col(BATCH) > F.lit(horizon)))


def current(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    values: Sequence[str],
    visible: Column | None = None,
    snapshot: str | None = None,
    schema: T.StructType | None = None,
    before: int | None = None,
    version: str = BATCH,
) -> DataFrame:
    """Current contents of an updating result: newest snapshot plus later log rows.

    ``before`` leaves out the micro-batch of that id and later ones.  With a
    ``version`` among the values, a row that was read late changes nothing.
    """
    out = latest(_merged_log(spark, path, snapshot, schema, before), keys, values, version)
    return out.where(visible) if visible is not None else out


def compact(
    spark: SparkSession,
    path: str,
    snapshot: str,
    keys: Sequence[str],
    values: Sequence[str],
    schema: T.StructType | None = None,
    version: str = BATCH,
    by: Sequence[str] = (),
    before: int | None = None,
) -> None:
    """Fold the log into a new snapshot version (one row per key and its batch id).

    Each version is written to its own folder ``horizon=<last batch folded>``
    from the previous version plus the newer log rows; readers take the
    newest version, and a version in use is never rewritten.  Keys in ``by``
    get a folder per value.  ``before`` leaves out the micro-batch of that id
    and later ones.
    """
    merged = _merged_log(spark, path, snapshot, schema, before)
    log = read_log(spark, path, schema)
    horizon = (log if before is None else log.where(F.col(BATCH) < before)).agg(F.max(BATCH)).first()[0]
    if horizon is None:
        return
    target = f"{snapshot.rstrip('/')}/{HORIZON}={int(horizon)}"
    if path_exists(spark, f"{target}/_SUCCESS"):
        return
    newest = F.max_by(F.struct(*values, F.col(BATCH)), F.col(version)).alias("_v")
    folded = merged.groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"_v.{v}").alias(v) for v in values], F.col(f"_v.{BATCH}").alias(BATCH)
    )
    (folded.repartition(*by) if by else folded).write.mode("overwrite").partitionBy(*by).parquet(target)
