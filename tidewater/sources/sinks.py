"""Table and topic sinks.

Tables are Parquet folders.  :func:`append_once` appends one load as its own
partition and overwrites only that partition, so a retried load replaces its
own partial output instead of doubling it.  When a load's write succeeds a
marker file records it; running a committed load again does nothing, so
readers of the finished table are never disturbed.

Topics use the column layout of Spark's Kafka sink (``key``, ``value``,
``headers``, ``partition``).  :func:`write_topic` writes that layout to Kafka
when a broker is given, and to a Parquet folder otherwise; :func:`read_topic`
reads such a folder back into declared, flat columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

LOAD_COLUMN = "load_id"


MARKERS = "_committed"


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, place = fs_path(spark, path)
    return bool(fs.exists(place))


def is_committed(spark: SparkSession, path: str, name: str) -> bool:
    fs, p = fs_path(spark, f"{path.rstrip('/')}/{MARKERS}/{name}")
    return bool(fs.exists(p))


def mark_committed(spark: SparkSession, path: str, name: str) -> None:
    fs, p = fs_path(spark, f"{path.rstrip('/')}/{MARKERS}/{name}")
    fs.create(p, True).close()


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_table_once(df: DataFrame, path: str) -> str:
    """Write a table a job owns, once: a finished table is left as it is."""
    spark = df.sparkSession
    if not is_committed(spark, path, "table"):
        df.write.mode("overwrite").parquet(path)
        mark_committed(spark, path, "table")
    return path


def append_once(df: DataFrame, path: str, load_id: str) -> str:
    """Append ``df`` to the table at ``path`` as load ``load_id``, idempotently.

    Re-running an interrupted load rewrites only its own partition, so the
    table never holds a partial or doubled copy of it; re-running a finished
    load does nothing.
    """
    spark = df.sparkSession
    if is_committed(spark, path, f"{LOAD_COLUMN}={load_id}"):
        return path
    (
        df.withColumn(LOAD_COLUMN, F.lit(load_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_COLUMN)
        .parquet(path)
    )
    mark_committed(spark, path, f"{LOAD_COLUMN}={load_id}")
    return path


def read_loaded(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField(LOAD_COLUMN, T.StringType())]))
    return reader.parquet(path)


TOPIC_RECORD = "key binary, value binary, headers array<struct<key: string, value: binary>>, partition int"


def json_bytes(cols: Sequence[str]) -> Column:
    """A JSON object of ``cols`` as message bytes (nulls written as null)."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")


def key_partition(key: Column, partitions: int) -> Column:
    """Partition chosen by key hash; equal keys always land together."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def writer_partition(partitions: int) -> Column:
    """Fixed partitioning: every row of one writer task goes to one partition."""
    return F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int")


def topic_records(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    partitions: int = 3,
    partitioner: str = "key",
    header_cols: Sequence[str] = (),
    key: Column | None = None,
    value: Column | None = None,
) -> DataFrame:
    """Shape rows as topic records: key fields in the key, the rest in the value.

    ``partitioner="key"`` routes by key hash (null keys by writer task);
    ``"fixed"`` sends each writer's rows to one partition.  ``key`` / ``value``
    override the default JSON encoding (for example with framed Avro).
    """
    key = key if key is not None else json_bytes(key_cols)
    value = value if value is not None else json_bytes(value_cols)
    if partitioner == "key":
        null_key = F.lit(True)
        for c in key_cols:
            null_key = null_key & F.col(c).isNull()
        part = F.when(null_key, writer_partition(partitions)).otherwise(key_partition(key, partitions))
    elif partitioner == "fixed":
        part = writer_partition(partitions)
    else:
        raise ValueError(f"unknown partitioner {partitioner!r}")
    headers = F.array(
        *[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in header_cols]
    )
    return df.select(key.alias("key"), value.alias("value"), headers.alias("headers"), part.alias("partition"))


def write_topic(
    records: DataFrame,
    path: str | None = None,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    mode: str = "append",
) -> None:
    """Append topic records to Kafka, or write them to a Parquet folder standing in for it.

    ``mode="once"`` writes a folder the job owns a single time: re-running a
    finished one-off export leaves the first copy as it is.
    """
    if bootstrap_servers:
        (
            records.withColumn("topic", F.lit(topic))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("includeHeaders", "true")
            .save()
        )
    elif mode == "once":
        write_table_once(records, path)
    else:
        records.write.mode(mode).parquet(path)


def topic_stream_writer(records: DataFrame, topic: str, bootstrap_servers: str | None = None) -> DataStreamWriter:
    """A writer that keeps appending topic records to Kafka, or to a Parquet folder where no broker is given."""
    named = records.withColumn("topic", F.lit(topic))
    if bootstrap_servers:
        return named.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("includeHeaders", "true")
    return named.writeStream.format("parquet").outputMode("append")


def read_topic(
    spark: SparkSession,
    path: str,
    key_schema: T.StructType,
    value_schema: T.StructType,
    header_types: dict[str, T.DataType] | None = None,
) -> DataFrame:
    """Read a JSON-keyed topic folder: key columns first, then value columns."""
    raw = spark.read.schema(TOPIC_RECORD).parquet(path)
    cols = [F.col("k.*"), F.col("v.*")]
    hdr = F.map_from_entries("headers")
    extra = [F.element_at(hdr, F.lit(name)).cast("string").cast(t).alias(name) for name, t in (header_types or {}).items()]
    return raw.select(
        F.from_json(F.col("key").cast("string"), key_schema).alias("k"),
        F.from_json(F.col("value").cast("string"), value_schema).alias("v"),
        F.col("partition").alias("topic_partition"),
        *extra,
    ).select(*cols, "topic_partition", *[c for c in (header_types or {})])


def insert_rows(spark: SparkSession, rows: list[tuple], target_schema: T.StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """Literal rows shaped for a table: given columns by position, cast to the table's types.

    Columns left out are null, as in ``INSERT INTO t (cols) VALUES ...``; write
    the result with :func:`append_once` or ``write.mode("append")``.
    """
    names = list(columns) if columns is not None else [f.name for f in target_schema.fields]
    staged = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows], ", ".join(f"`{n}` string" for n in names))
    return staged.select(
        *[(F.col(f"`{f.name}`") if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in target_schema.fields]
    )
