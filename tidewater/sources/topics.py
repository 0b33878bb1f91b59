"""Declared schemas and readers for the keyed topics and landed files.

Topics are read with a declared schema, never inferred.  Offline, a topic is a
Parquet dataset that carries the value columns plus the record position
(``msg_partition``, ``msg_offset``) and the broker append time
(``arrival_ts``), which stands in for processing time.  :func:`read_kafka`
maps the same declarations onto Spark's Kafka source for live brokers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.sinks import fs_path

PRICE = T.DecimalType(10, 2)
RATE = T.DecimalType(3, 2)

POSITION_FIELDS = [
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
]

# Value columns of a product record, in declared order; ``id`` is the message key.
PRODUCT_KEY = T.StructType([T.StructField("id", T.LongType())])
PRODUCT_VALUE = T.StructType(
    [
        T.StructField("price", PRICE),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("tax_status_id", T.LongType()),
    ]
)
PRODUCT_COLUMNS = ["id", "price", "name", "description", "brand_id", "tax_status_id"]

CART_KEY = T.StructType([T.StructField("cart_id", T.LongType())])
CART_ITEM_VALUE = T.StructType([T.StructField("item_id", T.LongType())])
CART_ACTION_VALUE = T.StructType(
    [T.StructField("item_id", T.LongType()), T.StructField("action", T.StringType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "product_updates": T.StructType(PRODUCT_KEY.fields + PRODUCT_VALUE.fields + POSITION_FIELDS),
    "brand_updates": T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())] + POSITION_FIELDS
    ),
    "tax_updates": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("state_tax", RATE),
            T.StructField("country_tax", RATE),
        ]
        + POSITION_FIELDS
    ),
    "cart_adds": T.StructType(CART_KEY.fields + CART_ITEM_VALUE.fields + POSITION_FIELDS),
    "cart_removals": T.StructType(CART_KEY.fields + CART_ITEM_VALUE.fields + POSITION_FIELDS),
    "page_views": T.StructType(
        [
            T.StructField("url", T.StringType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("browser", T.StringType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("arrival_ts", T.TimestampType()),
        ]
    ),
    "feed_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "topic_messages": T.StructType(
        [T.StructField("topic", T.StringType())]
        + POSITION_FIELDS
        + [T.StructField("msg_key", T.BinaryType()), T.StructField("msg_value", T.BinaryType())]
    ),
    "wire_schemas": T.StructType(
        [
            T.StructField("schema_id", T.IntegerType()),
            T.StructField("subject", T.StringType()),
            T.StructField("version", T.IntegerType()),
            T.StructField("schema_text", T.StringType()),
        ]
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of one table under a data folder: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of a declared table; unknown names are read as stored."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a declared table landed as Parquet files.

    ``path`` is either a folder that keeps receiving the table's files, whatever
    its name, or a single file, which is then watched inside its folder.  The
    stream's checkpoint records which files were read, so a restart resumes
    where the last run stopped.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, place = fs_path(spark, path)
    if fs.exists(place) and fs.getFileStatus(place).isFile():
        folder, _, leaf = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", leaf).parquet(folder)
    return reader.parquet(path)


def with_proc_time(df: DataFrame, source: str = "arrival_ts", name: str = "proc_time") -> DataFrame:
    """Attach processing time.

    Stored topics carry the broker append time, which is the reproducible
    processing time; with ``source=None`` the wall clock of the micro-batch is
    used instead.  Adding the column twice is harmless.
    """
    value = F.current_timestamp() if source is None else F.col(source)
    return df.withColumn(name, value)


def decode_records(raw: DataFrame, key_schema: T.StructType, value_schema: T.StructType) -> DataFrame:
    """Flat, declared columns from rows in Kafka's layout (JSON key and value).

    Key columns come from the message key, value columns from the value, key
    columns first; the record position and append time follow.
    """
    return raw.select(
        F.from_json(F.col("key").cast("string"), key_schema).alias("k"),
        F.from_json(F.col("value").cast("string"), value_schema).alias("v"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrival_ts"),
    ).select("k.*", "v.*", "msg_partition", "msg_offset", "arrival_ts")


def read_kafka(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str,
    key_schema: T.StructType,
    value_schema: T.StructType,
    starting_offsets: str = "earliest",
    streaming: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a keyed JSON topic from Kafka into declared, flat columns.

    ``starting_offsets="earliest"`` replays the topic when no position is
    stored; a stream's checkpoint then resumes from its own position.  Client
    properties pass through as ``kafka.*`` options.  Needs Spark's Kafka
    connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("subscribe", topic)
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k if k.startswith("kafka.") else f"kafka.{k}", v)
    return decode_records(reader.load(), key_schema, value_schema)


def register_views(spark: SparkSession, base: str, names: list[str] | None = None) -> list[str]:
    """Register each declared table under ``base`` as a temporary view of its name, for SQL."""
    registered = []
    for name in names or list(SCHEMAS):
        read_table(spark, base, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered
