"""Streaming jobs over the topics, each run over everything available and stopped.

Each ``*_job(spark, data_dir)`` runs its stream with a fresh checkpoint under
the session's shared folder, then returns the table the stream wrote.  The
same functions resume when pointed at an existing checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import deltas
from tidewater.plans import frames, products
from tidewater.plans.carts import merged_actions
from tidewater.session import job_dir, reliable_checkpoint
from tidewater.sources.frames import checked_frames, rejects, tombstone_keys
from tidewater.sources.sinks import TOPIC_RECORD, read_topic, topic_records, topic_stream_writer, write_topic
from tidewater.sources.topics import (
    CART_ACTION_VALUE,
    CART_KEY,
    PRODUCT_COLUMNS,
    PRODUCT_KEY,
    PRODUCT_VALUE,
    SCHEMAS,
    read_table,
    stream_table,
    table_path,
)
from tidewater.streaming import jobs
from tidewater.streaming.runner import run_available

POSITION_HEADERS = {"msg_partition": T.IntegerType(), "msg_offset": T.LongType()}
ENRICHED_VALUE = T.StructType(
    [
        *(f for f in PRODUCT_VALUE.fields if f.name in ("price", "name", "description")),
        T.StructField("brand_name", T.StringType()),
        *(f for f in SCHEMAS["tax_updates"].fields if f.name in ("state_tax", "country_tax")),
    ]
)
ENRICHED_HEADERS = {f"{side}_{part}": kind for side in ("item", "brand", "tax") for part, kind in (("partition", T.IntegerType()), ("offset", T.LongType()))}


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), name)


def merge_cart_actions_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Named continuous job merging the cart topics into one ADD / REMOVE topic keyed by cart_id."""
    topic = job_dir(spark, "merge_cart_actions", run)
    jobs.merge_actions_to_topic(
        _stream(spark, data_dir, "cart_adds"), _stream(spark, data_dir, "cart_removals"), topic, topic + "-checkpoint"
    )
    back = read_topic(spark, topic, CART_KEY, CART_ACTION_VALUE, POSITION_HEADERS)
    return back.select("action", "msg_partition", "msg_offset", "cart_id", "item_id")


MERGE_CART_ACTIONS_SQL = """
SELECT 'ADD' AS action, msg_partition, msg_offset, cart_id, item_id FROM cart_adds
UNION ALL
SELECT 'REMOVE', msg_partition, msg_offset, cart_id, item_id FROM cart_removals
"""


def product_topic_ingest_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Load the keyed product topic into a product table, from the earliest record."""
    table = job_dir(spark, "product_topic_ingest", run)
    return jobs.ingest_topic(
        _stream(spark, data_dir, "product_updates"),
        [*PRODUCT_COLUMNS, "msg_partition", "msg_offset"],
        table,
        table + "-checkpoint",
        "product_topic_ingest",
    )


PRODUCT_TOPIC_INGEST_SQL = """
SELECT id, price, name, description, brand_id, tax_status_id, msg_partition, msg_offset, arrival_ts AS proc_time
FROM product_updates
"""


def pageview_stream_ingest_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Append the page view stream, with a 5-second event-time watermark, to a page view table."""
    table = job_dir(spark, "pageview_stream_ingest", run)
    views = _stream(spark, data_dir, "page_views").withWatermark("ts", "5 seconds")
    rows = views.select("url", "user_id", "browser", "ts", F.col("arrival_ts").alias("proc_time"))
    return jobs.append_to_table(rows, table, table + "-checkpoint", "pageview_stream_ingest")


PAGEVIEW_STREAM_INGEST_SQL = "SELECT url, user_id, browser, ts, arrival_ts AS proc_time FROM page_views"


def pageview_tumble_count_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """1-second event-time view counts as an updating stream with a 5-second watermark.

    The count groups by window start only, so it keeps updating and every row
    counts however late; the watermark is declared for downstream consumers.
    Counts are logged per micro-batch and the newest count per window is the
    result, so a resumed run never double counts.
    """
    root = job_dir(spark, "pageview_tumble_count", run)
    views = _stream(spark, data_dir, "page_views").where(F.col("ts").isNotNull()).withWatermark("ts", "5 seconds")
    counts = views.groupBy(F.window("ts", "1 second").start.alias("window_start")).agg(F.count("url").alias("view_count"))
    return jobs.maintain_aggregate(spark, counts, ["window_start"], ["view_count"], root, "pageview_tumble_count")


def pageview_tumble_count_closed_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """1-second event-time counts emitted once when the 5-second watermark closes each window.

    Rows that arrive after their window closed are dropped and closed
    windows' state is released; at the end of the input the windows still
    open are closed as well.  Files may come in any order.
    """
    root = job_dir(spark, "pageview_tumble_count_closed", run)
    return jobs.count_closed_windows(spark, _stream(spark, data_dir, "page_views"), root, ended=True)


def cart_current_contents_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Current cart contents maintained from the two topics as a stream, lines at zero removed."""
    root = job_dir(spark, "cart_current_contents", run)
    return jobs.maintain_cart_contents(spark, _stream(spark, data_dir, "cart_adds"), _stream(spark, data_dir, "cart_removals"), root)


def items_per_cart_stream_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Number of items ever added to each cart, kept up to date as adds arrive."""
    counts = deltas.count_per_key(_stream(spark, data_dir, "cart_adds"), "cart_id")
    root = job_dir(spark, "items_per_cart_stream", run)
    return jobs.maintain_aggregate(spark, counts, ["cart_id"], ["item_count"], root, "items_per_cart")


def cart_changelog_stream_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The cart contents changelog, produced continuously from the two topics."""
    root = job_dir(spark, "cart_changelog_stream", run)
    return jobs.maintain_changelog(spark, _stream(spark, data_dir, "cart_adds"), _stream(spark, data_dir, "cart_removals"), root)


def browser_switch_stream_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Quick browser changes per user, detected on the page view stream under a 5-second watermark."""
    root = job_dir(spark, "browser_switch_stream", run)
    return jobs.find_switches(spark, _stream(spark, data_dir, "page_views"), root, ended=True)


def product_window_ordered_stream_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Product records released as their 10-minute arrival windows close, by window and then by product id."""
    root = job_dir(spark, "product_window_ordered_stream", run)
    items = _stream(spark, data_dir, "product_updates")
    newest = read_table(spark, data_dir, "product_updates").agg(F.max("msg_partition")).first()[0]
    partitions = 1 if newest is None else newest + 1
    return jobs.release_ordered(spark, items, "arrival_ts", "10 minutes", ["id", "msg_partition", "msg_offset"], root, partitions, ended=True)


def enrich_products_stream_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Products enriched as brand and tax records arrive within a minute of them, published to a topic keyed by id."""
    topic = job_dir(spark, "enrich_products_stream", run)
    items, brands, taxes = (_stream(spark, data_dir, name) for name in ("product_updates", "brand_updates", "tax_updates"))
    sides = {"item": (products.item_side(items), "item_time"), "brand": (products.brand_side(brands), "brand_time"), "tax": (products.tax_side(taxes), "tax_time")}
    value_cols = [f.name for f in ENRICHED_VALUE.fields]

    def records(rows: DataFrame) -> DataFrame:
        return topic_records(rows, ["id"], value_cols, header_cols=list(ENRICHED_HEADERS))

    jobs.join_in_any_order(sides, products.enriched, records, topic, topic + "-state", "enrich_products")
    return read_topic(spark, topic, PRODUCT_KEY, ENRICHED_VALUE, ENRICHED_HEADERS).drop("topic_partition")


def merged_actions_topic_stream_job(spark: SparkSession, data_dir: str, run: str | None = None, partitions: int = 3, bootstrap_servers: str | None = None) -> DataFrame:
    """Cart adds and removes published continuously as framed binary messages keyed by cart."""
    topic = job_dir(spark, "merged_actions_topic_stream", run)
    ids = spark.range(1).select(*frames.cart_schema_ids(read_table(spark, data_dir, "wire_schemas"))).first()
    actions = deltas.tag_actions(_stream(spark, data_dir, "cart_adds"), _stream(spark, data_dir, "cart_removals"))
    framed = frames.encode_cart_actions(actions, *ids)
    records = topic_records(framed, ["cart_id"], [], partitions, key=F.col("msg_key"), value=F.col("msg_value"))
    run_available(topic_stream_writer(records, frames.CARTS, bootstrap_servers), topic + "-checkpoint", "merged_actions_topic", None if bootstrap_servers else topic)
    return spark.read.schema(f"topic string, {TOPIC_RECORD}").parquet(topic).select("topic", "key", "value")


def product_catalog_stream_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The current product catalog, kept from the live topic of framed product records and tombstones."""
    registry = read_table(spark, data_dir, "wire_schemas")
    version = F.struct("arrival_ts", "msg_partition", "msg_offset").alias("version")
    fields = [f.name for f in PRODUCT_VALUE.fields]

    def changes(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        checked = reliable_checkpoint(checked_frames(batch, registry, PRODUCT_KEY, PRODUCT_VALUE))
        rows = checked.where("reason is null").select("key.id", version, F.struct(*(F.col(f"value.{c}").alias(c) for c in fields)).alias("record"))
        gone = tombstone_keys(batch, registry, PRODUCT_KEY).select("key.id", version, F.lit(None).cast(rows.schema["record"].dataType).alias("record"))
        return rows.unionByName(gone).where("id is not null"), rejects(checked)

    messages = _stream(spark, data_dir, "topic_messages").where(F.col("topic") == frames.ITEMS)
    catalog = jobs.maintain_latest(spark, messages, changes, ["id"], job_dir(spark, "product_catalog_stream", run), "product_catalog")
    return catalog.select("id", "record.*", "version.msg_partition", "version.msg_offset")


def keyed_topic_round_trip_job(spark: SparkSession, data_dir: str, partitions: int = 3, run: str | None = None) -> DataFrame:
    """Merged cart actions written to a topic keyed by cart_id and read back into declared columns."""
    topic = job_dir(spark, "keyed_topic_round_trip", run)
    write_topic(topic_records(merged_actions(spark, data_dir), ["cart_id"], ["item_id", "action"], partitions), topic, mode="once")
    return read_topic(spark, topic, CART_KEY, CART_ACTION_VALUE)


def fixed_partition_sink_job(spark: SparkSession, data_dir: str, partitions: int = 3, run: str | None = None) -> DataFrame:
    """Merged cart actions written so every writer task sends its rows to a single topic partition.

    Each record's header names the writer task that produced it.
    """
    topic = job_dir(spark, "fixed_partition_sink", run)
    rows = merged_actions(spark, data_dir).withColumn("writer_task", F.spark_partition_id())
    records = topic_records(rows, ["cart_id"], ["item_id", "action"], partitions, "fixed", header_cols=["writer_task"])
    write_topic(records, topic, mode="once")
    return read_topic(spark, topic, CART_KEY, CART_ACTION_VALUE, {"writer_task": T.IntegerType()})


def json_value_round_trip_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Product values written as JSON message values keyed by id, then read back with the declared schema."""
    topic = job_dir(spark, "json_value_round_trip", run)
    products = read_table(spark, data_dir, "product_updates")
    value_cols = [f.name for f in PRODUCT_VALUE.fields]
    write_topic(topic_records(products, ["id"], value_cols, header_cols=["msg_partition", "msg_offset"]), topic, mode="once")
    raw = spark.read.parquet(topic)
    hdr = F.map_from_entries("headers")
    return raw.select(
        F.element_at(hdr, F.lit("msg_partition")).cast("string").cast("int").alias("msg_partition"),
        F.element_at(hdr, F.lit("msg_offset")).cast("string").cast("long").alias("msg_offset"),
        F.from_json(F.col("key").cast("string"), PRODUCT_KEY).alias("k"),
        F.from_json(F.col("value").cast("string"), PRODUCT_VALUE).alias("v"),
        F.col("value").cast("string").alias("value_json"),
    ).select("msg_partition", "msg_offset", "k.id", *[f"v.{c}" for c in value_cols], "value_json")
