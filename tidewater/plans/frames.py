"""Jobs over the framed binary topics ``catalog.items`` and ``carts.actions``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.avro import frame, record_body
from tidewater.operators import deltas
from tidewater.plans.carts import merged_actions
from tidewater.session import job_dir, reliable_checkpoint
from tidewater.sources import frames
from tidewater.sources.sinks import write_table_once
from tidewater.sources.topics import CART_ACTION_VALUE, CART_KEY, PRODUCT_KEY, PRODUCT_VALUE, read_table

ITEMS = "catalog.items"
CARTS = "carts.actions"


def _checked(spark: SparkSession, data_dir: str, topic: str, key_type: T.StructType, value_type: T.StructType) -> DataFrame:
    messages = read_table(spark, data_dir, "topic_messages").where(F.col("topic") == topic)
    return frames.checked_frames(messages, read_table(spark, data_dir, "wire_schemas"), key_type, value_type)


def _quarantined(spark: SparkSession, data_dir: str, topic: str, key_type: T.StructType, value_type: T.StructType, run: str | None = None) -> DataFrame:
    """Checked frames of one topic, decoded once; their rejects go to the topic's quarantine table."""
    checked = reliable_checkpoint(_checked(spark, data_dir, topic, key_type, value_type))
    write_table_once(frames.rejects(checked), job_dir(spark, f"quarantine-{topic}", run))
    return checked


def decode_item_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product rows from framed Avro records of catalog.items, by registry schema.

    Records that do not decode are written to the topic's quarantine table.
    """
    checked = _quarantined(spark, data_dir, ITEMS, PRODUCT_KEY, PRODUCT_VALUE)
    return frames.decoded_rows(
        checked, ["id"], [f.name for f in PRODUCT_VALUE.fields], [F.col("value_schema_id").cast("int").alias("schema_id")]
    )


def decode_cart_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cart actions from framed Avro records of carts.actions, by registry schema.

    Records that do not decode are written to the topic's quarantine table.
    """
    checked = _quarantined(spark, data_dir, CARTS, CART_KEY, CART_ACTION_VALUE)
    return frames.decoded_rows(checked, ["cart_id"], ["item_id", "action"])


def frame_rejects_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Quarantine of framed records that do not decode, with the part and the reason."""
    messages = read_table(spark, data_dir, "topic_messages")
    registry = read_table(spark, data_dir, "wire_schemas")
    items = frames.rejects(frames.checked_frames(messages.where(F.col("topic") == ITEMS), registry, PRODUCT_KEY, PRODUCT_VALUE))
    carts = frames.rejects(frames.checked_frames(messages.where(F.col("topic") == CARTS), registry, CART_KEY, CART_ACTION_VALUE))
    others = frames.rejects(
        frames.checked_frames(messages.where(~F.col("topic").isin(ITEMS, CARTS)), registry, T.StructType(), T.StructType())
    )
    path = job_dir(spark, "frame_rejects", run)
    write_table_once(items.unionByName(carts).unionByName(others), path)
    return spark.read.parquet(path)


def cart_state_from_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart contents from the framed cart actions topic: decode, weigh, sum, keep positive."""
    return deltas.cart_state_from_actions(decode_cart_frames_job(spark, data_dir))


def latest_schema_id(registry: DataFrame, subject: str):
    """The registry id of a subject's newest version, as a scalar column."""
    return registry.where(F.col("subject") == subject).agg(F.max_by("schema_id", "version")).scalar()


def encode_cart_actions(actions: DataFrame, key_id: int | Column, value_id: int | Column) -> DataFrame:
    """Frame merged cart actions: key {cart_id}, value {item_id, action}, under the given registry ids."""
    return actions.select(
        "cart_id",
        "item_id",
        "action",
        frame(key_id, record_body([(F.col("cart_id"), T.LongType())])).alias("msg_key"),
        frame(value_id, record_body([(F.col("item_id"), T.LongType()), (F.col("action"), T.StringType())])).alias("msg_value"),
    )


def cart_schema_ids(registry: DataFrame) -> list[Column]:
    """The newest registry ids of the cart actions' key and value."""
    return [latest_schema_id(registry, f"{CARTS}-{part}") for part in ("key", "value")]


def encode_cart_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged cart actions encoded as framed Avro keys and values, as the merged topic stores them."""
    return encode_cart_actions(merged_actions(spark, data_dir), *cart_schema_ids(read_table(spark, data_dir, "wire_schemas")))
