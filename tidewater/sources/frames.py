"""Decode topics of registry-framed Avro records, and quarantine what does not decode.

A frame is checked in order: long enough for its header ('short'), first byte
zero ('magic'), schema id registered under the topic's ``-key`` / ``-value``
subject ('schema'), body decodes using exactly all its bytes ('body').  The
registry is joined to the messages by schema id (a small, fixed table, which
Spark broadcasts on its size statistics); schemas are never inferred.
Records with a null value are tombstones: neither rows nor rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.avro import frame_body, frame_length, frame_magic_ok, frame_schema_id
from tidewater.functions.avro_bodies import body_decoder

PARTS = ("value", "key")


def _check(messages: DataFrame, registry: DataFrame, part: str, column: str) -> DataFrame:
    """Add ``<part>_reason`` (first header failure or null), schema id and schema text."""
    msg = F.col(column)
    reg = registry.select(
        F.col("schema_id").cast("long").alias(f"{part}_schema_id"),
        F.col("subject").alias(f"_{part}_subject"),
        F.col("schema_text").alias(f"{part}_schema_text"),
    )
    staged = messages.withColumn(f"{part}_schema_id", frame_schema_id(msg))
    joined = staged.join(reg, f"{part}_schema_id", "left")
    subject_ok = F.col(f"_{part}_subject") == F.concat(F.col("topic"), F.lit(f"-{part}"))
    reason = (
        F.when(msg.isNull(), F.lit(None))
        .when(frame_length(msg) < 5, F.lit("short"))
        .when(~frame_magic_ok(msg), F.lit("magic"))
        .when(F.col(f"_{part}_subject").isNull() | ~subject_ok, F.lit("schema"))
    )
    return joined.withColumn(f"{part}_reason", reason).drop(f"_{part}_subject")


def checked_frames(messages: DataFrame, registry: DataFrame, key_type: T.StructType, value_type: T.StructType) -> DataFrame:
    """Messages with decoded key and value structs and the first failure reason, if any."""
    live = messages.where(F.col("msg_value").isNotNull())
    staged = _check(_check(live, registry, "value", "msg_value"), registry, "key", "msg_key")
    dec_v = body_decoder(value_type)
    dec_k = body_decoder(key_type)
    value_ready = F.col("value_reason").isNull()
    key_ready = F.col("msg_key").isNotNull() & F.col("key_reason").isNull()
    decoded = staged.withColumn(
        "value", F.when(value_ready, dec_v(frame_body(F.col("msg_value")), F.col("value_schema_text")))
    ).withColumn("key", F.when(key_ready, dec_k(frame_body(F.col("msg_key")), F.col("key_schema_text"))))
    def body_fail(part: str) -> Column:
        return F.col(part).isNotNull() & ~F.col(f"{part}._ok")

    failed_part = (
        F.when(F.col("value_reason").isNotNull() | body_fail("value"), F.lit("value"))
        .when(F.col("key_reason").isNotNull() | body_fail("key"), F.lit("key"))
    )
    reason = (
        F.when(F.col("value_reason").isNotNull(), F.col("value_reason"))
        .when(body_fail("value"), F.lit("body"))
        .when(F.col("key_reason").isNotNull(), F.col("key_reason"))
        .when(body_fail("key"), F.lit("body"))
    )
    return decoded.withColumn("failed_part", failed_part).withColumn("reason", reason)


def tombstone_keys(messages: DataFrame, registry: DataFrame, key_type: T.StructType) -> DataFrame:
    """Messages without a value whose key decodes, with the ``key`` struct."""
    staged = _check(messages.where(F.col("msg_value").isNull() & F.col("msg_key").isNotNull()), registry, "key", "msg_key").where("key_reason is null")
    return staged.withColumn("key", body_decoder(key_type)(frame_body(F.col("msg_key")), F.col("key_schema_text"))).where("key._ok")


def decoded_rows(checked: DataFrame, key_fields: list[str], value_fields: list[str], extra: list[Column] = ()) -> DataFrame:
    """Rows of the records that decoded; key fields are null for a null key."""
    ok = checked.where(F.col("reason").isNull())
    return ok.select(
        "msg_partition",
        "msg_offset",
        *extra,
        *[F.col(f"key.{k}").alias(k) for k in key_fields],
        *[F.col(f"value.{v}").alias(v) for v in value_fields],
    )


def rejects(checked: DataFrame) -> DataFrame:
    """Quarantine rows: one per record whose value or non-null key fails."""
    return checked.where(F.col("reason").isNotNull()).select("topic", "msg_partition", "msg_offset", "failed_part", "reason")
