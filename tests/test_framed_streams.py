"""Streams of framed messages against plain batch results, in two orders of files and across restarts."""

import uuid

import pytest
from pyspark.sql import functions as F

from tidewater.plans import carts, frames, streams
from tidewater.sources.topics import read_table
from tests.oracle import rows_of_spark


def latest_products(spark, data_dir):
    """The catalog by a plain walk over the decoded records and the tombstones."""
    rows = {(r.msg_partition, r.msg_offset): r for r in frames.decode_item_frames_job(spark, data_dir).collect()}
    messages = read_table(spark, data_dir, "topic_messages").where((F.col("topic") == frames.ITEMS) & F.col("msg_key").isNotNull()).collect()
    at = {(m.msg_partition, m.msg_offset): m for m in messages}
    ids = {bytes(at[place].msg_key): r.id for place, r in rows.items() if place in at}
    events = [(m.arrival_ts, *place, ids[bytes(m.msg_key)], rows.get(place)) for place, m in at.items() if bytes(m.msg_key) in ids and (place in rows or m.msg_value is None)]
    events = [e for e in events if e[3] is not None]
    newest = {}
    for _, _, _, i, r in sorted(events, key=lambda e: e[:3]):
        newest[i] = r
    return {i: tuple(r[c] for c in ("price", "name", "description", "brand_id", "tax_status_id", "msg_partition", "msg_offset")) for i, r in newest.items() if r is not None}


@pytest.mark.parametrize("newest_first", [False, True])
def test_catalog_in_any_file_order(spark, sf001, tmp_path, newest_first):
    want, base, run = latest_products(spark, sf001), str(tmp_path), uuid.uuid4().hex
    read_table(spark, sf001, "wire_schemas").write.parquet(f"{base}/wire_schemas.parquet")
    noon = F.lit("2026-06-01T12:00:00Z").cast("timestamp")
    halves = [F.col("arrival_ts") < noon, F.col("arrival_ts") >= noon]
    for half in reversed(halves) if newest_first else halves:
        read_table(spark, sf001, "topic_messages").where(half).write.mode("append").parquet(f"{base}/topic_messages.parquet")
        got = streams.product_catalog_stream_job(spark, base, run=run)
    assert {r.id: tuple(r)[1:] for r in got.collect()} == want
    assert len(want) > 50


def test_merged_topic_holds_every_action_once(spark, sf001):
    run = uuid.uuid4().hex
    for _ in range(2):
        got = streams.merged_actions_topic_stream_job(spark, sf001, run=run)
        want = frames.encode_cart_frames_job(spark, sf001).select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        assert rows_of_spark(got, ["key", "value"]) == rows_of_spark(want, ["key", "value"])
    assert got.count() == carts.merged_actions(spark, sf001).count()
    assert [r.topic for r in got.select("topic").distinct().collect()] == ["carts.actions"]
