"""Records that producers sent more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.topics import read_table

TOPICS = ("product_updates", "cart_adds", "cart_removals")


def duplicate_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated send of a payload, told by producer and running number, with the first send.

    A payload has few sends, so the windows stay small however busy its producer is.
    """
    position = ["topic", "msg_partition", "msg_offset"]
    records = reduce(DataFrame.unionByName, [read_table(spark, data_dir, t).select(F.lit(t).alias("topic"), *position[1:], "arrival_ts") for t in TOPICS])
    headers = read_table(spark, data_dir, "producer_headers").where("producer_id is not null and producer_seq is not null")
    payload = Window.partitionBy("topic", "producer_id", "producer_seq").orderBy("arrival_ts", "msg_partition", "msg_offset")
    first = F.first(F.struct("msg_partition", "msg_offset", "arrival_ts")).over(payload)
    sends = records.join(headers, position).select(*position, "arrival_ts", F.row_number().over(payload).cast("long").alias("send_no"), first.alias("first"))
    return sends.where("send_no > 1").select(
        *position, "arrival_ts", "send_no", *(F.col(f"first.{c}").alias(n) for c, n in (("msg_partition", "first_partition"), ("msg_offset", "first_offset"), ("arrival_ts", "first_arrival_ts")))
    )


DUPLICATE_PAYLOADS_SQL = """
WITH records AS (
  SELECT 'product_updates' AS topic, msg_partition, msg_offset, arrival_ts FROM product_updates
  UNION ALL SELECT 'cart_adds', msg_partition, msg_offset, arrival_ts FROM cart_adds
  UNION ALL SELECT 'cart_removals', msg_partition, msg_offset, arrival_ts FROM cart_removals),
sends AS (
  SELECT topic, msg_partition, msg_offset, arrival_ts, ROW_NUMBER() OVER w AS send_no,
         FIRST_VALUE(msg_partition) OVER w AS first_partition, FIRST_VALUE(msg_offset) OVER w AS first_offset,
         FIRST_VALUE(arrival_ts) OVER w AS first_arrival_ts
  FROM records JOIN producer_headers USING (topic, msg_partition, msg_offset)
  WHERE producer_id IS NOT NULL AND producer_seq IS NOT NULL
  WINDOW w AS (PARTITION BY topic, producer_id, producer_seq ORDER BY arrival_ts, msg_partition, msg_offset))
SELECT * FROM sends WHERE send_no > 1
"""
