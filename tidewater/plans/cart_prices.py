"""Carts priced with the latest product and tax records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import deltas
from tidewater.sources.topics import read_table


def record_order() -> Column:
    """Later records of a topic compare greater."""
    return F.struct("arrival_ts", "msg_partition", "msg_offset")


def latest_records(updates: DataFrame, columns: list[str]) -> DataFrame:
    """The newest record of each id; its nulls stay."""
    newest = F.max_by(F.struct(*columns), record_order()).alias("newest")
    return updates.where("id is not null").groupBy("id").agg(newest).select("id", "newest.*")


def cart_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart's contents priced with the latest product prices and tax rates."""
    lines = deltas.cart_state(read_table(spark, data_dir, "cart_adds"), read_table(spark, data_dir, "cart_removals"))
    products = latest_records(read_table(spark, data_dir, "product_updates"), ["price", "tax_status_id"]).withColumnRenamed("id", "item_id")
    taxes = latest_records(read_table(spark, data_dir, "tax_updates"), ["state_tax", "country_tax"]).withColumnRenamed("id", "tax_status_id")
    priced = lines.join(products.join(taxes, "tax_status_id", "left"), "item_id", "left")
    net = F.col("quantity") * F.col("price")
    tax = net * (F.col("state_tax") + F.col("country_tax"))  # null where any part is missing
    known = tax.isNotNull()
    return priced.groupBy("cart_id").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.count_if(~known).alias("unpriced_lines"),
        F.coalesce(F.sum(F.when(known, net)), F.lit(0)).cast("decimal(38,2)").alias("subtotal"),
        F.coalesce(F.sum(tax), F.lit(0)).cast("decimal(38,4)").alias("tax"),
    )


_LINES = """lines AS (
  SELECT cart_id, item_id, SUM(delta) AS quantity, MAX(added) AS last_add_ts FROM (
    SELECT cart_id, item_id, 1 AS delta, arrival_ts AS added FROM cart_adds
    UNION ALL
    SELECT cart_id, item_id, -1, NULL FROM cart_removals) d
  GROUP BY cart_id, item_id HAVING SUM(delta) > 0)"""

CART_TOTALS_SQL = f"""
WITH {_LINES},
p AS (SELECT * FROM product_updates QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY arrival_ts DESC, msg_partition DESC, msg_offset DESC) = 1),
t AS (SELECT * FROM tax_updates QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY arrival_ts DESC, msg_partition DESC, msg_offset DESC) = 1),
priced AS (
  SELECT cart_id, quantity, quantity * price AS net, quantity * price * (state_tax + country_tax) AS tax
  FROM lines LEFT JOIN p ON p.id = lines.item_id LEFT JOIN t ON t.id = p.tax_status_id)
SELECT cart_id, COUNT(*) AS line_count, SUM(quantity) AS units, COUNT(*) FILTER (tax IS NULL) AS unpriced_lines,
       COALESCE(SUM(net) FILTER (tax IS NOT NULL), 0) AS subtotal, COALESCE(SUM(tax), 0) AS tax
FROM priced GROUP BY cart_id
"""


def cart_price_drops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items still in a cart that cost less now than when they were last added."""
    adds = read_table(spark, data_dir, "cart_adds")
    # the last add comes out of the same aggregate as the total, so the topics are shuffled once
    events = deltas.weighted(adds.select("cart_id", "item_id", "arrival_ts"), read_table(spark, data_dir, "cart_removals").select("cart_id", "item_id", F.lit(None).cast("timestamp").alias("arrival_ts")), ["cart_id", "item_id", "arrival_ts"])
    lines = events.where("item_id is not null").groupBy("cart_id", "item_id").agg(F.sum("delta").alias("quantity"), F.max("arrival_ts").alias("last_add_ts")).where("quantity > 0")
    versions = read_table(spark, data_dir, "product_updates").select(F.col("id").alias("item_id"), "price", record_order().alias("version"))
    then = F.when(F.col("version.arrival_ts") <= F.col("last_add_ts"), F.col("version"))
    prices = lines.join(versions, "item_id").groupBy("cart_id", "item_id", "quantity", "last_add_ts").agg(F.max_by("price", then).alias("price_at_add"), F.max_by("price", "version").alias("price_now"))
    return prices.where("price_now < price_at_add")


CART_PRICE_DROPS_SQL = f"""
WITH {_LINES},
prices AS (
  SELECT cart_id, item_id, quantity, last_add_ts,
         (SELECT price FROM product_updates p WHERE p.id = item_id AND p.arrival_ts <= last_add_ts
          ORDER BY arrival_ts DESC, msg_partition DESC, msg_offset DESC LIMIT 1) AS price_at_add,
         (SELECT price FROM product_updates p WHERE p.id = item_id
          ORDER BY arrival_ts DESC, msg_partition DESC, msg_offset DESC LIMIT 1) AS price_now
  FROM lines)
SELECT * FROM prices WHERE price_now < price_at_add
"""
