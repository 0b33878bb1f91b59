"""Product jobs: enrichment from side topics, windows of arrival time, ordered release.

Products arrive on ``product_updates``; brands and tax statuses arrive on
their own topics around the time their products are published.  A product
record is enriched by the side records that arrived within one minute of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import joins, ordering, scan, windows
from tidewater.session import job_dir, reliable_checkpoint
from tidewater.sources.sinks import topic_records, write_topic
from tidewater.sources.topics import read_table

BAND = "1 minute"


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_updates")


def item_side(updates: DataFrame) -> DataFrame:
    """Product records as the enrichment joins them."""
    return updates.select(
        "id",
        "price",
        "name",
        "description",
        "brand_id",
        "tax_status_id",
        F.col("arrival_ts").alias("item_time"),
        F.col("msg_partition").alias("item_partition"),
        F.col("msg_offset").alias("item_offset"),
    )


def brand_side(updates: DataFrame) -> DataFrame:
    """Brand records as the enrichment joins them."""
    return updates.select(
        F.col("id").alias("b_id"),
        F.col("name").alias("brand_name"),
        F.col("arrival_ts").alias("brand_time"),
        F.col("msg_partition").alias("brand_partition"),
        F.col("msg_offset").alias("brand_offset"),
    )


def tax_side(updates: DataFrame) -> DataFrame:
    """Tax records as the enrichment joins them."""
    return updates.select(
        F.col("id").alias("t_id"),
        "state_tax",
        "country_tax",
        F.col("arrival_ts").alias("tax_time"),
        F.col("msg_partition").alias("tax_partition"),
        F.col("msg_offset").alias("tax_offset"),
    )


def _brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_side(read_table(spark, data_dir, "brand_updates"))


def _taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax_side(read_table(spark, data_dir, "tax_updates"))


def product_brand_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (product, brand) pair with the same brand key arriving within a minute of each other."""
    items = _items(spark, data_dir).select(
        "id",
        "brand_id",
        F.col("arrival_ts").alias("item_time"),
        F.col("msg_partition").alias("item_partition"),
        F.col("msg_offset").alias("item_offset"),
    )
    j = joins.band_join(items, _brands(spark, data_dir), "brand_id", "b_id", "item_time", "brand_time", BAND)
    return j.select(
        "id", "brand_id", "brand_name", "item_time", "brand_time", "item_partition", "item_offset", "brand_partition", "brand_offset"
    )


PRODUCT_BRAND_JOIN_SQL = """
SELECT p.id, p.brand_id, b.name AS brand_name, p.arrival_ts AS item_time, b.arrival_ts AS brand_time,
       p.msg_partition AS item_partition, p.msg_offset AS item_offset,
       b.msg_partition AS brand_partition, b.msg_offset AS brand_offset
FROM product_updates p JOIN brand_updates b
  ON p.brand_id = b.id
 AND p.arrival_ts BETWEEN b.arrival_ts - INTERVAL 1 MINUTE AND b.arrival_ts + INTERVAL 1 MINUTE
"""


def enriched(items: DataFrame, brands: DataFrame, taxes: DataFrame) -> DataFrame:
    """Products joined to brands, then to tax statuses, both bands measured from the product."""
    with_brand = joins.band_join(items, brands, "brand_id", "b_id", "item_time", "brand_time", BAND)
    with_tax = joins.band_join(with_brand, taxes, "tax_status_id", "t_id", "item_time", "tax_time", BAND)
    return with_tax.select(
        "id",
        "price",
        "name",
        "description",
        "brand_name",
        "state_tax",
        "country_tax",
        "item_partition",
        "item_offset",
        "brand_partition",
        "brand_offset",
        "tax_partition",
        "tax_offset",
    )


def enrich_products_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Enrich each product with brand name and tax rates, and write the enriched topic keyed by id.

    The enriched records go to a topic whose key is the product id and whose
    value holds the other six columns; the job returns the enriched rows.
    """
    out = reliable_checkpoint(enriched(item_side(_items(spark, data_dir)), _brands(spark, data_dir), _taxes(spark, data_dir)))
    value_cols = ["price", "name", "description", "brand_name", "state_tax", "country_tax"]
    records = topic_records(
        out, ["id"], value_cols, header_cols=["item_partition", "item_offset", "brand_partition", "brand_offset", "tax_partition", "tax_offset"]
    )
    write_topic(records, job_dir(spark, "enrich_products", run), mode="once")
    return out


ENRICH_PRODUCTS_SQL = """
SELECT p.id, p.price, p.name, p.description, b.name AS brand_name, t.state_tax, t.country_tax,
       p.msg_partition AS item_partition, p.msg_offset AS item_offset,
       b.msg_partition AS brand_partition, b.msg_offset AS brand_offset,
       t.msg_partition AS tax_partition, t.msg_offset AS tax_offset
FROM product_updates p
JOIN brand_updates b
  ON p.brand_id = b.id
 AND b.arrival_ts BETWEEN p.arrival_ts - INTERVAL 1 MINUTE AND p.arrival_ts + INTERVAL 1 MINUTE
JOIN tax_updates t
  ON p.tax_status_id = t.id
 AND t.arrival_ts BETWEEN p.arrival_ts - INTERVAL 1 MINUTE AND p.arrival_ts + INTERVAL 1 MINUTE
"""


def unenriched_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products the enrichment drops: no brand or no tax record within a minute of them."""
    items = _items(spark, data_dir).select(
        F.col("msg_partition").alias("item_partition"),
        F.col("msg_offset").alias("item_offset"),
        "id",
        "brand_id",
        "tax_status_id",
        F.col("arrival_ts").alias("item_time"),
    )
    flags = joins.matched_flags(
        items,
        ["item_partition", "item_offset"],
        [
            ("has_brand", _brands(spark, data_dir), "brand_id", "b_id", "item_time", "brand_time"),
            ("has_tax", _taxes(spark, data_dir), "tax_status_id", "t_id", "item_time", "tax_time"),
        ],
        BAND,
    )
    return flags.where(~(F.col("has_brand") & F.col("has_tax"))).select(
        "item_partition", "item_offset", "id", "brand_id", "tax_status_id", "has_brand", "has_tax"
    )


UNENRICHED_PRODUCTS_SQL = """
SELECT p.msg_partition AS item_partition, p.msg_offset AS item_offset, p.id, p.brand_id, p.tax_status_id,
  EXISTS (SELECT 1 FROM brand_updates b WHERE b.id = p.brand_id
          AND b.arrival_ts BETWEEN p.arrival_ts - INTERVAL 1 MINUTE AND p.arrival_ts + INTERVAL 1 MINUTE) AS has_brand,
  EXISTS (SELECT 1 FROM tax_updates t WHERE t.id = p.tax_status_id
          AND t.arrival_ts BETWEEN p.arrival_ts - INTERVAL 1 MINUTE AND p.arrival_ts + INTERVAL 1 MINUTE) AS has_tax
FROM product_updates p
WHERE NOT (has_brand AND has_tax)
"""


def _assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    items = _items(spark, data_dir)
    return windows.assign_tumble(items, "arrival_ts", "10 minutes", keep_null_times=True)


def product_window_assign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product record with its 10-minute tumbling window of arrival time."""
    return _assigned(spark, data_dir)


PRODUCT_WINDOW_ASSIGN_SQL = """
SELECT *, time_bucket(INTERVAL 10 MINUTE, arrival_ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, arrival_ts) + INTERVAL 10 MINUTE AS window_end,
       time_bucket(INTERVAL 10 MINUTE, arrival_ts) + INTERVAL 10 MINUTE - INTERVAL 1 MILLISECOND AS window_time
FROM product_updates
"""


def product_window_ordered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product records released by window time, then id (nulls first), with their position."""
    # the record position breaks ties, so a window holding many rows of one id still splits across tasks
    order = [F.col("window_time").asc(), F.col("id").asc_nulls_first(), F.col("msg_partition").asc(), F.col("msg_offset").asc()]
    return ordering.with_position(_assigned(spark, data_dir), order)


def enrich_products_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product record with the latest brand name and tax rates announced at or before it.

    An as-of lookup rather than a band join: every product record appears
    once, with nulls where no brand or tax record of its key arrived before it.
    """
    items = _items(spark, data_dir).select(
        F.col("msg_partition").alias("item_partition"),
        F.col("msg_offset").alias("item_offset"),
        "id",
        "price",
        "name",
        "description",
        "brand_id",
        "tax_status_id",
        F.col("arrival_ts").alias("item_time"),
    )
    brands = _brands(spark, data_dir)
    taxes = _taxes(spark, data_dir)
    with_brand = joins.asof_join(
        items, brands, "brand_id", "b_id", "item_time", "brand_time", ["brand_name"], ["brand_partition", "brand_offset"]
    )
    with_tax = joins.asof_join(
        with_brand, taxes, "tax_status_id", "t_id", "item_time", "tax_time", ["state_tax", "country_tax"], ["tax_partition", "tax_offset"]
    )
    return with_tax.select(
        "item_partition", "item_offset", "id", "price", "name", "description", "brand_id", "brand_name",
        "tax_status_id", "state_tax", "country_tax",
    )


ENRICH_PRODUCTS_LATEST_SQL = """
SELECT p.msg_partition AS item_partition, p.msg_offset AS item_offset, p.id, p.price, p.name, p.description,
       p.brand_id, b.name AS brand_name, p.tax_status_id, t.state_tax, t.country_tax
FROM product_updates p
ASOF LEFT JOIN brand_updates b ON p.brand_id = b.id AND p.arrival_ts >= b.arrival_ts
ASOF LEFT JOIN tax_updates t ON p.tax_status_id = t.id AND p.arrival_ts >= t.arrival_ts
"""


def product_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's versions in topic order, with the price change from the version before.

    Records of one id are ordered by arrival time and topic position; a
    record is a new version when any value field differs from the record
    before it (the first record of an id is one), so retried payloads and
    unchanged re-sends are skipped.  A null id is a product of its own.
    """
    value_cols = ["price", "name", "description", "brand_id", "tax_status_id"]
    items = _items(spark, data_dir).select("id", *value_cols, "msg_partition", "msg_offset", "arrival_ts")
    with_prev = scan.previous_row(items, ["id"], "arrival_ts", ["msg_partition", "msg_offset"], value_cols, "_before")
    changed = F.col("_before").isNull()
    for c in value_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    return with_prev.where(changed).select(
        "id",
        "msg_partition",
        "msg_offset",
        "arrival_ts",
        "price",
        F.col("_before.price").alias("previous_price"),
        (F.col("price") - F.col("_before.price")).alias("price_change"),
    )


PRODUCT_PRICE_HISTORY_SQL = """
WITH o AS (
  SELECT *, LAG(struct_pack(price, name, description, brand_id, tax_status_id)) OVER w AS before_v,
         LAG(price) OVER w AS previous_price
  FROM product_updates
  WINDOW w AS (PARTITION BY id ORDER BY arrival_ts, msg_partition, msg_offset))
SELECT id, msg_partition, msg_offset, arrival_ts, price, previous_price, price - previous_price AS price_change
FROM o
WHERE before_v IS NULL OR before_v IS DISTINCT FROM struct_pack(price, name, description, brand_id, tax_status_id)
"""


def brand_name_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand announcements whose name differs from the brand's previous announcement.

    Announcements of one brand id are ordered by arrival time and topic
    position; a changed case, added space, rename or a name turning null (or
    back) is a change.  Shows which enrichments saw which name.
    """
    brands = read_table(spark, data_dir, "brand_updates").where(F.col("id").isNotNull())
    with_prev = scan.previous_row(brands, ["id"], "arrival_ts", ["msg_partition", "msg_offset"], ["name", "arrival_ts"], "_before")
    changed = F.col("_before").isNotNull() & ~F.col("name").eqNullSafe(F.col("_before.name"))
    return with_prev.where(changed).select(
        "id",
        F.col("_before.name").alias("previous_name"),
        "name",
        F.col("_before.arrival_ts").alias("previous_time"),
        F.col("arrival_ts").alias("changed_time"),
        "msg_partition",
        "msg_offset",
    )


BRAND_NAME_CHANGES_SQL = """
WITH o AS (
  SELECT *, LAG(name) OVER w AS previous_name, LAG(arrival_ts) OVER w AS previous_time,
         ROW_NUMBER() OVER w AS rn
  FROM brand_updates WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY arrival_ts, msg_partition, msg_offset))
SELECT id, previous_name, name, previous_time, arrival_ts AS changed_time, msg_partition, msg_offset
FROM o WHERE rn > 1 AND previous_name IS DISTINCT FROM name
"""
