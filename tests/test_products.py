import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators import joins
from tidewater.plans import products
from tests.oracle import assert_same, duck

CASES = [
    (products.product_brand_join_job, products.PRODUCT_BRAND_JOIN_SQL),
    (products.enrich_products_job, products.ENRICH_PRODUCTS_SQL),
    (products.unenriched_products_job, products.UNENRICHED_PRODUCTS_SQL),
    (products.product_window_assign_job, products.PRODUCT_WINDOW_ASSIGN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_jobs_match_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_window_ordered_positions(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = products.product_window_ordered_job(spark, d).collect()
    n = duck(d).execute("SELECT COUNT(*) FROM product_updates").fetchall()[0][0]
    assert len(rows) == n
    assert [r.row_position for r in rows] == list(range(1, n + 1))
    keys = [(r.window_time, (r.id is not None, r.id if r.id is not None else 0)) for r in rows]
    assert keys == sorted(keys)


def test_band_edges_and_multiplicity(spark):
    base = dt.datetime(2026, 6, 1, 0, 0, 0)
    def s(x):
        return base + dt.timedelta(seconds=x)

    brands = spark.createDataFrame([(400, "ACME", s(100)), (400, "Acme", s(101))], "b_id bigint, brand_name string, brand_time timestamp")
    items = spark.createDataFrame(
        [(1, 400, s(39.999)), (2, 400, s(40)), (3, 400, s(160)), (4, 400, s(160.001)), (5, None, s(100))],
        "id bigint, brand_id bigint, item_time timestamp",
    )
    got = sorted((r.id, r.brand_name) for r in joins.band_join(items, brands, "brand_id", "b_id", "item_time", "brand_time").collect())
    # item 40 is 60 s from ACME but 61 s from Acme; item 160.001 is 60.001 s from ACME
    assert got == [(2, "ACME"), (3, "ACME"), (3, "Acme"), (4, "Acme")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrich_latest_matches_asof_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(products.enrich_products_latest_job(spark, d), duck(d), products.ENRICH_PRODUCTS_LATEST_SQL)


def test_asof_takes_latest_at_or_before(spark):
    base = dt.datetime(2026, 6, 1)

    def s(x):
        return base + dt.timedelta(seconds=x)

    brands = spark.createDataFrame(
        [(1, "old", s(10)), (1, "new", s(20)), (2, "other", s(5))], "b_id bigint, brand_name string, brand_time timestamp"
    )
    items = spark.createDataFrame(
        [(10, 1, s(9)), (11, 1, s(10)), (12, 1, s(19.5)), (13, 1, s(3600 * 5)), (14, None, s(30)), (15, 3, s(30))],
        "id bigint, brand_id bigint, item_time timestamp",
    )
    got = sorted((r.id, r.brand_name) for r in joins.asof_join(items, brands, "brand_id", "b_id", "item_time", "brand_time", ["brand_name"]).collect())
    assert got == [(10, None), (11, "old"), (12, "old"), (13, "new"), (14, None), (15, None)]


def test_enrichment_example(spark):
    from tidewater.sources.sinks import insert_rows
    from tidewater.sources.topics import SCHEMAS

    t = dt.datetime(2026, 6, 1, 0, 0, 30)
    brands = insert_rows(spark, [(400, "ACME", 0, 0, t)], SCHEMAS["brand_updates"]).select(
        F.col("id").alias("b_id"), F.col("name").alias("brand_name"), F.col("arrival_ts").alias("brand_time")
    )
    taxes = insert_rows(spark, [(777, "0.05", "0.10", 0, 0, t)], SCHEMAS["tax_updates"]).select(
        F.col("id").alias("t_id"), "state_tax", "country_tax", F.col("arrival_ts").alias("tax_time")
    )
    items = insert_rows(
        spark, [(9000, "19.99", 400, 777, t), (9001, "39.99", 400, 777, t), (9002, "2.99", 400, 777, t)],
        SCHEMAS["product_updates"], ["id", "price", "brand_id", "tax_status_id", "arrival_ts"],
    ).select("id", "price", "brand_id", "tax_status_id", F.col("arrival_ts").alias("item_time"))
    j = joins.band_join(items, brands, "brand_id", "b_id", "item_time", "brand_time")
    j = joins.band_join(j, taxes, "tax_status_id", "t_id", "item_time", "tax_time")
    got = sorted((r.id, str(r.price), r.brand_name, str(r.state_tax), str(r.country_tax)) for r in j.collect())
    assert got == [
        (9000, "19.99", "ACME", "0.05", "0.10"),
        (9001, "39.99", "ACME", "0.05", "0.10"),
        (9002, "2.99", "ACME", "0.05", "0.10"),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_history_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(products.product_price_history_job(spark, d), duck(d), products.PRODUCT_PRICE_HISTORY_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_brand_name_changes_match_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(products.brand_name_changes_job(spark, d), duck(d), products.BRAND_NAME_CHANGES_SQL)
