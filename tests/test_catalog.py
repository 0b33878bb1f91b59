import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions.csv import split_fields
from tidewater.plans import catalog
from tidewater.sources import feeds
from tidewater.sources.sinks import append_once
from tidewater.sources.topics import SCHEMAS, read_table
from tests.oracle import assert_same, duck

CASES = [
    (catalog.product_csv_load_job, catalog.PRODUCT_CSV_LOAD_SQL),
    (catalog.product_csv_load_skip_header_job, catalog.PRODUCT_CSV_LOAD_SKIP_HEADER_SQL),
    (catalog.feed_parse_errors_job, catalog.FEED_PARSE_ERRORS_SQL),
    (catalog.product_csv_backfill_job, catalog.PRODUCT_CSV_BACKFILL_SQL),
    (catalog.filtered_product_copy_job, catalog.FILTERED_PRODUCT_COPY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_jobs_match_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), duck(d), sql)


LINES = "line_id bigint, file_name string, line_no int, line string"


def test_csv_edge_lines(spark):
    rows = [
        (1, "f.csv", 1, "id,price,name,description,brand_id,tax_status_id"),
        (2, "f.csv", 2, "# a comment"),
        (3, "f.csv", 3, ""),
        (4, "f.csv", 4, ' 7,1e400,"Mug, ""big""",desc,N/A,9\r'),
        (5, "f.csv", 5, "8,2.50,Cup"),
        (6, "f.csv", 6, "9,3.00,Pot,d,1,2,extra"),
    ]
    df = spark.createDataFrame(rows, LINES)
    got = {r.line_no: r for r in feeds.load_csv_lines(df).collect()}
    assert sorted(got) == [1, 4, 5, 6]
    assert (got[1].id, got[1].name, got[1].description) == (None, "name", "description")
    assert (got[4].id, got[4].price, got[4].name, got[4].brand_id, got[4].tax_status_id) == (7, None, 'Mug, "big"', None, 9)
    assert (got[5].description, got[5].brand_id) == (None, None)
    assert got[6].tax_status_id == 2
    assert sorted(feeds.load_csv_lines(df, skip_header=True).collect(), key=lambda r: r.line_no)[0].line_no == 4
    errs = {r.line_id: (r.field_count, r.bad_fields) for r in feeds.parse_errors(df).collect()}
    assert errs == {1: (6, 4), 4: (6, 2), 5: (3, 0), 6: (7, 0)}


def test_filtered_copy_is_retry_safe(spark, sf001, tmp_path):
    products = read_table(spark, sf001, "product_updates")
    target = str(tmp_path / "copy")
    first = catalog.filtered_copy(spark, products, target, 3100000000001).count()
    again = catalog.filtered_copy(spark, products, target, 3100000000001).count()
    assert first == again
    assert spark.read.parquet(target).count() == first


def test_named_run_is_not_doubled(spark, sf001, tmp_path):
    run = tmp_path.name
    first = catalog.product_csv_backfill_job(spark, sf001, run=run).count()
    assert catalog.product_csv_backfill_job(spark, sf001, run=run).count() == first


def test_interrupted_append_is_replaced(spark, tmp_path):
    target = str(tmp_path / "table")
    # what a load leaves that stopped before it was marked as finished
    spark.range(3).withColumn("load_id", F.lit("a")).write.partitionBy("load_id").parquet(target)
    append_once(spark.range(5), target, "a")
    append_once(spark.range(5), target, "a")
    assert spark.read.parquet(target).count() == 5


def test_grown_table_gives_new_results(spark, tmp_path):
    lines = spark.createDataFrame([(1, "f", 1, "1,x,Mug,desc,4,7")], SCHEMAS["feed_lines"])
    lines.write.parquet(str(tmp_path / "feed_lines.parquet"))
    assert catalog.feed_parse_errors_job(spark, str(tmp_path)).count() == 1
    lines.write.mode("append").parquet(str(tmp_path / "feed_lines.parquet"))
    assert catalog.feed_parse_errors_job(spark, str(tmp_path)).count() == 2


@pytest.mark.parametrize(
    "line, fields",
    [
        (",9.99,Mug,desc,4,7", ["", "9.99", "Mug", "desc", "4", "7"]),
        ("1,,,,4,7", ["1", "", "", "", "4", "7"]),
        ("1,9.99,Mug,desc,4,", ["1", "9.99", "Mug", "desc", "4", ""]),
        (",,", ["", "", ""]),
        ('"a,b","c""d",', ['"a,b"', '"c""d"', ""]),
    ],
)
def test_empty_fields_keep_their_place(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0] == fields


def test_backfilled_rows_follow_the_topic(spark, sf001, tmp_path):
    topic = read_table(spark, sf001, "product_updates")
    rows = topic.select("id", "price", "name", "description", "brand_id", "tax_status_id").limit(20)
    catalog.backfill_csv(spark, rows, topic, str(tmp_path / "more"), "a")
    last = topic.agg(F.max("msg_offset")).first()[0]
    assert spark.read.parquet(str(tmp_path / "more")).agg(F.min("msg_offset")).first()[0] > last


def test_unknown_id_copies_nothing(spark, sf001, tmp_path):
    assert catalog.filtered_copy(spark, read_table(spark, sf001, "product_updates"), str(tmp_path / "none"), -1).count() == 0
