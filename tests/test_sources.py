import datetime as dt
import os
import re
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.operators import joins
from tidewater.sources import feeds, generator
from tidewater.sources.sinks import insert_rows
from tidewater.sources.topics import PRODUCT_VALUE, SCHEMAS, read_table, register_views, stream_table
from tests.oracle import rows_of_spark, run_stream_to_memory


def test_generated_page_views_stay_in_their_domains(spark):
    rows = generator.page_view_table(spark, 2000, rows_per_second=100).collect()
    assert len(rows) == 2000
    start = dt.datetime(2026, 6, 1)
    for i, r in enumerate(rows[:200]):
        assert re.fullmatch(r"/[a-z]+\.html", r.url)
        assert re.fullmatch(r"user_\d\d", r.user_id)
        assert r.browser in generator.BROWSERS
        lag = (start + dt.timedelta(seconds=i / 100) - r.ts).total_seconds()
        assert 1 <= lag <= 5
    again = generator.page_view_table(spark, 2000, rows_per_second=100).collect()
    assert rows == again


def test_insert_rows_casts_and_fills_nulls(spark):
    schema = SCHEMAS["product_updates"]
    df = insert_rows(spark, [(9000, "19.99", "Widget"), (9001, 39.99, None)], schema, ["id", "price", "name"])
    got = df.collect()
    assert df.schema == schema
    assert (got[0].id, got[0].price, got[0].name, got[0].brand_id) == (9000, Decimal("19.99"), "Widget", None)
    assert got[1].price == Decimal("39.99")


def test_views_answer_sql(spark, sf001):
    register_views(spark, sf001, ["cart_adds"])
    n = spark.sql("SELECT COUNT(*) AS n FROM cart_adds").first().n
    assert n == read_table(spark, sf001, "cart_adds").count()


def test_spark_csv_reader_keeps_header_as_row(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # made-up product lines for the test
    lines = [
        "id,price,name,description,brand_id,tax_status_id",
        "# exported for a test",
        '1,19.99,"Mug, large","The ""best"" mug",400,777',
        "2,N/A,Cup,Small cup,400,777",
        "3,5.50,Plate,Flat,401,778",
    ]
    with open(os.path.join(folder, "items.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = feeds.read_csv_files(spark, folder).collect()
    assert len(rows) == 4
    assert (rows[0].id, rows[0].name, rows[0].description) == (None, "name", "description")
    assert (rows[1].name, rows[1].description) == ("Mug, large", 'The "best" mug')
    assert rows[2].price is None and rows[2].name == "Cup"
    assert len(feeds.read_csv_files(spark, folder, header=True).collect()) == 3


def test_stream_band_join_equals_batch(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    items = stream_table(spark, os.path.join(sf001, "product_updates.parquet"), "product_updates").select(
        "id", "brand_id", F.col("arrival_ts").alias("item_time")
    )
    brands = stream_table(spark, os.path.join(sf001, "brand_updates.parquet"), "brand_updates").select(
        F.col("id").alias("b_id"), F.col("name").alias("brand_name"), F.col("arrival_ts").alias("brand_time")
    )
    joined = joins.band_join_stream(items, brands, "brand_id", "b_id", "item_time", "brand_time")
    got = run_stream_to_memory(joined.select("id", "brand_name", "item_time", "brand_time"), os.path.join(root, "ck"), "band_stream")
    bi = read_table(spark, sf001, "product_updates").select("id", "brand_id", F.col("arrival_ts").alias("item_time"))
    bb = read_table(spark, sf001, "brand_updates").select(
        F.col("id").alias("b_id"), F.col("name").alias("brand_name"), F.col("arrival_ts").alias("brand_time")
    )
    want = joins.band_join(bi, bb, "brand_id", "b_id", "item_time", "brand_time")
    cols = ["id", "brand_name", "item_time", "brand_time"]
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


def test_product_value_schema_order():
    assert [f.name for f in PRODUCT_VALUE.fields] == ["price", "name", "description", "brand_id", "tax_status_id"]


def test_kafka_layout_decodes_to_declared_columns(spark, sf001):
    from tidewater.plans.carts import merged_actions
    from tidewater.sources.sinks import topic_records
    from tidewater.sources.topics import CART_ACTION_VALUE, CART_KEY, decode_records

    # records as our topic writer shapes them, given the columns Kafka's source adds on read
    merged = merged_actions(spark, sf001)
    records = topic_records(merged, ["cart_id"], ["item_id", "action"]).withColumns(
        {"offset": F.monotonically_increasing_id(), "timestamp": F.current_timestamp(), "topic": F.lit("carts.merged")}
    )
    back = decode_records(records, CART_KEY, CART_ACTION_VALUE)
    assert back.columns == ["cart_id", "item_id", "action", "msg_partition", "msg_offset", "arrival_ts"]
    assert rows_of_spark(back, ["cart_id", "item_id", "action"]) == rows_of_spark(merged, ["cart_id", "item_id", "action"])
