"""Catalog loads: landed CSV files, copies into the product topic table, and loads of the topic.

The product topic table is a log: the topic's own records plus the segments
that one-off jobs append.  Appends go through :func:`append_once`, keyed by a
load id derived from what is loaded, so a retried job replaces its own
segment instead of adding a second copy.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import job_dir
from tidewater.sources import feeds
from tidewater.sources.sinks import append_once, read_loaded, write_table_once
from tidewater.sources.topics import PRODUCT_COLUMNS, PRODUCT_KEY, PRODUCT_VALUE, read_table

PRODUCT_SCHEMA = T.StructType(PRODUCT_KEY.fields + PRODUCT_VALUE.fields)

_CSV_CTE = r"""
WITH l AS (SELECT line_id, file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM feed_lines),
k AS (SELECT *, regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
      FROM l WHERE length(t) > 0 AND NOT starts_with(t, '#')),
u AS (SELECT *, list_transform(f, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                           THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS v
      FROM k),
p AS (SELECT line_id, file_name, line_no, line, f, v,
             TRY_CAST(trim(v[1]) AS BIGINT) AS id, TRY_CAST(trim(v[2]) AS DECIMAL(10,2)) AS price,
             v[3] AS name, v[4] AS description,
             TRY_CAST(trim(v[5]) AS BIGINT) AS brand_id, TRY_CAST(trim(v[6]) AS BIGINT) AS tax_status_id
      FROM u)
"""


def product_csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products parsed from landed CSV files; header lines come through as rows."""
    return feeds.load_csv_lines(read_table(spark, data_dir, "feed_lines"))


PRODUCT_CSV_LOAD_SQL = _CSV_CTE + """
SELECT file_name, line_no, id, price, name, description, brand_id, tax_status_id FROM p
"""


def product_csv_load_skip_header_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products parsed from landed CSV files, the first line of each file skipped."""
    return feeds.load_csv_lines(read_table(spark, data_dir, "feed_lines"), skip_header=True)


PRODUCT_CSV_LOAD_SKIP_HEADER_SQL = _CSV_CTE + """
SELECT file_name, line_no, id, price, name, description, brand_id, tax_status_id FROM p
WHERE (file_name, line_no) NOT IN (SELECT (file_name, MIN(line_no)) FROM feed_lines GROUP BY file_name)
"""


def feed_parse_errors_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Quarantine of CSV lines with a wrong field count or a value the tolerant load nulled."""
    errors = feeds.parse_errors(read_table(spark, data_dir, "feed_lines"))
    path = job_dir(spark, "feed_parse_errors", run)
    write_table_once(errors, path)
    return spark.read.parquet(path)


FEED_PARSE_ERRORS_SQL = _CSV_CTE + """,
b AS (SELECT *, len(f) AS field_count,
        (CASE WHEN v[1] IS NOT NULL AND length(v[1]) > 0 AND id IS NULL THEN 1 ELSE 0 END
       + CASE WHEN v[2] IS NOT NULL AND length(v[2]) > 0 AND price IS NULL THEN 1 ELSE 0 END
       + CASE WHEN v[5] IS NOT NULL AND length(v[5]) > 0 AND brand_id IS NULL THEN 1 ELSE 0 END
       + CASE WHEN v[6] IS NOT NULL AND length(v[6]) > 0 AND tax_status_id IS NULL THEN 1 ELSE 0 END) AS bad_fields
      FROM p)
SELECT line_id, file_name, line_no, line, CAST(field_count AS INTEGER) AS field_count, CAST(bad_fields AS INTEGER) AS bad_fields
FROM b WHERE field_count <> 6 OR bad_fields > 0
"""


def _load_id(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def product_log(spark: SparkSession, data_dir: str, appended: str) -> DataFrame:
    """The product topic table: the topic's records followed by appended segments."""
    topic = read_table(spark, data_dir, "product_updates").select(F.lit("topic").alias("source"), *PRODUCT_COLUMNS)
    extra = read_loaded(spark, appended, PRODUCT_SCHEMA).select(F.lit("file").alias("source"), *PRODUCT_COLUMNS)
    return topic.unionByName(extra)


def backfill_csv(spark: SparkSession, rows: DataFrame, topic: DataFrame, appended: str, load_id: str, partitions: int = 3) -> str:
    """Append parsed file rows to the product topic's appended segments, once.

    Appended rows get new topic positions (partition by key hash, offsets
    above the topic's highest) and an append time; the computed
    processing-time column is not stored.
    """
    last = topic.agg(F.coalesce(F.max("msg_offset"), F.lit(-1))).scalar()
    staged = rows.select(*PRODUCT_COLUMNS).withColumns(
        {
            "msg_partition": F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int"),
            "msg_offset": last + 1 + F.monotonically_increasing_id(),
            "arrival_ts": F.current_timestamp(),
        }
    )
    return append_once(staged, appended, load_id)


def product_csv_backfill_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Copy the CSV file rows into the product topic table after its records, as a retry-safe job."""
    rows = feeds.load_csv_lines(read_table(spark, data_dir, "feed_lines"))
    appended = job_dir(spark, "product_topic_appends", run)
    backfill_csv(spark, rows, read_table(spark, data_dir, "product_updates"), appended, _load_id("csv-backfill", data_dir))
    return product_log(spark, data_dir, appended)


PRODUCT_CSV_BACKFILL_SQL = _CSV_CTE + """
SELECT 'topic' AS source, id, price, name, description, brand_id, tax_status_id FROM product_updates
UNION ALL
SELECT 'file', id, price, name, description, brand_id, tax_status_id FROM p
"""


def filtered_copy(spark: SparkSession, products: DataFrame, target: str, product_id: DataFrame | int) -> DataFrame:
    """Append the records of one product to ``target`` as a retry-safe load; return them."""
    pid = F.lit(product_id) if isinstance(product_id, int) else product_id
    rows = products.where(F.col("id") == pid).select(*PRODUCT_COLUMNS)
    load = _load_id("filtered-copy", target, str(product_id) if isinstance(product_id, int) else "smallest-id")
    append_once(rows, target, load)
    return read_loaded(spark, target, PRODUCT_SCHEMA).where(F.col("load_id") == load).select(*PRODUCT_COLUMNS)


def filtered_product_copy_job(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Copy the records of the smallest product id into another product table."""
    products = read_table(spark, data_dir, "product_updates")
    smallest = products.agg(F.min("id")).scalar()
    return filtered_copy(spark, products, job_dir(spark, "filtered_product_copy", run), smallest)


FILTERED_PRODUCT_COPY_SQL = """
SELECT id, price, name, description, brand_id, tax_status_id FROM product_updates
WHERE id = (SELECT MIN(id) FROM product_updates)
"""
