"""Landed CSV product files, read from their text lines with a declared schema.

Each file's lines, in line order, form one CSV file.  Empty lines and lines
starting with ``#`` are skipped; every other line gives one row, including a
header line, whose numbers are null and whose strings read 'name' and
'description' (pass ``skip_header=True`` to drop the first line of each file
instead).  Bad numeric fields become null and the row stays;
:func:`parse_errors` lists the lines where that happened, so no value
disappears unnoticed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.csv import bad_numbers, parse_fields, split_fields, strip_cr
from tidewater.sources.topics import PRODUCT_KEY, PRODUCT_VALUE

PRODUCT_CSV = T.StructType(PRODUCT_KEY.fields + PRODUCT_VALUE.fields)


def _data_lines(lines: DataFrame, skip_header: bool) -> DataFrame:
    text = strip_cr(F.col("line"))
    kept = lines.withColumn("_text", text).where((F.length("_text") > 0) & ~F.col("_text").startswith("#"))
    if skip_header:
        first = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
        # keyed by (file, line): a file with most of the lines still spreads
        kept = kept.join(first, ["file_name", "line_no"], "left_anti")
    return kept


def load_csv_lines(lines: DataFrame, schema: T.StructType = PRODUCT_CSV, skip_header: bool = False) -> DataFrame:
    """Typed rows of the CSV files held in ``lines`` (file_name, line_no, line)."""
    kept = _data_lines(lines, skip_header).withColumn("_fields", split_fields(F.col("_text")))
    return kept.select("file_name", "line_no", *parse_fields(F.col("_fields"), schema))


def parse_errors(lines: DataFrame, schema: T.StructType = PRODUCT_CSV) -> DataFrame:
    """Lines with a wrong field count or a non-empty field that typed to null."""
    kept = _data_lines(lines, False).withColumn("_fields", split_fields(F.col("_text")))
    width = len(schema.fields)
    checked = kept.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        F.size("_fields").cast("int").alias("field_count"),
        bad_numbers(F.col("_fields"), schema).cast("int").alias("bad_fields"),
    )
    return checked.where((F.col("field_count") != width) | (F.col("bad_fields") > 0))


def read_csv_files(spark, path: str, schema: T.StructType = PRODUCT_CSV, header: bool = False) -> DataFrame:
    """Read CSV files straight from storage with Spark's reader, tolerantly.

    Comments are skipped and bad fields become null (``PERMISSIVE``); the
    header is read as data unless ``header=True``.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("comment", "#")
        .option("escape", '"')
        .option("header", str(header).lower())
        .csv(path)
    )
