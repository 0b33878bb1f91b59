"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "product_updates", "brand_updates", "tax_updates", "cart_adds", "cart_removals",
    "page_views", "feed_lines", "topic_messages", "wire_schemas", "producer_headers",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if glob.glob(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for row in res.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    got = rows_of_spark(spark_df, columns)
    want = rows_of_duck(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def run_stream_to_memory(stream, checkpoint, name):
    """Run a stream over what is available into an in-memory table, for small test inputs."""
    from tidewater.streaming.runner import run_available

    run_available(stream.writeStream.format("memory").outputMode("append"), checkpoint, name)
    return stream.sparkSession.table(name)
