"""Synthetic page views, as a table or a stream at a set rate.

Each field is a seeded hash of the row number, so a table is reproducible and
the work spreads over tasks like any ``spark.range``: a url ``/<name>.html``
from a name list, a user id ``user_`` plus digits, a browser picked from a
list, and an event time 1-5 seconds before the row's generation time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import utc_instant

# browsers a generated view picks from
BROWSERS = ("chrome", "firefox", "safari")
PAGE_NAMES = ("home", "cart", "checkout", "search", "product", "about", "help", "account", "deals", "orders")


def _pick(values: Sequence[str], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def page_view_columns(n: Column, base: Column, seed: int, user_digits: int, names: Sequence[str], browsers: Sequence[str]) -> list[Column]:
    """The four generated fields for row number ``n`` generated at time ``base``."""
    def h(salt: int) -> Column:
        return F.xxhash64(n, F.lit(seed), F.lit(salt))

    url = F.concat(F.lit("/"), _pick(names, h(1)), F.lit(".html"))
    user = F.concat(F.lit("user_"), F.lpad(F.pmod(h(2), F.lit(10**user_digits)).cast("string"), user_digits, "0"))
    lag_us = F.lit(1_000_000) + F.pmod(h(4), F.lit(4_000_001))
    ts = F.timestamp_micros(F.unix_micros(base) - lag_us)
    return [url.alias("url"), user.alias("user_id"), _pick(browsers, h(3)).alias("browser"), ts.alias("ts")]


def page_view_table(
    spark: SparkSession,
    rows: int,
    start: str = "2026-06-01 00:00:00",
    rows_per_second: int = 100,
    seed: int = 42,
    user_digits: int = 2,
    names: Sequence[str] = PAGE_NAMES,
    browsers: Sequence[str] = BROWSERS,
) -> DataFrame:
    """``rows`` page views as if generated at ``rows_per_second`` from ``start``."""
    ids = spark.range(rows)
    base = F.timestamp_micros(
        F.unix_micros(utc_instant(start)) + (F.col("id") * F.lit(1_000_000) / F.lit(rows_per_second)).cast("long")
    )
    return ids.select(*page_view_columns(F.col("id"), base, seed, user_digits, names, browsers))


def page_view_stream(
    spark: SparkSession,
    rows_per_second: int = 100,
    seed: int = 42,
    user_digits: int = 2,
    names: Sequence[str] = PAGE_NAMES,
    browsers: Sequence[str] = BROWSERS,
) -> DataFrame:
    """An endless page view stream from Spark's rate source."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return rate.select(*page_view_columns(F.col("value"), F.col("timestamp"), seed, user_digits, names, browsers))
