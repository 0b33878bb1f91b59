import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators.sessions import with_session_start
from tidewater.plans import cart_prices, pageviews, payloads
from tests.oracle import assert_same, duck

CASES = [
    (cart_prices.cart_totals_job, cart_prices.CART_TOTALS_SQL),
    (cart_prices.cart_price_drops_job, cart_prices.CART_PRICE_DROPS_SQL),
    (payloads.duplicate_payloads_job, payloads.DUPLICATE_PAYLOADS_SQL),
    (pageviews.pageview_sessions_job, pageviews.PAGEVIEW_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    got = job(spark, d)
    assert got.count() > 0
    assert_same(got, duck(d), sql)


def test_sessions_across_midnight_and_ties(spark):
    start = dt.datetime(2026, 6, 1, 23, 50)
    minutes = [0, 0, 9, 20, 49.9, 80, 80, 109, 139]
    rows = spark.createDataFrame([("u", start + dt.timedelta(minutes=m)) for m in minutes] + [("v", start), (None, start), ("u", None)], "user string, t timestamp")
    got = with_session_start(rows, "user", "t").groupBy("user", "session_start").agg(F.count("*").alias("n")).collect()
    assert sorted(((r.user, (r.session_start - start).total_seconds() / 60), r.n) for r in got) == [(("u", 0), 5), (("u", 80), 3), (("u", 139), 1), (("v", 0), 1)]
