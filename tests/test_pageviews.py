import os

import pytest

from tidewater.plans import pageviews as pv
from tests.oracle import assert_same, duck, rows_of_duck

CASES = [
    (pv.floor_count_job, pv.FLOOR_COUNT_SQL),
    (pv.tumble_count_job, pv.TUMBLE_COUNT_SQL),
    (pv.arrival_tumble_1s_job, pv.ARRIVAL_TUMBLE_1S_SQL),
    (pv.arrival_tumble_5s_job, pv.ARRIVAL_TUMBLE_5S_SQL),
    (pv.window_rows_job, pv.WINDOW_ROWS_SQL),
    (pv.hop_count_job, pv.HOP_COUNT_SQL),
    (pv.cumulate_marks_job, pv.CUMULATE_MARKS_SQL),
    (pv.cumulate_by_start_job, pv.CUMULATE_BY_START_SQL),
    (pv.per_url_minute_job, pv.PER_URL_MINUTE_SQL),
    (pv.per_browser_minute_job, pv.PER_BROWSER_MINUTE_SQL),
    (pv.top_urls_per_hour_job, pv.TOP_URLS_PER_HOUR_SQL),
    (pv.heavy_hitter_users_job, pv.HEAVY_HITTER_USERS_SQL),
    (pv.late_pageviews_job, pv.LATE_PAGEVIEWS_SQL),
    (pv.late_row_rate_hourly_job, pv.LATE_ROW_RATE_HOURLY_SQL),
    (pv.tumble_count_closed_job, pv.TUMBLE_COUNT_CLOSED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pageview_jobs_match_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_within_bound(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r.window_start: (r.views, r.users) for r in pv.distinct_users_per_minute_job(spark, d).collect()}
    exact = rows_of_duck(
        duck(d),
        "SELECT date_trunc('minute', ts) AS w, COUNT(*) AS v, COUNT(DISTINCT user_id) AS u FROM page_views WHERE ts IS NOT NULL GROUP BY 1",
        ["w", "v", "u"],
    )
    assert len(got) == len(exact)
    for w, v, u in exact:
        gv, gu = got[w]
        assert gv == v
        assert abs(gu - u) <= round(0.05 * u)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lag_quantiles_within_rank_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duck(d)
    got = pv.arrival_lag_quantiles_job(spark, d).collect()
    lags = con.execute(
        "SELECT date_trunc('hour', arrival_ts) AS w, (epoch_us(arrival_ts) - epoch_us(ts)) / 1e6 AS lag FROM page_views WHERE ts IS NOT NULL"
    ).df()
    lags["w"] = lags["w"].dt.tz_localize(None)
    assert len(got) == lags["w"].nunique()
    for r in got:
        sub = lags[lags["w"] == r.window_start]["lag"]
        n = len(sub)
        assert r.row_count == n
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            assert (sub < v).sum() <= (q + 0.01) * n
            assert (sub <= v).sum() >= (q - 0.01) * n
