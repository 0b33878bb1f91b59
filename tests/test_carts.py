import pytest

from tidewater.operators import deltas
from tidewater.plans import carts
from tests.oracle import assert_same, duck

CASES = [
    (carts.cart_state_job, carts.CART_STATE_SQL),
    (carts.cart_state_one_cart_job, carts.CART_STATE_ONE_CART_SQL),
    (carts.cart_state_from_merged_job, carts.CART_STATE_SQL),
    (carts.cart_hidden_lines_job, carts.CART_HIDDEN_LINES_SQL),
    (carts.cart_state_as_of_job, carts.CART_STATE_AS_OF_SQL),
    (carts.items_per_cart_job, carts.ITEMS_PER_CART_SQL),
    (carts.items_per_cart_window_job, carts.ITEMS_PER_CART_WINDOW_SQL),
    (carts.cart_adds_per_item_hourly_job, carts.CART_ADDS_PER_ITEM_HOURLY_SQL),
    (carts.cart_changelog_job, carts.CART_CHANGELOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cart_jobs_match_sql(spark, data_root, folder, job, sql):
    import os

    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), duck(d), sql)


def test_worked_example(spark):
    adds = spark.createDataFrame([(1234, 200)] * 3 + [(1234, 400)], "cart_id bigint, item_id bigint")
    removes = spark.createDataFrame([(1234, 200)], "cart_id bigint, item_id bigint")
    got = sorted(tuple(r) for r in deltas.cart_state(adds, removes).collect())
    assert got == [(1234, 200, 2), (1234, 400, 1)]
    merged = deltas.tag_actions(adds, removes, ["cart_id", "item_id"])
    assert sorted(r.action for r in merged.collect()) == ["ADD"] * 4 + ["REMOVE"]


def _events(spark, rows):
    schema = "cart_id bigint, item_id bigint, msg_partition int, msg_offset bigint, arrival_ts timestamp"
    return spark.createDataFrame(rows, schema)


def test_changelog_folds_to_state_and_orders_ops(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 6, 1, 0, 0, 0)
    s = dt.timedelta(seconds=1)
    # adds of item 200 three times and item 400 once, then one remove of 200
    adds = _events(spark, [(1234, 200, 0, i, t0 + i * s) for i in range(3)] + [(1234, 400, 0, 3, t0 + 3 * s)])
    removes = _events(spark, [(1234, 200, 0, 0, t0 + 10 * s)])
    log = deltas.changelog(adds, removes).orderBy("event_time", "source", "msg_offset").collect()
    ops_200 = [(r.op, r.quantity) for r in log if r.item_id == 200]
    assert ops_200 == [("+I", 1), ("-U", 1), ("+U", 2), ("-U", 2), ("+U", 3), ("-U", 3), ("+U", 2)]
    assert [(r.op, r.quantity) for r in log if r.item_id == 400] == [("+I", 1)]
    folded = sorted(tuple(r) for r in deltas.fold_changelog(deltas.changelog(adds, removes)).collect())
    assert folded == [(1234, 200, 2), (1234, 400, 1)]


def test_remove_before_add_stays_hidden(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 6, 1)
    s = dt.timedelta(seconds=1)
    removes = _events(spark, [(1, 7, 0, 0, t0)])
    adds = _events(spark, [(1, 7, 0, 0, t0 + s), (1, 7, 0, 1, t0 + 2 * s)])
    log = deltas.changelog(adds, removes).collect()
    assert [(r.op, r.quantity) for r in log] == [("+I", 1)]
    leave = deltas.changelog(_events(spark, [(1, 7, 0, 0, t0)]), _events(spark, [(1, 7, 0, 0, t0 + s)])).collect()
    assert sorted((r.op, r.quantity) for r in leave) == [("+I", 1), ("-D", 1)]


def test_items_per_cart_example(spark):
    adds = spark.createDataFrame([(200, 1), (201, 4), (202, 3), (201, 2), (200, 4)], "cart_id bigint, item_id bigint")
    assert sorted(tuple(r) for r in deltas.count_per_key(adds, "cart_id").collect()) == [(200, 2), (201, 2), (202, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cart_abandonment_matches_sql(spark, data_root, folder):
    import os

    d = os.path.join(data_root, folder)
    assert_same(carts.cart_abandonment_job(spark, d), duck(d), carts.CART_ABANDONMENT_SQL)
