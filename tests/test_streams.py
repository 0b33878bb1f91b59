import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tidewater.operators import deltas
from tidewater.operators.patterns import adjacent_change
from tidewater.plans import carts, products, streams
from tidewater.plans import pageviews as pv
from tidewater.sources.topics import SCHEMAS, read_table, stream_table
from tidewater.streaming import jobs, stateful, updating
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.merge_cart_actions_job, streams.MERGE_CART_ACTIONS_SQL),
        (streams.product_topic_ingest_job, streams.PRODUCT_TOPIC_INGEST_SQL),
        (streams.pageview_stream_ingest_job, streams.PAGEVIEW_STREAM_INGEST_SQL),
        (streams.cart_current_contents_job, carts.CART_STATE_SQL),
        (streams.cart_changelog_stream_job, carts.CART_CHANGELOG_SQL),
        (streams.items_per_cart_stream_job, carts.ITEMS_PER_CART_SQL),
        (streams.browser_switch_stream_job, pv.BROWSER_SWITCH_SQL),
        (streams.enrich_products_stream_job, products.ENRICH_PRODUCTS_SQL),
    ],
    ids=["merge", "product_ingest", "pageview_ingest", "current_contents", "changelog", "items_per_cart", "browser_switch", "enrich"],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_jobs_match_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), duck(d), sql)


def test_topic_round_trips(spark, sf001):
    merged = carts.merged_actions(spark, sf001)
    bag = rows_of_spark(merged, ["cart_id", "item_id", "action"])
    keyed = streams.keyed_topic_round_trip_job(spark, sf001)
    assert rows_of_spark(keyed, ["cart_id", "item_id", "action"]) == bag
    spread = keyed.where(F.col("cart_id").isNotNull()).groupBy("cart_id").agg(F.countDistinct("topic_partition").alias("n"))
    assert spread.where(F.col("n") > 1).count() == 0
    fixed = streams.fixed_partition_sink_job(spark, sf001)
    assert rows_of_spark(fixed, ["cart_id", "item_id", "action"]) == bag
    per_writer = fixed.groupBy("writer_task").agg(F.countDistinct("topic_partition").alias("n"))
    assert per_writer.where(F.col("n") != 1).count() == 0
    js = streams.json_value_round_trip_job(spark, sf001)
    cols = ["msg_partition", "msg_offset", "id", "price", "name", "description", "brand_id", "tax_status_id"]
    assert rows_of_spark(js, cols) == rows_of_spark(read_table(spark, sf001, "product_updates"), cols)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)


def test_current_contents_retracts_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-")
    adds_dir, rem_dir = os.path.join(root, "adds"), os.path.join(root, "removes")
    t0 = dt.datetime(2026, 6, 1)
    s = dt.timedelta(seconds=1)
    _land(spark, adds_dir, "cart_adds", [(1, 10, 0, 0, t0), (1, 10, 0, 1, t0 + s), (2, 20, 0, 2, t0 + s)])
    _land(spark, rem_dir, "cart_removals", [(3, 30, 0, 0, t0)])  # a remove before its add

    def run():
        return jobs.maintain_cart_contents(
            spark,
            stream_table(spark, adds_dir, "cart_adds"),
            stream_table(spark, rem_dir, "cart_removals"),
            os.path.join(root, "contents"),
        )

    assert sorted(tuple(r) for r in run().collect()) == [(1, 10, 2), (2, 20, 1)]
    _land(spark, rem_dir, "cart_removals", [(2, 20, 0, 1, t0 + 2 * s)])
    _land(spark, adds_dir, "cart_adds", [(3, 30, 0, 3, t0 + 3 * s)])
    assert sorted(tuple(r) for r in run().collect()) == [(1, 10, 2)]
    _land(spark, adds_dir, "cart_adds", [(3, 30, 0, 4, t0 + 4 * s)])
    assert sorted(tuple(r) for r in run().collect()) == [(1, 10, 2), (3, 30, 1)]
    assert sorted(tuple(r) for r in run().collect()) == [(1, 10, 2), (3, 30, 1)]


@pytest.mark.parametrize("part", ["-floor(hour(ts) / 2)", "pmod(hash(ts, url), 3)"], ids=["newest first", "mixed"])
def test_pattern_stream_equals_batch_in_any_file_order(spark, sf001, tmp_path, part):
    views = read_table(spark, sf001, "page_views").where("ts < timestamp'2026-06-01 06:00:00'")
    land, root = str(tmp_path / "views"), str(tmp_path / "job")
    for value in sorted(r[0] for r in views.selectExpr(part).distinct().collect()):
        views.where(F.expr(part) == value).coalesce(1).write.mode("append").parquet(land)
        got = jobs.find_switches(spark, stream_table(spark, land, "page_views", max_files_per_trigger=1), root, ended=True)
    want = adjacent_change(views)
    assert want.count() > 0
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_late_view_takes_back_the_match_it_splits(spark, tmp_path):
    land, root = str(tmp_path / "views"), str(tmp_path / "job")

    def run(*views, ended=True):
        rows = [{"user_id": user, "browser": browser, "url": "/", "ts": _at(sec), "arrival_ts": _at(sec)} for user, browser, sec in views]
        _land(spark, land, "page_views", [tuple(r.get(f.name) for f in SCHEMAS["page_views"].fields) for r in rows])
        got = jobs.find_switches(spark, stream_table(spark, land, "page_views"), root, ended=ended)
        return sorted((r.user_id or "", r.browser1, r.browser2, (r.ts1 - T0).total_seconds(), (r.ts2 - T0).total_seconds()) for r in got.collect())

    edge = 3600  # the rows lie on both sides of an hour
    first = ("7", "a", "b", edge - 0.4, edge + 0.4)
    assert run(("7", "a", edge - 0.4), ("7", "b", edge + 0.4), (None, "a", 10)) == [first]
    assert run(("7", "b", edge - 0.2), (None, "b", 10.5)) == [("", "a", "b", 10, 10.5), ("7", "a", "b", edge - 0.4, edge - 0.2)]
    assert run(("7", "c", edge + 0.1), ended=False) == [("", "a", "b", 10, 10.5)]  # the watermark is at 5 seconds before the newest view
    log = spark.read.parquet(root + "/matches")
    assert log.where("change < 0 and user_id = '7'").count() == 1


def test_changelog_reads_only_the_buckets_it_touches(spark, tmp_path):
    adds, removes, root = (str(tmp_path / name) for name in ("adds", "removes", "job"))
    _land(spark, removes, "cart_removals", [])

    _land(spark, adds, "cart_adds", [(cart, 1, 0, cart, _at(cart)) for cart in range(20)])
    jobs.maintain_changelog(spark, stream_table(spark, adds, "cart_adds"), stream_table(spark, removes, "cart_removals"), root)
    snapshot, _ = updating.latest_snapshot(spark, root + "/snapshot")
    mine = snapshot.where("cart_id = 3").first()["key_bucket"]
    others = [f for f in (tmp_path / "job" / "snapshot").rglob("*.parquet") if f"key_bucket={mine}/" not in str(f)]
    assert others
    for file in others:
        file.write_bytes(b"damaged for the test")
    _land(spark, adds + "-more", "cart_adds", [(3, 1, 0, 30, _at(30))])
    more = deltas.events(spark.read.parquet(adds + "-more"), spark.read.parquet(removes))
    stateful.log_changes_to(root + "/changes", root + "/totals", root + "/snapshot")(more, 1)
    assert [r.asDict() for r in spark.read.parquet(root + "/totals").where("batch_id = 1").select("cart_id", "quantity").collect()] == [{"cart_id": 3, "quantity": 2}]


def test_tumble_count_stream_matches_batch(spark, sf001):
    got = streams.pageview_tumble_count_job(spark, sf001)
    want = pv.tumble_count_job(spark, sf001)
    assert rows_of_spark(got, ["window_start", "view_count"]) == rows_of_spark(want, ["window_start", "view_count"])


T0 = dt.datetime(2026, 6, 1)


def _at(sec):
    return T0 + dt.timedelta(seconds=sec)


def _counts_by_second(table):
    return {(r.window_start - T0).total_seconds(): r.view_count for r in table.collect()}


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [2, 4, 0, 3, 1]], ids=str)
def test_closed_windows_drop_late_rows_in_any_file_order(spark, tmp_path, order):
    land, root = str(tmp_path / "views"), str(tmp_path / "job")
    files = [[0.5, 1.5], [20], [21], [0.7], [1000]]  # event times; file i arrives at 100 * i seconds
    for i in order:
        _land(spark, land, "page_views", [(f"/{i}.html", "u", "chrome", _at(s), _at(100 * i)) for s in files[i]])
    got = jobs.count_closed_windows(spark, stream_table(spark, land, "page_views", max_files_per_trigger=1), root, ended=True)
    # the row at 0.7 s arrives after the watermark passed 15 s: window 0 stays at 1
    assert _counts_by_second(got) == {0: 1, 1: 1, 20: 1, 21: 1, 1000: 1}


def test_each_window_is_written_once(spark, tmp_path):
    land, root = str(tmp_path / "views"), str(tmp_path / "job")

    def run(*rows, ended=False):
        _land(spark, land, "page_views", [("/a.html", "u", "chrome", _at(ts), _at(arrival)) for ts, arrival in rows])
        return _counts_by_second(jobs.count_closed_windows(spark, stream_table(spark, land, "page_views"), root, file_delay="100 seconds", ended=ended))

    assert run((1, 1), (2, 2)) == {}
    assert run((50, 50), (120, 120)) == {}  # closed at 50 s, but a file may still bring rows that arrived before
    assert run((1, 30), (160, 160)) == {1: 2, 2: 1}
    assert run((2, 161), (161, 161)) == {1: 2, 2: 1}  # too late
    assert run(ended=True) == {1: 2, 2: 1, 50: 1, 120: 1, 160: 1, 161: 1}
    open_rows, _ = updating.latest_snapshot(spark, root + "/open")
    assert open_rows.where("window_start < timestamp'2026-06-01 00:00:10'").count() == 0


def test_ordered_release_waits_for_every_partition(spark, tmp_path):
    land, root = str(tmp_path / "in"), str(tmp_path / "job")
    schema = "t timestamp, price bigint, msg_partition int, msg_offset bigint"

    def run(*files, ended=False):
        for rows in files:
            spark.createDataFrame([(_at(s), price, part, offset) for s, price, part, offset in rows], schema).coalesce(1).write.mode("append").parquet(land)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(land)
        out = jobs.release_ordered(spark, stream, "t", "10 seconds", ["price"], root, 2, ended=ended).orderBy("row_position").collect()
        assert [r.row_position for r in out] == list(range(1, len(out) + 1))
        return [r.price for r in out]

    assert run([(25, 1, 0, 2), (26, 2, 0, 3)]) == []  # offsets 0 and 1 have not been read
    assert run([(1, 9, 0, 0), (12, 5, 0, 1)]) == []  # nothing of the second partition has
    assert run([(8, 3, 1, 0)], [(11, 7, 1, 1)]) == [3, 9]
    assert run([(40, 0, 1, 3)]) == [3, 9]
    assert run([(19, 4, 1, 2)]) == [3, 9, 4, 5, 7]
    assert run(ended=True) == [3, 9, 4, 5, 7, 1, 2, 0]


def test_gaps_are_seen_across_blocks(spark):
    offsets = [o for o in range(5000) if o != 3500]
    rows = spark.createDataFrame([(_at(o), p, o) for p in (0, 1) for o in offsets if p or o >= 1500], "t timestamp, msg_partition int, msg_offset bigint")
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) * 10**6

    def second(read):
        return {p: (at, (t - start) // 10**6) for p, (at, t) in read.items()}

    assert second(stateful.read_without_gap(rows, "t", {})) == {1: (3072, 3071)}  # the block with the gap does not count
    assert second(stateful.read_without_gap(rows, "t", {0: (1500, 0), 1: (3501, 5)})) == {0: (3072, 3071), 1: (5000, 4999)}


@pytest.mark.parametrize("parts", [2, 5])
def test_streams_equal_batch_with_files_in_reverse_order(spark, sf001, tmp_path, parts):
    """The newest file comes first, one more lands before each restart of a named run."""
    names = ("product_updates", "brand_updates", "tax_updates", "page_views")
    base, run = str(tmp_path), uuid.uuid4().hex
    for k in reversed(range(parts)):
        for name in names:
            first, last = (F.lit(_at(x * 93_600 / parts).isoformat() + "Z").cast("timestamp") for x in (k, k + 1))
            rows = read_table(spark, sf001, name).where((F.col("arrival_ts") >= first) & (F.col("arrival_ts") < last))
            rows.coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")
        enriched, ordered, closed = (
            job(spark, base, run=run) for job in (streams.enrich_products_stream_job, streams.product_window_ordered_stream_job, streams.pageview_tumble_count_closed_job)
        )
    assert_same(enriched, duck(sf001), products.ENRICH_PRODUCTS_SQL)
    want = products.product_window_ordered_job(spark, sf001)
    assert rows_of_spark(ordered, want.columns) == rows_of_spark(want, want.columns)
    lower, upper, got = ({r.window_start: r.view_count for r in t.collect()} for t in (pv.tumble_count_closed_job(spark, sf001), pv.tumble_count_job(spark, sf001), closed))
    assert set(lower) <= set(got) <= set(upper)
    assert all(lower.get(w, 0) <= n <= upper[w] for w, n in got.items())


def test_ordered_products_stream_equals_batch(spark, sf001):
    got = streams.product_window_ordered_stream_job(spark, sf001)
    want = products.product_window_ordered_job(spark, sf001)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_named_stream_jobs_resume_without_duplicates(spark, sf001, tmp_path):
    for job in (streams.merge_cart_actions_job, streams.product_topic_ingest_job, streams.cart_current_contents_job):
        done = job(spark, sf001, run=tmp_path.name)
        first = rows_of_spark(done, done.columns)
        again = job(spark, sf001, run=tmp_path.name)
        assert rows_of_spark(again, again.columns) == first


def test_changelog_stream_across_restarts_folds_to_state(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    adds_dir, rem_dir, out = (os.path.join(root, p) for p in ("adds", "removes", "log"))
    adds = read_table(spark, sf001, "cart_adds")
    removes = read_table(spark, sf001, "cart_removals")
    cuts = ["2026-06-01 08:00:00", "2026-06-01 16:00:00", "2100-01-01 00:00:00"]
    low = "1970-01-01 00:00:00"
    for high in cuts:
        window = (F.col("arrival_ts") >= F.lit(low).cast("timestamp")) & (F.col("arrival_ts") < F.lit(high).cast("timestamp"))
        adds.where(window).write.mode("append").parquet(adds_dir)
        removes.where(window).write.mode("append").parquet(rem_dir)
        log = jobs.maintain_changelog(spark, stream_table(spark, adds_dir, "cart_adds"), stream_table(spark, rem_dir, "cart_removals"), out)
        low = high
    folded = deltas.fold_changelog(log)
    want = carts.cart_state_job(spark, sf001)
    cols = ["cart_id", "item_id", "quantity"]
    assert rows_of_spark(folded, cols) == rows_of_spark(want, cols)
    # batches split at arrival times, so the per-event log equals the batch changelog too
    batch_log = carts.cart_changelog_job(spark, sf001)
    assert rows_of_spark(log, batch_log.columns) == rows_of_spark(batch_log, batch_log.columns)


def test_update_log_survives_a_failed_batch(spark):
    from tidewater.streaming.runner import run_available
    from tidewater.streaming.updating import current, log_updates

    root = tempfile.mkdtemp(prefix="run-")
    adds_dir, log, ck = (os.path.join(root, p) for p in ("adds", "log", "ck"))
    t0 = dt.datetime(2026, 6, 1)
    _land(spark, adds_dir, "cart_adds", [(1, 10, 0, i, t0) for i in range(3)])
    write = log_updates(log)
    failed = []

    def flaky(batch, batch_id):
        write(batch, batch_id)
        if not failed:
            failed.append(batch_id)
            raise RuntimeError("lost the batch after writing it")

    rem_dir = os.path.join(root, "removes")
    _land(spark, rem_dir, "cart_removals", [])

    def totals_stream():
        return deltas.totals(deltas.weighted(stream_table(spark, adds_dir, "cart_adds"), stream_table(spark, rem_dir, "cart_removals")))

    with pytest.raises(Exception):
        run_available(totals_stream().writeStream.outputMode("update").foreachBatch(flaky), ck)
    run_available(totals_stream().writeStream.outputMode("update").foreachBatch(write), ck)
    got = current(spark, log, ["cart_id", "item_id"], ["quantity"]).collect()
    assert [tuple(r) for r in got] == [(1, 10, 3)]
    assert spark.read.parquet(log).count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_updating_streams_end_at_batch_results(spark, data_root, folder):
    from tidewater.functions.time import floor_time

    d = os.path.join(data_root, folder)
    root = tempfile.mkdtemp(prefix="run-")
    adds = stream_table(spark, os.path.join(d, "cart_adds.parquet"), "cart_adds")
    per_cart = adds.groupBy("cart_id").agg(F.count(F.lit(1)).alias("item_count"))
    got = jobs.maintain_aggregate(spark, per_cart, ["cart_id"], ["item_count"], root + "/a", "per_cart")
    want = carts.items_per_cart_job(spark, d)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)

    views = stream_table(spark, os.path.join(d, "page_views.parquet"), "page_views").withWatermark("ts", "5 seconds")
    floors = views.groupBy(floor_time("ts", "1 second").alias("window_start")).agg(F.count("url").alias("view_count"))
    got = jobs.maintain_aggregate(spark, floors, ["window_start"], ["view_count"], root + "/f", "floors")
    want = pv.floor_count_job(spark, d)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_closed_count_stream_lies_between_rule_and_full_count(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r.window_start: (r.window_end, r.view_count) for r in streams.pageview_tumble_count_closed_job(spark, d).collect()}
    lower = {r.window_start: r.view_count for r in pv.tumble_count_closed_job(spark, d).collect()}
    upper = {r.window_start: r.view_count for r in pv.tumble_count_job(spark, d).collect()}
    assert set(lower) <= set(got) <= set(upper)
    for start, (end, n) in got.items():
        assert (end - start).total_seconds() == 1
        assert lower.get(start, 0) <= n <= upper[start]


def test_current_contents_of_empty_streams(spark):
    root = tempfile.mkdtemp(prefix="run-")
    adds_dir, rem_dir = os.path.join(root, "adds"), os.path.join(root, "removes")
    _land(spark, adds_dir, "cart_adds", [])
    _land(spark, rem_dir, "cart_removals", [])
    got = jobs.maintain_cart_contents(
        spark,
        stream_table(spark, adds_dir, "cart_adds"),
        stream_table(spark, rem_dir, "cart_removals"),
        os.path.join(root, "contents"),
    )
    assert got.collect() == []
    assert got.columns == ["cart_id", "item_id", "quantity"]


@pytest.fixture(scope="module")
def many_files(spark, sf001, tmp_path_factory):
    """The topics as folders of 120 files each, rows spread at random."""
    root = tmp_path_factory.mktemp("folders")
    for name in ("cart_adds", "cart_removals", "page_views", "product_updates", "brand_updates", "tax_updates"):
        read_table(spark, sf001, name).repartition(120, F.rand(7)).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize(
    "job",
    [
        streams.merge_cart_actions_job,
        streams.product_topic_ingest_job,
        streams.pageview_stream_ingest_job,
        streams.pageview_tumble_count_job,
        streams.pageview_tumble_count_closed_job,
        streams.cart_current_contents_job,
        streams.cart_changelog_stream_job,
        streams.browser_switch_stream_job,
        streams.items_per_cart_stream_job,
        streams.enrich_products_stream_job,
        streams.product_window_ordered_stream_job,
    ],
)
def test_streams_read_folder_tables(spark, sf001, many_files, job):
    one, many = job(spark, sf001), job(spark, many_files)
    assert one.count() > 0
    assert rows_of_spark(many, many.columns) == rows_of_spark(one, one.columns)


def test_half_written_snapshot_is_ignored(spark, tmp_path):
    log, snapshot = str(tmp_path / "log"), str(tmp_path / "snapshot")
    updating.log_updates(log)(spark.range(4).withColumn("v", F.lit(1)), 0)
    updating.compact(spark, log, snapshot, ["id"], ["v"])
    spark.range(1).withColumns({"v": F.lit(9), "batch_id": F.lit(5)}).write.parquet(f"{snapshot}/horizon=5")
    (tmp_path / "snapshot" / "horizon=5" / "_SUCCESS").unlink()
    assert updating.current(spark, log, ["id"], ["v"], snapshot=snapshot).count() == 4
