"""Properties over generated inputs: folding, window sums, cumulate marks and the codec."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.avro import frame, record_body
from tidewater.operators import deltas, windows
from tests.avro_rows import decode_record

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2026, 6, 1)
EVENT = "cart_id bigint, item_id bigint, msg_partition int, msg_offset bigint, arrival_ts timestamp"

events = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.sampled_from([10, 11, None]), st.integers(0, 600_000)), max_size=30
)


def _frame(spark, rows, offset_base):
    return spark.createDataFrame(
        [(c, i, 0, offset_base + n, T0 + dt.timedelta(milliseconds=ms)) for n, (c, i, ms) in enumerate(rows)], EVENT
    )


@SETTINGS
@given(adds=events, removes=events)
def test_folded_changelog_is_the_state(spark, adds, removes):
    a, r = _frame(spark, adds, 0), _frame(spark, removes, 1000)
    folded = sorted((tuple(x) for x in deltas.fold_changelog(deltas.changelog(a, r)).collect()), key=repr)
    state = sorted((tuple(x) for x in deltas.cart_state(a, r).collect()), key=repr)
    assert folded == state


times = st.lists(st.tuples(st.integers(-40_000, 40_000), st.booleans()), min_size=1, max_size=40)
VIEWS = "url string, ts timestamp"


def _views(spark, rows):
    return spark.createDataFrame([("/p.html" if has_url else None, T0 + dt.timedelta(milliseconds=ms)) for ms, has_url in rows], VIEWS)


@SETTINGS
@given(rows=times)
def test_hop_counts_each_row_size_over_slide_times(spark, rows):
    v = _views(spark, rows)
    total = windows.hop_count(v, "ts", "10 seconds", "5 seconds", value="url").agg(F.sum("view_count")).first()[0]
    assert total == 2 * sum(1 for _, has_url in rows if has_url)


@SETTINGS
@given(rows=times)
def test_last_cumulate_mark_is_the_tumble_count(spark, rows):
    v = _views(spark, rows)
    marks = windows.cumulate_marks(v, "ts", "5 seconds", "15 seconds", value="url")
    last = {r.window_start: r.view_count for r in marks.collect() if (r.window_end - r.window_start).total_seconds() == 15}
    tumble = {r.window_start: r.view_count for r in windows.tumble_count(v, "ts", "15 seconds", value="url").collect()}
    assert last == tumble
    by_mark = {}
    for r in marks.collect():
        by_mark.setdefault(r.window_start, []).append((r.window_end, r.view_count))
    for ends in by_mark.values():
        counts = [c for _, c in sorted(ends)]
        assert counts == sorted(counts)


SCHEMA = '{"type":"record","name":"r","fields":[{"name":"a","type":["null","long"]},{"name":"s","type":["null","string"]}]}'


@SETTINGS
@given(values=st.lists(st.tuples(st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)), st.one_of(st.none(), st.text(max_size=20))), min_size=1, max_size=20))
def test_decode_inverts_encode(spark, values):
    df = spark.createDataFrame(values, "a bigint, s string")
    framed = df.select("a", "s", frame(7, record_body([(F.col("a"), T.LongType()), (F.col("s"), T.StringType())])).alias("m"))
    for r in framed.collect():
        body = bytes(r.m)
        assert body[:5] == b"\x00\x00\x00\x00\x07"
        assert decode_record(body[5:], SCHEMA) == {"a": r.a, "s": r.s}
