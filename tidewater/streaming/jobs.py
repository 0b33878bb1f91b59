"""Continuous jobs: topic ingestion, merged topics, and updating tables.

Every job is a Structured Streaming query with a checkpoint under the shared
folder.  Started with ``availableNow`` it processes what is there and stops;
started again with the same checkpoint it resumes from its stored read
position.  File sinks commit each micro-batch through their metadata log and
``foreachBatch`` sinks overwrite one partition per batch id, so a retried
batch never doubles output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import deltas
from tidewater.operators.patterns import adjacent_change
from tidewater.operators.windows import assign_tumble
from tidewater.sources.sinks import topic_records
from tidewater.streaming import closed_windows, delta_join, stateful
from tidewater.streaming.runner import run_available
from tidewater.streaming.updating import BATCH, compact, current, latest, log_updates, read_log


def append_to_table(stream: DataFrame, table: str, checkpoint: str, name: str | None = None) -> DataFrame:
    """Append a stream to a Parquet table, exactly once across stops and restarts; return the table.

    The table is read back with the stream's schema, so a run that wrote no
    rows yet still reads as an empty table.
    """
    run_available(stream.writeStream.format("parquet").outputMode("append"), checkpoint, name, table)
    return stream.sparkSession.read.schema(stream.schema).parquet(table)


def ingest_topic(stream: DataFrame, columns: Sequence[str], table: str, checkpoint: str, name: str | None = None) -> DataFrame:
    """Load a keyed topic stream into a table: declared columns plus ``proc_time`` (the append time)."""
    rows = stream.select(*columns, F.col("arrival_ts").alias("proc_time"))
    return append_to_table(rows, table, checkpoint, name)


def merge_actions_to_topic(adds: DataFrame, removes: DataFrame, topic: str, checkpoint: str, name: str = "merge_cart_actions", partitions: int = 3) -> None:
    """Named continuous job: tag adds / removes and write them to a topic keyed by cart_id.

    The key holds cart_id only; the value holds item_id and action; the
    source record's position travels in the headers.
    """
    tagged = deltas.tag_actions(adds, removes)
    records = topic_records(tagged, ["cart_id"], ["item_id", "action"], partitions, "key", header_cols=["msg_partition", "msg_offset"])
    append_to_table(records, topic, checkpoint, name)


def maintain_aggregate(
    spark: SparkSession,
    aggregate: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    root: str,
    name: str,
    visible: Column | None = None,
) -> DataFrame:
    """Run a streaming aggregate in update mode and return its current rows.

    Every changed row of every micro-batch is logged under its batch id; the
    current result is the newest row per key, so a restart that resumes from
    the checkpoint neither double counts nor loses a change.  After the run the
    log is folded into a snapshot, so reads don't grow with the history.
    ``visible`` hides rows, which is how a result retracts although update mode
    never emits deletes.
    """
    log, snapshot = root + "/log", root + "/snapshot"
    run_available(aggregate.writeStream.outputMode("update").foreachBatch(log_updates(log)), root + "/checkpoint", name)
    compact(spark, log, snapshot, keys, values, aggregate.schema)
    return current(spark, log, keys, values, visible, snapshot, aggregate.schema)


def maintain_cart_contents(spark: SparkSession, adds: DataFrame, removes: DataFrame, root: str) -> DataFrame:
    """Keep the current contents of every cart as the two streams arrive.

    Totals may be negative, so a remove before its add cancels it; lines at
    zero or below are hidden.
    """
    totals = deltas.totals(deltas.weighted(adds, removes))
    return maintain_aggregate(spark, totals, deltas.CART_KEYS, ["quantity"], root, "cart_current_contents", F.col("quantity") > 0)


def maintain_changelog(spark: SparkSession, adds: DataFrame, removes: DataFrame, root: str) -> DataFrame:
    """Log every change of cart contents as the two streams arrive; return the whole log."""
    table, totals, snapshot = root + "/changes", root + "/totals", root + "/snapshot"
    events = deltas.events(adds, removes)
    run_available(events.writeStream.foreachBatch(stateful.log_changes_to(table, totals, snapshot)), root + "/checkpoint", "cart_changelog")
    stateful.fold_totals(spark, totals, snapshot, deltas.totals(events).schema)
    return read_log(spark, table, deltas.log_changes(empty_like(spark, events)).schema).drop(BATCH)


def find_switches(spark: SparkSession, views: DataFrame, root: str, within: str = "1 second", delay: str = "5 seconds", ended: bool = False) -> DataFrame:
    """Each user's quick browser changes, as far as the watermark (newest event time minus ``delay``) has come.

    Rows behind the watermark still count: they revise the matches around them.
    With ``ended`` the result also covers the time after the watermark.
    """
    table, state = root + "/matches", root + "/views"
    rows = views.select("user_id", "browser", "url", "ts", "arrival_ts")
    run_available(rows.writeStream.foreachBatch(stateful.switches_to(table, state, within)), root + "/checkpoint", "browser_switch")
    schema = adjacent_change(empty_like(spark, rows)).schema
    found = stateful.standing_matches(read_log(spark, table, T.StructType([*schema.fields, T.StructField("change", T.LongType())])))
    if ended:
        return found
    newest = read_log(spark, state + "/newest", T.StructType([T.StructField("newest", T.TimestampType())])).agg(F.max("newest")).first()[0]
    return found.where(F.col("ts2") <= F.lit(newest) - F.expr(f"interval {delay}"))


def empty_like(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """An empty table with a stream's columns."""
    return spark.createDataFrame([], stream.schema)


def count_closed_windows(
    spark: SparkSession,
    rows: DataFrame,
    root: str,
    event_col: str = "ts",
    arrival_col: str = "arrival_ts",
    window: str = "1 second",
    delay: str = "5 seconds",
    value: str = "url",
    name: str = "view_count",
    file_delay: str = "7 days",
    ended: bool = False,
) -> DataFrame:
    """Counts per event-time window, each written once when the watermark has closed the window.

    Rows that arrived after that are left out.  Files may be read in any order,
    as long as none comes more than ``file_delay`` of arrival time behind the
    newest.  With ``ended`` the result also covers the windows still open.
    """
    partial = rows.select(event_col, arrival_col, value)
    run_available(partial.writeStream.foreachBatch(closed_windows.count_to(root + "/partial", event_col, arrival_col, window, value)), root + "/checkpoint", name)
    closed_windows.close_windows(spark, root, window, delay, file_delay, name)
    return closed_windows.closed_counts(spark, root, window, delay, name, ended)


def release_ordered(
    spark: SparkSession, stream: DataFrame, time_col: str, size: str, order: Sequence[str], root: str, partitions: int, ended: bool = False
) -> DataFrame:
    """A topic's records in the order of closed windows of ``time_col``, then ``order``, with their position.

    A window's records are written together once all ``partitions`` of the
    topic have been read past its end.  With ``ended`` the result also covers
    the windows still open, which are not written: a later run may add to them.
    """
    table, state = root + "/released", root + "/waiting"
    run_available(stream.writeStream.foreachBatch(stateful.ordered_to(table, state, time_col, size, order, partitions)), root + "/checkpoint", "ordered_release")
    schema = assign_tumble(empty_like(spark, stream), time_col, size).schema
    released = read_log(spark, table, T.StructType([T.StructField("row_position", T.LongType()), *schema.fields])).drop(BATCH)
    rest = stateful.waiting_in_order(spark, state, time_col, size, order) if ended else None
    return released if rest is None else released.unionByName(rest)


def join_in_any_order(sides: dict[str, tuple[DataFrame, str]], join: delta_join.Join, shape: Callable[[DataFrame], DataFrame], table: str, root: str, name: str) -> None:
    """Append the matches of several streams to ``table`` as their last record arrives, whatever the order of files.

    ``sides`` holds each stream with its time column; ``join`` takes them as
    tables and ``shape`` makes records of its rows.
    """
    step = delta_join.join_to(join, list(sides), root + "/records", delta_join.write_matches(table, shape))
    run_available(delta_join.tagged_sides(sides).writeStream.foreachBatch(step), root + "/checkpoint", name)


def maintain_latest(spark: SparkSession, messages: DataFrame, changes: Callable[[DataFrame], tuple[DataFrame, DataFrame]], keys: Sequence[str], root: str, name: str) -> DataFrame:
    """Keep the newest record of every key, whatever the order in which records are read.

    ``changes`` turns a micro-batch into rows with the ``keys``, a ``version``
    that rises with newer records and a ``record`` struct, null where the record
    deletes its key; and into rejected messages, which go to a table of their
    own.  Deletions are kept with their version, so an older record that is read
    later does not bring a key back.
    """
    log, snapshot, values = root + "/changes", root + "/snapshot", ["version", "record"]

    def step(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = changes(batch)
        log_updates(log)(latest(rows, keys, values, "version"), batch_id)
        log_updates(root + "/rejects")(rejected, batch_id)

    run_available(messages.writeStream.foreachBatch(step), root + "/checkpoint", name)
    schema = changes(empty_like(spark, messages))[0].select(*keys, *values).schema
    compact(spark, log, snapshot, keys, values, schema, "version")
    return current(spark, log, keys, values, F.col("record").isNotNull(), snapshot, schema, version="version")
