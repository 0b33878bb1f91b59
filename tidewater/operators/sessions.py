"""Sessions: a key's rows, cut where it pauses.

Both the time since the row before and the start of the session a row belongs to
are running maxima, which stay parallel on hot keys (see
:mod:`tidewater.operators.scan`), so a key with a third of all rows is spread
over its time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import floor_time, from_micros, micros
from tidewater.operators.scan import running_aggregate


def with_session_start(rows: DataFrame, key: str, time_col: str, gap: str = "30 minutes", bucket: str = "10 minutes", out: str = "session_start") -> DataFrame:
    """Add ``out``, the time of the first row of each row's session; key and session start name a session.

    A row that comes ``gap`` or more after the key's row before it begins a new
    session.  Rows without a key or a time are dropped.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    staged = rows.withColumn("_t", F.unix_micros(time_col)).withColumn("_bucket", floor_time(time_col, bucket))
    seen = running_aggregate(staged, [key], "_bucket", [], "_t", "_before", how="max", frame="before", range_col="_t")
    # all rows of the same time begin the session together
    first = F.when(F.col("_before").isNull() | (F.col("_t") - F.col("_before") >= micros(gap)), F.col("_t"))
    begun = running_aggregate(seen.withColumn("_first", first), [key], "_bucket", ["_t"], "_first", "_start", how="max")
    return begun.withColumn(out, from_micros(F.col("_start"))).select(*rows.columns, out)
