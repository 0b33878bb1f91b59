"""Running streaming queries to completion over what is available.

Jobs here start a Structured Streaming query with ``availableNow``: it
processes every input present at start, in as many micro-batches as the
source options allow, and stops.  Run it again with the same checkpoint and it
resumes from the stored read position, reading only what arrived since.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query
