"""Starting and finishing streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BatchWriter = Callable[[DataFrame, int], None]


def start(
    df: DataFrame,
    checkpoint: str,
    output_mode: str,
    batch_writer: BatchWriter | None = None,
    path: str | None = None,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with its state under ``checkpoint``.

    Either ``batch_writer`` (``foreachBatch``) or ``path`` (an exactly-once
    Parquet file sink) receives the output.  ``available_now`` processes what
    has landed, in as many micro-batches as the source allows, and then stops;
    otherwise the query keeps running.
    """
    writer: DataStreamWriter = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    if batch_writer is not None:
        writer = writer.foreachBatch(batch_writer)
    else:
        writer = writer.format("parquet").option("path", path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def replace_table(
    path: str, shape: Callable[[DataFrame], DataFrame] | None = None
) -> BatchWriter:
    """A batch writer replacing the table at ``path`` with each complete result.

    Writing the whole result makes a replayed batch harmless.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (shape(batch) if shape else batch).write.mode("overwrite").parquet(path)

    return write


def finish(*queries: StreamingQuery) -> None:
    """Wait until each query has stopped; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err


def stop_after(query: StreamingQuery, batches: int, timeout_s: float = 300.0) -> None:
    """Stop ``query`` once it has committed at least ``batches`` micro-batches."""
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline and query.isActive:
        progress = query.lastProgress
        if progress and progress.get("batchId", -1) + 1 >= batches:
            break
        time.sleep(0.05)
    query.stop()
