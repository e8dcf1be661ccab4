"""Starting and draining streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(writer_df: DataFrame, checkpoint: str, *, output_mode: str = "append", foreach_batch=None,
          trigger: dict | None = None, fmt: str | None = None, path: str | None = None,
          partition_by: list[str] | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query with a checkpoint; ``trigger`` defaults to draining the backlog."""
    w = writer_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if name:
        w = w.queryName(name)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    else:
        w = w.format(fmt or "parquet")
        if partition_by:
            w = w.partitionBy(*partition_by)
        if path:
            w = w.option("path", path)
    return w.start()


def drain(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a query to stop.

    An available-now query stops by itself once the backlog is processed.
    A processing-time query runs until it is stopped: with ``timeout_s`` it is
    stopped after that many seconds (letting the running batch finish),
    without it this waits until someone stops it.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        if query.lastProgress is None or query.status.get("isDataAvailable"):
            query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()
