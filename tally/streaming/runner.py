"""Running a streaming query to the end of its available input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tally.operators.conform import POSITION


def drain(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with ``checkpoint``, process all available input, and stop.

    With an existing checkpoint only input that arrived since the last run is
    processed.  Failures of the query are raised here.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return q


def once_per_position(stream: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each log position once, even when its replay arrives in a later micro-batch.

    Every seen position stays in the state store (keys only, spread over the
    shuffle partitions), so a replay is caught however late it comes.
    """
    return stream.dropDuplicates(keys or POSITION)
