"""Helpers for starting streaming queries and upserting streaming aggregates into stored tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pipwise.runtime import cores
from pipwise.sources.stored import StoredTable

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Stream setup modifies shared session state, so only one job may run it at a time.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveJob:
    """A handle to a running job's streaming queries. `read` returns the current contents of its main table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def stop(self) -> None:
        """Stop the job. Restarting it with the same directory resumes from its checkpoint."""
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Wait for the job to terminate and return its table. If one query fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval `every`, such as '1 minute'. If unset, process available data and stop."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _STREAM_START_LOCK, _default_state_partitions(spark):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: StoredTable,
    folder: str,
    every: str | None,
) -> LiveJob:
    """Start a job that maintains `table` by calling `process_batch` with each batch's new or updated rows and ID."""
    with _STREAM_START_LOCK:
        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return LiveJob(
        [start(stream_df.sparkSession, writer, f"{folder}/checkpoint", every)],
        table.read,
    )


@contextmanager
def _default_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core unless configured. A stream fixes this count on first start."""
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS, cores(spark))
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS)


def start_upsert_sink(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str, every: str | None
) -> LiveJob:
    """Upsert each batch's updated aggregate rows into a stored table, matching on `keys`.

    Restarts are safe: Spark's state store holds the running totals, and a replayed batch yields the same rows.
    """
    table = StoredTable.open_or_create(
        aggregated_df.sparkSession, f"{folder}/table", aggregated_df.schema, keys
    )
    return start_foreach_batch(
        aggregated_df, lambda batch_df, _: table.append(batch_df), table, folder, every
    )
