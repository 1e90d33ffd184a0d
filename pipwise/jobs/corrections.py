"""Persist the trade book and merge corrections into it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pipwise.jobs.arrivals import INITIAL_OFFSET, iter_pending_batches
from pipwise.operators.versions import TRADE_KEY, latest_corrections, init_trade_book
from pipwise.sources.stored import StoredTable


def get_or_create_book(trade_log: DataFrame, location: str) -> StoredTable:
    """Return the trade book at `location`. The first call loads `trade_log` into it; later calls skip the load."""
    initial_rows = init_trade_book(trade_log)
    book = StoredTable.open_or_create(
        trade_log.sparkSession,
        location,
        initial_rows.schema,
        TRADE_KEY,
        version="correction_id",
    )
    book.append(initial_rows, INITIAL_OFFSET)
    return book


def merge_corrections(book: StoredTable, corrections: DataFrame) -> None:
    """Upsert one batch, writing one row per corrected trade. Batches can be replayed or applied out of order."""
    book.append(latest_corrections(corrections))


def merge_pending_corrections(
    book: StoredTable, corrections: DataFrame, num_batches: int = 1
) -> None:
    """Merge newly logged corrections in `num_batches` batches by arrival time. A restart skips committed batches.

    A late-arriving correction with an earlier `logged_at` is not picked up; apply it with `merge_corrections`.
    """
    for batch in iter_pending_batches(corrections, book.position, num_batches):
        book.append(latest_corrections(batch.rows), batch.position)
