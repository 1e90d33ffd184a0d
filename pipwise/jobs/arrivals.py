"""Split rows into batches by arrival time for incremental loading."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from pipwise.functions.sql import all_of, literal

# Sorts before the offset of any batch.
INITIAL_OFFSET = [0, 0]

_ONE_MICROSECOND = timedelta(microseconds=1)


def compute_batch_end_times(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[datetime]:
    """Return the end times of up to `num_batches` equal intervals covering `arrival_col`, or [] for empty input."""
    min_time, max_time = df.selectExpr(
        f"min({arrival_col})", f"max({arrival_col})"
    ).collect()[0]
    if min_time is None:
        return []
    return sorted(
        {
            min_time + (max_time - min_time) * i // num_batches
            for i in range(1, num_batches + 1)
        }
    )


class Batch(NamedTuple):
    """The `rows` that arrived between `since` and `until` (inclusive), and the offset (`position`) to commit."""

    rows: DataFrame
    since: datetime | None
    until: datetime
    position: list[int]


def iter_pending_batches(
    df: DataFrame,
    offset: list[int] | None,
    num_batches: int = 1,
    until: datetime | None = None,
) -> Iterator[Batch]:
    """Yield the batches a table at `offset` has yet to load, split by `logged_at`. Yields nothing if no rows are new.

    More rows may have arrived with the last loaded timestamp, so every batch rereads that timestamp and the caller
    must avoid double counting. An offset consists of that timestamp and its row count.
    """
    since = (
        datetime.min + (offset[0] - 1) * _ONE_MICROSECOND
        if offset and offset > INITIAL_OFFSET
        else None
    )
    for end in compute_batch_end_times(
        _filter_by_logged_at(df, since, until), "logged_at", num_batches
    ):
        end_offset = [
            (end - datetime.min) // _ONE_MICROSECOND + 1,
            _filter_by_logged_at(df, end, end).count(),
        ]
        if offset is None or end_offset > offset:
            yield Batch(_filter_by_logged_at(df, since, end), since, end, end_offset)
        since = end


def _filter_by_logged_at(
    df: DataFrame, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter to an inclusive `logged_at` range. The predicate is pushed down to the scan."""
    bounds = {">=": since, "<=": until}
    return df.filter(
        all_of(
            f"logged_at {op} {literal(bound)}"
            for op, bound in bounds.items()
            if bound is not None
        )
    )
