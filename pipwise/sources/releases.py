"""Atomic publishing of all outputs of a job run.

Each run writes to a new numbered directory and adds a completion marker last. Readers use the latest completed run.
As a result, a rerun replaces the previous outputs atomically, an interrupted run has no visible effect, and no run
deletes files.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipwise import filesystem
from pipwise.errors import MissingSourceError
from pipwise.runtime import repartition_for_write
from pipwise.sources.csv_tables import read_table, write_table

_PREFIX = "run-"
_STARTED = "_STARTED"
_FINISHED = "_FINISHED"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """The output directory of one run. `tables` holds the job's results by name, at full precision."""

    spark: SparkSession
    folder: str
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def location(self, name: str) -> str:
        """Return the path of the output `name`."""
        return f"{self.folder}/{name}"

    def note(self, name: str, df: DataFrame) -> DataFrame:
        """Register `df` in `tables` without writing it, and return it."""
        self.tables[name] = df
        return df

    def write(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[str] = (),
        hide: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table of any size as CSV, sorted by `order` and excluding the columns in `hide`. Return `df`."""
        # The partition ID acts as a salt, so rows with a skewed sort key can be spread across partitions.
        sorted_df = df.orderBy(*order, F.spark_partition_id()) if order else df
        write_table(sorted_df.drop(*hide), self.location(name))
        return self.note(name, df)

    def write_small(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[str] = (),
        hide: Sequence[str] = (),
        decimals: int | None = None,
    ) -> DataFrame:
        """Like `write`, but produce a single file. Use for aggregates whose size doesn't grow with the input."""
        coalesced_df = df.coalesce(1)
        write_table(
            (coalesced_df.sortWithinPartitions(*order) if order else coalesced_df).drop(
                *hide
            ),
            self.location(name),
            decimals,
        )
        return self.note(name, df)

    def write_parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame backed by the written files."""
        output_df = repartition_for_write(df, partition_by) if partition_by else df
        output_df.write.partitionBy(*partition_by).parquet(self.location(name))
        return self.note(
            name, self.spark.read.schema(df.schema).parquet(self.location(name))
        )

    def read(self, name: str, column_types: Mapping[str, str]) -> DataFrame:
        """Read the given columns from a CSV output."""
        return read_table(self.spark, self.location(name), column_types)


@contextmanager
def publish(spark: SparkSession, output: str) -> Iterator[Release]:
    """Create the next release under `output`. It becomes the latest only if the `with` block succeeds."""
    run_number = max(_run_numbers(spark, output), default=0) + 1
    release = Release(spark, _run_folder(output, run_number))
    filesystem.write_text_atomic(spark, release.location(_STARTED), "")
    yield release
    filesystem.write_text_atomic(spark, release.location(_FINISHED), "")
    logger.info("published %s", release.folder)


def get_latest_release(spark: SparkSession, output: str) -> Release:
    """Return the latest completed release under `output`."""
    for run_number in sorted(_run_numbers(spark, output), reverse=True):
        release = Release(spark, _run_folder(output, run_number))
        if filesystem.exists(spark, release.location(_FINISHED)):
            return release
    raise MissingSourceError(f"no finished run at {output}")


def list_superseded_runs(spark: SparkSession, output: str) -> list[str]:
    """List run directories older than the latest completed run. They can be archived once they have no readers."""
    run_dirs = [
        _run_folder(output, run_number)
        for run_number in sorted(_run_numbers(spark, output))
    ]
    return run_dirs[: run_dirs.index(get_latest_release(spark, output).folder)]


def _run_folder(output: str, run_number: int) -> str:
    return f"{output}/{_PREFIX}{run_number:06d}"


def _run_numbers(spark: SparkSession, output: str) -> list[int]:
    suffixes = (
        name.removeprefix(_PREFIX)
        for name in filesystem.list_names(spark, str(output), _PREFIX)
    )
    return [int(suffix) for suffix in suffixes if suffix.isdecimal()]
