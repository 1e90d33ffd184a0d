"""Shared job utilities: input paths and report writing."""

from __future__ import annotations

from dataclasses import dataclass

from pipwise.operators.reporting import FACT_NUMBERS, FACT_ORDER, report_facts
from pipwise.sources import tables
from pipwise.sources.releases import Release

# Ranked tables are written in rank order, which makes the rank column itself redundant.
ORDER_BY_POSITION = {"order": ["position"], "hide": ["position"]}


@dataclass(frozen=True)
class Inputs:
    """Paths to the three sources. Each is a file or directory, in Parquet or CSV with a header row."""

    trades: str
    prices: str
    scenarios: str

    @classmethod
    def in_folder(cls, data_dir: str) -> Inputs:
        """Return the paths of the standard source tables in `data_dir`."""
        return cls(
            *(tables.location(data_dir, table) for table in tables.SOURCE_TABLES)
        )


def write_report(release: Release, grows: bool = False) -> None:
    """Write a report of the release's metrics in display order. Set `grows` if its size scales with the input."""
    write = release.write if grows else release.write_small
    write("report", report_facts(release.tables), order=FACT_ORDER, hide=FACT_NUMBERS)
