"""Data quality audits on the raw text of delivered files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pipwise.functions.cells import missing_marker_to_null
from pipwise.functions.sql import aggregate, aggregate_and_unpivot, literal
from pipwise.operators import quality
from pipwise.operators.cleaning import coerce_types
from pipwise.plans.joins import join_aggregates
from pipwise.schemas import DATASETS, Dataset
from pipwise.sources.deliveries import Delivery, missing_headers_expr


def _missing_headers_by_dataset(datasets: Sequence[Dataset]) -> str:
    """Build a SQL expression listing the headers a file is missing for its dataset, or null for an unknown dataset."""
    cases = " ".join(
        f"WHEN {literal(dataset.name)} THEN {missing_headers_expr(dataset)}"
        for dataset in datasets
    )
    return f"CASE dataset_name {cases} END"


def missing_headers(
    delivery: Delivery, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Return one row per file and missing required column. An empty file reports every required column."""
    missing_expr = f"explode({_missing_headers_by_dataset(datasets)}) AS missing_column"
    return delivery.files.selectExpr(
        "file_id", "dataset_name", "file_name", missing_expr
    )


def cell_violations(
    delivery: Delivery, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Count missing and malformed values per dataset and checked column, in one scan of files with complete headers."""
    fields = {
        f"{dataset.name}_{field.name}": (dataset.name, field)
        for dataset in datasets
        for field in dataset.fields
        if field.name in dataset.checked
    }
    complete_files = delivery.where(
        f"size({_missing_headers_by_dataset(datasets)}) = 0"
    )
    records = complete_files.text_columns(
        {name: field.header for name, (_, field) in fields.items()}, ["dataset_name"]
    )
    typed_df = coerce_types(
        records, {name: field.dtype for name, (_, field) in fields.items()}
    )
    metric_rows = (
        {"dataset_name": literal(dataset), "column_name": literal(field.header)}
        | quality.cell_counts(name, f"dataset_name = {literal(dataset)}")
        for name, (dataset, field) in fields.items()
    )
    return aggregate_and_unpivot(typed_df, [], metric_rows)


def file_profiles(
    delivery: Delivery, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Profile each file: count its rows, columns, missing values and duplicate rows, and validate its header."""
    records = delivery.records({"width": "size(header)"}).selectExpr(
        "file_id",
        f"transform(sequence(0, width - 1), index -> {missing_marker_to_null('get(cells, index)')}) AS cells",
    )
    # Cells never contain line breaks, so a newline is a safe delimiter for duplicate detection.
    serialized_df = records.selectExpr(
        "file_id",
        r"array_join(cells, '\n', '') AS line",
        "size(cells) - size(array_compact(cells)) AS gaps",
    )
    counts = aggregate(
        quality.count_row_occurrences(
            serialized_df, {"file_id": "file_id", "gaps": "gaps"}
        ),
        ["file_id"],
        {
            "row_count": "sum(_copies)",
            "missing_values": "sum(_copies * gaps)",
            "duplicate_rows": "sum(_copies - 1)",
        },
    )
    file_metadata = delivery.files.selectExpr(
        "file_id",
        "dataset_name",
        "file_name",
        "size(header) AS column_count",
        f"{quality.status_expr(f'size({_missing_headers_by_dataset(datasets)}) = 0')} AS validation_status",
    )
    return join_aggregates([file_metadata, counts], ["file_id"]).selectExpr(
        "file_id",
        "dataset_name",
        "file_name",
        "coalesce(row_count, 0) AS row_count",
        "column_count",
        "coalesce(missing_values, 0) AS missing_values",
        "coalesce(duplicate_rows, 0) AS duplicate_rows",
        "validation_status",
    )
