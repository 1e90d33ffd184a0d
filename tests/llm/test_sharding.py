"""Tests that shards are evenly sized and each preserves the source distribution."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pipwise.llm import queries
from pipwise.llm.columns import hash_fraction
from pipwise.llm.sharding import assign_shards, write_shards
from tests.helpers import sorted_tuples
from tests.llm.corpus import (
    doc,
    make_docs_df,
    preserves_colliding_columns,
    edge_case_rows,
    with_colliding_columns,
    write_documents,
)

SOURCES = ["hot"] * 400 + ["mid"] * 131 + [None] * 57 + ["rare"] * 15
ROWS = [
    doc(i, f"text {i % 50}", source) for i, source in enumerate(SOURCES)
] + edge_case_rows()


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_each_shard_matches_source_distribution(request, session):
    rows = assign_shards(
        with_colliding_columns(
            make_docs_df(request.getfixturevalue(session), ROWS), "slot"
        ),
        7,
    ).collect()
    assert (len(rows), preserves_colliding_columns(rows)) == (len(ROWS), True)
    source_counts = Counter(row.source for row in rows)
    for shard in range(7):
        shard_rows = [row for row in rows if row.shard == shard]
        assert len(shard_rows) in (87, 88)
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert all(
            abs(sum(row.source == name for row in shard_rows) - count / 7) < 2.5
            for name, count in source_counts.items()
        )


def test_assignments_match_global_sort_by_fractional_rank(spark):
    hash_cols = {
        "draw": hash_fraction(0, "doc_id", "text"),
        "phase": hash_fraction(0, "source"),
    }
    rows = (
        assign_shards(make_docs_df(spark, ROWS[: len(SOURCES)]), 3)
        .withColumns(hash_cols)
        .orderBy("draw")
        .collect()
    )
    running_counts, fractional_ranks = Counter(), {}
    for row in rows:
        fractional_ranks[row.doc_id] = (
            running_counts[row.source] + row.phase
        ) / SOURCES.count(row.source)
        running_counts[row.source] += 1
    assignments = [
        (row.shard, row.slot)
        for row in sorted(rows, key=lambda row: fractional_ranks[row.doc_id])
    ]
    assert assignments == [
        divmod(position, len(rows) // 3) for position in range(len(rows))
    ]


def test_assignments_depend_on_seed_but_not_partitioning(spark):
    def get_assignments(partitions, seed):
        return sorted_tuples(
            assign_shards(make_docs_df(spark, ROWS, partitions), 4, seed=seed),
            "doc_id",
            "shard",
            "slot",
        )

    assert (
        get_assignments(1, seed=0)
        == get_assignments(5, seed=0)
        != get_assignments(5, seed=1)
    )


@pytest.mark.parametrize(
    "rows", [[], [doc(1, None), doc(2, "é")]], ids=["empty", "fewer rows than shards"]
)
def test_handles_empty_and_small_tables(spark, tmp_path, rows):
    assignments_df = queries.shard_assignments(spark, write_documents(tmp_path, rows))
    assert (
        sorted_tuples(assignments_df, "size", "text_crc32", "slot")
        == [(1, 0, 0), (3, 235179326, 0)][: len(rows)]
    )


def test_writes_part_files_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_docs_df(spark, ROWS[:90]), 2),
        str(tmp_path / "out"),
        rows_per_file=20,
    )
    files = sorted((tmp_path / "out" / "shard=1").rglob("*.parquet"))
    assert len(files) == 3
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(45))


def test_write_preserves_input_column_named_part(spark, tmp_path):
    write_shards(
        assign_shards(
            make_docs_df(spark, ROWS[:4]).withColumn("Part", F.lit("given")), 2
        ),
        str(tmp_path / "out"),
    )
    assert (
        sorted_tuples(spark.read.parquet(str(tmp_path / "out")), "Part", "part_")
        == [("given", 0)] * 4
    )
