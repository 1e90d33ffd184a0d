"""Tests that source mixing meets each source's word budget exactly."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pipwise.llm import mixing, queries
from pipwise.llm.columns import hash_fraction
from pipwise.llm.ranges import prefix_sums
from tests.helpers import settings, sorted_tuples
from tests.llm.corpus import (
    doc,
    make_docs_df,
    preserves_colliding_columns,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
    words_of,
    write_documents,
)


def sum_by_source(rows, value_fn):
    sums = Counter()
    for row in rows:
        sums[row["source"]] += value_fn(row)
    return sums


def test_prefix_sums_match_sequential_scan_and_split_skewed_group(crowded):
    df = crowded.range(3000).selectExpr("id", "IF(id % 2 = 0, NULL, id % 7) AS g")
    df = df.withColumn("u", hash_fraction(1, "id"))
    sums_df = prefix_sums(df, "sums", F.col("g"), F.col("u"), F.col("id")).rows
    with settings(crowded, {"spark.sql.adaptive.enabled": "false"}):
        rows = sorted(
            sums_df.withColumn("task", F.spark_partition_id()).collect(),
            key=lambda row: row.u,
        )
    running_totals = Counter()
    for row in rows:
        assert row.sums.before == running_totals[row.g]
        running_totals[row.g] += row.id
    assert all(row.sums.total == running_totals[row.g] for row in rows)
    assert max(Counter(row.task for row in rows if row.g is None).values()) < 500


def test_redistributes_excess_until_no_source_exceeds_max_epochs(spark):
    sources_df = spark.sql(
        "VALUES (10, 5D), (90, 2D), (900, 1D), (0, 5D), (0, 0D)"
    ).toDF("source_size", "weight")
    targets = sorted_tuples(
        mixing.compute_source_targets(sources_df), "source_size", "target"
    )
    assert targets == [(0, 0), (0, 0), (10, 30), (90, 270), (900, 700)]
    assert sorted_tuples(
        mixing.compute_source_targets(sources_df, share=9, max_epochs=2), "target"
    )[2:] == [(20,), (180,), (1800,)]


def test_weights_cycle_over_sources_in_code_point_order(spark, tmp_path):
    sources = ["B", "a", "Ａ", "\U0001fa81", None]
    rows = [doc(i, generate_text(i, 10), sources[i % 5]) for i in range(75)]
    plan_rows = queries.source_mix(spark, write_documents(tmp_path, rows)).collect()
    assert sum_by_source(plan_rows, lambda row: row.taken) == dict(
        zip(sources, [250, 100, 50, 250, 100])
    )


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_mix_meets_each_source_budget_exactly(request, spark, session):
    rows = [
        doc(i, generate_text(i, 5 + i), "abc"[i % 3]) for i in range(60)
    ] + edge_case_rows()
    rows += [doc(70, generate_text(70, 7), "d")] * 9
    weights = mixing.named_weights({"a": 15, "b": 40, "d": 1, None: 9})
    plan_df = mixing.plan_mix(
        with_colliding_columns(
            make_docs_df(request.getfixturevalue(session), rows), "size", "epoch"
        ),
        weights,
        0.1,
    )
    plan_rows = plan_df.collect()
    mixed_rows = mixing.apply_mix_plan(plan_df).collect()
    budgets = Counter({row.source: round(row.target) for row in plan_rows})
    assert (
        len(plan_rows),
        preserves_colliding_columns(mixed_rows),
        budgets["c"],
        budgets[None],
    ) == (len(rows), True, 0, 75)
    assert sum(budgets.values()) == pytest.approx(
        0.1 * sum(len(words_of(row["text"])) for row in rows), abs=2
    )
    assert (
        sum_by_source(plan_rows, lambda row: row.taken)
        == budgets
        == sum_by_source(mixed_rows, lambda row: len(words_of(row.text)))
    )
    assert all(
        row.size * (row.target // row.source_size) <= row.taken <= 3 * row.size
        for row in plan_rows
    )
    assert (
        max(
            sum_by_source(
                mixed_rows, lambda row: len(words_of(row.text)) < row.size
            ).values()
        )
        == 1
    )
    assert all(
        any((input_row["text"] or "").startswith(row.text) for input_row in rows)
        for row in mixed_rows
    )
    reordered_plan_df = mixing.plan_mix(
        make_docs_df(spark, reversed(rows), partitions=5), weights, 0.1
    )
    assert sorted_tuples(reordered_plan_df, "doc_id", "taken") == sorted_tuples(
        plan_df, "doc_id", "taken"
    )


def test_plan_matches_sequential_allocation_per_source(spark):
    docs_df = make_docs_df(
        spark, [doc(i, generate_text(i, i % 17), "aabc"[i % 4]) for i in range(1500)]
    )
    plan_df = mixing.plan_mix(docs_df, mixing.cyclic_weights([1, 5, 2]))
    rows = plan_df.orderBy(hash_fraction(0, "doc_id", "text")).collect()
    remaining_budgets = {row.source: round(row.target) for row in rows}
    expected = Counter()
    for row in rows * 3:
        expected[row.doc_id] += (
            num_words := min(row.size, remaining_budgets[row.source])
        )
        remaining_budgets[row.source] -= num_words
    assert all(row.taken == expected[row.doc_id] for row in rows)


def test_sorts_only_ranges_containing_a_budget_cutoff(spark, monkeypatch):
    row_counts = []
    original_sum_within_ranges = mixing.sum_within_ranges

    def spy_sum_within_ranges(df, *args):
        row_counts.append(df.count())
        return original_sum_within_ranges(df, *args)

    monkeypatch.setattr(mixing, "sum_within_ranges", spy_sum_within_ranges)
    docs_df = make_docs_df(
        spark, [doc(i, "three short words", "ab"[i % 2]) for i in range(2000)]
    )
    mixing.plan_mix(docs_df, mixing.cyclic_weights([4, 3]))
    assert 0 < row_counts[0] < 80


@pytest.mark.parametrize("rows", [[], [doc(1, None), doc(2, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    plan_df = mixing.plan_mix(make_docs_df(spark, rows), mixing.cyclic_weights([1]))
    assert sorted_tuples(plan_df, "target", "taken") == [(0, 0)] * len(rows)
    assert mixing.apply_mix_plan(plan_df).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        mixing.cyclic_weights([1, -1])
