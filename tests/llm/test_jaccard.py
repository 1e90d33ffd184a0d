"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from pipwise.llm import jaccard, linking, queries
from tests.helpers import assert_same_table, run_sql, sorted_tuples
from tests.llm.corpus import (
    classes,
    doc,
    make_docs_df,
    preserves_colliding_columns,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def reference_similar_pairs(texts, percent):
    sets = list(map(shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def near_duplicate_texts():
    """Generate clusters of edited copies near the threshold, a sliding-window chain, a shared passage and exact boundary cases."""
    rng, texts = random.Random(3), []
    for cluster, (size, n_copies) in enumerate(
        [(130, 70), (40, 25), (14, 12), (1500, 8)]
    ):
        for _ in range(n_copies):
            words = generate_text(cluster, size).split()[rng.randrange(size // 10) :]
            for _ in range(rng.randrange(2 + size // 40)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words))
    chain_words = generate_text("drift", 200).split()
    boundary_words = generate_text("edge", 104).split()
    texts += [" ".join(chain_words[start : start + 54]) for start in range(0, 140, 5)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(f'own{index}', 4 + index)}"
        for index in range(20)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    texts += ["One two", "one\tTWO", "one two two", "É", "é", "", None]
    rng.shuffle(texts)
    return texts


TEXTS = near_duplicate_texts()
ROWS = [doc(*pair) for pair in enumerate(TEXTS)]


def test_groups_match_brute_force(crowded):
    groups = classes(range(len(TEXTS)), reference_similar_pairs(TEXTS, 80))
    expected = [
        (doc_id, len(shingles(text)), groups[doc_id])
        for doc_id, text in enumerate(TEXTS)
    ]
    assert (
        sorted_tuples(jaccard.find_near_duplicate_groups(make_docs_df(crowded, ROWS)))
        == expected
    )


@pytest.mark.parametrize(("session", "percent"), [("spark", 80), ("crowded", 55)])
def test_pairs_match_brute_force(request, session, percent):
    sets = list(map(shingles, TEXTS))
    is_first = [
        sets.index(shingle_set) == doc_id for doc_id, shingle_set in enumerate(sets)
    ]
    expected = [
        (a, b, sets[a] == sets[b])
        for a, b in reference_similar_pairs(TEXTS, percent)
        if is_first[a]
    ]
    actual = sorted_tuples(
        jaccard.find_similar_pairs(
            make_docs_df(request.getfixturevalue(session), ROWS), percent
        )
    )
    assert actual == [
        (a, b, is_duplicate)
        for a, b, is_duplicate in expected
        if is_duplicate or is_first[b]
    ]


def test_sample_document_groups_match_reference_sql(spark, desk_dir):
    expected = run_sql(
        desk_dir, queries.sql_definition("near_duplicates"), ["documents"]
    )
    assert_same_table(queries.near_duplicates(spark, desk_dir).toArrow(), expected)


def test_keeps_one_document_per_group_and_verifies_no_more_pairs_than_members(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = linking.verified
    monkeypatch.setattr(
        linking,
        "verified",
        lambda *args: pair_counts.append(args[0].count()) or original_verify(*args),
    )
    cluster = [
        doc(doc_id, f"{generate_text('crowd', 100)} tail{doc_id}")
        for doc_id in [*range(5, 405), None]
    ]
    deduplicated = jaccard.drop_near_duplicates(
        with_colliding_columns(make_docs_df(spark, cluster + edge_case_rows()))
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [
        0,
        0,
        5,
        9000,
        9001,
        9002,
        9003,
        9004,
        9004,
        9005,
    ]
    assert preserves_colliding_columns(deduplicated)
    assert sum(pair_counts) <= len(cluster)


def test_null_ids_and_duplicate_rows_each_get_a_result(spark):
    rows = [
        doc(None, "a b"),
        doc(7, "a b"),
        doc(7, "a b"),
        doc(None, "c"),
        doc(8, None),
        doc(9, None),
    ]
    groups = sorted_tuples(
        jaccard.find_near_duplicate_groups(
            with_colliding_columns(make_docs_df(spark, rows), "component_id")
        )
    )
    assert groups == [
        (7, 1, 7),
        (7, 1, 7),
        (8, 0, 8),
        (9, 0, 9),
        (None, 1, 7),
        (None, 1, None),
    ]


def test_extends_prefix_while_cheaper_than_verification():
    frequencies = np.zeros(100)
    assert jaccard.choose_prefix(frequencies + 1, 80) == (
        20 + jaccard.MAX_REQUIRED_MATCHES,
        jaccard.MAX_REQUIRED_MATCHES,
    )
    assert jaccard.choose_prefix(np.where(np.arange(100) < 23, 1, 10_000), 80) == (
        23,
        3,
    )
    assert jaccard.choose_prefix(frequencies[:1], 80) == (1, 1)
    assert jaccard.choose_prefix(frequencies[:0], 80) == (0, 0)
