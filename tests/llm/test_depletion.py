"""Test detection of documents depleted by line deduplication against a direct comparison with each candidate original."""

import random

import pytest

from pipwise.llm import depletion
from tests.helpers import sorted_tuples
from tests.llm.corpus import (
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)
from tests.llm.test_jaccard import shingles

CLEANED_SCHEMA = "doc_id long, text string, clean_text string, n_lines long, removed_lines array<struct<first_doc_id long>>"


def make_cleaned_doc(doc_id, text, first_doc_ids=()):
    """Build a cleaned row with one leading line removed per id in `first_doc_ids`, where that line first appeared."""
    lines = [] if text is None else text.split("\n")
    return (
        doc_id,
        text,
        text and "\n".join(lines[len(first_doc_ids) :]),
        len(lines),
        [(first_id,) for first_id in first_doc_ids],
    )


def jaccard_similarity(left, right):
    return len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_original_ids_match_brute_force_around_threshold(request, session):
    rng = random.Random(0)
    heading = f"{generate_text('menu', 4)}\n{generate_text('title', 6)}"

    def make_edited_text(n_edits):
        words = generate_text("body", 300).split()
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = f"edit{index}"
        return f"{heading}\n{' '.join(words)}"

    original = make_edited_text(0)
    copies = {doc_id: make_edited_text(1 + doc_id % 14) for doc_id in range(2, 86)}
    rows = [
        make_cleaned_doc(0, generate_text("menu", 4)),
        make_cleaned_doc(1, original, [0]),
    ]
    rows += [make_cleaned_doc(doc_id, text, [0, 1]) for doc_id, text in copies.items()]
    actual = depletion.with_original_ids(
        request.getfixturevalue(session)
        .createDataFrame(rows, CLEANED_SCHEMA)
        .coalesce(2)
    )
    expected = [
        (doc_id, 1)
        for doc_id, text in copies.items()
        if jaccard_similarity(text, original) >= 0.8
    ]
    assert 20 < len(expected) < 60
    assert (
        sorted_tuples(actual.dropna(subset="remains_of"), "doc_id", "remains_of")
        == expected
    )


def test_drop_depleted_handles_edge_cases_and_ties(spark):
    long_text = f"{generate_text('title', 6)}\n{generate_text('body', 30_000)}"
    rows_to_keep = [
        make_cleaned_doc(1, long_text),
        make_cleaned_doc(2, None),
        make_cleaned_doc(3, ""),
        make_cleaned_doc(4, "1234567\n89", [1]),
        make_cleaned_doc(
            5, f"{generate_text('title', 6)}\n{generate_text('own', 40)}", [None]
        ),
        make_cleaned_doc(
            6, f"{generate_text('refrain', 6)}\n{generate_text('song', 40)}", [6]
        ),
    ]
    near_duplicate = make_cleaned_doc(7, f"{long_text} more", [1])
    rows_to_drop = [
        near_duplicate,
        near_duplicate,
        make_cleaned_doc(None, f"{long_text} else", [1]),
        make_cleaned_doc(8, "12345678\n9", [1]),
        make_cleaned_doc(9, "gone", [1]),
    ]
    docs = with_colliding_columns(
        spark.createDataFrame(rows_to_keep + rows_to_drop, CLEANED_SCHEMA).coalesce(2),
        "original_id",
        "original",
        "fingerprint",
    )
    actual = depletion.drop_depleted(docs).collect()
    assert sorted(row.doc_id for row in actual) == [1, 2, 3, 4, 5, 6]
    assert (
        preserves_colliding_columns(actual) and list(actual[0].asDict()) == docs.columns
    )
