"""Test that fingerprints give unbiased Jaccard similarity estimates, including for short texts."""

from collections import Counter
from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pipwise.llm.fingerprints import (
    FingerprintLayout,
    compare_with_predecessor,
    fingerprint_texts,
    estimate_jaccard,
    with_fingerprint,
)
from pipwise.llm.neighbours import with_predecessor
from pipwise.llm.shingles import GOLDEN_GAMMA, mix64, shingle_hashes
from tests.llm.corpus import (
    doc,
    make_docs_df,
    preserves_colliding_columns,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)


@pytest.mark.parametrize(
    "layout",
    [
        FingerprintLayout(),
        FingerprintLayout(bins=512, bits=1),
        FingerprintLayout(bins=200, bits=8),
    ],
)
def test_jaccard_estimate_is_accurate_and_unbiased(spark, layout):
    cases = [
        (size, overlap, seed)
        for size in (4, 40, 1200)
        for overlap in (0, size // 2, size)
        for seed in range(40)
    ]
    word_lists = [generate_text(str(case), 2 * case[0] + 4).split() for case in cases]
    left_texts = [
        " ".join(words[: size + 4]).encode()
        for words, (size, _, _) in zip(word_lists, cases)
    ]
    right_texts = [
        " ".join(words[size - overlap :][: size + 4]).encode()
        for words, (size, overlap, _) in zip(word_lists, cases)
    ]
    pairs = pa.table(
        {
            "one": fingerprint_texts(left_texts, layout),
            "other": fingerprint_texts(right_texts, layout),
        }
    )
    estimates = (
        spark.createDataFrame(pairs)
        .select(estimate_jaccard(F.col("one"), F.col("other"), layout))
        .collect()
    )
    errors = np.array(
        [
            row[0] - overlap / (2 * size - overlap)
            for row, (size, overlap, _) in zip(estimates, cases)
        ]
    )
    assert abs(errors).max() < 0.2
    assert abs(errors.reshape(-1, 40).mean(axis=1)).max() < 0.03


def test_fingerprint_depends_only_on_normalized_word_sequence(spark):
    texts = ["One two", " one\n\tTWO ", "two one"]
    rows = [*edge_case_rows(), *(doc(*pair) for pair in enumerate(texts))]
    result = with_fingerprint(
        with_colliding_columns(make_docs_df(spark, rows), "fingerprint")
    ).collect()
    assert (len(result), preserves_colliding_columns(result)) == (len(rows), True)
    for row in result:
        assert [row.fingerprint] == fingerprint_texts(
            [(row.text or "").encode()], FingerprintLayout()
        ).to_pylist()
    by_id = {row.doc_id: row.fingerprint for row in result}
    assert by_id[0] == by_id[1] != by_id[2] != by_id[9000] == by_id[9001] == by_id[9002]
    assert {len(fingerprint) for fingerprint in by_id.values()} == {16}
    assert with_fingerprint(make_docs_df(spark, [])).collect() == []


def reference_fingerprint(text):
    def hash_int(value):
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    min_hashes = {}
    for shingle in sorted(shingle_hashes([text])[0].tolist()):
        min_hashes.setdefault(shingle >> 56, shingle)
    for bin_id in range(256):
        probes = (
            hash_int((bin_id << 32 | attempt) + int(GOLDEN_GAMMA)) % 256
            for attempt in count()
        )
        source_bin = (
            bin_id
            if bin_id in min_hashes
            else next(probe for probe in probes if probe in min_hashes)
        )
        yield hash_int(min_hashes[source_bin] + bin_id * int(GOLDEN_GAMMA)) % 16


def test_fingerprints_match_reference_implementation():
    texts = [generate_text(n_words, n_words).encode() for n_words in (3, 12, 200, 3000)]
    for text, fingerprint in zip(
        texts, fingerprint_texts(texts, FingerprintLayout()).to_pylist()
    ):
        assert [
            word >> shift & 15 for word in fingerprint for shift in range(0, 64, 4)
        ] == list(reference_fingerprint(text))


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_compares_each_document_with_its_predecessor(request, session):
    input_rows = [
        doc(doc_id, generate_text(doc_id // 2, 60)) for doc_id in range(-100, 100)
    ] + edge_case_rows()
    docs = with_colliding_columns(
        make_docs_df(request.getfixturevalue(session), input_rows), "predecessor"
    )
    rows = compare_with_predecessor(docs).collect()
    ids = sorted(
        (row["doc_id"] for row in input_rows),
        key=lambda doc_id: (doc_id is not None, doc_id or 0),
    )
    assert Counter((row.doc_id, row.predecessor.doc_id) for row in rows) == Counter(
        zip(ids, [ids[-1], *ids])
    )
    assert all(
        (row.near_predecessor > 0.5) == row.doc_id % 2
        for row in rows
        if row.doc_id in range(-100, 100)
    )
    assert preserves_colliding_columns(rows)


def test_partitions_are_balanced_by_bytes_not_row_count(spark):
    docs = make_docs_df(
        spark,
        [doc(doc_id, "x" * (20_000 if doc_id < 100 else 10)) for doc_id in range(2000)],
    )
    partition_sizes = (
        with_predecessor(docs, ["doc_id"])
        .groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("text")))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 500_000


def test_rejects_layout_not_aligned_to_64_bit_words():
    with pytest.raises(ValueError):
        FingerprintLayout(bins=10, bits=4)
