"""Test that BPE encoding matches tiktoken and that decoding restores the input."""

import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pipwise.errors import InvalidDataError
from pipwise.llm import bpe, queries
from tests.helpers import explain_plan, sorted_tuples
from tests.llm.corpus import (
    make_docs_df,
    preserves_colliding_columns,
    edge_case_rows,
    with_colliding_columns,
)

VOCABULARY = queries.load_standard_vocabulary()
BYTES = {bytes([byte]): byte for byte in range(256)}


def library_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


ENCODE = library_encoder(VOCABULARY)


def encoded(texts, vocabulary=VOCABULARY):
    return bpe.encode_texts([text.encode() for text in texts], vocabulary).to_pylist()


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"])
            | st.sampled_from(" \n\x1c\x85'tsae1")
        )
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_texts(texts):
    assert encoded(texts) == list(map(ENCODE, texts))


def test_encoding_matches_tiktoken_for_varied_piece_lengths_and_special_tokens():
    rng = random.Random(0)
    lengths = [*range(1, 40), 127, 128, 129, 1023, 1024, 1025, 20_000]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "=-", "etaoin", " ")
        for length in lengths
    ]
    texts.append("<|endoftext|>")
    assert encoded(texts) == list(map(ENCODE, texts))


def test_merges_leftmost_pair_on_ties_and_skips_merges_for_whole_tokens():
    vocabulary = bpe.build_vocabulary(BYTES | {b"aa": 300, b"ab": 256, b"xyz": 257})
    texts = ["aaa", "aab", "xyz", "xyzx"]
    assert encoded(texts, vocabulary) == [
        [300, 97],
        [97, 256],
        [257],
        [120, 121, 122, 120],
    ]
    assert encoded(texts, vocabulary) == list(map(library_encoder(vocabulary), texts))
    with pytest.raises(InvalidDataError):
        bpe.build_vocabulary({b"a": 0})


def test_edge_case_rows_round_trip_and_are_encoded_once(spark):
    round_trip = bpe.round_trip(
        with_colliding_columns(make_docs_df(spark, edge_case_rows()), "token_ids"),
        VOCABULARY,
    )
    rows = round_trip.collect()
    assert (len(rows), preserves_colliding_columns(rows)) == (
        len(edge_case_rows()),
        True,
    )
    assert all(
        (row.token_ids, row.decoded)
        == (ENCODE(row.text or ""), (row.text or "").encode())
        for row in rows
    )
    assert (
        explain_plan(round_trip, "simple")
        .partition("Initial Plan")[0]
        .count("over_texts(")
        == 1
    )
    decoded_df = bpe.decode(
        bpe.encode(make_docs_df(spark, edge_case_rows()), VOCABULARY), VOCABULARY
    )
    assert sorted_tuples(decoded_df, "token_ids", "decoded") == sorted_tuples(
        round_trip, "token_ids", "decoded"
    )
    assert bpe.round_trip(make_docs_df(spark, []), VOCABULARY).collect() == []


def test_unknown_ids_decode_to_null(spark):
    ids = spark.sql(
        "VALUES (1, array(104, 195)), (2, array(104, 256)), (3, array(-1)), (4, NULL), (5, array(NULL))"
    )
    decoded_df = bpe.decode(ids.toDF("n", "token_ids"), bpe.build_vocabulary(BYTES))
    assert [text for _, text in sorted_tuples(decoded_df, "n", "decoded")] == [
        b"h\xc3",
        None,
        None,
        None,
        None,
    ]


def test_sample_document_digests_match_reference(spark, small_dir):
    def compute_digests(text):
        ids = ENCODE(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )

    expected = sorted(
        (row.doc_id, *compute_digests(row.text))
        for row in queries.documents(spark, small_dir).collect()
    )
    assert sorted_tuples(queries.token_digests(spark, small_dir)) == expected
