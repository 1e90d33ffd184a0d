"""Test token alignment against a reference that runs both tokenizers on whole texts and enumerates every link."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tokenizers

from pipwise.llm import alignment, queries, token_pairs
from tests.helpers import single_row, sorted_tuples
from tests.llm.corpus import (
    doc,
    make_docs_df,
    preserves_colliding_columns,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
    write_documents,
)

PIECES = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\x00",
    "'s",
    "'",
    "the",
]
PIECES += [
    "é",
    "ß",
    "à",
    "日本",
    "\U0001fa81",
    "12345",
    ".",
    "...",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "<unk>",
    "�",
]


@cache
def libraries():
    tokenizer_pair = queries.load_standard_tokenizers()
    a_tokenizer = tokenizers.Tokenizer.from_str(tokenizer_pair.byte_level)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, sentencepiece.SentencePieceProcessor(
        model_proto=tokenizer_pair.sentence_piece
    )


def reference_groups(text):
    if not text:
        return []
    a_tokenizer, b_tokenizer = libraries()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)
    pieces = [b_tokenizer.id_to_piece(n).replace("▁", " ") for n in b_ids]
    b_bytes = [
        bytes([int(piece[1:-1], 16)]) if b_tokenizer.is_byte(n) else piece.encode()
        for n, piece in zip(b_ids, pieces)
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    a_ends = {
        end: count
        for count, end in enumerate(
            accumulate((len(a_tokenizer.id_to_token(n)) for n in a_ids), initial=0)
        )
    }
    b_ends = {
        end: count for count, end in enumerate(accumulate(map(len, b_bytes), initial=0))
    }
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    return [
        (a_ids[a_ends[s] : a_ends[e]], b_ids[b_ends[s] : b_ends[e]])
        for s, e in zip(boundaries, boundaries[1:])
    ]


def reference_report(rows):
    groups = [reference_groups(row["text"]) for row in rows]
    links = [
        [(x, y) for a, b in doc_groups for x in a for y in b] for doc_groups in groups
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    for (x, _), count in counts.items():
        max_counts[x] = max(max_counts[x], count)
    for row, doc_groups, doc_links in zip(rows, groups, links):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in doc_groups
        )
        yield (
            row["doc_id"],
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            len(doc_links),
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_links),
            sum(counts[pair] for pair in doc_links),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


def edge_case_texts():
    rng = random.Random(0)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(1, 25))) for _ in range(400)]
    return [
        *texts,
        " ",
        "a ",
        "one▁two",
        "a ▁ b",
        "=" * 3000,
        "a" * 2001,
        "0" * 999,
        generate_text(1, 300, "east"),
    ]


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_report_matches_brute_force(request, session, tmp_path):
    rows = [
        doc(doc_id, text) for doc_id, text in enumerate(edge_case_texts())
    ] + edge_case_rows()
    actual = queries.token_alignments(
        request.getfixturevalue(session), write_documents(tmp_path, rows)
    )
    assert Counter(sorted_tuples(actual)) == Counter(reference_report(rows))
    assert [dtype for _, dtype in actual.dtypes] == ["bigint"] * 7 + ["string"]


def test_report_is_independent_of_batch_and_cache_sizes(spark, monkeypatch, tmp_path):
    sizes = {
        "_STEP_WORDS": 7,
        "_LANE_WORDS": 2,
        "_STEP_ITEMS": 50,
        "_PLAIN_LINKS": 2,
        "_TALLY_PAIRS": 9,
    }
    for name, value in sizes.items():
        monkeypatch.setattr(alignment, name, value)
    monkeypatch.setattr(token_pairs, "_REMEMBERED_BYTES", 100)
    rows = [doc(doc_id, text) for doc_id, text in enumerate(edge_case_texts()[300:])]
    actual = queries.token_alignments(spark, write_documents(tmp_path, rows))
    assert Counter(sorted_tuples(actual)) == Counter(reference_report(rows))


def test_unpacks_groups_and_preserves_other_columns(spark):
    docs = with_colliding_columns(
        make_docs_df(spark, [doc(1, "Tokenization differs"), *edge_case_rows()]),
        "groups",
        "n_a",
        "_fields",
    )
    rows = alignment.with_token_groups(
        alignment.align_tokens(docs, queries.load_standard_tokenizers())
    ).collect()
    assert (len(rows), preserves_colliding_columns(rows)) == (11, True)
    assert all(
        [tuple(group) for group in row.groups] == reference_groups(row.text)
        for row in rows
    )


def test_lockstep_merge_advances_each_lane_until_exhausted():
    a_ends = np.array([2, 3, 5, 9])
    b_ends = np.array([1, 2, 4, 5, 9])
    steps = alignment.merge_in_lockstep(
        a_ends, b_ends, np.array([0, 1, 1, 4]), np.array([0, 2, 2, 5])
    )
    assert [groups.T.tolist() for groups in steps] == [
        [],
        [[0, 0, 1, 2]],
        [[1, 2, 3, 4]],
        [[3, 4, 4, 5]],
    ]


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_unseen_token_pairs_have_zero_support(request, session):
    spark = request.getfixturevalue(session)
    tokenizer_pair = queries.load_standard_tokenizers()
    counts = alignment.count_links(
        alignment.align_tokens(
            make_docs_df(spark, [doc(1, "the"), doc(2, "the the")]), tokenizer_pair
        )
    )
    support_df = alignment.with_link_support(
        alignment.align_tokens(
            make_docs_df(spark, [doc(3, "the end the")]), tokenizer_pair
        ),
        counts,
    )
    assert single_row(support_df.select(*alignment.SUPPORT_COLUMNS)) == {
        "n_links": 3,
        "n_best": 2,
        "count_sum": 4,
    }
