"""Test collocation mining against brute-force phrase counts and the reference SQL."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pipwise.llm import queries, word_windows
from pipwise.llm.collocations import (
    PhraseRules,
    cohesion_score,
    mine_collocations,
    count_phrases,
)
from tests.helpers import assert_same_table, explain_plan, run_sql, sorted_tuples
from tests.llm.corpus import doc, make_docs_df, edge_case_rows, with_colliding_columns

WORDS = [
    "new",
    "New",
    "york",
    "city",
    "É",
    "é",
    "￮",
    "\U0001fa81",
    "x656E",
    "a\xa0b",
    "\x00",
    *"bcdefghijk",
]
SEPARATORS = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", "?!"]


def corpus():
    rng = random.Random(0)

    def make_text():
        words = rng.choices(
            [*WORDS, "san jose", "rio de janeiro"],
            range(len(WORDS) + 2, 0, -1),
            k=rng.randrange(90),
        )
        return "".join(word + rng.choice(SEPARATORS) for word in words)

    rows = [
        doc(n, make_text(), lang=rng.choice(["en", "en", "und", None, "", "two words"]))
        for n in range(300)
    ]
    return [*rows, doc(300, "la " * 500, lang="song"), *edge_case_rows()]


def reference_counts(rows, max_words):
    counts = Counter()
    for row in rows:
        lang = "und" if row["lang"] is None else row["lang"]
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (row["text"] or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            for start in range(len(words)):
                counts.update(
                    (lang, words[start:end])
                    for end in range(start, min(start + max_words, len(words)) + 1)
                )
    return counts


def reference_collocations(rows, rules):
    counts = reference_counts(rows, rules.max_words)
    by_lang = {}
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= rules.min_count
    }
    max_superphrase_counts = Counter()
    for (lang, words), count in candidates.items():
        for subphrase in {
            words[start:end]
            for start in range(len(words))
            for end in range(len(words) + 1)
        } - {words}:
            max_superphrase_counts[lang, subphrase] = max(
                max_superphrase_counts[lang, subphrase], count
            )
    for (lang, words), count in candidates.items():
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * count * count // (x * y), split, x, y)
            for split, (x, y) in enumerate(split_counts)
        )
        if 100 * max_superphrase_counts[lang, words] < rules.fragment_percent * count:
            by_lang.setdefault(lang, []).append(
                (" ".join(words), count, left, right, counts[lang, ()], score)
            )
    for lang, phrases in by_lang.items():
        phrases.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(phrases[: rules.top], start=1)
        )


@pytest.mark.parametrize(
    ("session", "rules"),
    [
        ("spark", PhraseRules()),
        ("crowded", PhraseRules(5, 2, 80, 40)),
        ("spark", PhraseRules(2, 1, 50, 300)),
    ],
)
def test_collocations_match_brute_force(request, session, rules):
    docs = with_colliding_columns(
        make_docs_df(request.getfixturevalue(session), corpus()),
        "phrase",
        "count",
        "group",
        "n",
    )
    assert sorted_tuples(mine_collocations(docs, rules)) == sorted(
        reference_collocations(corpus(), rules)
    )


@pytest.mark.parametrize("hot_prefixes", [0, 300, 10**6])
def test_counts_are_independent_of_hot_prefix_limit_and_batch_size(
    spark, monkeypatch, hot_prefixes
):
    monkeypatch.setattr(word_windows, "_MOST_HOT_PREFIXES", hot_prefixes)
    monkeypatch.setattr(word_windows, "_STEP_WORDS", 211)
    monkeypatch.setattr(word_windows, "_SAMPLE_SHARE", 0.5)
    monkeypatch.setattr(word_windows, "_HOT_SHARE", 1e-5)
    counts = count_phrases(make_docs_df(spark, corpus()), 3, 4)
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in reference_counts(corpus(), 3).items()
    ]
    assert sorted_tuples(counts) == sorted(row for row in expected if row[-1] >= 4)
    assert "Expand" in explain_plan(counts)


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15 + 1
    left_count = 10**15 + 2
    right_count = 10**15 + 1
    assert (
        spark.range(1)
        .select(cohesion_score(*map(F.lit, (phrase_count, left_count, right_count))))
        .first()[0]
        == 999_999
    )


def test_sample_document_collocations_match_reference_sql(spark, desk_dir):
    expected = run_sql(
        desk_dir, queries.sql_definition("top_collocations"), ["documents"]
    )
    assert expected.num_rows > 1000
    assert_same_table(queries.top_collocations(spark, desk_dir).toArrow(), expected)
