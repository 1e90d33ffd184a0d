"""Tests for sanitization against reference regexes and counts. All names, addresses and numbers are fictitious."""

import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pipwise.llm import queries, sanitization
from pipwise.llm.personal_data import find_mentions
from pipwise.llm.sanitization import PrivacyRules, find_revealing_terms, sanitize
from tests.helpers import sorted_tuples
from tests.llm.corpus import (
    doc,
    make_docs_df,
    preserves_colliding_columns,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
COMMON_WORDS = "please write to or call the of in from and lives has today soon".split()


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def reference_pii_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def reference_disclosures(texts, rules):
    term_doc_freq = Counter()
    entity_doc_freq = Counter()
    cooccurrences = defaultdict(list)
    for text in texts:
        spans = reference_pii_spans(text)
        masked_text = "".join(
            " " if any(s <= pos < e for _, s, e in spans) else char
            for pos, char in enumerate(text)
        )
        terms = [
            (match[0].lower(), *match.span())
            for match in re.finditer(r"[^\W_]+", masked_text)
        ]
        term_doc_freq.update({term for term, _, _ in terms})
        entity_doc_freq.update({text[start:end] for _, start, end in spans})
        nearby_pairs = {
            (text[s:e], term)
            for _, s, e in spans
            for term, a, b in terms
            if max(s - a, b - e) <= rules.reach
        }
        for pair in nearby_pairs:
            cooccurrences[pair].append(text)
    max_scores = {}
    for (entity, term), pair_texts in cooccurrences.items():
        prior = entity_doc_freq[entity] / len(texts)
        score = math.log(len(pair_texts) / term_doc_freq[term] / prior) / -math.log(
            prior
        )
        if score >= rules.max_disclosure and (
            len(set(pair_texts)) >= rules.min_texts
            or len(pair_texts) == term_doc_freq[term]
        ):
            max_scores[term] = max(score, max_scores.get(term, 0))
    return max_scores


def filler(seed, words=12):
    return " ".join(random.Random(seed).choices(COMMON_WORDS, k=words))


def sanitize_in_corpus(spark, texts, rules=PrivacyRules()):
    """Return the given texts after sanitizing them in a corpus padded with PII-free documents."""
    docs_df = make_docs_df(
        spark,
        [doc(i, text) for i, text in enumerate([*texts, *map(filler, range(200))])],
    )
    rows = sorted_tuples(
        sanitize(docs_df, find_revealing_terms(docs_df, rules), rules),
        "doc_id",
        "sanitized_text",
        "text",
    )
    assert all(sanitized == original for _, sanitized, original in rows[len(texts) :])
    return [sanitized for _, sanitized, _ in rows[: len(texts)]]


TEXT_FRAGMENTS = [
    *"aZé@.-+ (07",
    "@b.c",
    "255",
    "256",
    "1.2",
    "4111 1111",
    "1111-1111",
    "55501",
]


@settings(max_examples=3000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_mentions_match_reference_patterns(text):
    assert [mention[:3] for mention in find_mentions(text)] == reference_pii_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "+1", " @a.b", "1.", "a@"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    assert find_mentions(f"{unit * 300_000}; x@y.zz 1")[0].kind == "email"
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    ("session", "rules"),
    [("spark", PrivacyRules()), ("crowded", PrivacyRules(0.55, 2, 25))],
)
def test_disclosures_and_spans_match_brute_force(request, monkeypatch, session, rules):
    monkeypatch.setattr(sanitization, "_STEP_CHARS", 40)
    monkeypatch.setattr(sanitization, "_MOST_CELLS", 64)
    rng = random.Random(1)

    def make_text(doc_id):
        person_id = rng.randrange(12)
        mention = rng.choice(
            [f"p{person_id}@example.org", f"10.0.0.{person_id}", "", ""]
        )
        name = f"Name{person_id * bool(mention or doc_id % 9 == 0)}"
        return f"{filler(doc_id)} {generate_text(doc_id, 2, 'east')}, {name} {mention}!"

    texts = [make_text(i) for i in range(300)]
    texts += texts[:20]
    docs_df = make_docs_df(
        request.getfixturevalue(session), [doc(i, text) for i, text in enumerate(texts)]
    )
    terms_df = find_revealing_terms(docs_df, rules)
    expected = reference_disclosures(texts, rules)
    assert dict(sorted_tuples(terms_df, "term", "disclosure")) == pytest.approx(
        expected
    )
    for row in sanitize(docs_df, terms_df, rules).collect():
        term_spans = [
            ("term", *match.span())
            for match in re.finditer(r"\w+", row.text)
            if match[0].lower() in expected
        ]
        assert [span[:3] for span in row.spans] == reference_pii_spans(
            row.text
        ) + term_spans


def test_redacts_name_linked_to_email_even_where_email_is_absent(spark):
    addresses = ["zq@example.org", "ZQ@Example.org"] * 5
    messages = [
        f"{filler(i)} write to Zorblat ({address})"
        for i, address in enumerate(addresses)
    ]
    sanitized = sanitize_in_corpus(
        spark, ["ZORBLAT lives in the \U0001fa81", *messages]
    )
    assert sanitized[:2] == [
        "<removed> lives in the \U0001fa81",
        f"{filler(0)} write to <removed> (<email>)",
    ]


def test_duplicates_of_single_cooccurrence_do_not_redact_term(spark):
    sanitized = sanitize_in_corpus(
        spark, ["the quokka lives", *["call the quokka from +1 (202) 555-0100"] * 30]
    )
    assert sanitized[:2] == ["the quokka lives", "call the quokka from <phone>"]


def test_replaces_terms_with_first_safe_generalization(spark):
    generalizations = {
        "zidovudine": "antiretroviral",
        "antiretroviral": "medicine",
        "aspirin": "medicine",
    }
    rules = PrivacyRules(protected={"diagnosis": r"\bHIV\b"}, broader=generalizations)
    patient_texts = [f"{filler(i)} has HIV and zidovudine from 90210" for i in range(5)]
    other_texts = [f"aspirin from {90300 + 7 * i}" for i in range(40)]
    sanitized = sanitize_in_corpus(spark, [*patient_texts, *other_texts], rules)
    assert (sanitized[0], sanitized[5:]) == (
        f"{filler(0)} has <diagnosis> and medicine from 90***",
        other_texts,
    )


def test_fully_redacts_overlapping_spans(spark):
    assert sanitize_in_corpus(spark, ["call +4222222222222 or to@10.0.0.1 soon"]) == [
        "call <phone> or <email> soon"
    ]


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_handles_edge_case_rows(request, session):
    pii_doc = doc(None, f"{filler(0, 100_000)} Quux 192.0.2.1")
    input_rows = [pii_doc, pii_doc, doc(1, filler(0, 999)), *edge_case_rows()]
    docs_df = with_colliding_columns(
        make_docs_df(request.getfixturevalue(session), input_rows), "spans", "term"
    )
    rows = sanitize(docs_df, find_revealing_terms(docs_df)).collect()
    assert (len(rows), preserves_colliding_columns(rows)) == (13, True)
    assert [row.sanitized_text for row in rows if row.spans] == [
        f"{filler(0, 100_000)} <removed> <ip>"
    ] * 2
    assert all(row.sanitized_text == row.text for row in rows if not row.spans)


def test_sample_documents_match_reference_patterns(spark, desk_dir):
    texts = dict(sorted_tuples(queries.documents(spark, desk_dir), "doc_id", "text"))
    rows = queries.sanitized_documents(spark, desk_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            [span[0] for span in spans].count(kind) for kind in PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.split(",term:")[0] == serialized_spans
    assert any("term:" in row.spans for row in rows)
