"""Redact PII and the terms from which it could be inferred (Sánchez and Batet, 2016).

An entity c, such as an email address, has information content -log p(c). A term t that tends to co-occur with it, such
as its owner's name, discloses log p(c | t) / p(c) of that: their pointwise mutual information. All probabilities are
relative document frequencies. A term that discloses too much is replaced by its most specific safe generalization, or
removed if there is none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import compress

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pipwise.functions.sql import unique_column_name
from pipwise.llm.batches import (
    count_buckets,
    decoded,
    limit_arrow_batch_size,
    iter_utf8_chunks,
    make_text_udf,
)
from pipwise.llm.columns import join_results
from pipwise.llm.personal_data import Mention, find_mentions
from pipwise.plans.joins import join_lookup
from pipwise.runtime import checkpoint, staging

TERM_KIND = "term"
REMOVED = "<removed>"

_TERM = regex.compile(r"[\p{L}\p{M}\p{N}]++")
_TERM_BOUNDARY = regex.compile(r"[^\p{L}\p{M}\p{N}]|\Z")
_STEP_CHARS = 2**18

# Longer numbers are treated as identifiers: their leading digits carry no meaning, so they are not generalized.
_MAX_DIGITS = 10

# A task flushes its partial counts once it has buffered more than this many terms.
_MAX_BUFFERED_TERMS = 2**19

# Before any shuffle, terms are prefiltered by a single-hash Bloom filter with this many slots per revealing term.
_FILTER_SLOTS_PER_TERM = 2**10
_MOST_CELLS = 2**23

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "replacement": pa.string(),
    }
)
_SANITIZED_TYPE = pa.struct(
    {"spans": pa.list_(_SPAN_TYPE), "sanitized_text": pa.string()}
)
_COOCCURRENCE_TYPE = pa.struct({"entity": pa.int64(), "terms": pa.list_(pa.string())})


@dataclass(frozen=True)
class PrivacyRules:
    """Configuration for which entities are protected and how much a term may disclose about them.

    Entities are those detected by `personal_data`, plus matches of the `protected` patterns, keyed by kind. A term is a
    lowercased run of letters and digits outside any entity. It co-occurs with an entity in each document where it
    appears within `reach` characters of it.

    A term reveals an entity if it discloses at least `max_disclosure` of its information content. To rule out chance,
    they must also co-occur in at least `min_texts` distinct texts, unless the term never occurs without the entity.

    `broader` maps terms to more general ones, which may have entries of their own. A number with no entry is
    generalized by progressively masking its trailing digits.
    """

    max_disclosure: float = 0.9
    min_texts: int = 3
    reach: int = 60
    protected: Mapping[str, str] = field(default_factory=dict)
    broader: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not 0 < self.max_disclosure <= 1 or self.reach < 0:
            raise ValueError(
                "max_disclosure must be above 0 and at most 1, and reach not negative"
            )

    def mentions(self, text: str) -> list[Mention]:
        """Return the protected entities in `text`, ordered by kind and then by start offset."""
        matches = (
            (kind, match)
            for kind, pattern in self.protected.items()
            for match in regex.finditer(pattern, text)
        )
        return find_mentions(text) + [
            Mention(kind, *hit.span(), hit[0].lower())
            for kind, hit in matches
            if hit[0]
        ]

    def generalizations(self, term: str) -> list[str]:
        """Return the candidate replacements for `term`, most specific first."""
        if term not in self.broader and term.isdecimal() and len(term) <= _MAX_DIGITS:
            return [
                term[:prefix_len].ljust(len(term), "*")
                for prefix_len in range(len(term) - 1, 0, -1)
            ]
        hierarchy = [term]
        while (parent := self.broader.get(hierarchy[-1])) and parent not in hierarchy:
            hierarchy.append(parent)
        return hierarchy[1:]


def find_revealing_terms(
    docs: DataFrame, rules: PrivacyRules = PrivacyRules()
) -> DataFrame:
    """Return each `term` that reveals an entity, with its maximum `disclosure` and its `replacement`.

    A generalization is scored as a term that occurs wherever any of its more specific terms does. Every row counts as a
    document, including duplicates and rows with null text. An entity present in all documents has zero information
    content, so no term reveals it. Entities are shuffled only as hashes. Runs eagerly.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    cooccurrence_udf = make_text_udf(
        spark,
        lambda chunk: _find_cooccurrences(chunk, rules),
        from_arrow_type(pa.list_(_COOCCURRENCE_TYPE)),
    )
    with staging(spark, "disclosure") as stage:
        hashed = texts.select(F.xxhash64("text").alias("text_hash"), "text")
        cooccurrences = stage(
            hashed.select("text_hash", F.inline(cooccurrence_udf("text")))
        )
        by_pair = cooccurrences.select(
            "entity", "text_hash", F.explode("terms").alias("term")
        ).groupBy("entity", "term")
        pair_counts = stage(
            by_pair.agg(
                F.count("*").alias("with_both"),
                F.count_distinct("text_hash").alias("texts"),
            )
        )
        entity_counts = cooccurrences.groupBy("entity").agg(
            F.count("*").alias("with_entity")
        )
        term_counts = _document_frequencies(texts, rules).join(
            pair_counts.select("term").distinct(), "term"
        )
        counts = join_lookup(
            join_lookup(pair_counts, entity_counts, ["entity"]), term_counts, ["term"]
        )

        information = F.log(texts.count() / F.col("with_entity"))
        disclosure = 1 + F.try_divide(
            F.log(F.col("with_both") / F.col("with_term")), information
        )
        has_support = (F.col("texts") >= rules.min_texts) | (
            F.col("with_both") == F.col("with_term")
        )
        revealing_pairs = counts.filter(
            has_support & (disclosure >= rules.max_disclosure)
        )
        revealing_terms = stage(
            revealing_pairs.groupBy("term").agg(F.max(disclosure).alias("disclosure"))
        )
        return checkpoint(_with_replacements(revealing_terms, rules))


def sanitize(
    docs: DataFrame, terms: DataFrame, rules: PrivacyRules = PrivacyRules()
) -> DataFrame:
    """Redact all entities and `terms` (see `find_revealing_terms`) from each text, adding `spans` and `sanitized_text`.

    Each span has a `kind`, zero-based `start` and `end` code point offsets, and a `replacement`, which for an entity is
    its kind in angle brackets. Spans are ordered by kind, terms last, and then by start. Overlapping spans are merged
    and use the replacement of the earliest one, or the longest if they start at the same offset.

    Null or empty text has no spans and is left unchanged. Results depend only on the text, so duplicate rows get
    identical results. Time and memory are linear in the longest text. Returns one row per input row, so empty input
    produces empty output.
    """
    result_col = unique_column_name(docs, "sanitized")
    text_key = F.struct(F.xxhash64("text"), F.octet_length("text"))
    terms = checkpoint(terms.select("term", "replacement"))
    keyed = docs.select(text_key.alias("key"), "text")
    candidates = checkpoint(
        keyed.select("key", F.explode(_candidate_terms(terms, rules)).alias("term"))
    )
    matched = join_lookup(candidates, terms, ["term"]).distinct()
    terms_by_text = matched.groupBy("key").agg(
        F.collect_list(F.array("term", "replacement")).alias("replacements")
    )

    def sanitize_batch(texts: pa.Array, replacements: pa.Array) -> pa.Array:
        inputs = zip(
            (text for chunk in iter_utf8_chunks(texts) for text in chunk),
            replacements.to_pylist(),
        )
        return pa.array(
            [
                _sanitize_text(decoded(text), dict(pairs or ()), rules)
                for text, pairs in inputs
            ],
            _SANITIZED_TYPE,
        )

    sanitize_udf = F.arrow_udf(sanitize_batch, from_arrow_type(_SANITIZED_TYPE))
    rows = join_results(
        docs,
        text_key,
        terms_by_text,
        lambda result: {result_col: sanitize_udf("text", result["replacements"])},
    )
    output_cols = {
        "spans": F.col(result_col)["spans"],
        "sanitized_text": F.coalesce(F.col(result_col)["sanitized_text"], "text"),
    }
    return rows.withColumns(output_cols).drop(result_col)


def _document_frequencies(texts: DataFrame, rules: PrivacyRules) -> DataFrame:
    """Return the document frequency (`with_term`) of every `term` and generalization."""

    def to_batch(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "term": pa.array([*counts], pa.string()),
                "n": pa.array(counts.values(), pa.int64()),
            }
        )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for text in (
            decoded(text)
            for batch in batches
            for chunk in iter_utf8_chunks(batch["text"])
            for text in chunk
        ):
            counts.update(_with_generalizations(_extract_terms(text, rules), rules))
            if len(counts) > _MAX_BUFFERED_TERMS:
                yield to_batch(counts)
                counts.clear()
        yield to_batch(counts)

    limit_arrow_batch_size(texts.sparkSession)
    return (
        texts.mapInArrow(count_terms, "term string, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("with_term"))
    )


def _with_replacements(revealing_terms: DataFrame, rules: PrivacyRules) -> DataFrame:
    def list_replacements(terms: Sequence[bytes]) -> pa.Array:
        return pa.array(
            [[*rules.generalizations(decoded(term)), REMOVED] for term in terms],
            pa.list_(pa.string()),
        )

    replacements = make_text_udf(
        revealing_terms.sparkSession, list_replacements, "array<string>"
    )("term")
    candidates = revealing_terms.select(
        "*", F.posexplode(replacements).alias("step", "replacement")
    )
    safe = join_lookup(
        candidates,
        revealing_terms.select(F.col("term").alias("replacement")),
        ["replacement"],
        "left_anti",
    )
    return safe.groupBy("term", "disclosure").agg(
        F.min_by("replacement", "step").alias("replacement")
    )


def _candidate_terms(terms: DataFrame, rules: PrivacyRules) -> Column:
    """Return the terms of `text` that are in `terms`, plus a few false positives, via a bounded broadcast filter."""
    spark = terms.sparkSession
    size = min(_FILTER_SLOTS_PER_TERM * (terms.count() + 1), _MOST_CELLS)
    slot_counts = count_buckets(
        terms.select("term"),
        lambda batch: [_hash_to_slots(batch["term"].to_pylist(), size)],
        size,
    )
    filter_bc = spark.sparkContext.broadcast(slot_counts > 0)

    def find_candidates(texts: Sequence[bytes]) -> pa.Array:
        terms_by_text = [_extract_terms(decoded(text), rules) for text in texts]
        distinct_terms = set().union(*terms_by_text)
        candidates = set(
            compress(
                distinct_terms,
                filter_bc.value[_hash_to_slots(distinct_terms, size)].tolist(),
            )
        )
        return pa.array(
            [sorted(text_terms & candidates) for text_terms in terms_by_text],
            pa.list_(pa.string()),
        )

    return make_text_udf(spark, find_candidates, "array<string>")("text")


def _hash_to_slots(terms: Iterable[str], size: int) -> np.ndarray:
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, map(str.encode, terms)), np.uint64)
        % size
    )


def _mask_mentions(text: str, mentions: Sequence[Mention]) -> str:
    """Replace mentions with spaces so that their contents are not extracted as terms."""
    parts, cursor = [], 0
    for start, end in sorted((mention.start, mention.end) for mention in mentions):
        parts += [text[cursor:start], " " * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _extract_terms(text: str, rules: PrivacyRules) -> set[str]:
    """Return the distinct terms in `text`. Most whitespace-separated words are purely alphabetic and skip the regex."""
    text = _mask_mentions(text, rules.mentions(text))
    terms = set()
    start = 0
    while start < len(text):
        end = _TERM_BOUNDARY.search(text, min(start + _STEP_CHARS, len(text))).start()
        words = set(text[start:end].split())
        alpha_words = set(filter(str.isalpha, words))
        terms.update(
            map(str.lower, alpha_words),
            map(str.lower, _TERM.findall(" ".join(words - alpha_words))),
        )
        start = end
    return terms


def _with_generalizations(terms: set[str], rules: PrivacyRules) -> set[str]:
    generalizable = (*filter(str.isdecimal, terms), *(rules.broader.keys() & terms))
    return (
        terms.union(*map(rules.generalizations, generalizable))
        if generalizable
        else terms
    )


def _find_cooccurrences(texts: Sequence[bytes], rules: PrivacyRules) -> pa.Array:
    """Return the distinct entities per text, each with the terms within `rules.reach` of any of its mentions."""

    def find_in_text(text: str) -> list[tuple[int, list[str]]]:
        mentions = rules.mentions(text)
        terms_by_entity = {}
        masked_text = _mask_mentions(text, mentions)
        for mention in mentions:
            low, high = mention.start - rules.reach, mention.end + rules.reach
            matches = _TERM.finditer(masked_text, max(low - 1, 0), high + 1)
            entity_hash = (
                xxhash.xxh3_64_intdigest(f"{mention.kind}:{mention.identity}".encode())
                - 2**63
            )
            terms = terms_by_entity.setdefault(entity_hash, set())
            terms.update(
                match[0].lower()
                for match in matches
                if low <= match.start() and match.end() <= high
            )
        return [
            (entity_hash, sorted(_with_generalizations(terms, rules)))
            for entity_hash, terms in terms_by_entity.items()
        ]

    return pa.array(
        [find_in_text(decoded(text)) for text in texts], pa.list_(_COOCCURRENCE_TYPE)
    )


def _sanitize_text(
    text: str, replacements: Mapping[str, str], rules: PrivacyRules
) -> tuple[list[tuple], str | None]:
    """Return the spans to redact and the sanitized text, which is None if there are no spans."""
    mentions = rules.mentions(text)
    spans = [(kind, start, end, f"<{kind}>") for kind, start, end, _ in mentions]
    if replacements:
        matches = (
            (match, replacements.get(match[0].lower()))
            for match in _TERM.finditer(_mask_mentions(text, mentions))
        )
        spans += [
            (TERM_KIND, *match.span(), replacement)
            for match, replacement in matches
            if replacement is not None
        ]
    parts, cursor = [], 0
    for _, start, end, replacement in sorted(
        spans, key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return spans, "".join([*parts, text[cursor:]]) if spans else None
