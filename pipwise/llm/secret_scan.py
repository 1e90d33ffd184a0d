"""Detect credentials in text: a high-recall regex extracts candidates, and a random forest filters false positives.

The forest is trained with Spark ML on labelled findings and then compiled to SQL, so the scan uses only built-in
Spark functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.functions.sql import unique_column_name
from pipwise.llm.columns import document_key, bind_once, prefix_sums
from pipwise.llm.secret_candidates import (
    PASSWORD_WORDS,
    SECRET_WORDS,
    extract_candidates,
    in_context,
)
from pipwise.plans.joins import union_by_name
from pipwise.runtime import checkpoint

# Issuer-specific prefixes for each kind of credential.
KIND_PATTERNS = {
    "private_key": "-----BEGIN",
    "web_token": r"eyJ[\w-]+\.",
    "cloud_key": "AKIA|ASIA|AIza",
    "repository_token": "gh[pousr]_|github_pat_|glpat-",
    "chat_token": "xox[abprs]-",
    "service_key": "[sr]k_live_|sk-",
}

# Positive and negative signals, matched against a candidate's context, value or document path.
_HARMLESS_WORDS = r"sha\d|md5|hash|checksum|digest|commit|revision|uuid|etag|\bid\b|_id\b|public|author\b"
_EXAMPLE_WORDS = "example|sample|dummy|fake|placeholder"
_KEYWORDS = "true|false|null|none|nil|undefined|string|required|optional|redacted|hidden|password"
_PLACEHOLDER = rf"{_EXAMPLE_WORDS}|your|changeme|xxxx|\*\*\*|^[$%]?[<{{(\[].*[>}})\]]s?$|^\W*(?:{_KEYWORDS})\W*$"
_REFERENCE = r"^[$%][A-Z_]+%?$|^[A-Za-z_]+(?:\.[A-Za-z_]+)++$|^[A-Za-z_.]+[(\[]|^(?:\w+://|[.~]?/[a-z.]+/)"
_TEST_PATH = "test|fixture|example|sample|mock|docs?/|readme|lock"
_CONFIG_PATH = r"\.env|config|secret|credential|settings|deploy"

_TREE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class SecretFilter(NamedTuple):
    """A random forest whose `trees` are SQL expressions (1 means secret) over `features` built with `dictionary`."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    @classmethod
    def of_forest(
        cls, forest: RandomForestClassificationModel, dictionary: Sequence[str]
    ) -> SecretFilter:
        """Compile a Spark ML forest, fitted on the output of `build_feature_vectors`, to SQL."""
        feature_names = list(
            _feature_columns(*map(F.col, ("value", "before", "after", "path")), ())
        )
        nodes = (iter(_TREE_LINE.findall(tree.toDebugString)) for tree in forest.trees)
        return cls(
            tuple(_tree_to_sql(tree, feature_names) for tree in nodes),
            tuple(dictionary),
        )

    @property
    def score(self) -> str:
        """SQL expression for the fraction of trees that classify a candidate as a secret."""
        return f"aggregate(array({', '.join(self.trees)}), 0, (votes, vote) -> votes + vote) / {len(self.trees)}"


def common_words(docs: DataFrame, vocab_size: int = 2000) -> tuple[str, ...]:
    """Return the `vocab_size` most frequent words of 3 to 12 ASCII letters, lowercased. Break ties alphabetically."""
    matches = F.regexp_extract_all("text", F.lit("[A-Za-z]{3,}+"), 0)
    words = docs.select(F.explode(matches).alias("word")).filter(
        F.octet_length("word") <= 12
    )
    word_counts = words.groupBy(F.lower("word").alias("word")).count()
    return tuple(
        row.word
        for row in word_counts.orderBy(F.desc("count"), "word")
        .limit(vocab_size)
        .collect()
    )


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate with its `document` key, `path`, `value`, and the context `before` and `after` it.

    Add an `is_secret` label to use these rows as training data.
    """
    texts = docs.select(
        document_key().alias("document"),
        F.col(path_col).cast("string").alias("path"),
        "text",
    )
    return texts.select(
        "document",
        "path",
        F.inline(bind_once(extract_candidates(F.col("text")), in_context)),
    )


def build_feature_vectors(
    candidates: DataFrame, dictionary: Sequence[str]
) -> DataFrame:
    """Return each `candidate` struct with its Spark ML `features` vector. Features are computed eagerly."""
    featurized = checkpoint(
        _featurize(candidates, dictionary).select("candidate", "features.*")
    )
    assembler = VectorAssembler(inputCols=featurized.columns[1:], outputCol="features")
    return assembler.transform(featurized).select("candidate", "features")


def train_secret_filter(
    labelled: DataFrame,
    dictionary: Sequence[str],
    max_examples: int = 20_000,
    num_trees: int = 25,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretFilter:
    """Train a random forest on findings with `value`, `before`, `after`, `path` and `is_secret` columns.

    At most `max_examples` rows are sampled by hash. Rows with a null value or label are ignored. Training needs both
    classes; if either is missing, the returned filter classifies every candidate as a secret.
    """
    valid_df = labelled.select("value", "before", "after", "path", "is_secret").dropna(
        subset=["value", "is_secret"]
    )
    sample = valid_df.orderBy(F.xxhash64(F.lit(seed), *valid_df.columns)).limit(
        max_examples
    )
    examples = build_feature_vectors(sample, dictionary).selectExpr(
        "features", "double(candidate.is_secret) AS label"
    )
    if examples.select("label").distinct().count() < 2:
        return SecretFilter(("1",), tuple(dictionary))
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    return SecretFilter.of_forest(classifier.fit(examples), dictionary)


def score_candidates(candidates: DataFrame, secret_filter: SecretFilter) -> DataFrame:
    """Add `score`, the fraction of trees that classify the candidate as a secret."""
    return _featurize(candidates, secret_filter.dictionary).selectExpr(
        "candidate.*", f"{secret_filter.score} AS score"
    )


def score_held_out(
    labelled: DataFrame, dictionary: Sequence[str], group_col: str, num_folds: int = 4
) -> DataFrame:
    """Add an out-of-fold `score` to each finding, using k-fold cross-validation grouped by `group_col`.

    Grouping by value shape estimates how well the scan generalizes to kinds of secret that have no labels.
    """
    labelled, fold = checkpoint(labelled), F.pmod(
        F.xxhash64(group_col), F.lit(num_folds)
    )
    return union_by_name(
        score_candidates(
            labelled.filter(fold == i),
            train_secret_filter(labelled.filter(fold != i), dictionary),
        )
        for i in range(num_folds)
    )


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path_col: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Add `n_candidates`, the detected `secrets`, and `redacted_text`, in which each secret is replaced by its kind.

    Each secret has 0-based `start` and `end` code point offsets, a `kind` and a `score`; `min_score` is inclusive.
    Null or empty text has no candidates and is left unchanged, and a null path is neutral. Results depend only on text
    and path, so duplicate rows get identical results. Even a very long text is split and reassembled only once,
    however many secrets it has. There is no shuffle: each row produces one row, and empty input gives empty output.
    """
    segments_col = unique_column_name(docs, "pieces")
    findings_col = unique_column_name(docs, "findings")

    def compute_features(candidate: Column) -> Column:
        context = (
            candidate["value"],
            candidate["before"],
            candidate["after"],
            F.col(path_col).cast("string"),
        )
        return F.struct(*_feature_columns(*context, secret_filter.dictionary).values())

    def build_result(scored: Column) -> Column:
        return _build_scan_result(
            scored["pieces"]["values"],
            scored["pieces"]["gaps"],
            scored["scores"],
            min_score,
        )

    df = docs.withColumn(segments_col, extract_candidates(F.col("text")))
    df = df.withColumn(
        findings_col,
        F.transform(bind_once(F.col(segments_col), in_context), compute_features),
    )
    scores = F.expr(f"transform({findings_col}, features -> {secret_filter.score})")
    df = df.withColumn(
        findings_col,
        bind_once(
            F.struct(F.col(segments_col).alias("pieces"), scores.alias("scores")),
            build_result,
        ),
    )
    output_columns = {
        "n_candidates": F.coalesce(
            F.array_size(F.col(segments_col)["values"]), F.lit(0)
        ).cast("long"),
        "secrets": F.coalesce(F.col(findings_col)["secrets"], F.array()),
        "redacted_text": F.coalesce(F.col(findings_col)["redacted_text"], "text"),
    }
    return df.withColumns(output_columns).drop(segments_col, findings_col)


def _build_scan_result(
    values: Column, gaps: Column, scores: Column, min_score: float
) -> Column:
    def detect_kind(value: Column) -> Column:
        kinds = (
            F.when(value.rlike(f"^(?:{prefix})"), kind)
            for kind, prefix in KIND_PATTERNS.items()
        )
        return F.coalesce(*kinds, F.lit("secret"))

    def build_finding(end: Column, index: Column) -> Column:
        start = end - F.length(values[index])
        kind = detect_kind(values[index])
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            kind.alias("kind"),
            scores[index].alias("score"),
        )

    def redact(value: Column, score: Column) -> Column:
        return F.when(
            score >= min_score, F.concat(F.lit("<"), detect_kind(value), F.lit(">"))
        ).otherwise(value)

    ends = prefix_sums(
        F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
    )
    secrets = F.filter(
        F.transform(ends, build_finding), lambda finding: finding["score"] >= min_score
    )
    segments = F.zip_with(
        gaps,
        F.zip_with(values, scores, redact),
        lambda gap, value: F.concat_ws("", gap, value),
    )
    return F.struct(
        secrets.alias("secrets"), F.array_join(segments, "").alias("redacted_text")
    )


def _featurize(candidates: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    features = _feature_columns(
        *map(F.col, ("value", "before", "after", "path")), dictionary
    )
    return candidates.select(
        F.struct("*").alias("candidate"), F.struct(*features.values()).alias("features")
    )


def _feature_columns(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> dict[str, Column]:
    length = F.greatest(F.length(value), F.lit(1))
    before, after, path = (
        F.lower(F.coalesce(text, F.lit(""))) for text in (before, after, path)
    )

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def follows_keyword(keywords: str) -> Column:
        return before.rlike(rf"(?:{keywords})\w*\W*(?:(?:is|basic)\W+)?$")

    unmatched_text = F.regexp_replace(
        F.lower(value), _build_trie_regex(sorted(set(dictionary))), ""
    )
    in_url = before.rlike(r"://[\w.-]*:$")
    features = {
        "chars": length,
        "class_changes": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+") - 1 / length,
        "letter_digit_changes": match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "separators": match_rate("[-_/.]"),
        "dictionary_coverage": 1 - F.length(unmatched_text) / length,
        "has_issuer_prefix": value.rlike(f"^(?:{'|'.join(KIND_PATTERNS.values())})"),
        "stands_for_a_value": F.lower(value).rlike(_PLACEHOLDER)
        | value.rlike(_REFERENCE),
        "in_test_path": path.rlike(_TEST_PATH),
        "in_config_path": path.rlike(_CONFIG_PATH),
        "is_assigned": before.rlike(r"""(?:[:=>]|--[\w-]+)\s*\\?["']?$"""),
        "follows_password_word": follows_keyword(PASSWORD_WORDS) | in_url,
        "follows_secret_word": follows_keyword(SECRET_WORDS) | in_url,
        "follows_harmless_word": follows_keyword(_HARMLESS_WORDS),
        "near_example_word": F.concat_ws(" ", before, after).rlike(
            rf"\b(?:{_EXAMPLE_WORDS})\b(?!\.\w)"
        ),
    }
    return {
        name: feature.cast("double").alias(name) for name, feature in features.items()
    }


def _build_trie_regex(words: Sequence[str]) -> str:
    """Build a longest-match regex from sorted, distinct words. The trie structure avoids trying each word in turn."""
    branches = [
        re.escape(letter) + _build_trie_regex([word[1:] for word in group])
        for letter, group in groupby(filter(None, words), key=lambda word: word[0])
    ]
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}" if branches else ""


def _tree_to_sql(
    nodes: Iterator[tuple[str, str, str]], feature_names: Sequence[str]
) -> str:
    """Convert a decision tree's nodes, given in pre-order, to nested SQL IF expressions."""
    feature, threshold, prediction = next(nodes)
    if prediction:
        return str(int(float(prediction)))
    return f"IF(features.{feature_names[int(feature)]} <= {threshold}D, {_tree_to_sql(nodes, feature_names)}, {_tree_to_sql(nodes, feature_names)})"
