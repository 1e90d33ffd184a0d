"""Predefined queries that run the text operators on the `documents` table in a data directory."""

from __future__ import annotations

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipwise.errors import MissingSourceError
from pipwise.llm import (
    alignment,
    bpe,
    collocations,
    fingerprints,
    jaccard,
    language,
    licenses,
    line_dedup,
    mixing,
    personal_data,
    quality,
    sanitization,
    secret_examples,
    secret_scan,
    sharding,
)
from pipwise.llm.columns import text_or_empty
from pipwise.llm.token_pairs import TokenizerPair
from pipwise.runtime import checkpoint, ensure_parallelism
from pipwise.sources import tables

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(tables.location(data_dir, "documents"))


def load_standard_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-token byte-level vocabulary from `folder`, which defaults to $TOKENIZER_DIR."""
    return bpe.read_vocabulary(_resolve_tokenizer_path(folder, RANK_FILE))


def load_standard_tokenizers(folder: str | None = None) -> TokenizerPair:
    """Load the 50,000-token byte-level and 32,000-token SentencePiece tokenizers from `folder` or $TOKENIZER_DIR."""
    return TokenizerPair.read(
        *(_resolve_tokenizer_path(folder, name) for name in TOKENIZER_FILES)
    )


def _resolve_tokenizer_path(folder: str | None, name: str) -> Path:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingSourceError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name


def sql_definition(query: str) -> str:
    """Return the reference DuckDB SQL over `documents` for the named query. It is written for clarity, not speed."""
    return (resources.files(__package__) / "sql" / f"{query}.sql").read_text("utf-8")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result, and text with per-source boilerplate removed."""
    evaluated = quality.apply_quality_rules(documents(spark, data_dir))
    removal_cols = "n_removed_lines", "n_removed_words", "depleted", "clean_text"
    return evaluated.select(
        "doc_id", *quality.QUALITY_METRICS, "base_failed", "kept", *removal_cols
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked `held_out` and excluded from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = ensure_parallelism(documents(spark, data_dir)).withColumn(
        "held_out", held_out
    )
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with round-robin source weights 5, 2, 1 and at most three epochs."""
    plan = mixing.plan_mix(
        documents(spark, data_dir), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the location and match quality of each notice."""
    return licenses.scan_licenses(documents(spark, data_dir)).select(
        "doc_id", "licenses", "notices"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact secrets using the starter forest classifier, and report their offsets, kinds and scores per document."""
    docs = ensure_parallelism(documents(spark, data_dir))
    scanned = secret_scan.scan_secrets(docs, secret_examples.train_starter_filter(docs))
    n_secrets = F.size("secrets").cast("long").alias("n_secrets")
    return scanned.select(
        "doc_id", "n_candidates", n_secrets, "secrets", "redacted_text"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        ensure_parallelism(documents(spark, data_dir)), load_standard_vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within a small edit distance of an earlier line, and report which lines they duplicate."""
    cleaned = line_dedup.dedup_lines(documents(spark, data_dir))
    n_removed_lines = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return cleaned.select(
        "doc_id", "n_lines", n_removed_lines, "removed_lines", "clean_text"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share 80% of their five-word shingles."""
    return jaccard.find_near_duplicate_groups(documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its similarity to the previous document's fingerprint."""
    compared = fingerprints.compare_with_predecessor(
        documents(spark, data_dir).select("doc_id", "text")
    )
    fingerprint = fingerprints.to_hex(F.col("fingerprint")).alias("fingerprint")
    predecessor_id = F.col("predecessor.doc_id").alias("predecessor_id")
    return compared.select("doc_id", fingerprint, predecessor_id, "near_predecessor")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of equal row count, stratified by source."""
    content = text_or_empty().cast("binary")
    digests = {
        "size": F.length(content).cast("long") + 1,
        "text_crc32": F.crc32(content),
    }
    assigned = sharding.assign_shards(
        documents(spark, data_dir).withColumns(digests), SHARDS
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", *digests, strategy, "shard", "slot", grown_shard, "source"
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report corpus-wide support for the links."""
    aligned = alignment.align_tokens(
        ensure_parallelism(documents(spark, data_dir)), load_standard_tokenizers()
    )
    aligned = checkpoint(aligned.select("doc_id", *alignment.SIZE_COLUMNS, "alignment"))
    with_support = alignment.with_group_text(
        alignment.with_link_support(aligned, alignment.count_links(aligned))
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("group_text", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    return with_support.select(
        "doc_id", *alignment.SIZE_COLUMNS, *alignment.SUPPORT_COLUMNS, digest
    )


def sanitized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it from each document, and report the redacted spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = ensure_parallelism(documents(spark, data_dir))
    return sanitization.sanitize(docs, sanitization.find_revealing_terms(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*personal_data.PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        "sanitized_text",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most cohesive bigrams and trigrams per language, among those occurring at least ten times."""
    return collocations.mine_collocations(
        ensure_parallelism(documents(spark, data_dir))
    )
