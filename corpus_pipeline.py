"""Convert raw documents to token ids for training: filter by language, deduplicate, mix the sources and tokenize.

Each stage takes the session, the previous stage's output, and the data directory. All but the last return only the
columns of the `documents` table. Null, duplicate and oversized rows are handled as documented by each stage's
operator, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipwise.llm import bpe, depletion, jaccard, language, line_dedup, mixing
from pipwise.llm.columns import NOT_SPACE
from pipwise.llm.queries import SOURCE_WEIGHTS, documents, load_standard_vocabulary
from pipwise.runtime import get_spark, scratch_folder, staging

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents; drop documents with no letters or a clearly unknown language."""
    return language.filter_by_language(
        docs, language.train_language_model(docs)
    ).select(*COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within a small edit distance of an earlier line, then drop documents with too little text left.

    A document is dropped if it has no words left, retains under 20% of its text, or is the remainder of a near-duplicate.
    """
    cleaned_df = depletion.drop_depleted(line_dedup.dedup_lines(docs.select(*COLUMNS)))
    cleaned_df = cleaned_df.withColumn("text", F.col("clean_text"))
    return _with_char_count(cleaned_df.filter(F.col("text").rlike(NOT_SPACE)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity on five-word shingles, and keep the lowest id in each cluster."""
    return jaccard.drop_near_duplicates(docs.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target word share. A document keeps its id and appears once per epoch that samples it."""
    return _with_char_count(
        mixing.apply_mix_plan(
            mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with `token_ids`; `round_trips` flags whether they decode back to it. Null is treated as empty."""
    encoded_df = bpe.round_trip(docs, load_standard_vocabulary())
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        n_tokens,
        "token_ids",
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents in a data directory, materializing each stage's output as Parquet.

    Only the final table is kept, in the new directory `output` or, by default, in the session's shared directory.
    """
    docs = documents(spark, sf_dir)
    output_path = output or scratch_folder(spark, "tokens")
    *intermediate_stages, (_, final_stage) = STAGES
    with staging(spark, "corpus") as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(get_spark(), arguments.data, arguments.output)
