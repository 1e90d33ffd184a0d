"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.errors import InvalidDataError
from pipwise.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    to_code_points,
    decoded,
    limit_arrow_batch_size,
    iter_utf8_chunks,
    make_text_udf,
)
from pipwise.llm.columns import with_struct_fields
from pipwise.runtime import checkpoint

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE_CODE_POINT = ord(" ")
_PREDICTION_SCHEMA = "lang_pred string, score double"

# Characters processed per chunk. Bounds the size of working arrays regardless of text length.
_STEP_CHARS = 2**18

# A task buffers counts for this many languages, and flushes them to Spark before adding another.
_MAX_BUFFERED_LANGUAGES = 16
_SLICE_BUCKETS = 2**12


class LanguageModel(NamedTuple):
    """A sparse matrix of log probabilities, with a row for each language and a column for each hash bucket.

    Only the `buckets` observed for a language and their `values` are stored, in CSR format with `bounds` as the row
    offsets. All other buckets default to that language's `log_unseen`.
    """

    languages: tuple[str, ...]
    hash_bits: int
    log_priors: np.ndarray
    log_unseen: np.ndarray
    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def log_probabilities(self, language_index: int) -> np.ndarray:
        """Return the dense row of log probabilities for one language."""
        row = np.full(2**self.hash_bits, self.log_unseen[language_index], np.float32)
        row_slice = slice(*self.bounds[language_index : language_index + 2])
        row[self.buckets[row_slice]] = self.values[row_slice]
        return row


class _Features(NamedTuple):
    """Sparse n-gram features: one array of hash `buckets` per n-gram length, sharing the row offsets in `bounds`."""

    buckets: list[np.ndarray]
    bounds: np.ndarray
    has_letter: np.ndarray


def train_language_model(
    docs: DataFrame,
    label: str = "lang",
    smoothing: float = 0.1,
    hash_bits: int = 18,
    max_cells: int = 2**26,
) -> LanguageModel:
    """Train a model on the character 1- to 4-grams of all texts with a non-null `label` and at least one letter.

    N-grams are hashed into a fixed 2 ** `hash_bits` buckets. Any number of languages is supported, each costing eight
    bytes per observed bucket. Because the model is broadcast, storing more than `max_cells` entries raises an
    `InvalidDataError`. The default allows 256 fully dense languages, or more if they are sparse.

    Duplicate rows are counted each time, and long texts are processed in chunks. If there are no labelled rows (for
    example, on empty input), the model has no languages.
    """
    labelled_df = docs.select(
        F.col(label).cast("string").alias("label"), "text"
    ).dropna()
    counts_df = checkpoint(
        _count_ngrams(labelled_df.filter(F.col("text").rlike(r"\p{L}")), hash_bits)
    )
    if (num_cells := counts_df.count()) > max_cells:
        raise InvalidDataError(
            f"the model of {label} has {num_cells} cells: raise max_cells, or lower hash_bits"
        )
    table = counts_df.toArrow().sort_by(
        [("label", "ascending"), ("bucket", "ascending")]
    )
    buckets = table["bucket"].to_numpy()
    counts = table["count"].to_numpy()

    is_doc_count = buckets == 2**hash_bits
    doc_counts = counts[is_doc_count]
    buckets = buckets[~is_doc_count]
    counts = counts[~is_doc_count]
    offsets = np.append(0, np.flatnonzero(is_doc_count) - np.arange(len(doc_counts)))
    totals = np.diff(lengths_to_offsets(counts)[offsets]) + smoothing * 2**hash_bits
    log_probs = np.log(
        (counts + smoothing) / np.repeat(totals, np.diff(offsets))
    ).astype(np.float32)
    languages = tuple(table["label"].filter(is_doc_count).to_pylist())
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        languages,
        hash_bits,
        log_priors,
        np.log(smoothing / totals),
        offsets,
        buckets,
        log_probs,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and a `score` from 0 to 1. Does not shuffle.

    Overlapping n-grams are highly correlated, so the raw posterior is 1 for nearly any text. The score divides the log
    odds by the square root of the n-gram count, which gives short and mixed-language texts lower confidence.

    Predictions depend only on the text. Ties between languages are broken by code point order. Texts that are null or
    have no letters get `und` with score 0, as do all texts if the model has no languages. Long texts are scored in
    overlapping chunks, which does not affect the result. The row count is preserved, including for empty input.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: predict_texts(texts, LanguageModel(*broadcast_model.value)),
        _PREDICTION_SCHEMA,
    )
    return with_struct_fields(docs, predict_udf("text"), ("lang_pred", "score"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.6,
) -> DataFrame:
    """Add predictions and keep the documents in one of `languages` (any by default) that score at least `min_score`.

    If the model has no languages, only texts without a letter are dropped.
    """
    predictions_df = identify_languages(docs, model)
    if not model.languages:
        return predictions_df.filter(F.col("text").rlike(r"\p{L}"))
    is_target_language = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions_df.filter(is_target_language & (F.col("score") >= min_score))


def predict_texts(texts: Sequence[bytes], model: LanguageModel) -> pa.StructArray:
    """Return `lang_pred` and `score` for each text in a small batch."""
    log_joint = np.tile(model.log_priors, (len(texts), 1))
    lengths = np.zeros(len(texts), np.int64)
    has_letter = np.zeros(len(texts), bool)
    for features in _extract_features(texts, model.hash_bits):
        nonempty_rows = np.flatnonzero(np.diff(features.bounds))
        for language_index in range(len(model.languages)):
            position_log_probs = sum(
                map(model.log_probabilities(language_index).take, features.buckets)
            )
            log_joint[nonempty_rows, language_index] += np.add.reduceat(
                position_log_probs, features.bounds[nonempty_rows], dtype=np.float64
            )
        lengths += np.diff(features.bounds)
        has_letter |= features.has_letter

    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages and has_letter.any():
        log_odds = log_joint[has_letter] - log_joint[has_letter].max(
            axis=1, keepdims=True
        )
        labels[has_letter] = np.array(model.languages, object)[log_odds.argmax(axis=1)]
        scores[has_letter] = 1 / np.exp(
            log_odds / np.sqrt(_MAX_NGRAM_LENGTH * lengths[has_letter, None])
        ).sum(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )


def _count_ngrams(labelled_df: DataFrame, hash_bits: int) -> DataFrame:
    """Return the `count` per observed `label` and `bucket`. An extra final bucket holds the document count.

    Nearly every task sees nearly every common n-gram, so partial counts are shuffled in slices, not one row per bucket.
    """

    def add_documents(acc: np.ndarray, documents: pa.RecordBatch) -> None:
        acc[-1] += len(documents)
        for features in (
            features
            for chunk in iter_utf8_chunks(documents["text"])
            for features in _extract_features(chunk, hash_bits)
        ):
            for buckets in features.buckets:
                np.add.at(acc, buckets, 1)

    def add_slices(acc: np.ndarray, slices: pa.RecordBatch) -> None:
        np.add.at(
            acc,
            slices["buckets"].flatten().to_numpy(),
            slices["counts"].flatten().to_numpy(),
        )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for label, buckets, counts in _accumulate_sparse_rows(
            batches, add_documents, hash_bits
        ):
            slice_ids, slice_starts = np.unique(
                buckets // _SLICE_BUCKETS, return_index=True
            )
            list_arrays = (
                to_list_array(values, np.append(slice_starts, len(buckets)))
                for values in (buckets, counts)
            )
            yield pa.record_batch(
                [pa.repeat(label, len(slice_ids)), slice_ids, *list_arrays],
                ["label", "at", "buckets", "counts"],
            )

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for label, buckets, counts in _accumulate_sparse_rows(
            batches, add_slices, hash_bits
        ):
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(buckets)),
                    "bucket": buckets,
                    "count": counts,
                }
            )

    limit_arrow_batch_size(labelled_df.sparkSession)
    partial_counts_df = labelled_df.mapInArrow(
        compute_partial_counts,
        "label string, at int, buckets array<int>, counts array<long>",
    )
    repartitioned_df = partial_counts_df.repartition(
        "label", "at"
    ).sortWithinPartitions("label")
    return repartitioned_df.mapInArrow(
        merge_partial_counts, "label string, bucket int, count long"
    )


def _accumulate_sparse_rows(
    batches: Iterator[pa.RecordBatch],
    update_fn: Callable[[np.ndarray, pa.RecordBatch], None],
    hash_bits: int,
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Aggregate by label with `update_fn`, yielding (label, buckets, counts). Sorted input yields each label once."""
    counts_by_label = {}

    def flush() -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        while counts_by_label:
            label, counts = counts_by_label.popitem()
            buckets = np.flatnonzero(counts).astype(np.int32)
            yield label, buckets, counts[buckets]

    for batch, label in (
        (batch, label)
        for batch in batches
        for label in batch["label"].unique().to_pylist()
    ):
        if label not in counts_by_label:
            if len(counts_by_label) == _MAX_BUFFERED_LANGUAGES:
                yield from flush()
            counts_by_label[label] = np.zeros(2**hash_bits + 1, np.int64)
        update_fn(counts_by_label[label], batch.filter(pc.equal(batch["label"], label)))
    yield from flush()


def _extract_features(texts: Sequence[bytes], hash_bits: int) -> Iterator[_Features]:
    """Yield chunks of hashed n-grams that start in or just before a word. Padding stops them from spanning texts."""
    padded = [f" {decoded(text)}{' ' * _MAX_NGRAM_LENGTH}" for text in texts]
    content = "".join([*padded, " " * _MAX_NGRAM_LENGTH])
    text_offsets = lengths_to_offsets(map(len, padded))
    for chunk_start in range(0, text_offsets[-1], _STEP_CHARS):
        code_points = to_code_points(
            content[chunk_start : chunk_start + _STEP_CHARS + _MAX_NGRAM_LENGTH]
        ).astype(np.intp)
        normalization_table, is_letter = _build_character_tables(code_points)
        normalized = normalization_table.take(code_points)
        size = len(code_points) - _MAX_NGRAM_LENGTH
        in_word = normalized != _SPACE_CODE_POINT
        starts = np.flatnonzero(in_word[:size] | in_word[1 : size + 1])

        hashes = np.zeros(len(starts), np.uint32)
        buckets = []
        for position in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes ^ (hashes >> 15) ^ normalized[position:].take(starts)
            ) * _HASH_MULTIPLIER
            buckets.append((hashes >> (32 - hash_bits)).astype(np.intp))
        offsets = (text_offsets - chunk_start).clip(0, size)
        has_letter = np.zeros(len(texts), bool)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        has_letter[nonempty_rows] = np.logical_or.reduceat(
            is_letter.take(code_points[:size]), offsets[nonempty_rows]
        )
        yield _Features(buckets, np.searchsorted(starts, offsets), has_letter)


def _build_character_tables(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: one lowercases letters and marks and maps the rest to space; one flags letters."""
    occurrences = np.bincount(points)
    normalization_table = np.full(len(occurrences), _SPACE_CODE_POINT, np.uint32)
    is_letter = np.zeros(len(occurrences), bool)
    for code_point in np.flatnonzero(occurrences):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            normalization_table[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return normalization_table, is_letter
