"""Remove exact and near-duplicate lines across the corpus, keeping the first occurrence.

If a line is split into one more segment than its allowed edits, any similar line contains one of those segments
unchanged at nearly the same position. Lines are therefore indexed by segment and length. Each line probes the index
with the few substrings that could be a segment of a line no longer than itself (Li, Deng, Wang and Feng, 2011), and
candidates are verified by edit distance. When many lines share a segment but differ elsewhere, the differing text is
re-segmented (see `line_crowds`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.llm import linking
from pipwise.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    to_code_points,
    decoded,
    chunk_texts,
    iter_utf8_chunks,
    pack_numbers,
    make_text_udf,
)
from pipwise.llm.columns import (
    document_key,
    bind_once,
    split_lines,
    join_results,
    drop_lines,
)
from pipwise.llm.edit_distance import edit_distance
from pipwise.llm.line_crowds import split_hot_keys
from pipwise.llm.shingles import GOLDEN_GAMMA, mix64, substring_hashes
from pipwise.plans.joins import join_lookup
from pipwise.runtime import Stage, staging

# Lines in the same length band are segmented identically, so one probe covers every length in the band.
_LENGTH_BAND_WIDTH = 8

# Approximate chunk size in characters. Bounds the intermediate arrays regardless of text or line length.
_STEP_CHARS = 2**17

# Approximate character limit per tile side, so that long lines are compared in smaller tiles.
_TILE_CHARS = 2**22

_SIGNATURE_WORDS = 2
_LINE_PROFILES_SCHEMA = "array<struct<number int, digest binary, keys binary, length int, edits int, signature array<long>>>"

Number = TypeVar("Number", Column, np.ndarray)


@dataclass(frozen=True)
class LineRules:
    """Similarity thresholds: one edit is allowed per `chars_per_edit` characters of the shorter line, up to `max_edits`.

    Leading and trailing whitespace is ignored. Lines shorter than `min_chars`, such as blank lines and lone brackets,
    are never removed.
    """

    max_edits: int = 3
    chars_per_edit: int = 24
    min_chars: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edits <= _LENGTH_BAND_WIDTH
            or self.chars_per_edit < 1
            or self.min_chars < 1
        ):
            raise ValueError(
                f"max_edits must be from 0 to {_LENGTH_BAND_WIDTH}, and the other rules at least 1"
            )

    def edits(self, length: int | np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for a line of this length."""
        return np.minimum(length // self.chars_per_edit, self.max_edits)

    def alike(self, one: str, other: str) -> bool:
        """Return whether two lines are within the edit distance allowed for the shorter one."""
        max_distance = int(self.edits(min(len(one), len(other))))
        return edit_distance(one, other, max_distance) <= max_distance


def dedup_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Keep only the first line, by `doc_id` and line number, of each cluster of transitively similar lines.

    Adds `clean_text`, `n_lines` and `removed_lines`. Each removed line has its zero-based `number`, plus the
    `first_doc_id` and `first_number` of the retained line, which identify its cluster. The search runs eagerly.

    A null text stays null and has no lines; a text with all lines removed becomes empty. Null ids sort last. Rows with
    the same id and text are treated as one document and get the same result. The row count is preserved, including for
    empty input. A very long text needs memory for a few copies of itself, plus about 200 bytes per line.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "clean_text": drop_lines(F.col("text"), result["lines"]["number"]),
            "n_lines": F.coalesce(
                F.array_size(split_lines(F.col("text"))), F.lit(0)
            ).cast("long"),
            "removed_lines": F.coalesce(result["lines"], F.array()),
        }

    with staging(docs.sparkSession, "lines") as stage:
        similarity = _EditSimilarity(docs, rules)
        duplicates = linking.find_duplicate_members(
            similarity.items(stage), similarity, stage
        )
        first_line_cols = F.col("first.document.doc_id").alias("first_doc_id"), F.col(
            "first.number"
        ).alias("first_number")
        removed_lines = (
            duplicates.filter(F.col("origin") != F.col("first"))
            .groupBy(F.col("origin.document").alias("key"))
            .agg(
                F.sort_array(
                    F.collect_set(F.struct("origin.number", *first_line_cols))
                ).alias("lines")
            )
        )
        return join_results(docs, document_key(), removed_lines, build_output_columns)


def segment_probes(
    lengths: np.ndarray, rules: LineRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return (line, start, size, index) arrays for the substrings used to index and probe lines of these lengths.

    An index encodes a length band and a segment number. A line's own segments come first. Segment i is probed only
    where at most i edits fall to its left and the rest to its right, since otherwise another segment is unchanged too.
    """
    probe_specs = [
        (band, i, shift)
        for band in (0, 1)
        for i in range(rules.max_edits + 1)
        for shift in range(-i, i + 1)
    ]
    band_offset, segment, shift = np.array(
        sorted(probe_specs, key=lambda spec: (spec[0], abs(spec[2])))
    ).T
    length = lengths[:, None]
    band_start = (length // _LENGTH_BAND_WIDTH - band_offset) * _LENGTH_BAND_WIDTH
    edits = rules.edits(band_start + _LENGTH_BAND_WIDTH - 1).clip(min=0)
    size = band_start // (edits + 1)
    start = segment * size + shift
    min_length_diff = (length - band_start - _LENGTH_BAND_WIDTH + 1).clip(min=0)
    max_length_diff = np.minimum(length - band_start, edits)
    is_needed = (
        (edits >= np.maximum(segment, 1))
        & (min_length_diff <= max_length_diff)
        & (min_length_diff - (edits - segment) <= shift)
        & (shift <= max_length_diff + (edits - segment))
        & (start >= 0)
        & (start + size <= length)
    )
    index = band_start * (rules.max_edits + 1) + segment
    return np.nonzero(is_needed)[0], start[is_needed], size[is_needed], index[is_needed]


@dataclass(frozen=True)
class _EditSimilarity:
    """Implementation of `linking.Similarity` that compares lines by edit distance."""

    docs: DataFrame
    rules: LineRules

    def items(self, stage: Stage) -> DataFrame:
        rules = self.rules
        profile_udf = make_text_udf(
            self.docs.sparkSession,
            lambda texts: profile_texts(texts, rules),
            _LINE_PROFILES_SCHEMA,
        )
        keyed_docs = self.docs.select(document_key().alias("document"), "text")
        lines = keyed_docs.select("document", F.inline(profile_udf("text")))
        origin = F.struct("document", "number")
        profile = F.struct("length", "edits", "signature")
        node = F.monotonically_increasing_id().alias("node")
        return stage(
            lines.select(
                node, origin.alias("origin"), "digest", "keys", profile.alias("profile")
            )
        )

    def could_link(self, one: Column, other: Column) -> Column:
        signature_distance = linking.hamming_distance(
            one["signature"], other["signature"], _SIGNATURE_WORDS
        )
        return _passes_signature_filter(
            F.abs(one["length"] - other["length"]),
            signature_distance,
            F.least(one["edits"], other["edits"]),
        )

    def matches_needed(self, one: Column, other: Column) -> Column:
        return F.lit(1)

    def texts(self, items: DataFrame) -> DataFrame:
        requested_lines = items.groupBy("origin.document").agg(
            F.collect_list(F.struct("node", "origin.number")).alias("wanted")
        )
        source_docs = join_lookup(
            self.docs.select(document_key().alias("document"), "text"),
            requested_lines,
            ["document"],
        )

        def extract_requested_lines(lines: Column) -> Column:
            return F.transform(
                "wanted", lambda line: F.struct(line["node"], lines[line["number"]])
            )

        return source_docs.select(
            F.inline(bind_once(split_lines(F.col("text")), extract_requested_lines))
        ).toDF("node", "text")

    def are_similar(self, left_text: Column, right_text: Column) -> Column:
        rules = self.rules

        def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return pa.array(
                map(
                    rules.alike,
                    _decode_and_strip(left_texts),
                    _decode_and_strip(right_texts),
                ),
                pa.bool_(),
            )

        return F.arrow_udf(verify_pairs, "boolean")(left_text, right_text)

    def join_tiles(
        self, postings: DataFrame, items: DataFrame, stage: Stage
    ) -> DataFrame:
        """Verify pairs inside each tile without materializing them as rows, as any shared segment makes a candidate."""
        rules = self.rules

        def find_links(tiles: pa.Array) -> pa.Array:
            return pa.array(
                _find_links_by_tile(tiles, rules), pa.list_(pa.list_(pa.int64()))
            )

        roles = {
            "group": F.col("key"),
            "seek": F.col("is_outsider"),
            "sought": F.lit(True),
        }
        members = postings.withColumns(roles).select(
            *roles, "node", "root", "is_outsider"
        )
        members = stage(members.join(items.select("node", "profile.*"), "node"))
        lines = stage(linking.lookup_texts(members, items, self))

        max_tile_side = F.lit(linking.TILE_SIDE.of(items.sparkSession))
        tile_side = F.least(max_tile_side, F.ceil(_TILE_CHARS / F.col("longest")))
        tiling_args = (
            F.col("seek"),
            F.col("sought"),
            F.col("seekers") / tile_side,
            F.col("targets") / tile_side,
        )
        tiled_members = linking.in_tiles(
            split_hot_keys(members, lines, stage).join(lines, "node"), *tiling_args
        )
        member = F.struct(
            "node",
            "root",
            "is_outsider",
            "probe",
            "probed",
            "length",
            "edits",
            "signature",
            "text",
        )
        tiles = tiled_members.groupBy("group", "tile").agg(
            F.collect_list(member).alias("members")
        )
        links = tiles.select(
            F.explode(F.arrow_udf(find_links, "array<array<long>>")("members")).alias(
                "ends"
            )
        )
        return stage(
            links.select(F.col("ends")[0].alias("one"), F.col("ends")[1].alias("other"))
        )


def _find_links_by_tile(
    tiles: pa.ListArray, rules: LineRules
) -> Iterator[list[list[int]]]:
    """Yield the links that connect similar lines in each tile, skipping pairs that are already connected."""
    members = tiles.flatten()
    node, root, is_outsider, is_probe, is_target, length, edits = (
        np.array(members.field(name))
        for name in (
            "node",
            "root",
            "is_outsider",
            "probe",
            "probed",
            "length",
            "edits",
        )
    )
    signature = (
        np.asarray(members.field("signature").flatten())
        .view(np.uint64)
        .reshape(-1, _SIGNATURE_WORDS)
    )
    lines = _decode_and_strip(members.field("text"))
    for start, end in pairwise(lengths_to_offsets(np.asarray(tiles.value_lengths()))):
        probes, targets = start + np.flatnonzero(is_probe[start:end])[
            :, None
        ], start + np.flatnonzero(is_target[start:end])
        max_distance = np.minimum(edits[probes], edits[targets])
        signature_distance = sum(
            np.bitwise_count(word[probes] ^ word[targets]) for word in signature.T
        )
        is_canonical_pair = ~is_outsider[targets] | (root[probes] < root[targets])
        candidates = np.nonzero(
            is_canonical_pair
            & _passes_signature_filter(
                abs(length[probes] - length[targets]), signature_distance, max_distance
            )
        )
        tile_roots, links = root[start:end], []
        for probe, target in zip(
            probes[candidates[0], 0].tolist(), targets[candidates[1]].tolist()
        ):
            if root[probe] != root[target] and rules.alike(lines[probe], lines[target]):
                tile_roots[tile_roots == root[probe]] = root[target]
                links.append([node[probe], node[target]])
        yield links


def _passes_signature_filter(
    length_diff: Number, signature_distance: Number, edits: Number
) -> Number:
    """Check whether the length difference and signature Hamming distance are possible within `edits` edits.

    Each character bigram flips one signature bit. A substitution changes four bigrams, and an insertion or deletion
    three. At least `length_diff` of the edits must be insertions or deletions.
    """
    return (length_diff <= edits) & (signature_distance <= 4 * edits - length_diff)


def _decode_and_strip(lines: pa.Array) -> list[str]:
    return [
        decoded(line).strip() for chunk in iter_utf8_chunks(lines) for line in chunk
    ]


def profile_texts(texts: Sequence[bytes], rules: LineRules) -> pa.ListArray:
    """Compute the join keys and profile of every line in each text, in chunks to bound the intermediate arrays."""
    line_numbers, lines, offsets = [], [], [0]
    for text in texts:
        for line_number, line in enumerate(map(str.strip, decoded(text).split("\n"))):
            if len(line) >= rules.min_chars:
                line_numbers.append(line_number)
                lines.append(line)
        offsets.append(len(lines))
    profiles = pa.concat_batches(
        [_profile_lines(chunk, rules) for chunk in chunk_texts(lines, _STEP_CHARS)]
    )
    return to_list_array(
        profiles.add_column(
            0, "number", pa.array(line_numbers, pa.int32())
        ).to_struct_array(),
        offsets,
    )


def _profile_lines(lines: Sequence[str], rules: LineRules) -> pa.RecordBatch:
    lengths = np.fromiter(map(len, lines), np.int64)
    columns = {
        "digest": pa.array(
            [xxhash.xxh3_128_digest(line.encode()) for line in lines], pa.binary()
        ),
        "keys": _compute_join_keys(lines, lengths, rules),
        "length": lengths.astype(np.int32),
        "edits": rules.edits(lengths).astype(np.int32),
        "signature": _compute_signatures(lines, lengths),
    }
    return pa.record_batch(columns)


def _compute_join_keys(
    lines: Sequence[str], lengths: np.ndarray, rules: LineRules
) -> pa.BinaryArray:
    """Hash the substrings from `segment_probes` into packed join keys for each line."""
    line, start, size, index = segment_probes(lengths, rules)
    start += lengths_to_offsets(lengths)[line]
    hashes = substring_hashes("".join(lines), start, start + size, _STEP_CHARS)
    keys = mix64(mix64(hashes) + index.view(np.uint64))
    return pack_numbers(keys, np.searchsorted(line, np.arange(len(lines) + 1)))


def _compute_signatures(lines: Sequence[str], lengths: np.ndarray) -> pa.ListArray:
    content = "\n".join(["", *lines, ""])
    line_bounds = lengths_to_offsets(lengths + 1)
    multiplier = np.uint32(GOLDEN_GAMMA >> np.uint64(32))
    signatures = np.zeros((len(lines), _SIGNATURE_WORDS), np.uint64)
    for offset in range(0, line_bounds[-1], 2 * _STEP_CHARS):
        code_points = to_code_points(content[offset : offset + 2 * _STEP_CHARS + 1])
        bits = (
            (code_points[:-1] * multiplier + code_points[1:]) * multiplier >> 25
        ).astype(np.uint8)
        bounds = (line_bounds - offset).clip(0, len(bits))
        lines_in_chunk = np.flatnonzero(np.diff(bounds))
        for word in range(_SIGNATURE_WORDS):
            signatures[lines_in_chunk, word] ^= np.bitwise_xor.reduceat(
                np.uint64(1) << (bits ^ 64 * word), bounds[lines_in_chunk]
            )
    return to_list_array(
        signatures.view(np.int64).ravel(), np.arange(len(lines) + 1) * _SIGNATURE_WORDS
    )
