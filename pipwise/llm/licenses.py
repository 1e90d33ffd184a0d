"""Detect license notices using dictionary-based compression.

Candidates are the blocks of text around cue words. The more wording a block shares with a template, the better it
compresses with that template as the dictionary. The templates with the highest compression savings are then diffed
against the block word by word, and the sentence around the best match determines whether the license is granted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pipwise.llm.batches import decoded, limit_arrow_batch_size, iter_utf8_chunks
from pipwise.llm.license_context import Passage, find_spdx_identifier_spans, tokenize
from pipwise.llm.license_texts import (
    CUES,
    DECISIVE_WORDS,
    STOP_WORDS,
    SPDX_TAG,
    TEMPLATES,
    LICENSE_REF_PREFIX,
    Template,
)

# Minimum compression saving for a candidate template, as a fraction of its saving on its own text.
_LEAST_SAVING = 0.4

# Context read on each side of a cue, as a multiple of the longest template. Allows for indentation and comment markers.
_PASSAGE_LENGTH_FACTOR = 2

# With these settings zstandard leaves literals uncompressed, so savings come only from matches with the template.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 6,
    "hash_log": 12,
}

_VERSION_SUFFIX = re.compile(r"(?:-only|-or-later|\+)$")

_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "saving": pa.float64(),
        "missing": pa.list_(pa.string()),
        "added": pa.list_(pa.string()),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: Sequence[str] = CUES,
    tolerance: float = 0.2,
) -> DataFrame:
    """Scan each full text and add its `notices` and distinct `licenses`. Preserves the row count and does not shuffle.

    Each notice contains the `license`, the zero-based `start` and `end` code point offsets, the compression `saving`
    relative to the template's saving on its own text, and the words `missing` from or `added` to the template's
    wording. Ignoring stop words, these differences are limited to a `tolerance` fraction of the template and never
    include a version, name or condition. Custom templates must contain a word that starts with one of `cues`.

    Notices negated in their own sentence ("not licensed under") and mere mentions of a license name are ignored. An
    SPDX tag produces one notice per license in its expression, including unknown licenses. `licenses` omits an
    unversioned name if the text also has a versioned one. Grants, denials and reserved rights are recognized in
    English, German, French, Spanish, Portuguese, Italian and Dutch; license names and texts only in English.

    Ties in word match score are broken by higher saving, then by template order. Null or empty texts have no notices,
    and empty input returns no rows. Results depend only on the text, so duplicate rows get identical results.
    Only one tokenized passage around a cue is held in memory at a time, regardless of text length.
    """
    if not templates or not cues:
        raise ValueError("a license scan needs templates and cues")

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates, cues, tolerance)
        for texts in batches:
            yield pa.array(
                [
                    scanner.notices(text)
                    for chunk in iter_utf8_chunks(texts)
                    for text in chunk
                ],
                pa.list_(_NOTICE_TYPE),
            )

    limit_arrow_batch_size(docs.sparkSession)
    with_notices = docs.withColumn(
        "notices",
        F.arrow_udf(scan_batches, from_arrow_type(pa.list_(_NOTICE_TYPE)))("text"),
    )
    with_licenses = with_notices.withColumn(
        "licenses", F.sort_array(F.array_distinct("notices.license"))
    )
    has_version = f"exists(licenses, other -> startswith('{LICENSE_REF_PREFIX}' || other, one || '-'))"
    return with_licenses.withColumn(
        "licenses", F.expr(f"filter(licenses, one -> NOT {has_version})")
    )


class _Match(NamedTuple):
    """A template match from word index `first` to `last` of a passage. `explains` is the word match score."""

    wording: _CompiledTemplate
    first: int
    last: int
    saving: float
    explains: int


class LicenseScanner:
    """Per-task license scanner that holds one compressor for each template."""

    def __init__(
        self, templates: Sequence[Template], cues: Sequence[str], tolerance: float
    ) -> None:
        self._plain = _compressor(None)
        self._wordings = [
            _CompiledTemplate(template, self._plain, tolerance)
            for template in templates
        ]
        self._identifiers = {
            template.license.lower(): template.license for template in templates
        }
        self._margin = _PASSAGE_LENGTH_FACTOR * max(
            len(template.text) for template in (*templates, *TEMPLATES)
        )
        self._cues = [cue.encode() for cue in cues]
        cue_patterns = (
            re.escape(cue) if cue.isupper() else f"(?i:{re.escape(cue)})"
            for cue in cues
        )
        self._cue_pattern = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(cue_patterns)})")

    def notices(self, content: bytes) -> list[dict]:
        """Return the license notices in a text, in order of appearance."""
        lowered = content.lower()
        if not any(
            cue in (content if cue.isupper() else lowered) for cue in self._cues
        ):
            return []
        text = decoded(content)
        results = []
        scanned_until = 0
        is_granted = False
        for cue_offset in (match.start() for match in self._cue_pattern.finditer(text)):
            if cue_offset < scanned_until:
                continue
            passage = Passage(
                text, max(cue_offset - self._margin, 0), cue_offset + self._margin
            )
            if match := max(
                self._matches(passage, cue_offset, scanned_until),
                key=lambda m: m.explains,
                default=None,
            ):
                if is_granted := _is_license_granted(
                    passage, match, scanned_until, is_granted
                ):
                    results += self._described(passage, match)
                scanned_until = max(
                    passage.spans[match.last][1], results[-1]["end"] if results else 0
                )
        return results

    def _matches(
        self, passage: Passage, cue_offset: int, scanned_until: int
    ) -> Iterator[_Match]:
        """Yield verified template matches anchored at the cue, or at its neighbours if the cue is a stop word."""
        indices = [
            i
            for i, word in enumerate(passage.words)
            if word not in STOP_WORDS and passage.spans[i][0] >= scanned_until
        ]
        words = [passage.words[i] for i in indices]
        cue_index = sum(passage.spans[i][0] < cue_offset for i in indices)
        is_stop_word = (
            cue_index == len(indices)
            or passage.spans[indices[cue_index]][0] > cue_offset
        )
        for anchor in range(
            max(cue_index - is_stop_word, 0), min(cue_index + 1, len(indices))
        ):
            for saving, compiled in self._winners(words, anchor):
                for first, last, score in compiled.confirm(words, anchor):
                    if not compiled.template.is_name or passage.is_whole_name(
                        indices[first], indices[last]
                    ):
                        yield _Match(
                            compiled,
                            *compiled.widen(passage, indices[first], indices[last]),
                            saving,
                            score,
                        )

    def _winners(
        self, words: Sequence[str], anchor: int
    ) -> Iterator[tuple[float, _CompiledTemplate]]:
        """Rank templates containing the anchor word by their saving on the window around it, down to `_LEAST_SAVING`."""
        candidates = [
            compiled for compiled in self._wordings if words[anchor] in compiled.words
        ]
        radii = {compiled.reach for compiled in candidates}
        blocks = {
            radius: _encode_words(words[max(anchor - radius, 0) : anchor + radius + 1])
            for radius in radii
        }
        baseline_sizes = {
            radius: len(self._plain.compress(block)) for radius, block in blocks.items()
        }
        savings = [
            (
                compiled.saving(blocks[compiled.reach], baseline_sizes[compiled.reach]),
                compiled,
            )
            for compiled in candidates
        ]
        return takewhile(
            lambda entry: entry[0] >= _LEAST_SAVING,
            sorted(savings, key=lambda entry: -entry[0]),
        )

    def _described(self, passage: Passage, match: _Match) -> Iterator[dict]:
        start = passage.spans[match.first][0]
        end = passage.spans[match.last][1]
        missing, added = _diff_words(
            match.wording.all_words, passage.words[match.first : match.last + 1]
        )
        match_details = {"saving": match.saving, "missing": missing, "added": added}
        if match.wording.template != SPDX_TAG:
            yield {
                "license": match.wording.template.license,
                "start": start,
                "end": end,
            } | match_details
            return
        for id_start, id_end in find_spdx_identifier_spans(passage.text, end):
            spdx_id = _VERSION_SUFFIX.sub("", passage.text[id_start:id_end])
            yield {
                "license": self._identifiers.get(spdx_id.lower(), spdx_id),
                "start": id_start,
                "end": id_end,
            } | match_details


def _is_license_granted(
    passage: Passage, match: _Match, previous_end: int, previous_granted: bool
) -> bool:
    """Return whether the text grants the matched license. In a list of names, each inherits the previous result."""
    if passage.is_denied(match.first, match.wording.template.is_name):
        return False
    if not match.wording.template.is_name:
        return True
    connector = passage.link_to(previous_end, match.first)
    if connector is not None and (previous_granted or "or" in connector):
        return previous_granted
    return passage.grants(match.first, match.last)


class _CompiledTemplate:
    """A template prepared for compression and matching. `words` is `all_words` without the stop words."""

    def __init__(
        self,
        template: Template,
        baseline_compressor: zstandard.ZstdCompressor,
        tolerance: float,
    ) -> None:
        self.template = template
        self.all_words = tokenize(template.text)
        self.words = [word for word in self.all_words if word not in STOP_WORDS]
        self._allowance = 0 if template.is_name else int(tolerance * len(self.words))
        self.reach = len(self.words) + self._allowance
        self._needed = DECISIVE_WORDS | {
            *tokenize(template.license),
            *(w for w in self.words if w[0].isdigit()),
        }
        content = _encode_words(self.words)
        self._compressor = _compressor(
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        )
        self._own_saving = max(
            len(baseline_compressor.compress(content))
            - len(self._compressor.compress(content)),
            1,
        )

    def saving(self, block: bytes, baseline_size: int) -> float:
        return (
            baseline_size - len(self._compressor.compress(block))
        ) / self._own_saving

    def confirm(
        self, words: Sequence[str], anchor: int
    ) -> Iterator[tuple[int, int, int]]:
        """Align the template on the anchor word and yield (first, last, score) for each alignment within tolerance."""
        for start in (
            anchor - i for i, word in enumerate(self.words) if word == words[anchor]
        ):
            offset = max(start - self._allowance, 0)
            runs = SequenceMatcher(
                None, self.words, words[offset : start + self.reach], False
            ).get_matching_blocks()
            first = offset + runs[0].b
            last = offset + runs[-2].b + runs[-2].size - 1
            missing, added = _diff_words(self.words, words[first : last + 1])
            preserves_meaning = self._needed.isdisjoint(
                missing
            ) and DECISIVE_WORDS.isdisjoint(added)
            if (
                first <= anchor <= last
                and preserves_meaning
                and len(missing + added) <= self._allowance
            ):
                yield first, last, len(self.words) - 2 * len(missing) - len(added)

    def widen(self, passage: Passage, first: int, last: int) -> tuple[int, int]:
        """Extend the match to include leading and trailing stop words shared by the template and the passage."""

        def count_shared_stop_words(
            template_words: Sequence[str], passage_words: Sequence[str]
        ) -> int:
            boundary_words = list(takewhile(STOP_WORDS.__contains__, template_words))[
                ::-1
            ]
            return len(
                list(
                    takewhile(
                        lambda pair: pair[0] == pair[1],
                        zip(boundary_words, passage_words),
                    )
                )
            )

        leading_count = count_shared_stop_words(
            self.all_words, passage.words[:first][::-1]
        )
        return first - leading_count, last + count_shared_stop_words(
            self.all_words[::-1], passage.words[last + 1 :]
        )


def _diff_words(
    template_words: Sequence[str], text_words: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Diff the text against the template and return the missing words and the added words."""
    changes = [
        change
        for change in SequenceMatcher(
            None, template_words, text_words, False
        ).get_opcodes()
        if change[0] != "equal"
    ]
    missing = [
        word for _, start, end, _, _ in changes for word in template_words[start:end]
    ]
    return missing, [
        word for _, _, _, start, end in changes for word in text_words[start:end]
    ]


def _compressor(
    dictionary: zstandard.ZstdCompressionDict | None,
) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _encode_words(words: Sequence[str]) -> bytes:
    """Encode each word followed by its hash. Otherwise short words like "BSD" cost less as literals than as matches.

    Padding is appended because the compressor does not search for matches in the last few bytes.
    """
    return (
        b"".join(word + xxhash.xxh3_128_digest(word) for word in map(str.encode, words))
        + b".,;:!?()[]"
    )
