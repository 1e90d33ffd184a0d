"""Run two tokenizers over the same texts, caching results so that each distinct word is encoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, compress, pairwise, repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from pipwise.llm.batches import (
    lengths_to_offsets,
    decoded,
    concat_bytes,
    concat_ranges,
    to_binary_array,
)

# Uncached words are batched into strings of about this many bytes, which is cheaper than one encode call per word.
_BUNDLE_BYTES = 2**9

# A task clears its cache once the cached words exceed this many bytes.
_REMEMBERED_BYTES = 2**23

# A byte-level vocabulary maps these bytes to the same code points, and all other bytes to code points from U+0100 up.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class TokenizerPair(NamedTuple):
    """The serialized models of a `tokenizers` byte-level BPE (A) and a SentencePiece BPE (B)."""

    byte_level: str
    sentence_piece: bytes

    @classmethod
    def read(
        cls, byte_level_path: str | Path, sentence_piece_path: str | Path
    ) -> TokenizerPair:
        """Read a tokenizer.json and a .model file. Executors don't need access to the files."""
        return cls(
            Path(byte_level_path).read_text("utf-8"),
            Path(sentence_piece_path).read_bytes(),
        )


class TokenizedWords(NamedTuple):
    """Token `ids` for a word sequence, their end byte offsets (`ends`), and per-word offsets into them (`bounds`)."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class PairedTokens(NamedTuple):
    """Both tokenizations of a word sequence. `is_spelt` marks words that round-trip in both; others have no tokens."""

    a: TokenizedWords
    b: TokenizedWords
    is_spelt: np.ndarray


def find_word_starts(text: bytes) -> np.ndarray:
    """Return the offsets of single spaces between non-whitespace characters. A word includes its leading space."""
    data = np.frombuffer(b"   " + text + b" ", np.uint8)
    spaces = np.flatnonzero(
        (data[3:-1] == 0x20) & (data[2:-2] > 0x20) & (data[4:] > 0x20)
    )
    # Other Unicode spaces and SentencePiece's space marker have the UTF-8 lead bytes C2 and E1 to E3.
    return spaces[
        (data[spaces + 1] != 0xC2) & ((data[spaces] < 0xE1) | (data[spaces] > 0xE3))
    ]


class WordEncoder:
    """A per-task pair of tokenizers with a cache of the words encoded so far."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._sides = _load_byte_level(pair.byte_level), _load_sentencepiece(
            pair.sentence_piece
        )
        self._tokens_cross_words = any(
            len(find_word_starts(b"\n".join(tokenizer.spellings)))
            for tokenizer in self._sides
        )
        self._forget()

    def split(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split non-empty texts, each prefixed with a space, and return the words and each text's offsets into them.

        Texts are left unsplit if either vocabulary contains a multi-word token.
        """
        content = b" ".join([b"", *texts])
        text_offsets = lengths_to_offsets(len(text) + 1 for text in texts)
        word_starts = [] if self._tokens_cross_words else [find_word_starts(content)]
        offsets = _merge_offsets(text_offsets, *word_starts)
        return to_binary_array(content, offsets), np.searchsorted(offsets, text_offsets)

    def encode(self, words: pa.Array) -> PairedTokens:
        """Encode words returned by `split` with both tokenizers."""
        if self._bytes > _REMEMBERED_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_pylist()
        word_ids = np.fromiter(
            map(self._numbers.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        if (is_new := word_ids < 0).any():
            word_ids[is_new] = self._learn(
                list(compress(distinct_words, is_new.tolist()))
            )
        word_ids = word_ids[dict_encoded.indices.to_numpy()]
        a, b = (tokenizer.tokens_of(word_ids) for tokenizer in self._sides)
        return PairedTokens(a, b, np.diff(a.bounds) > 0)

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._bytes = 0
        for tokenizer in self._sides:
            tokenizer.forget()

    def _learn(self, words: list[bytes]) -> range:
        (a_ids, a_counts), (b_ids, b_counts) = (
            tokenizer.spell(words) for tokenizer in self._sides
        )
        round_trips = (a_counts > 0) & (b_counts > 0)
        for tokenizer, ids, counts in zip(
            self._sides, (a_ids, b_ids), (a_counts, b_counts)
        ):
            tokenizer.remember(
                ids[np.repeat(round_trips, counts)], counts * round_trips
            )
        word_ids = range(len(self._numbers), len(self._numbers) + len(words))
        self._numbers.update(zip(words, word_ids))
        self._bytes += sum(map(len, words))
        return word_ids


class _CachedTokenizer:
    """A tokenizer with the bytes of each token and a cache of token ids indexed by word id."""

    def __init__(
        self,
        token_bytes: list[bytes],
        encode: Callable[[list[str]], Iterator[list[int]]],
    ) -> None:
        self.spellings, self._encode = token_bytes, encode
        self._by_id = pa.array(token_bytes, pa.large_binary())
        self._lengths = np.fromiter(map(len, token_bytes), np.int32)

    def forget(self) -> None:
        self._ids, self._bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def remember(self, ids: np.ndarray, counts: np.ndarray) -> None:
        self._bounds = np.concatenate(
            (self._bounds, len(self._ids) + np.cumsum(counts))
        )
        self._ids = np.concatenate((self._ids, ids))

    def tokens_of(self, word_ids: np.ndarray) -> TokenizedWords:
        starts = self._bounds[word_ids]
        counts = self._bounds[word_ids + 1] - starts
        ids = self._ids[concat_ranges(starts, counts)]
        return TokenizedWords(
            ids,
            np.cumsum(self._lengths[ids], dtype=np.int32),
            lengths_to_offsets(counts),
        )

    def spell(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word counts. Words that fail to round-trip, found by bisection, get no tokens."""
        content = b"".join(words)
        offsets = lengths_to_offsets(map(len, words))
        forced_splits = offsets[~np.isin(offsets, find_word_starts(content))]
        splits = _merge_offsets(
            forced_splits,
            offsets[
                np.searchsorted(offsets, np.arange(0, len(content), _BUNDLE_BYTES))
            ],
        )
        batches = [
            decoded(content[start:end]) for start, end in pairwise(splits.tolist())
        ]
        ids = np.fromiter(chain.from_iterable(self._encode(batches)), np.int32)
        if concat_bytes(self._by_id.take(ids)) == content:
            return ids, np.diff(
                np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)
            )
        if len(words) == 1:
            return ids[:0], np.zeros(1, np.int64)
        halves = self.spell(words[: len(words) // 2]), self.spell(
            words[len(words) // 2 :]
        )
        ids, counts = map(np.concatenate, zip(*halves))
        return ids, counts


def _load_byte_level(tokenizer_json: str) -> _CachedTokenizer:
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    token_bytes = [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]
    return _CachedTokenizer(
        token_bytes,
        lambda texts: (
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ),
    )


def _load_sentencepiece(model: bytes) -> _CachedTokenizer:
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)

    def id_to_bytes(token_id: int) -> bytes:
        piece = tokenizer.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    # SentencePiece adds its own leading space, so strip ours before encoding.
    token_bytes = [
        id_to_bytes(token_id) for token_id in range(tokenizer.get_piece_size())
    ]
    return _CachedTokenizer(
        token_bytes, lambda texts: (tokenizer.encode(text[1:]) for text in texts)
    )


def _merge_offsets(*offsets: np.ndarray) -> np.ndarray:
    """Merge sorted offset arrays and remove duplicates."""
    merged = np.sort(np.concatenate(offsets), kind="stable")
    return merged[np.diff(merged, prepend=-1) > 0]
