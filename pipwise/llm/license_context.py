"""Context analysis to determine whether a notice grants, negates or only mentions a license."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from itertools import takewhile

from pipwise.llm.license_texts import (
    CONNECTIVES,
    NEGATION_SCOPE_WORDS,
    NEGATION_WORDS,
    STOP_WORDS,
    GRANT_WORDS,
    INTRO_WORDS,
    LICENSE_WORDS,
    QUALIFIERS,
    CANONICAL_SPELLINGS,
)

_WORD = re.compile(
    r"\d+(?:\.\d+)*|share[- ]alike|non[- ]commercial|no[- ]deriv(?:ative works|atives|s)"
    r"|[a-z]{1,6}(?=v\d)|[^\W\d_]+(?:['’]t\b)?",
    re.IGNORECASE,
)
_SENTENCE_END = re.compile(r"[.!?;]\S{0,3}\s")
_CLAUSE_END = re.compile(r"[,:()–—|]| - ")
_VERSION = re.compile(r"\d(?:\.\d+)*")

# A hyphen continues an identifier, unless the suffix only specifies a version range or the kind of license.
_NAME_CONTINUATION = re.compile(
    r"-(?!only|or-later|licen|lizenz|style|like)\w", re.IGNORECASE
)
_IDENTIFIER = r"""[\s("']*([A-Za-z0-9](?:[\w.:-]*\w)?\+?)[)"']*"""
_FIRST_IDENTIFIER = re.compile(rf"""["']?[ \t]*[:=]{_IDENTIFIER}""")
_NEXT_IDENTIFIER = re.compile(
    rf"[ \t)]*(?:(?:AND|OR|and|or|(?P<exception>WITH|with))\b|/){_IDENTIFIER}"
)


def tokenize(text: str) -> list[str]:
    """Split text into normalized words."""
    return [_normalize_word(word) for word in _WORD.findall(text)]


def find_spdx_identifier_spans(text: str, start: int) -> Iterator[tuple[int, int]]:
    """Yield the license spans in the SPDX expression after a tag ending at `start`, skipping WITH exceptions."""
    match = _FIRST_IDENTIFIER.match(text, start)
    while match:
        if not match.groupdict().get("exception"):
            yield match.span(match.lastindex)
        match = _NEXT_IDENTIFIER.match(text, match.end())


class Passage:
    """A tokenized range of text: normalized `words` and their character `spans`. Positions are word indices."""

    def __init__(self, text: str, start: int, end: int) -> None:
        self.text = text
        self.spans = [match.span() for match in _WORD.finditer(text, start, end)]
        # If the passage contains "Lizenz", treat "mit" as the German word for "with" unless it is uppercase.
        prepositions = ("mit", "Mit") if "lizenz" in text[start:end].lower() else ()
        raw_words = (text[start:end] for start, end in self.spans)
        self.words = [
            "with" if word in prepositions else _normalize_word(word)
            for word in raw_words
        ]
        for index, word in enumerate(self.words):
            # A number that starts a line or sentence is a section number, not a version of the preceding license name.
            if (
                index
                and word[0].isdigit()
                and ("\n" in self._gap(index) or self._opens_sentence(index))
            ):
                starts_license_name = self.words[index + 1 : index + 2] in (
                    ["clause"],
                    ["bsd"],
                )
                self.words[index] = (
                    word
                    if starts_license_name or self.words[index - 1] == "version"
                    else f"#{word}"
                )

    def is_denied(self, first: int, is_name: bool) -> bool:
        """Return whether the word at `first` is negated within its clause, as in "not released under the".

        A notice that is a standalone statement can only be negated by the immediately preceding word.
        """
        scope_start = self._lead(
            first,
            NEGATION_SCOPE_WORDS if is_name or self.words[first] in STOP_WORDS else (),
        )
        if (
            self._opens_sentence(scope_start)
            or self.words[scope_start - 1] not in NEGATION_WORDS
        ):
            return False
        return not _CLAUSE_END.search(
            self.text, self.spans[scope_start - 1][1], self.spans[first][0]
        )

    def link_to(self, previous_end: int, first: int) -> Sequence[str] | None:
        """Return connectives ("or the") from character `previous_end` to word `first`; None if other words intervene."""
        run_start = self._lead(first, CONNECTIVES)
        is_linked = (
            self.spans[run_start if self._opens_sentence(run_start) else run_start - 1][
                0
            ]
            < previous_end
        )
        return self.words[run_start:first] if is_linked else None

    def is_whole_name(self, first: int, last: int) -> bool:
        """Return whether words `first` to `last` form a complete license name, not a prefix or suffix of another."""
        if _NAME_CONTINUATION.match(self.text, self.spans[last][1]):
            return False
        if not self._opens_sentence(first) and self.words[first - 1] in QUALIFIERS:
            return False
        next_word = next(
            (word for word in self._rest_of_sentence(last) if word not in STOP_WORDS),
            "",
        )
        return not _VERSION.fullmatch(next_word) or any(
            map(_VERSION.fullmatch, self.words[first : last + 1])
        )

    def grants(self, first: int, last: int) -> bool:
        """Return whether a name is introduced as a license, is stated to apply, or appears as a title."""
        intro_start = self._lead(first, CONNECTIVES | INTRO_WORDS)
        trailing_words = self._rest_of_sentence(last)
        name = self.words[first : last + 1]
        sentence = [*self.words[self._lead(first) : first], *name, *trailing_words]
        if LICENSE_WORDS.isdisjoint(name) and GRANT_WORDS.isdisjoint(sentence):
            return False
        is_delimited = (
            self._opens_sentence(intro_start) or not self._gap(intro_start).isspace()
        )
        is_title = is_delimited and not (
            trailing_words
            and self._gap(last + 1).isspace()
            and self._initial(last + 1).islower()
        )
        is_introduced = not INTRO_WORDS.isdisjoint(self.words[intro_start:first])
        is_explicit_name = "license" in name or not LICENSE_WORDS.isdisjoint(name)
        return (
            is_introduced
            or trailing_words[:1] in (["licensed"], ["applies"])
            or (is_title and is_explicit_name)
        )

    def _lead(self, index: int, allowed_words: Collection[str] | None = None) -> int:
        """Return the start of the run of `allowed_words` (any by default) that precedes `index` in its sentence."""
        while not self._opens_sentence(index) and (
            allowed_words is None or self.words[index - 1] in allowed_words
        ):
            index -= 1
        return index

    def _rest_of_sentence(self, last: int) -> Sequence[str]:
        indices = takewhile(
            lambda index: not self._opens_sentence(index),
            range(last + 1, len(self.words)),
        )
        return [self.words[index] for index in indices]

    def _opens_sentence(self, index: int) -> bool:
        """Return whether a word starts a sentence. A capitalized line start counts unless it follows a connective."""
        if not index:
            return True
        separator = self._gap(index)
        previous_word = self.words[index - 1]
        if _SENTENCE_END.search(separator):
            return previous_word != "version"
        return (
            "\n" in separator
            and self._initial(index).isupper()
            and previous_word not in CONNECTIVES
        )

    def _gap(self, index: int) -> str:
        return self.text[self.spans[index - 1][1] : self.spans[index][0]]

    def _initial(self, index: int) -> str:
        return self.text[self.spans[index][0]]


def _normalize_word(word: str) -> str:
    word = word.lower().removesuffix(".0").replace("-", "").replace(" ", "")
    return (
        "not" if word.endswith(("n't", "n’t")) else CANONICAL_SPELLINGS.get(word, word)
    )
