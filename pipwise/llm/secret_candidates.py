"""High-recall regex for secret candidates. Misses can't be recovered later, but false positives can be filtered out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipwise.llm.columns import bind_once

CONTEXT_CHARS = 48

# Keywords found in the names of password and credential settings.
PASSWORD_WORDS = r"passw|passphrase|passcode|pwd|pass\b"
SECRET_WORDS = f"{PASSWORD_WORDS}|secret|token|key|credential|bearer|auth"

# A PEM private key through its END line, including headers and escapes. Without an END line, match all key-like lines.
_PEM_LABEL = r"[A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
_PEM_BLOCK = (
    rf"-----BEGIN {_PEM_LABEL}(?:(?>[\s\S]*?(?=-----))-----END {_PEM_LABEL}"
    r"|(?:(?:\s|\\[rn])++(?:[\w-]++: [^\n\\]++|[A-Za-z0-9+/]{16,}+=*+|[A-Za-z0-9+/]++=++))++)"
)

# A name containing a secret keyword, up to the start of its value. The separator is an assignment operator, or a space
# if the name is a CLI option or the next word has a digit or quote. Auth schemes such as "Basic" belong to the prefix.
_NAME = r"[\w+/-]++"
_ASSIGNMENT_OPERATOR = r"""\\?["'\]]{0,2}[ \t]*+(?:=>|:=|[:=>])"""
_KEYWORD_PREFIX = (
    rf"""(?={_NAME}(?:{_ASSIGNMENT_OPERATOR}| (?:is:? )?[^\s\d"']*+[\d"'])|-{_NAME} )"""
    rf"(?i:(?=[\w+/-]*?(?:{SECRET_WORDS})))"
    rf"""{_NAME}(?>{_ASSIGNMENT_OPERATOR}| is:? | )[ \t]*+(?:\\?["'])?+(?i:(?:basic|bearer|token) ++)?+"""
)

# The value after that prefix ends at its closing quote or, if unquoted, at whitespace, the next setting or an end tag.
_PREFIXED_VALUE = (
    r"""(?<=")[^"\n]{4,200}?(?=\\?")|(?<=')[^'\n]{4,200}+(?=')"""
    r"""|[^\s"']\S{3,}?(?=[,;]?(?:\s|\z)|\\?["'](?:[\s,;)}\]>]|\z)|[&;][\w ]{1,30}=|</)"""
)

# Values with no keyword prefix: JWTs, long unbroken strings, and shorter values in assignments or URLs.
_BARE_VALUE = (
    r"eyJ[\w-]++\.[\w-]++\.[\w-]++"
    r"""|(?<=:)[^\s"':@/]{4,}+(?=@)"""
    r"""|[\w+/-]{16,}+(?:={1,2}+(?![\w"']))?"""
    r"""|(?<=["'=])(?:(?<=[:=] ?["'])[^\s"']{6,}+|(?<==)[^\s"'&;]{6,}+)"""
)

_CANDIDATE = rf"{_PEM_BLOCK}|(?<![\w+/-])(?:({_KEYWORD_PREFIX})(?:{_PEM_BLOCK}|{_PREFIXED_VALUE})|{_BARE_VALUE})"


def extract_candidates(text: Column) -> Column:
    """Split a text into n candidate `values` and the n + 1 `gaps` around them. Return null if it has no candidates."""

    def split_on_matches(matches: Column) -> Column:
        def move_prefixes_to_gaps(prefixes: Column) -> Column:
            values = F.zip_with(
                matches,
                prefixes,
                lambda match, prefix: F.substr(match, F.length(prefix) + 1),
            )
            gaps = F.zip_with(
                F.split(text, _CANDIDATE),
                prefixes,
                lambda gap, prefix: F.concat_ws("", gap, prefix),
            )
            return F.struct(values.alias("values"), gaps.alias("gaps"))

        return F.when(
            F.size(matches) > 0,
            bind_once(
                F.regexp_extract_all(text, F.lit(_CANDIDATE), 1), move_prefixes_to_gaps
            ),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(_CANDIDATE), 0), split_on_matches)


def in_context(pieces: Column) -> Column:
    """Return each `value` from `extract_candidates` with the context `before` and `after` it."""
    values, gaps = pieces["values"], pieces["gaps"]

    def add_context(value: Column, index: Column) -> Column:
        preceding_text = F.concat_ws("", F.get(values, index - 1), gaps[index])
        return F.struct(
            value.alias("value"),
            F.right(preceding_text, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
        )

    return F.transform(values, add_context)
