"""Synthetic labelled findings for bootstrapping the secret scanner on a corpus that has no labels yet.

All credentials here are fake. Values are derived from hashes, and the words in and around them come from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.llm.secret_candidates import CONTEXT_CHARS
from pipwise.llm.secret_scan import SecretFilter, common_words, train_secret_filter

# Context templates. The section sign marks where the value goes.
ASSIGNMENT_TEMPLATES = (
    *(
        'token = "§"',
        "api_key: '§'",
        "SECRET_KEY=§",
        '"client_secret": "§",',
        "accessToken: §",
        "--api-key §",
    ),
    *("Authorization: Bearer §", "Authorization: Basic §", "?auth=§&page=2"),
)
PASSWORD_TEMPLATES = (
    *(
        'password = "§"',
        "password: §",
        "db_password = §",
        "DB_PWD=§",
        "--password §",
        '"passphrase": "§",',
    ),
    *("postgres://admin:§@db", "<password>§</password>", "smtp_pass: '§'"),
)
PROSE_TEMPLATES = ("the password is §", "login admin password §", "my api key is: §")
DIGEST_TEMPLATES = (
    "commit §",
    'sha256 = "§"',
    "checksum: §",
    '"request_id": "§"',
    "etag=§",
    "public_key: §",
    "key_id = §",
)
ATTRIBUTE_TEMPLATES = ('name = "§"', "color: '§'", "page=§", 'href="§"', "author: §")
EXAMPLE_TEMPLATES = (
    'for example token = "§"',
    "dummy api_key: '§'",
    'secret = "§" # fake value',
    "sample password: §",
)
BARE_TEMPLATES = ("§", "§.", "§!!")

TOKEN_PREFIXES = ("ghp_", "xoxb-", "sk_live_", "glpat-", "AIza")
PLACEHOLDERS = (
    "your_api_key_here",
    "x" * 32,
    "${ACCESS_TOKEN}",
    "<password>",
    "changeme",
    "required",
    "********",
)
PRODUCTION_PATHS = (None, None, "deploy/.env", "app/settings.py", "src/client.js")
TEST_PATHS = ("tests/fixtures/login.json", "docs/README.md", "examples/client.py")

RANDOM_SHAPES = (
    "hex",
    "upper_hex",
    "base64",
    "padded_base64",
    "letters_digits",
    "base32",
    "uuid",
)
PASSWORD_SHAPES = (
    "short_random",
    "random_with_signs",
    "word_and_year",
    "word_with_digits",
    "short_hex",
)
CREDENTIAL_SHAPES = (
    "cloud_key",
    "prefixed",
    "web_token",
    "private_key",
    "escaped_private_key",
)
WORD_SHAPES = ("long_word", "upper_word", "identifier", "dashed_words", "file")

# Each case is (value shapes, templates, paths, is_secret). A path of None falls back to the document's own path.
CASES = (
    (
        RANDOM_SHAPES,
        ASSIGNMENT_TEMPLATES + PASSWORD_TEMPLATES[:3],
        PRODUCTION_PATHS,
        True,
    ),
    (
        PASSWORD_SHAPES,
        PASSWORD_TEMPLATES + PROSE_TEMPLATES + ASSIGNMENT_TEMPLATES[:4],
        PRODUCTION_PATHS,
        True,
    ),
    (
        ("word", "phrase", "dashed_words", "pin", "mixed_case"),
        PASSWORD_TEMPLATES,
        PRODUCTION_PATHS,
        True,
    ),
    (
        CREDENTIAL_SHAPES,
        BARE_TEMPLATES + ASSIGNMENT_TEMPLATES,
        PRODUCTION_PATHS + TEST_PATHS,
        True,
    ),
    (
        (*RANDOM_SHAPES, "number", "short_random", "word_and_year"),
        BARE_TEMPLATES + DIGEST_TEMPLATES + ATTRIBUTE_TEMPLATES,
        PRODUCTION_PATHS,
        False,
    ),
    ((*WORD_SHAPES, "number"), BARE_TEMPLATES, PRODUCTION_PATHS, False),
    (
        ("word", "phrase", "identifier", "dashed_words", "file"),
        ATTRIBUTE_TEMPLATES + ASSIGNMENT_TEMPLATES,
        PRODUCTION_PATHS,
        False,
    ),
    (
        ("placeholder", "attribute", "call", "variable"),
        ASSIGNMENT_TEMPLATES + PASSWORD_TEMPLATES,
        PRODUCTION_PATHS + TEST_PATHS,
        False,
    ),
    (
        ("letters_digits", "short_random"),
        EXAMPLE_TEMPLATES,
        PRODUCTION_PATHS + TEST_PATHS,
        False,
    ),
    (("word_and_year", "short_random"), PASSWORD_TEMPLATES, TEST_PATHS, False),
)


def train_starter_filter(docs: DataFrame, path_col: str = "source") -> SecretFilter:
    """Train a random forest on `generate_starter_findings`, using the corpus's common words as the dictionary."""
    return train_secret_filter(
        generate_starter_findings(docs, path_col), common_words(docs)
    )


def generate_starter_findings(
    docs: DataFrame, path_col: str = "source", rows_per_shape: int = 160, seed: int = 0
) -> DataFrame:
    """Generate findings labelled with `is_secret` for each case and `shape`, using words from `rows_per_shape` docs.

    Union the result with your own findings to train on both. A corpus with no non-null text produces no rows.
    """
    texts = docs.select("text", F.col(path_col).cast("string").alias("path")).dropna(
        subset="text"
    )
    sampled_docs = texts.orderBy(F.xxhash64(F.lit(seed), "text", "path")).limit(
        rows_per_shape
    )
    words = F.concat(
        F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]{2,15}\b"), 0), F.lit(["text"])
    )
    tokenized = sampled_docs.select(
        F.struct("path", words.alias("words")).alias("sample")
    )
    samples = tokenized.agg(F.sort_array(F.collect_list("sample")).alias("all")).filter(
        "size(all) > 0"
    )
    draws = samples.select(
        "all", F.explode(F.sequence(F.lit(0), F.lit(rows_per_shape - 1))).alias("draw")
    )
    draws = draws.select(
        "draw", F.inline(F.array(F.col("all")[F.col("draw") % F.size("all")]))
    )

    cases = [
        F.struct(
            F.lit(shape).alias("shape"),
            F.lit(list(templates)).alias("settings"),
            F.lit(list(paths)).cast("array<string>").alias("paths"),
            F.lit(is_secret).alias("is_secret"),
        )
        for shapes, templates, paths, is_secret in CASES
        for shape in shapes
    ]
    df = draws.select("*", F.inline(F.array(*cases)))
    df = df.withColumn(
        "salt",
        F.concat_ws(" ", F.lit(seed), "draw", "shape", F.hash("settings", "paths")),
    )
    template_parts = F.split(_pick(F.col("settings"), "setting"), "§")
    return df.select(
        F.coalesce(
            *(
                F.when(F.col("shape") == shape, value)
                for shape, value in _values_by_shape().items()
            )
        ).alias("value"),
        F.right(
            F.concat_ws(" ", _sample_words("before", 8), template_parts[0]),
            F.lit(CONTEXT_CHARS),
        ).alias("before"),
        F.left(
            F.concat_ws(" ", template_parts[1], _sample_words("after", 8)),
            F.lit(CONTEXT_CHARS),
        ).alias("after"),
        F.coalesce(_pick(F.col("paths"), "path"), "path").alias("path"),
        "is_secret",
        "shape",
    )


def _pick(options: Column | list, hash_key: Column | str) -> Column:
    options = F.lit(options)
    return options[F.pmod(F.hash("salt", F.lit(hash_key)), F.size(options))]


def _sample_words(hash_key: str, count: int) -> Column:
    indices = F.sequence(F.lit(1), F.lit(count))
    return F.transform(
        indices, lambda index: _pick(F.col("words"), F.hash(F.lit(hash_key), index))
    )


def _values_by_shape() -> dict[str, Column]:
    digest = F.sha2("salt", 512)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), r"\s|=", "")
    alnum = F.translate(base64, "+/", "")
    digits = F.translate(digest, "abcdef", "")

    def truncate(text: Column, *lengths: int) -> Column:
        return F.left(text, _pick(list(lengths), "length"))

    def join_words(count: int, separator: str) -> Column:
        return F.lower(F.array_join(_sample_words("value", count), separator))

    def build_private_key(newline: str) -> Column:
        return F.concat_ws(
            newline,
            F.lit("-----BEGIN PRIVATE KEY-----"),
            base64,
            F.lit("-----END PRIVATE KEY-----"),
        )

    word = truncate(join_words(10, ""), 5, 6, 8, 10)
    long_word = truncate(join_words(10, ""), 16, 17, 18, 20, 24)
    return {
        "hex": truncate(digest, 32, 40, 40, 64),
        "upper_hex": F.upper(truncate(digest, 20, 32, 40)),
        "base64": truncate(base64, 24, 40, 44, 64),
        "padded_base64": F.base64(
            F.concat(word, F.lit(":"), truncate(alnum, 6, 8, 13)).cast("binary")
        ),
        "letters_digits": truncate(alnum, 16, 20, 24, 32, 48),
        "base32": truncate(F.upper(F.translate(alnum, "0189", "")), 16, 26, 32),
        "uuid": F.regexp_replace(
            digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "short_random": truncate(alnum, 8, 10, 12),
        "random_with_signs": F.translate(
            truncate(base64, 8, 10, 14, 20), "ABCDabcd", "!#$%*?^~"
        ),
        "word_and_year": F.concat(
            F.initcap(word), _pick(["123", "2024", "1987!", "_42", "#1"], "ending")
        ),
        "word_with_digits": F.concat(
            F.translate(word, "aeiost", "431057"), truncate(digits, 1, 2)
        ),
        "short_hex": truncate(digest, 8, 10, 12),
        "mixed_case": truncate(F.translate(alnum, "0123456789", ""), 8, 10, 14),
        "pin": truncate(digits, 4, 6, 8),
        "cloud_key": F.concat(F.lit("AKIA"), F.upper(truncate(alnum, 16))),
        "prefixed": F.concat(
            _pick(list(TOKEN_PREFIXES), "prefix"), truncate(alnum, 36)
        ),
        "web_token": F.regexp_replace(alnum, r"^(.{17})(.{30})", "eyJ$1.$2."),
        "private_key": build_private_key("\n"),
        "escaped_private_key": build_private_key("\\n"),
        "number": truncate(digits, 16, 16, 19, 24),
        "word": word,
        "phrase": join_words(4, " "),
        "long_word": F.when(
            _pick([True, False, False], "case"), F.initcap(long_word)
        ).otherwise(long_word),
        "upper_word": F.upper(long_word),
        "identifier": join_words(4, "_"),
        "dashed_words": join_words(4, "-"),
        "file": join_words(5, "/"),
        "placeholder": _pick(list(PLACEHOLDERS), "value"),
        "attribute": join_words(2, "."),
        "call": F.concat(join_words(2, "_"), _pick(["()", "(name)", "["], "ending")),
        "variable": F.concat(F.lit("$"), F.upper(join_words(2, "_"))),
    }
