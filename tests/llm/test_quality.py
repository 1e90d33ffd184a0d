"""Tests for text quality metrics and per-host boilerplate removal."""

import random
import re
from collections import defaultdict

import pytest

from pipwise.llm import queries
from pipwise.llm.quality import (
    QUALITY_METRICS,
    QualityRules,
    apply_quality_rules,
    with_quality_metrics,
)
from tests.helpers import assert_same_table, explain_plan, run_sql, sorted_tuples
from tests.llm.corpus import (
    doc,
    make_docs_df,
    preserves_colliding_columns,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
    words_of,
    write_documents,
)

FOOTER = "Page {} of the archive. Subscribe to our letter today and never miss a story"


def test_quality_metrics_on_short_texts(spark):
    expected_by_text = {
        None: (0, 0, 0, 0, 0),
        "a b\x0bc <é> #": (4, 8, 3, 0, 0),
        "x\n \nx\n \nx \nx": (4, 4, 0, 2, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "1 2 3 4 5 6 - 1 2 3 4\n5 6 -- 1 2 3 4": (18, 19, 0, 0, 12),
    }
    metrics_df = with_quality_metrics(
        make_docs_df(spark, [doc(*pair) for pair in enumerate(expected_by_text)])
    )
    assert [
        row[1:] for row in sorted_tuples(metrics_df, "doc_id", *QUALITY_METRICS)
    ] == list(expected_by_text.values())


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_removes_host_boilerplate_and_rejects_pages_left_too_short(request, session):
    pages = [doc(i, f"{generate_text(i, 40)}\n\n{FOOTER.format(i)}") for i in range(3)]
    short_page = doc(3, f"{FOOTER.format(77).upper()}!\nonly three words")
    other_host_page = doc(4, f"{generate_text(4, 12)}\n{FOOTER.format(1)}", source=None)
    duplicates = [doc(i, generate_text("copy", 30)) for i in range(10, 20)]
    rows = [*pages, short_page, other_host_page, *duplicates, *edge_case_rows()]
    docs_df = with_colliding_columns(
        make_docs_df(request.getfixturevalue(session), rows), "kept", "n_words"
    )
    result_df = apply_quality_rules(docs_df, rules=QualityRules(max_line_documents=3))
    result = result_df.collect()
    by_id = {row.doc_id: row for row in result}
    assert (len(result), preserves_colliding_columns(result)) == (len(rows), True)
    assert (by_id[0].clean_text, by_id[0].n_removed_words, by_id[0].kept) == (
        generate_text(0, 40) + "\n",
        15,
        True,
    )
    assert (by_id[3].clean_text, by_id[3].base_failed, by_id[3].kept) == (
        "only three words",
        False,
        False,
    )
    assert all(
        by_id[doc_id].kept and by_id[doc_id].clean_text == by_id[doc_id].text
        for doc_id in (4, 10, 9003)
    )
    assert [
        (by_id[doc_id].clean_text, by_id[doc_id].kept) for doc_id in (9000, 9001)
    ] == [(None, False), ("", False)]
    assert "Python" not in explain_plan(result_df)


def tables():
    rng = random.Random(0)

    def format_row(template):
        return template.format(*(rng.randrange(10**6) for _ in range(3)))

    templates = [
        "{} {} {}",
        "{}",
        "| {} | {} | {} |",
        "EUR,{},{},{}",
        "width {} height {} depth {}",
    ]
    return [
        doc(
            i,
            "\n".join(
                [
                    generate_text(i, 12),
                    *map(format_row, templates),
                    "=-*~#+^"[i] * 3,
                    f"Page {i} / 7",
                ]
            ),
        )
        for i in range(7)
    ]


def test_preserves_unique_tables_and_removes_numbered_footers(spark):
    result = apply_quality_rules(make_docs_df(spark, tables())).collect()
    assert all(
        row.kept and row.clean_text == row.text.rpartition("\n")[0] for row in result
    )


def reference_line_key(line):
    numbers = re.findall(r"\d(?:[-.:/]?\d)*", line)
    words = re.findall(r"[^\W\d_]+", line)
    if not words or len(numbers) >= max(3, len(words)):
        return tuple(words_of(line.lower()))
    return re.sub(r"\d+", "0", re.sub(r"[\W_]", "", line.lower()))


def test_verdicts_match_reference_line_counts(spark):
    rng = random.Random(1)
    texts_by_line = defaultdict(set)
    line_pool = [
        "",
        " ",
        "---",
        "- - -",
        "1 2 3",
        "1  2 3",
        "4 5 6",
        "Home | About",
        "HOME, ABOUT",
        FOOTER,
        "on {} May",
    ]
    line_pool += [generate_text(seed, 4) for seed in range(30)]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(12))).format(*range(i, i + 12))
        for i in range(90)
    ]
    rows = [
        doc(i, rng.choice(texts), rng.choice(["a", "a", "b", None])) for i in range(100)
    ]
    for row in rows:
        for line in filter(words_of, row["text"].split("\n")):
            texts_by_line[row["source"], reference_line_key(line)].add(row["text"])
    for row in apply_quality_rules(make_docs_df(spark, rows)).collect():
        expected_text = "\n".join(
            line
            for line in row.text.split("\n")
            if len(texts_by_line[row.source, reference_line_key(line)]) <= 5
        )
        is_too_short = expected_text != row.text and len(words_of(expected_text)) < max(
            10, 0.3 * row.n_words
        )
        assert (row.clean_text, row.kept) == (
            expected_text,
            not row.base_failed and not is_too_short,
        )


def test_preserves_repeated_lines_within_max_line_share(spark):
    rows = [
        doc(i, generate_text(i, 12) + "\nshared line" * (i < 8)) for i in range(100)
    ]
    result_df = apply_quality_rules(
        make_docs_df(spark, rows), rules=QualityRules(max_line_share=0.08)
    )
    assert result_df.filter("n_removed_lines > 0").isEmpty()


@pytest.mark.parametrize(
    "rows", [None, edge_case_rows() + tables(), []], ids=["given", "odd", "empty"]
)
def test_verdicts_match_sql_definition(spark, desk_dir, tmp_path, rows):
    data_dir = desk_dir if rows is None else write_documents(tmp_path, rows)
    expected = run_sql(
        data_dir, queries.sql_definition("quality_verdicts"), ["documents"]
    )
    assert_same_table(queries.quality_verdicts(spark, data_dir).toArrow(), expected)
