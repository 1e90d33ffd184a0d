"""Test the corpus pipeline end to end, chaining its stages from edge-case documents to token ids."""

import corpus_pipeline
import pytest

from pipwise.runtime import staging
from tests.helpers import sorted_tuples
from tests.llm.corpus import (
    doc,
    make_docs_df,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
    words_of,
    write_documents,
)

FOOTER = "Subscribe to the weekly letter and never miss a story"
ROWS = [
    *(
        doc(doc_id, generate_text(doc_id, 80, "east"), "c", "east")
        for doc_id in range(10, 20)
    ),
    doc(1, f"{generate_text(1, 100)}\n{FOOTER}"),
    doc(2, f"{FOOTER}!\n{generate_text(2, 100)}"),
    doc(3, generate_text(1, 100)),
    doc(4, f"{generate_text(2, 100)} and a new ending"),
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def outputs(spark):
    docs, results = make_docs_df(spark, ROWS), {}
    with staging(spark, "test") as stage:
        for name, transform in corpus_pipeline.STAGES:
            docs = stage(
                transform(
                    spark,
                    with_colliding_columns(
                        docs, "score", "size", "clean_text", "token_ids"
                    ),
                    "unused",
                )
            )
            results[name] = docs.collect()
    return results


def ids(rows):
    return sorted(row.doc_id or 0 for row in rows if row.source != "c")


def test_filters_drop_only_expected_documents(outputs):
    assert ids(outputs["language_id"]) == [0, 1, 2, 3, 4, 9003, 9004, 9004, 9004]
    assert ids(outputs["line_dedup"]) == [0, 1, 2, 4, 9003, 9004, 9004, 9004]
    assert ids(outputs["jaccard_join"]) == [0, 1, 2, 9003, 9004, 9004]
    (trimmed,) = (row for row in outputs["jaccard_join"] if row.doc_id == 2)
    assert (trimmed.text, trimmed.n_chars) == (
        generate_text(2, 100),
        len(generate_text(2, 100)),
    )


def test_source_mixing_preserves_word_count_and_all_rows_are_encoded(outputs):
    def count_words_after(stage):
        return sum(len(words_of(row.text)) for row in outputs[stage])

    assert count_words_after("source_mixing") == pytest.approx(
        count_words_after("jaccard_join"), abs=2
    )
    assert (
        ids(outputs["byte_bpe"])
        == ids(outputs["source_mixing"])
        == sorted([0, 1, 2, 9004, 9004] * 3 + [9003])
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in outputs["byte_bpe"]
    )


def test_intermediate_stages_return_document_columns(outputs):
    assert {tuple(rows[0].asDict()) for rows in list(outputs.values())[:-1]} == {
        corpus_pipeline.COLUMNS
    }


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_line_dedup_drops_multiline_near_duplicates_entirely(request, session):
    lines = [
        generate_text(f"line{index}", n_words)
        for index, n_words in enumerate([150, 120, 40, 40, 30, 20])
    ]

    def make_copy(*edited_lines):
        return "\n".join(
            f"{line} otherwise" if index in edited_lines else line
            for index, line in enumerate(lines)
        )

    text_with_quote = f"{generate_text('own', 60)}\n{lines[2]}\n{FOOTER}"
    texts = [
        f"{FOOTER}\n{generate_text(0, 30)}",
        make_copy(),
        make_copy(5),
        f"{make_copy(0, 1)}\n{FOOTER}",
        make_copy(0, 1, 2, 3, 4),
        text_with_quote,
    ]
    spark = request.getfixturevalue(session)
    deduplicated = corpus_pipeline.remove_repeated_lines(
        spark, make_docs_df(spark, [doc(*pair) for pair in enumerate(texts)]), ""
    )
    assert sorted_tuples(deduplicated, "doc_id", "text") == [
        (0, texts[0]),
        (1, texts[1]),
        (5, generate_text("own", 60)),
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
