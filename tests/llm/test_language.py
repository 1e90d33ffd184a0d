"""Test language identification accuracy on held-out texts and its handling of edge cases."""

import math
import unicodedata
from collections import Counter

import numpy as np
import pytest

from pipwise.errors import InvalidDataError
from pipwise.llm import language, queries
from tests.helpers import single_row, sorted_tuples
from tests.llm.corpus import (
    SYLLABLES,
    doc,
    make_docs_df,
    preserves_colliding_columns,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
    with_peak_memory,
)

LABELLED = [
    doc(doc_id, generate_text(doc_id, 60, lang), lang=lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 15)
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train_language_model(
        make_docs_df(spark, [*LABELLED, doc(99, "1234", lang="digits"), doc(98, None)])
    )


def test_held_out_documents_are_identified(spark, desk_dir):
    predictions = queries.language_predictions(spark, desk_dir).join(
        queries.documents(spark, desk_dir), "doc_id"
    )
    metrics = single_row(
        predictions.filter("held_out").selectExpr(
            "count(*) AS n", "avg(int(lang = lang_pred)) AS accuracy"
        )
    )
    assert 280 < metrics["n"] < 390
    assert metrics["accuracy"] > 0.98


def test_model_is_independent_of_partitioning(crowded, model):
    retrained = language.train_language_model(
        make_docs_df(crowded, LABELLED, partitions=7)
    )
    assert retrained.languages == model.languages == ("east", "north", "south")
    for lang_index in range(3):
        assert np.array_equal(
            retrained.log_probabilities(lang_index), model.log_probabilities(lang_index)
        )
        assert np.exp(
            model.log_probabilities(lang_index).astype(float)
        ).sum() == pytest.approx(1, rel=1e-5)


def reference_buckets(text):
    code_points = [
        ord(char.lower()[0] if unicodedata.category(char)[0] in "LM" else " ")
        for char in f" {text}    "
    ]
    for start in range(len(text) + 1):
        ngram_hash = 0
        for code_point in (
            code_points[start : start + 4]
            if code_points[start : start + 2] != [32, 32]
            else ()
        ):
            ngram_hash = (
                (ngram_hash ^ ngram_hash >> 15 ^ code_point) * 0x9E3779B1 % 2**32
            )
            yield ngram_hash >> 14


def test_predictions_match_reference_naive_bayes(spark, model):
    counts = {lang: Counter() for lang in SYLLABLES}
    for row in LABELLED:
        counts[row["lang"]].update(reference_buckets(row["text"]))
    texts = [
        "al",
        "Er, EN 12 al!",
        "la ка th",
        "ñó",
        "alen skla",
        generate_text(7, 5, "south"),
    ]
    predictions = language.identify_languages(
        make_docs_df(spark, [doc(*pair) for pair in enumerate(texts)]), model
    )
    for text, (_, lang_pred, score) in zip(
        texts, sorted_tuples(predictions, "doc_id", "lang_pred", "score")
    ):
        buckets = list(reference_buckets(text))
        log_likelihoods = {
            lang: sum(
                math.log(
                    (lang_counts[bucket] + 0.1) / (lang_counts.total() + 0.1 * 2**18)
                )
                for bucket in buckets
            )
            for lang, lang_counts in counts.items()
        }
        odds = [
            math.exp((value - log_likelihoods[lang_pred]) / math.sqrt(len(buckets)))
            for value in log_likelihoods.values()
        ]
        assert (max(odds), score) == (1, pytest.approx(1 / sum(odds), rel=1e-4))


@pytest.mark.parametrize("languages", [33, 176, 2100])
def test_adding_languages_preserves_existing_log_probabilities(spark, model, languages):
    extra_rows = [
        doc(100 + index, generate_text(index, 2), lang=f"x{index}")
        for index in range(languages - 3)
    ]
    larger_model = language.train_language_model(
        make_docs_df(spark, LABELLED + extra_rows)
    )
    assert len(larger_model.languages) == languages
    assert all(
        np.array_equal(
            larger_model.log_probabilities(lang_index),
            model.log_probabilities(lang_index),
        )
        for lang_index in range(3)
    )
    assert len(larger_model.values) < len(model.values) + 100 * languages


def test_chunked_scoring_bounds_memory_and_preserves_predictions(monkeypatch, model):
    text = (generate_text(1, 500) * 1500).encode()
    _, peak_bytes = with_peak_memory(lambda: language.predict_texts([text], model))
    assert peak_bytes < 3 * len(text) + 40 * 2**20
    texts = [b"", "al en ка, er".encode(), b"12", b"la al", b"x"]
    expected = language.predict_texts(texts, model).to_pylist()
    monkeypatch.setattr(language, "_STEP_CHARS", 3)
    assert language.predict_texts(texts, model).to_pylist() == [
        pytest.approx(prediction) for prediction in expected
    ]


def test_edge_case_rows_get_defined_predictions(spark, model):
    mixed_language_doc = doc(
        1, f"{generate_text(1, 300, 'south')} {generate_text(2, 3000, 'east').upper()}"
    )
    rows = language.identify_languages(
        with_colliding_columns(
            make_docs_df(spark, [mixed_language_doc, *edge_case_rows()]), "score"
        ),
        model,
    ).collect()
    assert (len(rows), preserves_colliding_columns(rows)) == (11, True)
    predictions = {row.doc_id: (row.lang_pred, round(row.score, 2)) for row in rows}
    assert (predictions[1], predictions[9003]) == (("east", 1), ("north", 1))
    assert {predictions[doc_id] for doc_id in (9000, 9001, 9002, 9005)} == {("und", 0)}


def test_filter_drops_low_confidence_texts_and_unselected_languages(spark, model):
    docs = make_docs_df(
        spark,
        [
            doc(1, generate_text(1, 9)),
            doc(2, generate_text(2, 9, "south")),
            doc(3, "水"),
            doc(4, "?!"),
        ],
    )
    assert sorted_tuples(language.filter_by_language(docs, model), "doc_id") == [
        (1,),
        (2,),
    ]
    assert sorted_tuples(
        language.filter_by_language(docs, model, ["south"]), "doc_id"
    ) == [(2,)]


def test_breaks_ties_by_language_name(spark):
    docs = make_docs_df(spark, [doc(1, "same", lang="b"), doc(2, "same", lang="a")])
    predictions = language.identify_languages(docs, language.train_language_model(docs))
    assert sorted_tuples(predictions, "lang_pred", "score") == [("a", 0.5)] * 2


def test_untrained_model_keeps_texts_with_letters_as_undetermined(spark):
    untrained = language.train_language_model(make_docs_df(spark, []))
    docs = make_docs_df(spark, [doc(1, "words"), doc(2, "123")])
    assert sorted_tuples(
        language.filter_by_language(docs, untrained), "doc_id", "lang_pred"
    ) == [(1, "und")]
    assert (
        language.identify_languages(make_docs_df(spark, []), untrained).collect() == []
    )


def test_rejects_model_too_large_to_broadcast(spark, model):
    with pytest.raises(InvalidDataError):
        language.train_language_model(
            make_docs_df(spark, LABELLED), max_cells=len(model.values)
        )
