"""Tests that license notices are detected at any position and near misses are rejected."""

import random

import pytest

from pipwise.llm import licenses, queries
from pipwise.llm.license_texts import CUES, SPDX_TAG, TEMPLATES, Template
from pipwise.llm.licenses import LicenseScanner, scan_licenses
from tests.helpers import sorted_tuples
from tests.llm.corpus import (
    doc,
    make_docs_df,
    preserves_colliding_columns,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
    with_peak_memory,
)
from tests.llm.license_wordings import (
    ALL_RIGHTS_RESERVED,
    POSITIVE_CASES,
    NEGATIVE_CASES,
)

SCANNER = LicenseScanner(TEMPLATES, CUES, tolerance=0.2)
MIT_TEXT = TEMPLATES[0].text
WORDINGS = [template for template in TEMPLATES if template != SPDX_TAG]


def notice_prefix(template):
    return "Licensed under " if template.is_name else ""


def licenses_in(text):
    return [notice["license"] for notice in SCANNER.notices(text.encode())]


@pytest.mark.parametrize("words_around", [0, 3, 200])
def test_each_template_matches_only_its_own_license(words_around):
    for seed, template in enumerate(WORDINGS):
        prefix = (
            f"{generate_text(seed, words_around, 'south')}\n{notice_prefix(template)}"
        )
        (notice,) = SCANNER.notices(
            f"{prefix}{template.text.upper()} {generate_text(-seed, words_around)}".encode()
        )
        assert (notice["license"], notice["start"]) == (template.license, len(prefix))
        assert notice["missing"] == notice["added"] == []


@pytest.mark.parametrize(
    "text",
    [
        "This is not licensed under the MIT License.",
        "It isn't under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the GNU Library General Public License, version 2.",
        "She got her driving license under the supervision of the general public.",
        MIT_TEXT.replace("is hereby granted", "is hereby not granted"),
    ],
)
def test_rejects_near_misses(text):
    assert licenses_in(text) == []


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("Do not copy. All rights reserved.", [ALL_RIGHTS_RESERVED]),
        ("Do not edit. Licensed under the MIT License.", ["MIT"]),
        ("Do not edit, licensed under the MIT License", ["MIT"]),
        ("Do not edit.\nSPDX-License-Identifier: GPL-3.0", ["GPL-3.0"]),
        ("Not open source, all rights reserved", [ALL_RIGHTS_RESERVED]),
        ("No license\nAll rights reserved", [ALL_RIGHTS_RESERVED]),
        ("Not to be published - licensed under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        ("Not GPL, licensed under MIT", ["MIT"]),
        ("Not currently under the GPL license or the MIT license", []),
        ("Like it or not. Under the MIT License.", ["MIT"]),
        ("Licensed not only under the MIT License", ["MIT"]),
        ("Licensed under the MIT License, not the GPL.", ["MIT"]),
    ],
)
def test_negation_applies_only_to_notices_in_its_scope(text, wanted):
    assert licenses_in(text) == wanted


@pytest.mark.parametrize(
    ("expression", "wanted"),
    [
        ("MIT AND GPL-3.0-only", ["MIT", "GPL-3.0"]),
        ("MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
        ("MIT-0", ["MIT-0"]),
        (
            "((gpl-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause) */",
            ["GPL-2.0", "BSD-3-Clause"],
        ),
        (
            "BSD-3-Clause-Clear AND LicenseRef-Garden.\nORder of the day",
            ["BSD-3-Clause-Clear", "LicenseRef-Garden"],
        ),
        *((template.license, [template.license]) for template in WORDINGS[::25]),
    ],
)
def test_extracts_full_identifiers_from_spdx_expression(expression, wanted):
    assert licenses_in(f"/* SPDX-License-Identifier: {expression}") == wanted


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        (
            "    GNU LESSER GENERAL PUBLIC LICENSE\n       Version 3, 29 June 2007\n\n Copyright (C)",
            "LGPL-3.0",
        ),
        (
            "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS",
            "CC0-1.0",
        ),
        ("MIT License\n\n0. Definitions", "MIT"),
        ("License: MIT", "MIT"),
        ("Licensed under GPLv3", "GPL-3.0"),
    ],
)
def test_detects_titles_and_short_forms(text, wanted):
    assert licenses_in(text) == [wanted]


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("© 2021 Beispiel GmbH. Alle Rechte vorbehalten.", [ALL_RIGHTS_RESERVED]),
        ("Ne pas copier. TOUS DROITS RÉSERVÉS", [ALL_RIGHTS_RESERVED]),
        ("Ejemplo S.A. - Todos los derechos reservados", [ALL_RIGHTS_RESERVED]),
        (
            "Der Quelltext steht unter der MIT-Lizenz oder der GPLv3.",
            ["MIT", "GPL-3.0"],
        ),
        ("Ce logiciel est distribué sous licence Apache 2.0.", ["Apache-2.0"]),
        ("Se distribuye bajo los términos de la GPL versión 2.", ["GPL-2.0"]),
        ("Obra sob uma licença CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        ("Rilasciato sotto licenza MIT.", ["MIT"]),
        ("Die Bilder stehen nicht unter der MIT-Lizenz.", []),
        ("Ce fichier n'est pas publié sous la licence GPL.", []),
        ("Er hat eine Lizenz mit Auflagen. Mit Lizenz.", []),
        ("Irrtümer vorbehalten. Les droits de l'homme. Asientos reservados.", []),
    ],
)
def test_detects_non_english_notices(text, wanted):
    assert licenses_in(text) == wanted


def test_recall_and_precision_on_non_template_notices():
    expected = {
        (text, license) for text, labels in POSITIVE_CASES.items() for license in labels
    }
    actual = {
        (text, license)
        for text in (*POSITIVE_CASES, *NEGATIVE_CASES)
        for license in licenses_in(text)
    }
    assert len(actual & expected) >= 0.9 * len(expected)
    assert actual <= expected


def test_ranked_search_matches_exhaustive_template_search(monkeypatch):
    rng = random.Random(0)
    texts = [*POSITIVE_CASES, *NEGATIVE_CASES]
    for template in rng.choices(WORDINGS[:13], k=60):
        words = [
            rng.choice(["", "thing", f"{word} thing", *[word] * 27])
            for word in template.text.split()
        ]
        texts.append(" ".join(words))
    ranked_results = [licenses_in(text) for text in texts]
    monkeypatch.setattr(licenses, "_LEAST_SAVING", -float("inf"))
    assert ranked_results == [licenses_in(text) for text in texts]


def test_breaks_ties_by_template_order():
    tied_templates = [
        Template(name, "under the Garden Pact") for name in ("First", "Second")
    ]
    for templates in (tied_templates, tied_templates[::-1]):
        (notice,) = LicenseScanner(templates, ["pact"], 0.2).notices(
            b"Shared under the Garden Pact."
        )
        assert notice["license"] == templates[0].license


def test_scans_long_text_with_bounded_memory():
    text = f"{generate_text(0, 100) * 3000}. Licensed under the MIT License.".encode()
    notices, peak_bytes = with_peak_memory(lambda: SCANNER.notices(text))
    assert ([notice["license"] for notice in notices], peak_bytes < 3 * len(text)) == (
        ["MIT"],
        True,
    )


def test_reports_missing_and_added_words():
    (notice,) = SCANNER.notices(
        MIT_TEXT.replace("any person", "anybody").replace("\n", "\n * ").encode()
    )
    assert (notice["license"], notice["missing"], notice["added"]) == (
        "MIT",
        ["any", "person"],
        ["anybody"],
    )
    assert 0.8 < notice["saving"] <= 1.05


def test_detects_every_notice_in_long_sequence():
    templates = WORDINGS[::2] * 2
    text = "\n".join(
        f"{notice_prefix(t)}{t.text} {generate_text(seed, 6)}"
        for seed, t in enumerate(templates)
    )
    assert licenses_in(text) == [template.license for template in templates]


def test_handles_edge_case_rows_and_custom_templates(spark):
    text = f"{generate_text(1, 20_000)} \U0001fa81 Shared under the Garden Pact, edition 7. All rights reserved."
    templates = [*TEMPLATES, Template("Garden-7", "under the Garden Pact, edition 7")]
    docs_df = with_colliding_columns(
        make_docs_df(spark, [doc(1, text), *edge_case_rows()]), "licenses"
    )
    rows = scan_licenses(docs_df, templates, [*CUES, "pact"]).collect()
    assert (len(rows), preserves_colliding_columns(rows)) == (11, True)
    (matched,) = (row for row in rows if row.licenses != [])
    assert [text[notice.start : notice.end] for notice in matched.notices] == [
        templates[-1].text,
        "All rights reserved",
    ]
    assert scan_licenses(make_docs_df(spark, [])).collect() == []


def test_sample_documents_match_substring_search(spark, desk_dir):
    keywords = {"Apache-2.0": "Apache", "CC-BY-NC-4.0": "BY-NC", "GPL-3.0": "GNU"}
    keywords |= {"LicenseRef-All-Rights-Reserved": "rights", "MIT": "MIT License"}
    docs = sorted_tuples(queries.documents(spark, desk_dir), "doc_id", "text")
    expected = [
        (doc_id, [license for license, keyword in keywords.items() if keyword in text])
        for doc_id, text in docs
    ]
    assert (
        sorted_tuples(queries.license_notices(spark, desk_dir), "doc_id", "licenses")
        == expected
    )
