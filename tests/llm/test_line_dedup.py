"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pipwise.llm import line_crowds, line_dedup, linking
from pipwise.llm.edit_distance import edit_distance
from pipwise.llm.line_crowds import best_cuts, iter_segments
from pipwise.llm.line_dedup import LineRules, dedup_lines, profile_texts, segment_probes
from pipwise.llm.shingles import GOLDEN_GAMMA, substring_hashes
from tests.llm.corpus import (
    classes,
    doc,
    make_docs_df,
    preserves_colliding_columns,
    edge_case_rows,
    generate_text,
    with_colliding_columns,
    with_peak_memory,
)

TEMPLATES = [
    lambda letters: f"https://www.example.org/catalogue/items/{letters(40)}",
    lambda letters: f"INFO worker {letters(1)} finished request {letters(14)} of the nightly export without an error",
    lambda letters: f"INFO worker {letters(1)} finished its queue and went to sleep, to be woken by {letters(13)}",
]


def generate_templated_lines(count, templates):
    """Generate lines from templates. Every tenth line is a slightly edited copy of the previous one."""
    rng, lines = random.Random(count), []
    for i in range(count):
        line = rng.choice(templates)(
            lambda size: "".join(rng.choices(string.ascii_lowercase, k=size))
        )
        lines.append(
            apply_random_edits(rng, lines[-1], rng.randrange(1, 5))
            if i % 10 == 9
            else line
        )
    return lines


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "x", "\U0001fa81"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_reference(left, right, limit):
    assert edit_distance(left, right, limit) == min(
        reference_edit_distance(left, right), limit + 1
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.text("ab\0é\U0001fa81", max_size=20), st.integers(1, 24))
def test_substring_hash_depends_only_on_content(text, step):
    def polynomial_hash(chars):
        return (
            sum(
                ord(char) * int(GOLDEN_GAMMA) ** power
                for power, char in enumerate(reversed(chars))
            )
            % 2**64
        )

    starts, ends = np.triu_indices(len(text) + 1)
    assert substring_hashes(text, starts, ends, step).tolist() == [
        polynomial_hash(text[a:b]) for a, b in zip(starts, ends)
    ]


@pytest.mark.parametrize("rules", [LineRules(), LineRules(8, 3), LineRules(1, 1)])
def test_near_duplicate_probes_always_match_a_segment(rules):
    def get_probes(line):
        _, starts, sizes, indexes = segment_probes(np.array([len(line)]), rules)
        return [
            (index, line[start : start + size])
            for start, size, index in zip(starts, sizes, indexes)
        ]

    rng = random.Random(0)
    for _ in range(1500):
        line = "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 100)))
        shorter, longer = sorted(
            [line, apply_random_edits(rng, line, rules.edits(len(line)))], key=len
        )
        if 0 < edit_distance(shorter, longer, 9) <= rules.edits(len(shorter)):
            assert set(get_probes(shorter)[: rules.max_edits + 1]) & set(
                get_probes(longer)
            )


@pytest.mark.parametrize(
    ("session", "rules"), [("spark", LineRules()), ("crowded", LineRules(2, 6, 1))]
)
def test_removed_lines_match_brute_force(request, session, rules):
    rng = random.Random(2)
    originals = [
        generate_text(seed, words)
        for seed, words in enumerate([1, 2, 3, 4, 7, 9, 11, 60])
    ] + ["ab" * 40, "}", ""]
    texts = [
        [
            apply_random_edits(rng, rng.choice(originals), rng.randrange(6))
            for _ in range(6)
        ]
        for _ in range(60)
    ]
    lines = {
        (doc_id, i): line.strip()
        for doc_id, text in enumerate(texts)
        for i, line in enumerate(text)
    }
    lines = {
        line_id: line for line_id, line in lines.items() if len(line) >= rules.min_chars
    }

    def is_near_duplicate(left, right):
        return edit_distance(left, right, 4) <= rules.edits(min(len(left), len(right)))

    roots = classes(
        lines,
        [
            (a, b)
            for a, b in combinations(lines, 2)
            if is_near_duplicate(lines[a], lines[b])
        ],
    )
    docs_df = make_docs_df(
        request.getfixturevalue(session),
        [doc(i, "\n".join(text)) for i, text in enumerate(texts)],
    )
    rows = dedup_lines(docs_df, rules).collect()
    removed = {
        (row.doc_id, i): tuple(root) for row in rows for i, *root in row.removed_lines
    }
    assert removed == {
        line_id: root for line_id, root in roots.items() if line_id != root
    }
    for row in rows:
        retained_lines = [
            line
            for i, line in enumerate(texts[row.doc_id])
            if (row.doc_id, i) not in removed
        ]
        assert row.clean_text == "\n".join(retained_lines)


def test_near_duplicates_share_a_segment_for_any_split_points():
    rng = random.Random(3)
    for _ in range(4000):
        edits, line = rng.randrange(1, 5), "".join(
            rng.choices("abcdefgh", k=rng.randrange(1, 30))
        )
        split_points = [0, *sorted(rng.sample(range(1, 36), edits + 1))]
        segments = {
            (i, text) for i, _, text in iter_segments(line, split_points, seek=False)
        }
        assert segments & {
            (i, text)
            for i, _, text in iter_segments(
                apply_random_edits(rng, line, edits), split_points, seek=True
            )
        }


def test_best_cuts_splits_where_lines_differ():
    lines = [
        line
        for i, line in enumerate(generate_templated_lines(50, TEMPLATES[:1]))
        if i % 10 < 9
    ]
    split_points, remaining_fraction = best_cuts(lines, lines, edits=3)
    assert split_points[1:-1] == pytest.approx([50, 60, 70], abs=3)
    assert remaining_fraction < 1e-6


@pytest.mark.parametrize(
    "templates", [TEMPLATES[:1], TEMPLATES], ids=["one prefix", "mixed templates"]
)
def test_templated_lines_scale_linearly_without_missing_duplicates(
    spark, monkeypatch, templates
):
    original_in_tiles = linking.in_tiles
    original_groups = line_crowds._groups
    costs = []

    def spy_in_tiles(*args):
        tiled_df = original_in_tiles(*args)
        rows_and_pairs = F.count("*") + F.count_if("probe") * F.count_if("probed")
        costs[-1] += (
            tiled_df.groupBy("group", "tile")
            .agg(rows_and_pairs.alias("work"))
            .agg(F.sum("work"))
            .first()[0]
        )
        return tiled_df

    def spy_groups(members_df):
        costs[-1] += members_df.count()
        return original_groups(members_df)

    monkeypatch.setattr(linking, "in_tiles", spy_in_tiles)
    monkeypatch.setattr(line_crowds, "_groups", spy_groups)
    for count in (5000, 20_000):
        costs.append(0)
        lines = generate_templated_lines(count, templates)
        deduped_df = dedup_lines(
            make_docs_df(spark, [doc(*pair) for pair in enumerate(lines)])
        )
        duplicate_ids = {
            i for i in range(9, count, 10) if LineRules().alike(lines[i - 1], lines[i])
        }
        assert {
            row.doc_id for row in deduped_df.filter("clean_text = ''").collect()
        } == duplicate_ids
    assert costs[1] <= 5 * costs[0] and costs[1] < 250 * count


def test_chunked_profiling_bounds_memory_and_matches_unchunked(monkeypatch):
    texts = [
        (generate_text(0, 9) + "\n").encode() * 20_000,
        (generate_text(1, 300, "south") * 1000).encode(),
    ]
    profiles, peak_bytes = with_peak_memory(lambda: profile_texts(texts, LineRules()))
    assert peak_bytes < 6 * sum(map(len, texts))
    monkeypatch.setattr(line_dedup, "_STEP_CHARS", 2**30)
    assert profile_texts(texts, LineRules()) == profiles


def test_handles_edge_case_rows(spark):
    duplicates = [
        doc(None, "Contact us"),
        doc(2, "}\n Contact us\r\n}\n\nContact us"),
        doc(3, "Contact us"),
    ]
    rows = dedup_lines(
        with_colliding_columns(
            make_docs_df(spark, duplicates + edge_case_rows()), "n_lines"
        )
    ).collect()
    assert (len(rows), preserves_colliding_columns(rows)) == (13, True)
    changed = {row.doc_id: row.clean_text for row in rows if row.clean_text != row.text}
    assert changed == {None: "", 2: "}\n Contact us\r\n}\n", 3: ""}
    assert [(row.n_lines, row.removed_lines) for row in rows if row.text is None] == [
        (0, [])
    ] * 2
