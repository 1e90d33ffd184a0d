"""Bounded edit distance using banded bit-parallel dynamic programming (Myers, 1999; Hyyrö, 2003)."""

from __future__ import annotations

from bisect import bisect_left


def edit_distance(source: str, target: str, max_distance: int) -> int:
    """Return the Levenshtein distance between `source` and `target`, capped at `max_distance` + 1.

    Bit r of a column represents the cell r - `max_distance` rows below the main diagonal. The distance is tracked
    along the diagonal ending in the last cell. It never decreases there, so the loop exits once it exceeds the limit.
    """
    distance = abs(len(source) - len(target))
    if distance > max_distance:
        return max_distance + 1
    for _ in range(2):
        prefix_length = _common_prefix_length(source, target)
        source = source[prefix_length:][::-1]
        target = target[prefix_length:][::-1]

    band_mask = (1 << 2 * max_distance + 1) - 1
    last_diagonal = 1 << max_distance + len(source) - len(target)
    vert_neg = (1 << max_distance) - 1
    vert_pos = band_mask ^ vert_neg
    for column, character in enumerate(target):
        first_row = max(column - max_distance, 0)
        rows = enumerate(
            source[first_row : column + max_distance + 1],
            start=first_row - column + max_distance,
        )
        match_mask = sum(1 << bit for bit, candidate in rows if candidate == character)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        distance += not diag_zero & last_diagonal
        if distance > max_distance:
            break
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return distance


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(min(len(left), len(right))),
        True,
        key=lambda i: left[: i + 1] != right[: i + 1],
    )
