"""Encode sets of ids as bitmaps of 64-bit words.

Ids are mostly consecutive, so grouping by word and combining the bits with `bit_or` shuffles up to 64 times fewer
rows than grouping by id. Sparse ids cost no more than grouping by id. A null id has a null word index and bit mask.
"""

from __future__ import annotations


def bitmap_word_index(id_expr: str) -> str:
    """Return the index of the bitmap word that contains an id."""
    return f"shiftright({id_expr}, 6)"


def bitmap_bit_mask(id_expr: str) -> str:
    """Return a 64-bit mask with only the id's bit set."""
    return f"shiftleft(1L, int({id_expr} & 63))"
