"""Vectorised splitting of text into the pieces that a BPE tokenizer merges inside.

The two supported split rules are the usual byte-level one,

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and its variant without spaces, where digits stand alone.  Both depend only on
runs of letters, numbers, white space and the rest, so the piece starts of a
whole batch of documents follow from a few array operations.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np

SPACE, LETTER, NUMBER, OTHER = range(4)
# code points with the Unicode property White_Space
_WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    for i in range(sys.maxunicode + 1):
        kind = kinds.get(unicodedata.category(chr(i))[0])
        if kind:
            table[i] = kind
    table[_WHITE] = SPACE
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _contractions(cp: np.ndarray, cls: np.ndarray, lone: np.ndarray, doc_end: np.ndarray) -> np.ndarray:
    """Ends of the pieces 's 't 'm 'd 're 've 'll that start at the apostrophes ``lone``."""
    padded = np.concatenate([cp, np.zeros(2, np.uint32)])
    a, b = padded[lone + 1], padded[lone + 2]
    one = np.isin(a, [ord(c) for c in "stmd"]) & (lone + 1 < doc_end)
    two = (((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))) & (lone + 2 < doc_end)
    return np.where(one, lone + 2, np.where(two, lone + 3, 0))


def piece_starts(cp: np.ndarray, doc_starts: np.ndarray, spaces: bool) -> np.ndarray:
    """Sorted start positions of the pieces of concatenated, non-empty documents.

    With ``spaces`` the byte-level rule applies: pieces cover all text and one
    blank joins the run after it.  Without, white-space pieces are still listed
    (callers drop them) and every number stands alone.
    """
    n = len(cp)
    cls = classes()[cp]
    is_start = np.zeros(n + 1, bool)
    new_run = np.zeros(n + 1, bool)
    new_run[1:n] = cls[1:] != cls[:-1]
    new_run[doc_starts] = True
    first = np.zeros(n + 1, bool)
    first[doc_starts] = True
    first[n] = new_run[n] = True
    is_start[:] = new_run
    joined = np.zeros(n + 1, bool)
    if spaces:
        # the last white-space character before other text stands apart; a blank joins that text
        before = np.flatnonzero(new_run[1:n] & ~first[1:n] & (cls[:-1] == SPACE))
        is_start[before] = True
        blank = before[cp[before] == 0x20]
        is_start[blank + 1] = False
        joined[blank + 1] = True
    else:
        is_start[:n] |= cls == NUMBER
    runs = np.flatnonzero(new_run)
    single = runs[:-1][np.diff(runs) == 1]
    lone = single[(cp[single] == ord("'")) & ~joined[single]]
    if len(lone):
        ends = np.flatnonzero(first)
        doc_end = ends[np.searchsorted(ends, lone, "right")]
        stop = _contractions(cp, cls, lone, doc_end)
        hit = stop > 0
        is_start[lone[hit] + 1] = False
        is_start[stop[hit]] = True
    return np.flatnonzero(is_start[:n])
