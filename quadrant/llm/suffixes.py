"""Suffix order of a number sequence by linear grouping."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes in ascending order.

    Suffixes start out grouped by first symbol.  Groups are visited from the highest
    down.  For each member, the nearest suffix to its left in a lower group (its
    previous smaller one) is continued by this group's string, so those suffixes rise
    to the upper end of their own groups, further up the more copies follow them.  In
    the end a group's suffixes share their longest Lyndon prefix, and one scan over the
    order itself puts each suffix into the next free place of its group, as soon as the
    suffix behind that prefix has its place.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if n else np.zeros(0, np.int64)
    bounds = [*first.tolist(), n]
    group = np.zeros(n, np.int64)  # a group is named by its first place in the order
    group[order] = np.repeat(first, np.diff(bounds))
    group, order = group.tolist(), order.tolist()
    members = {a: order[a:b] for a, b in zip(bounds, bounds[1:])}
    last = {a: b - 1 for a, b in zip(bounds, bounds[1:])}
    ending = {end: a for a, end in last.items()}
    smaller = [-1] * n
    end = n - 1
    while end >= 0:
        own = ending[end]
        copies: dict[int, int] = {}
        for i in sorted(i for i in members.pop(own) if group[i] == own):
            j = i - 1
            while j >= 0 and group[j] >= own:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                copies[j] = copies.get(j, 0) + 1
        rising: dict[tuple[int, int], list[int]] = {}
        for j, n_copies in copies.items():
            rising.setdefault((-n_copies, group[j]), []).append(j)
        for _, old in sorted(rising) if len(rising) > 1 else rising:
            moved = rising[_, old]
            top = last[old]
            new = top - len(moved) + 1
            if new > old:
                last[old], ending[new - 1] = new - 1, old
            last[new], ending[top], members[new] = top, new, moved
            for j in moved:
                group[j] = new
        end = own - 1
    result, placed, free = [-1] * n, [False] * n, {}
    for i in range(-1, n):
        j = (n if i < 0 else result[i]) - 1
        while j >= 0 and not placed[j]:
            own = group[j]
            at = free.get(own, own)
            result[at], free[own], placed[j] = j, at + 1, True
            j = smaller[j]
    return np.array(result, np.int64)
