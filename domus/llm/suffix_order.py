"""Suffix sorting in linear time by grouping suffixes by their Lyndon prefixes."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` in ascending order.

    The last symbol must be smaller than all others.  Suffixes start out grouped by
    first symbol.  Groups are then taken from the greatest to the least: every
    member points to the previous suffix of a smaller group, and the suffixes pointed
    at move to a new group just above their old one, those with more pointers
    higher.  When all groups have been taken, each holds the suffixes with one
    Lyndon prefix.  Going up again, every suffix placed puts the suffixes that lead to
    it next in line in their own groups, which orders them without renaming anything.
    """
    n = len(symbols)
    ranked = np.argsort(symbols, kind="stable")
    starts = np.flatnonzero(np.r_[True, symbols[ranked][1:] != symbols[ranked][:-1]])
    sizes_of_groups = np.diff(np.r_[starts, n])
    group = np.empty(n, np.int64)
    group[ranked] = np.repeat(starts, sizes_of_groups)
    group = group.tolist()  # by suffix: where its group starts in the order
    size = np.zeros(n, np.int64)
    size[starts] = sizes_of_groups
    size = size.tolist()  # by start of a group
    place = np.empty(n, np.int64)
    place[ranked] = np.arange(n)
    place, order = place.tolist(), ranked.tolist()
    previous = [-1] * n

    def raise_above(targets: list[int], start: int) -> None:
        """Make ``targets`` of the group at ``start`` a group of their own just above the rest."""
        if len(targets) == size[start]:
            return
        end = start + size[start]
        for target in targets:
            end -= 1
            at, other = place[target], order[end]
            order[at], order[end], place[other], place[target] = other, target, at, end
        for target in targets:
            group[target] = end
        size[end] = len(targets)
        size[start] -= len(targets)

    right = n
    while right > 0:
        start = group[order[right - 1]]
        pointed: dict[int, int] = {}
        for suffix in sorted(order[start:right]) if right - start > 1 else (order[start],):
            smaller = suffix - 1
            while smaller >= 0 and group[smaller] >= start:
                smaller = previous[smaller]
            previous[suffix] = smaller
            if smaller >= 0:
                pointed[smaller] = pointed.get(smaller, 0) + 1
        if len(pointed) == 1:
            target, = pointed
            raise_above([target], group[target])
        elif pointed:
            together: dict[tuple[int, int], list[int]] = {}
            for target, pointers in pointed.items():
                together.setdefault((-pointers, group[target]), []).append(target)
            for (_, at), targets in sorted(together.items()):
                raise_above(targets, at)
        right = start

    following = list(range(n))  # by start of a group: where its next suffix in order goes
    placed = [False] * n
    result = [0] * n
    result[0] = n - 1
    placed[n - 1] = True
    for at in range(n):
        suffix = result[at] - 1
        while suffix >= 0 and not placed[suffix]:
            own = group[suffix]
            result[following[own]] = suffix
            following[own] += 1
            placed[suffix] = True
            suffix = previous[suffix]
    return np.array(result)
