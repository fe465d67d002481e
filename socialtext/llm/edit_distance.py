"""Whether two strings are within a few edits of each other."""

from __future__ import annotations

from collections import defaultdict


def _common(a: str, b: str) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _common_end(a: str, b: str) -> int:
    """Length of the common end."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[len(a) - middle:len(a) - low] == b[len(b) - middle:len(b) - low]:
            low = middle
        else:
            high = middle - 1
    return low


def within(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` insertions, deletions and replacements turn ``a`` into ``b``.

    Equal ends are set aside. Of the table of distances between prefixes, only
    the band around the diagonal is kept, as one bit per row for the steps up
    and down; each character of ``b`` moves the band on with a few operations
    on whole words.
    """
    if abs(len(a) - len(b)) > most:
        return False
    k = _common(a, b)
    a, b = a[k:], b[k:]
    if k := _common_end(a, b):
        a, b = a[:-k], b[:-k]
    if max(len(a), len(b)) <= most:
        return True
    if not a or not b:
        return False
    rows: dict[str, int] = defaultdict(int)
    for k, c in enumerate(a):
        rows[c] |= 1 << k + most
    band = (1 << 2 * most + 1) - 1
    # Bit k stands for row (column - most + k); rows above the table stay level.
    up, down = band & ~((1 << most) - 1), 0
    distance, final = max(len(a) - len(b), 0), 1 << most + len(a) - len(b)
    for column, c in enumerate(b):
        equal = rows[c] >> column & band
        level = ((equal & up) + up ^ up | equal | down) & band
        right_up, right_down = (down | ~(level | up)) & band, level & up
        if not level & final:
            distance += 1
            if distance > most:
                return False
        up, down = (right_down | ~(level >> 1 | right_up)) & band, level >> 1 & right_up
    return True
