"""Repeated strings of a text, found on its Burrows-Wheeler transform.

The suffixes of the text are sorted, so that equal beginnings lie side by side
in intervals.  Putting a letter before a string turns its interval into those
of the longer strings.  Going through the intervals breadth first, by growing
length, meets each border between two suffixes at the length of what they have
in common.  The search stops at the least length of interest: borders that it
hasn't met by then lie between suffixes that have at least that much in common.
"""

from __future__ import annotations

import numpy as np

#: Between strings that are searched together; no UTF-8 text has this byte.
BREAK = 0xFF
#: Positions that a sort key has room for.
_BITS = 21
MOST_BYTES = 1 << _BITS
#: Bytes that the first sort compares.
_FIRST = 5


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort keys that end in their position: the positions in order, the rank of each position, and where ranks begin."""
    keys.sort()
    order = (keys & np.uint64(MOST_BYTES - 1)).astype(np.int64)
    keys >>= np.uint64(_BITS)
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    rank = np.zeros(len(keys), np.uint64)
    rank[order] = np.cumsum(new) - 1
    return order, rank, new


def _sorted_suffixes(data: np.ndarray, length: int, known: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions ordered by their next ``length`` bytes, and the borders between those that differ within the next ``known`` or more."""
    n, at = len(data), np.arange(len(data), dtype=np.uint64)
    padded = np.concatenate([data, np.full(_FIRST, BREAK, np.uint8)]).astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(_FIRST):
        keys = keys << np.uint64(8) | padded[k:k + n]
    order, rank, new = _ranks(keys << np.uint64(_BITS) | at)
    size, borders, first_size = _FIRST, new, _FIRST
    while size < length and not new.all():
        if size < known:
            first_size = -1
        step = min(size, length - size)
        behind = np.full(n, n - 1, np.uint64)
        behind[:n - step] = rank[step:]
        order, rank, new = _ranks((rank << np.uint64(_BITS) | behind) << np.uint64(_BITS) | at)
        size += step
        if first_size < 0:
            borders, first_size = new, size
    return order, borders, first_size


def repeated_starts(data: np.ndarray, length: int, known: int = 20) -> np.ndarray:
    """For each byte, whether the string of ``length`` bytes that starts there also starts at another byte.

    Strings that contain a ``BREAK`` don't count; what is said of them is
    arbitrary.  ``data`` has up to ``MOST_BYTES`` bytes and ends in a break.
    The search begins with the strings of about ``known`` bytes, whose
    intervals sorting has laid bare.
    """
    n = len(data)
    order, borders, size = _sorted_suffixes(data, length, known)
    place = np.zeros(n, np.int64)
    place[order] = np.arange(n)
    before = data[order - 1]  # the transform
    before[order == 0] = BREAK
    moves = place[order - 1]  # where the suffix with the letter before it stands
    letter = data[order]
    met = np.append(borders, True)
    low = np.flatnonzero(borders)
    high = np.append(low[1:], n) - 1
    while size < length and len(low):
        single = low == high
        ones = low[single]
        ones = moves[ones[before[ones] != BREAK]]
        some, to = low[~single], high[~single]
        sizes = to - some + 1
        inside = np.repeat(some - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        owner = np.repeat(np.arange(len(some)), sizes)
        use = before[inside] != BREAK
        target = np.sort(owner[use] << _BITS | moves[inside[use]])
        owner, target = target >> _BITS, target & (MOST_BYTES - 1)
        edge = np.ones(len(target) + 1, bool)
        edge[1:-1] = (owner[1:] != owner[:-1]) | (letter[target[1:]] != letter[target[:-1]])
        edge = np.flatnonzero(edge)
        low, high = np.concatenate([ones, target[edge[:-1]]]), np.concatenate([ones, target[edge[1:] - 1]])
        fresh = ~met[high + 1]
        low, high = low[fresh], high[fresh]
        met[high + 1] = True
        size += 1
    out = np.zeros(n, bool)
    out[order] = ~met[:-1] | ~met[1:]
    return out
