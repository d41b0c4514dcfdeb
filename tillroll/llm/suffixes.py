"""Sorting the suffixes of a text by the difference-cover method."""

from __future__ import annotations

import numpy as np


def _sorted(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of a column of numbers from 0, and where a new value begins in it."""
    bits = max(1, len(key)).bit_length()
    if int(key.max(initial=0)).bit_length() + bits <= 63:
        # Sorting numbers that carry their place is several times faster than sorting places.
        packed = np.sort(key << bits | np.arange(len(key)))
        order, values = packed & ((1 << bits) - 1), packed >> bits
    else:
        order = np.argsort(key, kind="stable")
        values = key[order]
    return order, np.append(True, values[1:] != values[:-1])[:len(key)]


def _names(key: np.ndarray) -> np.ndarray:
    """Numbers from 0, without gaps, in the order of the keys; equal for equal keys."""
    order, new = _sorted(key)
    names = np.empty(len(key), dtype=np.int64)
    names[order] = np.cumsum(new) - 1
    return names


def _joined(*columns: np.ndarray) -> np.ndarray:
    """One number for each row of several columns, in the rows' order."""
    key = columns[0]
    room = 63 - max(1, len(key)).bit_length()
    for column in columns[1:]:
        bits = int(column.max(initial=0)).bit_length()
        if int(key.max(initial=0)).bit_length() + bits > room:
            key = _names(key)
        key = key << bits | column
    return key


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """The place of every suffix of ``text`` (numbers from 0) in the order of all.

    The order is right for the first ``depth`` numbers; suffixes that agree on
    these lie side by side, in any order. Suffixes at two of every three places
    are sampled and named by their first three numbers; the text of these
    names is sorted in the same way, and the remaining suffixes, each a number
    followed by a sampled suffix, are merged in.
    """
    n = len(text)
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(3, dtype=np.int64)])
    places = np.arange(n)
    one, two, rest = places[1::3], places[2::3], places[::3]
    sample = np.concatenate([one, two])
    names = _names(_joined(padded[sample], padded[sample + 1], padded[sample + 2])) + 1
    if depth > 3 and names.max(initial=0) < len(sample):
        halves = np.concatenate([names[:len(one)], [0], names[len(one):]])
        names = np.delete(suffix_ranks(halves, -(-depth // 3)), len(one)) + 1
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sample] = names

    def before(group: np.ndarray, width: int) -> np.ndarray:
        """How many of the remaining suffixes come before each of a sampled group."""
        both = np.concatenate([group, rest])
        order, new = _sorted(_joined(*[padded[both + i] for i in range(width)], rank[both + width]))
        passed = np.append(0, np.cumsum(order >= len(group)))
        count = np.empty(len(both), dtype=np.int64)
        count[order] = passed[np.flatnonzero(new)[np.cumsum(new) - 1]]
        return count[:len(group)]

    ahead = np.concatenate([before(one, 1), before(two, 2)])
    rest_order = rest[_sorted(_joined(padded[rest], rank[rest + 1]))[0]]
    by_name = _sorted(names)[0]
    taken = np.maximum.accumulate(ahead[by_name]) + np.arange(len(sample))
    result = np.empty(n, dtype=np.int64)
    result[sample[by_name]] = taken
    free = np.ones(n, dtype=bool)
    free[taken] = False
    result[rest_order] = np.flatnonzero(free)
    return result


def equal_prefixes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each start, equal where the next ``length`` bytes are equal.

    Starts are taken in suffix order, in which equal prefixes are neighbours,
    and each is compared with the one before.
    """
    order = _sorted(suffix_ranks(text, length)[starts])[0]
    window = np.lib.stride_tricks.sliding_window_view(text, length)
    differs = np.ones(len(starts), dtype=np.int64)
    for i in range(1, len(starts), 1 << 14):
        part = window[starts[order[i - 1:i + (1 << 14)]]]
        differs[i:i + (1 << 14)] = (part[1:] != part[:-1]).any(axis=1)
    group = np.empty(len(starts), dtype=np.int64)
    group[order] = np.cumsum(differs) - 1
    return group
