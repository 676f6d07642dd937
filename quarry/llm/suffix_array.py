"""Suffix arrays by two-stage sorting, in NumPy.

Only suffixes that are smaller than the suffix one place later are sorted by comparison. The others
follow: going through the buckets of first bytes in order, each suffix tells the place of the one
that starts a byte earlier.
"""

from __future__ import annotations

import numpy as np

from quarry.llm.kernels import SpanHasher


def smaller_than_next(data: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is smaller than the next one; the last one is not."""
    change = np.flatnonzero(data[1:] != data[:-1])
    rises = np.zeros(len(data), bool)
    if len(change):
        following = np.searchsorted(change, np.arange(change[-1] + 1))
        rises[: change[-1] + 1] = (data[change] < data[change + 1])[following]
    return rises


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in order of their first ``depth`` bytes (of more bytes for some)."""
    if not len(data):
        return np.zeros(0, np.int64)
    direct = smaller_than_next(data)
    raw = data.tobytes()
    sorted_first = np.array(sorted(np.flatnonzero(direct).tolist(), key=lambda i: raw[i : i + depth]), np.int64)
    bounds = np.searchsorted(data[sorted_first], np.arange(257)) if len(sorted_first) else np.zeros(257, np.int64)
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([len(data) - 1]))
    out = []
    for byte in range(256):
        bucket = []
        for part in induced[byte]:
            bucket.append(part)
        wave = np.concatenate(bucket) if bucket else np.zeros(0, np.int64)
        while len(wave := wave[wave > 0] - 1) and len(wave := wave[data[wave] == byte]):
            bucket.append(wave)
        whole = np.concatenate([*bucket, sorted_first[bounds[byte] : bounds[byte + 1]]])
        out.append(whole)
        before = whole[whole > 0] - 1
        before = before[data[before] > byte]
        first = data[before]
        order = np.argsort(first, kind="stable")
        values, at = np.unique(first[order], return_index=True)
        for value, part in zip(values.tolist(), np.split(before[order], at[1:])):
            induced[value].append(part)
    return np.concatenate(out)


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to ``most``, each suffix in ``order`` shares with the next one.

    The length is found by halving: if hashes of the next bytes agree, these are shared as well.
    """
    hasher, left, right = SpanHasher(data), order[:-1], order[1:]
    shared, step = np.zeros(len(left), np.int64), 1 << most.bit_length() - 1
    while step:
        longer = shared + step
        fits = np.flatnonzero((longer <= most) & (np.maximum(left, right) + longer <= len(data)))
        a, b, at = left[fits], right[fits], shared[fits]
        shared[fits] += step * (hasher(a + at, a + at + step) == hasher(b + at, b + at + step))
        step //= 2
    return shared


def repeated_starts(data: np.ndarray, usable: np.ndarray, length: int) -> np.ndarray:
    """The ``usable`` starts whose ``length`` bytes also start at another usable place.

    Equal strings are neighbours in the suffix array, so a start repeats if its common prefix with
    the usable suffix before or after it has ``length`` bytes.
    """
    order = suffix_array(data, length)
    order = order[usable[order]]
    if not len(order):
        return order
    shared = common_prefixes(data, order, length) >= length
    return np.sort(order[np.append(shared, False) | np.append(False, shared)])
