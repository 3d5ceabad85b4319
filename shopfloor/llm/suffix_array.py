"""Suffix sorting by the difference-cover algorithm, on numpy arrays."""

from __future__ import annotations

import numpy as np


def _joined(*columns: np.ndarray) -> np.ndarray:
    """One integer for each row of the columns, in the rows' order."""
    key, top = columns[0].astype(np.int64), int(columns[0].max(initial=0)) + 1
    for column in columns[1:]:
        size = int(column.max(initial=0)) + 1
        if top * size >= 1 << 63:
            values, key = np.unique(key, return_inverse=True)
            top = len(values)
        key, top = key * size + column, top * size
    return key


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The place of each suffix of ``text`` (positive integers) in the sorted order of all, from 0.

    Positions other than multiples of three are sampled.  Their triples are sorted and
    named; if names repeat, the sampled suffixes are ranked by recursion on the names.  The
    remaining suffixes sort by their first value and the rank of the suffix after it, and
    both orders are merged by keys that compare a remaining suffix with a sampled one.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64).argsort()
    t = np.concatenate([text, np.zeros(4, np.int64)]).astype(np.int64)
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([ones, twos])
    values, names = np.unique(_joined(t[sampled], t[sampled + 1], t[sampled + 2]), return_inverse=True)
    if len(values) < len(sampled):
        names = suffix_ranks(names + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sampled] = names + 1

    ones = ones[ones < n]
    zeros = np.arange(0, n, 3)
    beside_ones = _joined(*(np.concatenate([x[zeros + i], x[ones + i]]) for i, x in ((0, t), (1, rank))))
    beside_twos = _joined(*(np.concatenate([x[zeros + i], x[twos + i]]) for i, x in ((0, t), (1, t), (2, rank))))
    zeros_a, ones_a = np.split(beside_ones, [len(zeros)])
    zeros_b, twos_b = np.split(beside_twos, [len(zeros)])
    sorted_a, sorted_b = np.sort(zeros_a), np.sort(zeros_b)
    out = np.empty(n, np.int64)
    out[zeros] = np.searchsorted(sorted_a, zeros_a) + np.searchsorted(np.sort(ones_a), zeros_a) + np.searchsorted(np.sort(twos_b), zeros_b)
    order = np.empty(n + 4, np.int64)
    real = np.concatenate([ones, twos])
    order[real[np.argsort(rank[real])]] = np.arange(len(real))
    out[ones] = order[ones] + np.searchsorted(sorted_a, ones_a)
    out[twos] = order[twos] + np.searchsorted(sorted_b, twos_b)
    return out
