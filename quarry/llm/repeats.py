"""Words of a text that lie in passages which the same text holds twice or more."""

from __future__ import annotations

import numpy as np


def _numbered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number the distinct pairs of two arrays of small integers; equal pairs get equal numbers."""
    return np.unique(left * (int(right.max(initial=0)) + 1) + right, return_inverse=True)[1]


def in_repeated_passages(codes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Whether each word lies in a passage of ``width`` words that occurs at least twice in its text.

    ``codes`` numbers the words of several texts, of which each starts at its entry of ``offsets``.  A passage
    is numbered from the numbers of two shorter ones that cover it, so comparisons are exact.
    """
    found = np.zeros(len(codes), dtype=bool)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(codes)) + width <= offsets[1:][texts])
    if not len(starts):
        return found
    numbers, covered = codes.astype(np.int64), 1
    while covered < width:
        step = min(covered, width - covered)
        numbers, covered = _numbered(numbers[:-step], numbers[step:]), covered + step
    same = _numbered(numbers[starts], texts[starts])
    repeated = starts[np.bincount(same)[same] > 1]
    edges = np.bincount(repeated, minlength=len(codes) + 1) - np.bincount(repeated + width, minlength=len(codes) + 1)
    return np.cumsum(edges[:-1]) > 0
