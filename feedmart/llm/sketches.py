"""Fast similarity sketching of sets (Dahlgaard, Knudsen and Thorup, 2017).

A sketch has a fixed number of coordinates. In each round every element of the set is hashed to one
coordinate and a value there; a coordinate keeps the smallest value of the first round that reached
it. After as many rounds as there are coordinates, each further round aims all elements at one of
them, so that every coordinate fills. Two sets agree on a coordinate with a probability equal to
their Jaccard similarity, and the share of agreeing coordinates is concentrated as for independent
coordinates, also where sets are small.
"""

from __future__ import annotations

import numpy as np

from feedmart.llm.words import mix

_ROUND = np.uint64(0xD1B54A32D192ED03)


def sketch(elements: np.ndarray, row: np.ndarray, rows: int, size: int) -> np.ndarray:
    """Sketches of several sets at once, as an array of ``rows`` by ``size``.

    ``row`` names the set of each 64-bit element; repeats don't matter. An empty set keeps the
    largest 64-bit value everywhere. The upper bits of a coordinate hold the round that filled it.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(rows * size, empty)
    left = np.arange(len(elements))
    for k in range(2 * size):
        if not len(left):
            break
        h = mix(elements[left] + np.uint64(int(_ROUND) * (k + 1) % (1 << 64)))
        at = (h % np.uint64(size)).astype(np.int64) if k < size else k - size
        value = (np.uint64(k) << np.uint64(48)) | (mix(h) >> np.uint64(16))
        np.minimum.at(out, row[left] * size + at, value)
        filled = (out.reshape(rows, size) != empty).all(axis=1)
        left = left[~filled[row[left]]]
    return out.reshape(rows, size)


def bands(sketches: np.ndarray, count: int) -> np.ndarray:
    """One 64-bit key for each of ``count`` equal bands of the coordinates."""
    rows, size = sketches.shape
    parts = sketches.reshape(rows, count, size // count)
    key = np.broadcast_to(np.arange(1, count + 1, dtype=np.uint64) * _ROUND, (rows, count)).copy()
    for k in range(size // count):
        key = mix(key + parts[:, :, k])
    return key
