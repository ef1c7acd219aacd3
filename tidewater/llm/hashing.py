"""Hashes of many substrings at once, from running sums over a text's bytes.

With ``up, down, numbers = powers(n + 1)`` and ``sums`` the running sum of
``numbers[text] * up``, the bytes from s to e hash to
``(sums[e] - sums[s]) * down[s]``, wherever they stand.
"""

from __future__ import annotations

import numpy as np

from tidewater.llm.common import per_worker

_BASE = 0x5851F42D4C957F2D


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def powers(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash base, of its inverse modulo 2^64, and a number for each byte."""

    def make() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inverse = np.uint64(pow(_BASE, -1, 1 << 64))
        up, down = (np.concatenate([[np.uint64(1)], np.full(length - 1, base, np.uint64)])
                    for base in (np.uint64(_BASE), inverse))
        np.multiply.accumulate(up, out=up)
        np.multiply.accumulate(down, out=down)
        return up, down, mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    length = 1 << max(19, (length - 1).bit_length())
    return per_worker(("powers", length), make)
