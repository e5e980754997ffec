"""Vectorised polynomial hashes of words, word windows and byte ranges.

A text's bytes are mapped to random 64-bit numbers and summed with the powers
of an odd base (modulo 2**64).  The hash of any range is then a difference of
two prefix sums times an inverse power, so thousands of ranges cost a few
numpy operations.  Equal ranges always have equal hashes.
"""

from __future__ import annotations

import numpy as np

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[65:91] = _BYTES[97:123]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_IS_SIGN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class _Powers:
    """Powers of an odd base and of its inverse, extended on demand."""

    def __init__(self, base: int) -> None:
        self._base = base
        self._inverse = pow(base, -1, 2**64)
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n < len(self.up):
            return
        size = max(4096, 1 << int(n).bit_length())
        for name, base in (("up", self._base), ("down", self._inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of polynomial sums, whose low bits are weak."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Ranges:
    """Hashes of arbitrary ranges of a sequence of 64-bit numbers."""

    def __init__(self, values: np.ndarray, powers: _Powers) -> None:
        powers.reach(len(values) + 1)
        self._down = powers.down
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers.up[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` items."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


def byte_ranges(data: np.ndarray, lower: bool = False) -> Ranges:
    return Ranges((_LOWER_BYTES if lower else _BYTES)[data], _BYTE_POWERS)


def word_ranges(words: np.ndarray) -> Ranges:
    return Ranges(words, _WORD_POWERS)


def word_bounds(data: np.ndarray, signs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text: runs without ASCII white space (nor ASCII signs)."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~(_IS_SIGN if signs else _IS_SPACE)[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, lower: bool = False, signs: bool = False) -> np.ndarray:
    """One 64-bit hash per word; ``lower`` ignores the case of A-Z, ``signs`` ends words at ASCII signs."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(data, signs)
    return byte_ranges(data, lower)(starts, ends) if len(starts) else np.zeros(0, np.uint64)


def texts(column) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column; a null is an empty text."""
    return [x or b"" for x in column.cast("binary").to_pylist()]
