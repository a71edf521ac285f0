"""Whole batches of texts as NumPy arrays: word bounds and 64-bit string keys.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than space and
the control characters 0x09 to 0x0D; that set is ASCII, so no multi-byte
character is ever cut. Case folding touches the letters A to Z alone.

Keys are polynomial hashes over the ring of 64-bit integers, mixed at the end,
so the key of any slice comes from two prefix sums. Two different strings share
a key with a chance of about 1 in 2**50.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.ones(max(n, 1 << 16), dtype=np.uint64)
        known[1:] = np.uint64(base)
        _POWERS[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly, so that ranges and low bits of them are uniform."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def return_memory() -> None:
    """Give freed memory back to the system. A Python worker outlives its task and would keep it."""
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slices(texts: list[bytes | None], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `most` bytes together; a longer text stands alone."""
    first = size = 0
    for i, text in enumerate(texts):
        length = len(text or b"")
        if i > first and size + length > most:
            yield first, i
            first, size = i, 0
        size += length
    if first < len(texts):
        yield first, len(texts)


class TextBlock:
    """Some texts in one byte array, each followed by one line feed.

    `starts[i]` and `ends[i]` bound text i. Null texts count as empty.
    """

    def __init__(self, texts: list[bytes | None], fold: bool = False):
        texts = [text or b"" for text in texts]
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        if fold:
            self.data = _FOLD[self.data]
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self._sums: np.ndarray | None = None

    def words(self, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the number of its text.

        `separators` flags the bytes between words; the line feed must be one.
        """
        gap = separators[self.data]
        edges = np.flatnonzero(np.diff(gap, prepend=True))
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.searchsorted(self.ends, starts)

    def keys(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit keys of the byte strings from starts to ends."""
        n = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * _powers(_BASE, n), out=self._sums[1:])
        raw = (self._sums[ends] - self._sums[starts]) * _powers(_BASE_INVERSE, n + 1)[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


def window_keys(keys: np.ndarray, width: int) -> np.ndarray:
    """Key of each run of `width` neighbouring keys; order matters."""
    n = len(keys) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + keys[i : i + n]
    return mix(total)


def runs(groups: np.ndarray, count: int) -> np.ndarray:
    """Offsets of each group 0 to count - 1 in an ascending array of group numbers."""
    return np.searchsorted(groups, np.arange(count + 1))
