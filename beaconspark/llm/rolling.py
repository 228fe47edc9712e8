"""Vectorised hashes of texts, words and fixed-length runs inside one task.

Everything works on flat arrays: the texts of a batch are laid end to end and
``bounds`` holds where each begins, so one numpy pass serves many short
documents or a single long one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_TABLE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
# Bytes that part words: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        step = np.full(max(n, 1 << 16), base % 2**64, dtype=np.uint64)
        step[0] = 1
        have = _powers[base] = np.multiply.accumulate(step)
    return have[:n]


class RunHash:
    """Polynomial hashes of any run ``[start, end)`` of a symbol array in constant time each."""

    def __init__(self, symbols: np.ndarray, base: int = _BASE):
        n = len(symbols)
        self.inverse = powers(pow(base, -1, 2**64), n + 1)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(symbols * powers(base, n), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the run of ``length`` symbols from every position that has one."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def byte_symbols(data: bytes) -> np.ndarray:
    return _TABLE[np.frombuffer(data, dtype=np.uint8)]


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word (run of non-space bytes)."""
    word = np.zeros(len(data) + 2, dtype=np.int8)
    word[1:-1] = ~_SPACE[np.frombuffer(data, dtype=np.uint8)]
    edge = np.diff(word)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each word of each text, and where each text's words begin (one more at the end)."""
    data = b"\n".join(texts)
    start, end = word_spans(data)
    heads = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=heads[1:])
    return RunHash(byte_symbols(data)).of(start, end), np.searchsorted(start, heads)


def window_minima(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``width`` hashes the position of its smallest (the leftmost of equals).

    Returns the distinct chosen positions and, for each, the first window that
    chose it; its windows run up to the next one's first.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    low = U64((1 << 26) - 1)
    if len(hashes) > int(low):
        raise ValueError("split the input: more than 2**26 hashes in one call")
    best = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    chosen = (best & low).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    return chosen[first], first


def slices(ids: Iterable, texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[tuple[list, list[bytes]]]:
    """Group rows into lists of about ``size`` bytes of UTF-8 text; a longer text stands alone."""
    keys, held, total = [], [], 0
    for key, text in zip(ids, texts, strict=True):
        data = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if keys and total + len(data) > size:
            yield keys, held
            keys, held, total = [], [], 0
        keys.append(key)
        held.append(data)
        total += len(data) + 1
    if keys:
        yield keys, held
