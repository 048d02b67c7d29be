"""Word shingles of many texts at once, as sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_lower = np.arange(256, dtype=np.uint64)
_lower[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(_lower + _BASE)  # A-Z count as a-z
_EXACT_BYTE = mix(np.arange(256, dtype=np.uint64) + _BASE)


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base)]))


def word_hashes(data: np.ndarray, same_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash.  With ``same_case`` A-Z count as a-z.

    A word's hash is the sum of its bytes' values times powers of a fixed number, taken
    from running sums over all bytes.
    """
    word = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    values = (_BYTE if same_case else _EXACT_BYTE)[data]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(_BASE, len(data))[:-1])])
    back = powers(np.uint64(pow(int(_BASE), -1, 2**64)), len(data))
    return starts, mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on, taken from running sums over all words."""
    n = max(0, len(words) - length + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE, len(words))[:-1])])
    back = powers(np.uint64(pow(int(_BASE), -1, 2**64)), len(words))
    return mix((sums[length:length + n] - sums[:n]) * back[:n])


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text with fewer words is one shingle; one without words has none.
    """
    raw = [(t or "").encode() for t in texts]
    starts, hashes = word_hashes(np.frombuffer(b" ".join(raw), np.uint8))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(r) + 1 for r in raw)]))
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs = runs * _BASE + hashes[k:len(hashes) - words + 1 + k]
    runs = mix(runs)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        if end - begin >= words:
            yield np.unique(runs[begin:end - words + 1])
        else:
            short = np.zeros(1, np.uint64)
            for h in hashes[begin:end]:
                short = short * _BASE + h
            yield mix(short + np.uint64(end - begin)) if end > begin else short[:0]


def in_parts(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about ``most`` bytes; a longer row is a run of its own."""
    total, begin = np.cumsum(sizes, dtype=np.int64), 0
    while begin < len(total):
        end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + most, "right")))
        yield begin, end
        begin = end
