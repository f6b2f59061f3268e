"""Word shingles of whole texts as 64-bit hashes, computed with numpy.

Words are runs of anything but ASCII white space, after lower-casing A-Z:
exactly what ``bytes.lower`` and ``bytes.split`` do.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        n = max(n, 1 << 20)
        steps = np.full(n, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = 1
        _inverse_powers = np.multiply.accumulate(steps)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in order, and the words per text."""
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    data = np.frombuffer(b" ".join(texts).lower() + b" ", np.uint8)
    _grow_powers(len(data))
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    starts = np.flatnonzero(begins)
    text_starts = np.cumsum(lengths) - lengths
    counts = np.diff(np.append(np.searchsorted(starts, text_starts), len(starts)))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    values = (data.astype(np.uint64) + np.uint64(1)) * _powers[:len(data)]
    values[space] = 0
    return mix(np.add.reduceat(values, starts) * _inverse_powers[starts]), counts


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within the text, and
    their number per text. A text with fewer words is one shingle; without
    words it has none."""
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    sums = np.zeros(len(hashes), np.uint64)
    factor = 1
    for i in range(words):
        factor = factor * int(_ODD) % (1 << 64)
        sums[:max(0, len(hashes) - i)] += hashes[i:] * np.uint64(factor)
    out, sizes = [], np.zeros(len(texts), np.int64)
    for row, (end, n) in enumerate(zip(ends.tolist(), counts.tolist())):
        if n >= words:
            own = np.unique(mix(sums[end - n:end - words + 1]))
        elif n:
            seed, factor = np.uint64(n), 1
            for h in hashes[end - n:end].tolist():
                factor = factor * int(_ODD) % (1 << 64)
                seed = np.uint64((int(seed) + h * factor) % (1 << 64))
            own = mix(np.array([seed], np.uint64))
        else:
            continue
        out.append(own)
        sizes[row] = len(own)
    return (np.concatenate(out) if out else np.zeros(0, np.uint64)), sizes


def text_slices(texts: list[bytes], most_bytes: int = 1 << 20):
    """Cut a batch of texts into runs of about ``most_bytes``, never inside a text."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most_bytes:
            yield slice(at, i + 1)
            at, size = i + 1, 0
    if at < len(texts):
        yield slice(at, len(texts))
