"""Vectorised hashes of words, n-grams and characters over Arrow text columns.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A
word's hash is a polynomial over its bytes, read off one running sum per slice
of text, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (one-to-one)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE = mix(_LOWER + np.uint64(1))
_PLACE = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


class _Powers:
    """Powers of the base and of its inverse, extended as texts need."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base & _MASK, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, UTF-8 bytes, offsets from 0); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads the hash of any span."""
    _Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _Powers.up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts])


def spans(member: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of ``member`` bytes inside each text: starts, ends, and the first run of each text."""
    n = len(member)
    opens = np.ones(n, bool)
    opens[1:] = ~member[:-1]
    opens[bounds[:-1][bounds[:-1] < n]] = True
    closes = np.ones(n, bool)
    closes[:-1] = ~member[1:]
    closes[bounds[1:][bounds[1:] > 0] - 1] = True
    starts = np.flatnonzero(member & opens)
    return starts, np.flatnonzero(member & closes) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and the position of each text's first word."""
    starts, ends, first = spans(~_SPACE[data], bounds)
    return span_hashes(prefix_sums(data), starts, ends), first


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of ``size`` words. A text with
    fewer words has its whole sequence as one; one without words has none."""
    words, first = word_hashes(data, bounds)
    rolled = np.zeros(len(words), np.uint64)
    for j in range(size):
        rolled[: len(words) - j] += words[j:] * _PLACE[j]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            s = np.sort(rolled[a : b - size + 1])
            sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            sets.append(mix(np.sum(words[a:b] * _PLACE[: b - a], keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(words[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One signed 64-bit value per set; equal sets have equal values."""
    sums = np.fromiter((s.sum() for s in sets), np.uint64, len(sets))
    sizes = np.fromiter(map(len, sets), np.uint64, len(sets))
    return mix(sums ^ mix(sizes)).view(np.int64)
