"""Words and word shingles of whole Arrow text columns, as 64-bit hashes.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z. Everything works on the
bytes of a column at once, so no Python string is made for a word. Two words
or shingles are taken as equal when their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
STEM_BYTES = 5
SEGMENT_BYTES = 1 << 20  # hashed at a time, to bound the memory of a batch

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
EXACT = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)  # a code for each byte
LOWERED = EXACT.copy()
LOWERED[65:91] = EXACT[97:123]
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    z = values ^ (values >> np.uint64(30))
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def _power(kind: str, base: int, size: int) -> np.ndarray:
    if kind not in _powers or len(_powers[kind]) < size:
        steps = np.full(max(size, SEGMENT_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each row starts (NULL: no bytes)."""
    wide = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = pc.fill_null(column.cast(wide), b"" if wide == pa.large_binary() else "")
    _, offsets, data = column.buffers()
    first = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return (flat[first[0] : first[-1]], first - first[0]) if len(column) else (flat[:0], np.zeros(1, dtype=np.int64))


def word_bounds(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in the bytes; words end where a row ends."""
    solid = ~_SPACE[data]
    fresh = np.ones(len(data) + 1, dtype=bool)  # no word runs on from the byte before
    np.logical_not(solid[:-1], out=fresh[1:-1])
    fresh[first] = True
    starts = np.flatnonzero(solid & fresh[:-1])
    last = np.ones(len(data), dtype=bool)
    np.logical_not(solid[1:], out=last[:-1])
    last[first[first > 0] - 1] = True
    return starts, np.flatnonzero(solid & last) + 1


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the column in order, and at which word each row starts."""
    data, first = utf8(column)
    starts, ends = word_bounds(data, first)
    return mix(run_hashes(data, starts, ends)), np.searchsorted(starts, first)


def stem_hashes(column: pa.Array, size: int = STEM_BYTES) -> np.ndarray:
    """A hash for the first ``size`` bytes of every word of the column; unlike that of any whole word."""
    data, first = utf8(column)
    starts, ends = word_bounds(data, first)
    return mix(~run_hashes(data, starts, np.minimum(ends, starts + size)))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = LOWERED) -> np.ndarray:
    """Polynomial hashes of byte runs, given in order and without overlap."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    inverse = pow(_BASE, -1, 2**64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + SEGMENT_BYTES, side="right")))
        high = ends[upto - 1]
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(codes[data[low:high]] * _power("up", _BASE, high - low)[: high - low], out=sums[1:])
        begin = starts[done:upto] - low
        hashes[done:upto] = (sums[ends[done:upto] - low] - sums[begin]) * _power("down", inverse, high - low)[begin]
        done = upto
    return hashes


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    begins = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - begins, sizes) + np.arange(int(sizes.sum()))]


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` bytes, by its first byte."""
    out = np.zeros(max(len(data) - size + 1, 0), dtype=np.uint64)
    inverse = pow(_BASE, -1, 2**64)
    for low in range(0, len(out), SEGMENT_BYTES - size):
        part = data[low : low + SEGMENT_BYTES]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(EXACT[part] * _power("up", _BASE, len(part))[: len(part)], out=sums[1:])
        found = (sums[size:] - sums[:-size]) * _power("down", inverse, len(part))[: len(sums) - size]
        out[low : low + len(found)] = found
    return mix(out)


def shingle_rows(hashes: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its shingles of ``size`` words.

    A row with fewer words has its whole sequence as its one shingle, equal to
    that shingle in other rows; a row without words has none.
    """
    factors = np.full(size, 0xD6E8FEB86659FD93, dtype=np.uint64)
    factors[0] = 1
    factors = np.cumprod(factors)
    rolled = np.zeros(max(len(hashes) - size + 1, 0), dtype=np.uint64)
    for at, factor in enumerate(factors):
        rolled += hashes[at : at + len(rolled)] * factor
    rolled = mix(rolled + np.uint64(size))
    for low, high in zip(first[:-1], first[1:]):
        if high - low >= size:
            values = np.sort(rolled[low : high - size + 1])
            fresh = np.ones(len(values), dtype=bool)
            np.not_equal(values[1:], values[:-1], out=fresh[1:])
            yield values[fresh]
        elif high > low:
            count = int(high - low)
            yield mix(np.array([(hashes[low:high] * factors[:count]).sum(dtype=np.uint64) + np.uint64(count)]))
        else:
            yield hashes[:0]
