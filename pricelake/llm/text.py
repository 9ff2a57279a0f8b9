"""Words and hashes of Arrow text columns, computed with numpy over many rows at once.

A word is a run of bytes other than space and the control characters 9 to
13. Letters A-Z count as their lower-case forms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: A fixed random 64-bit value for every byte, and the odd base of the word hash.
BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
#: Texts are handled in runs of about this many bytes, whole texts only.
RUN_BYTES = 1 << 19

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _base_powers(n: int) -> list[np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, RUN_BYTES + 1)
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's first offset, plus the end; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), at


def runs(at: np.ndarray, most: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `most` bytes; a longer text is a range of its own."""
    first, rows = 0, len(at) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, min(last, rows)
        first = last


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word within `data`, and the words before each row, plus the total."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(at), np.int64)
    inside = ~WHITE[data]
    starts, ends = inside.copy(), inside.copy()
    cut = at[(at > 0) & (at < len(data))]  # a word does not go on into the next row
    starts[1:] &= ~inside[:-1]
    starts[cut] = inside[cut]
    ends[:-1] &= ~inside[1:]
    ends[cut - 1] = inside[cut - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, at)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in every span; it depends on those bytes alone."""
    power, inverse = _base_powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * power[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def shingle_sets(column: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its n-word shingles.

    With fewer words the whole sequence is one shingle; without words the
    set is empty.
    """
    data, at = text_bytes(column)
    factor = mix(np.arange(1, n_words + 1, dtype=np.uint64)) | np.uint64(1)
    for first, last in runs(at):
        own = data[at[first] : at[last]]
        starts, ends, before = words(own, at[first : last + 1] - at[first])
        hashes = span_hashes(LOWER[own], starts, ends)
        many = max(len(hashes) - n_words + 1, 0)
        grams = np.zeros(many, np.uint64)
        for k in range(n_words):
            grams += hashes[k : k + many] * factor[k]
        grams = mix(grams)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            if b - a >= n_words:
                found = np.sort(grams[a : b - n_words + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                yield mix(np.array([(hashes[a:b] * factor[: b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
