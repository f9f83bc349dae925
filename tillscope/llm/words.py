"""Words of Arrow text columns as numpy arrays.

Texts are read as UTF-8 bytes, without creating a Python string per word: a
word is a run of bytes of one class, and its identity is a 64-bit hash.  All
functions work on whole texts, in pieces of a bounded number of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20
_HASH_SPAN = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words between white space: anything but space and 0x09-0x0D.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words made of ASCII letters, digits and any character beyond ASCII.
LETTERS_DIGITS = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
#: Bytes of words made of ASCII letters and any character beyond ASCII.
LETTERS = LETTERS_DIGITS & ~((_BYTES >= 0x30) & (_BYTES <= 0x39))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column: text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return (raw[at[0] : at[-1]], at - at[0]) if len(at) else (raw[:0], np.zeros(1, np.int64))


def pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces of about ``size`` text bytes (at least one row each)."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def find_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte ranges of all words, and the index of each text's first word.

    ``member`` says for each byte value whether it belongs to a word; a word
    never crosses the end of a text.  ``first`` has one entry more than there
    are texts.
    """
    inside = member[data]
    padded = np.zeros(len(data) + 2, np.int8)
    padded[1:-1] = inside
    step = np.diff(padded)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts - 1] & inside[cuts]]
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=4)
def _powers(n: int, factor: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_FACTOR = 0xD1342543DE82EF95
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges (in ascending order of start), equal for equal bytes.

    A polynomial hash over random byte codes, read off one running sum, so its
    cost is per byte and not per range.
    """
    out = np.empty(len(starts), np.uint64)
    codes, at = _byte_codes(), 0
    while at < len(starts):
        origin = int(starts[at])
        stop = max(int(np.searchsorted(starts, origin + _HASH_SPAN)), at + 1)
        span = int(ends[at:stop].max()) - origin
        room = max(1 << (span - 1).bit_length(), _HASH_SPAN) if span else 1
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum(codes[data[origin : origin + span]] * _powers(room, _FACTOR)[:span], out=sums[1:])
        s, e = starts[at:stop] - origin, ends[at:stop] - origin
        out[at:stop] = (sums[e] - sums[s]) * _powers(room, _INVERSE)[np.minimum(s, room - 1)]
        at = stop
    return mix(out)


def word_hashes(column: pa.Array, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): hashes of the lower-cased (A-Z) words of all texts, and where each text's words begin."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets, member)
    return hash_ranges(data, starts, ends), first


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one per word) by text."""
    sums = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


class HashIndex:
    """Finds 64-bit hashes in a fixed set, many at a time."""

    def __init__(self, hashes: np.ndarray):
        """``hashes`` must be distinct; results refer to positions in ``keys``, their ascending order."""
        self.keys = np.sort(hashes.astype(np.uint64))
        bits = max(1, int(2 * len(hashes)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._starts = np.searchsorted(self.keys >> self._shift, np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)
        self._padded = np.append(self.keys, np.uint64(0xFFFFFFFFFFFFFFFF))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash in ``keys``, or -1."""
        if not len(self.keys):
            return np.full(len(hashes), -1, np.int32)
        at = self._starts[hashes >> self._shift]
        open_ = np.flatnonzero(self._padded[at] < hashes)
        while len(open_):
            at[open_] += 1
            open_ = open_[self._padded[at[open_]] < hashes[open_]]
        found = self._padded[at] == hashes
        return np.where(found & (at < len(self.keys)), at, np.int32(-1))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which, sample): each hash's number among the distinct ones, and a position where each distinct one stands."""
    ordered = np.sort(hashes)
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = HashIndex(ordered[new]).find(hashes)
    sample = np.empty(int(new.sum()), np.int64)
    sample[which] = np.arange(len(hashes))
    return which, sample


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i]:starts[i] + sizes[i]]``, one after the other."""
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))]
