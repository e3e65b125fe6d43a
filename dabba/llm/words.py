"""Word hashes of whole texts, computed over Arrow string buffers.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  Hashes are equal for equal
words in any document, task and session.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is hashed alone.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * _MIX_1
    values = values ^ (values >> np.uint64(27))
    values = values * _MIX_2
    return values ^ (values >> np.uint64(31))


SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_CODES = mix((_LOWER + np.uint64(1)) * _BASE)
_EXACT_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _BASE)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            size = max(size, BLOCK_BYTES + 1)
            base = int(_BASE)
            for name, factor in (("up", base), ("down", pow(base, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_powers = _Powers()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` bytes, at least one text each."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def code_sums(codes: np.ndarray) -> np.ndarray:
    """Sums of 64-bit codes times powers; two of them give any span's hash."""
    up, _ = _powers.reach(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return sums


def prefix_sums(data: np.ndarray, exact: bool = False) -> np.ndarray:
    """``code_sums`` of bytes; A-Z count as a-z unless ``exact``."""
    return code_sums((_EXACT_CODES if exact else _CODES)[data])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans, equal for equal content anywhere."""
    _, down = _powers.reach(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word."""
    space = SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~space)
    edge[:-1] = space
    edge[offsets] = True
    edge[-1] = True
    ends = np.flatnonzero(edge[1:] & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words, text by text, and each text's first run.

    A text with fewer words has one run of all its words; one without words
    has none.  Runs repeat where the text repeats them.
    """
    starts, ends, first = find_words(data, offsets)
    words = span_hashes(prefix_sums(data), starts, ends)
    counts = np.diff(first)
    runs = np.where(counts == 0, 0, np.maximum(counts - length + 1, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    total = int(bounds[-1])
    text = np.repeat(np.arange(len(runs)), runs)
    at = np.arange(total) - bounds[text] + first[text]
    stop = first[text + 1]
    hashes = np.zeros(total, np.uint64)
    padded = np.concatenate((words, np.zeros(length, np.uint64)))
    for step in range(length):
        word = np.where(at + step < stop, padded[at + step], np.uint64(0))
        hashes = (hashes + word) * _BASE + np.uint64(step + 1)
    return mix(hashes), bounds
