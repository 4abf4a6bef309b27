"""Word splitting and hashing of whole Arrow text columns in numpy.

Words are the maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. These separators are single bytes
in UTF-8, so words are found and hashed on the raw bytes, without a Python
object per word. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class TextBlock(NamedTuple):
    """Consecutive texts: row ``first + i`` holds bytes ``offsets[i]:offsets[i + 1]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of words and the row, within the block, that each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _GOLDEN + np.uint64(seed))


_BYTE_VALUE = random_words(256, 1)


@lru_cache(maxsize=1)
def _position_factors(n: int) -> np.ndarray:
    return random_words(n, 2) | np.uint64(1)


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Whole texts of a column in blocks of about ``size`` bytes (more if one text is longer)."""
    if not len(column):
        return
    binary = pc.fill_null(column.cast(pa.large_string()), "").cast(pa.large_binary())
    buffers = binary.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] and offsets[-1] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def rows_of(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The row that holds each byte position."""
    return np.searchsorted(offsets, positions, "right") - 1


def split_words(block: TextBlock) -> Words:
    solid = np.zeros(len(block.data) + 2, bool)
    solid[1:-1] = ~IS_SPACE[block.data]
    inner = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins = solid[1:-1] & ~solid[:-2]
    begins[inner] |= solid[1:-1][inner]
    closes = solid[1:-1] & ~solid[2:]
    before = inner[inner > 0] - 1
    closes[before] |= solid[1:-1][before]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1, rows_of(block.offsets, starts))


def span_bytes(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte index, position in its span, and first slot of each span, for spans laid end to end."""
    lengths = ends - starts
    slots = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(slots, lengths)
    return place + np.repeat(starts, lengths), place, slots


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of non-empty byte spans; equal spans have equal hashes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    longest = max(4096, 1 << int(lengths.max()).bit_length())
    if len(data) == lengths.sum():
        slots, place = starts, np.arange(len(data)) - np.repeat(starts, lengths)
    else:
        index, place, slots = span_bytes(starts, ends)
        data = data[index]
    values = _BYTE_VALUE[data] * _position_factors(longest)[place]
    return mix(np.add.reduceat(values, slots) + lengths.astype(np.uint64) * _GOLDEN)


def binary_column(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose rows take ``counts`` values each from ``data``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * data.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def kept_text(block: TextBlock, words: Words, keep: np.ndarray) -> pa.Array:
    """The words of each text that ``keep`` marks, joined by single spaces."""
    n = len(block.offsets) - 1
    data = np.append(block.data, np.uint8(0x20))
    starts, lengths = words.starts[keep], (words.ends - words.starts)[keep]
    index, _, slots = span_bytes(starts, starts + lengths + 1)
    text = data[index]
    text[slots + lengths] = 0x20
    sizes = np.bincount(words.row[keep], lengths + 1, n).astype(np.int64)
    whole = np.ones(len(text), bool)
    whole[np.cumsum(sizes)[sizes > 0] - 1] = False
    return binary_column(text[whole], sizes - (sizes > 0)).cast(pa.string())
