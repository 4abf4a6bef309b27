"""Removal of word sequences that repeat text of earlier documents.

Every run of ``window`` words is looked up in an FM-index. So that an index stays
small and no document has to visit all of them, text is dealt to shards by
content: a window goes where the smallest hash among its word triples sends it,
which is the same place for equal windows. Neighbouring windows mostly share
that triple and travel as one segment.

A shard indexes its segments as symbols of one byte per word: the
Burrows-Wheeler transform of the text, kept as a wavelet matrix of packed bits.
The segments are then streamed against the index by backward search, all windows
side by side. A window leaves the search as soon as its interval holds nothing
but itself. How many words it got is its matching statistic, and windows that
match in full are reported. Since one byte doesn't tell all words apart, reported
windows are compared by a fingerprint before they count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.llm.words import IS_SPACE, TextBlock, binary_column, hash_spans, mix, random_words, span_bytes, split_words, text_blocks
from civicledger.session import store

SHARD_BYTES = 4 << 20
ORDERED_SYMBOLS = 16  # longest window that an index can look up, plus one
_FACTORS = random_words(64, 5) | np.uint64(1)
_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
SEGMENTS = "shard long, settled boolean, docs binary, texts binary, starts binary, windows binary, symbols binary, prints binary"


def _sort_by_two(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Order by ``first``, then ``second``, which only has to be looked at where ``first`` repeats."""
    order = np.argsort(first)
    same = first[order[1:]] == first[order[:-1]]
    tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
    part = order[tied]
    order[tied] = part[np.lexsort((second[part], first[part]))]
    return order


class FMIndex:
    """Backward search over a cyclic text of byte symbols, for patterns shorter than ``ORDERED_SYMBOLS``."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        wide = np.resize(text, n + ORDERED_SYMBOLS) if n else text
        keys = wide.astype(np.uint64)
        for size in (1, 2, 4):
            keys = keys[:-size] << np.uint64(8 * size) | keys[size:]
        order = _sort_by_two(keys[:n], keys[8 : 8 + n])
        self.pairs = np.concatenate([[0], np.cumsum(np.bincount((keys[:n] >> np.uint64(48)).astype(np.int64), minlength=1 << 16))]).astype(np.int32)
        self.first = self.pairs[:: 1 << 8]
        column = text[order - 1]
        self.levels = []
        start = np.zeros(256, np.int32)
        symbols = np.arange(256).astype(np.uint8)
        for bit in range(7, -1, -1):
            ones = (column >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed))[:-1]]).astype(np.int32)
            self.levels.append((np.uint8(1 << bit), packed, before, np.int32(n - int(ones.sum()))))
            start = self._down(self.levels[-1], start, symbols)
            column = np.concatenate([column[~ones], column[ones]])
        self.start = start

    @staticmethod
    def _down(level: tuple, at: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        bit, packed, before, zeros = level
        word = at >> 6
        ones = before[word] + np.bitwise_count(packed[word] & _BELOW[at & 63])
        return np.where((symbols & bit).astype(bool), zeros + ones, at - ones)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the patterns with one more symbol in front."""
        at, both = np.concatenate([low, high]), np.concatenate([symbols, symbols])
        for level in self.levels:
            at = self._down(level, at, both)
        at += self.first[both] - self.start[both]
        return at[: len(low)], at[len(low) :]

    def matches(self, text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search the patterns ``text[at:at + length]`` from their ends.

        Returns each pattern's matching statistic (the symbols found more than
        once, counted from its end), and the patterns found in full more than
        once with the place of their interval.
        """
        open_ = np.arange(len(at))
        pair = text[at + length - 2].astype(np.int64) << 8 | text[at + length - 1]
        low, high = self.pairs[pair], self.pairs[pair + 1]
        reached = np.full(len(at), 1)
        for k in range(length - 3, -2, -1):
            more = high - low > 1
            open_, low, high = open_[more], low[more], high[more]
            reached[open_] = length - 2 - k
            if k >= 0:
                low, high = self.extend(text[at[open_] + k], low, high)
        return reached, open_, low


def _ahead(x: np.ndarray, k: int) -> np.ndarray:
    return np.concatenate([x[k:], np.zeros(min(k, len(x)), x.dtype)])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each value and the ``width - 1`` behind it."""
    size = 1
    while size * 2 <= width:
        x, size = np.minimum(x, _ahead(x, size)), size * 2
    return np.minimum(x, _ahead(x, width - size))


def _segments(ids: np.ndarray, texts: np.ndarray, block: TextBlock, window: int, shards: int) -> Iterator[pa.RecordBatch]:
    words = split_words(block)
    tokens = hash_spans(block.data, words.starts, words.ends)
    per_row = np.bincount(words.row, minlength=len(ids))
    first = np.cumsum(per_row) - per_row
    at = np.flatnonzero((first + per_row)[words.row] - np.arange(len(tokens)) >= window)
    if not len(at):
        return
    triple = mix(tokens * _FACTORS[0] + _ahead(tokens, 1) * _FACTORS[1] + _ahead(tokens, 2) * _FACTORS[2])
    route = _sliding_min(triple, window - 2)[at]
    prints = np.zeros(len(tokens), np.uint64)
    for k in range(window):
        prints += _ahead(tokens, k) * _FACTORS[3 + k]
    prints = mix(prints)
    new = np.ones(len(at), bool)
    new[1:] = (route[1:] != route[:-1]) | (at[1:] != at[:-1] + 1) | (words.row[at[1:]] != words.row[at[:-1]])
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(at)))
    start, doc = at[head], ids[words.row[at[head]]]
    # Of equal segments in one block of texts, only that of the smallest id has to be looked up.
    content = np.add.reduceat(mix(prints[at] + (at - np.repeat(start, count)).astype(np.uint64)), head)
    order = np.lexsort((doc, content))
    again = np.zeros(len(head), bool)
    again[order[1:]] = content[order[1:]] == content[order[:-1]]
    smallest = doc[order][np.maximum.accumulate(np.where(again[order], 0, np.arange(len(order))))]
    settled = np.zeros(len(head), bool)
    settled[order] = again[order] & (doc[order] > smallest)
    shard = (mix(route[head]) % np.uint64(shards)).astype(np.int64)
    shard[settled] = shard[0]
    place = np.lexsort((start, settled, shard))
    group = np.flatnonzero(np.concatenate([[True], (np.diff(shard[place]) != 0) | (np.diff(settled[place].astype(int)) != 0)]))
    sizes = np.diff(np.append(group, len(place)))
    begin, n = start[place], np.where(settled[place], 0, count[place])
    letters, _, _ = span_bytes(begin, begin + np.where(n > 0, n + window - 1, 0))
    marks, _, _ = span_bytes(begin, begin + n)
    total = lambda x: np.add.reduceat(x, group)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(shard[place][group]), pa.array(settled[place][group]), binary_column(doc[place], sizes), binary_column(texts[words.row[begin]], sizes),
            binary_column(begin - first[words.row[begin]], sizes), binary_column(count[place], sizes),
            binary_column((tokens[letters] >> np.uint64(56)).astype(np.uint8), total(np.where(n > 0, n + window - 1, 0))),
            binary_column((prints[marks] >> np.uint64(32)).astype(np.uint32), total(n)),
        ],
        ["shard", "settled", "docs", "texts", "starts", "windows", "symbols", "prints"],
    )


def _laid(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in table.column(name).to_pylist())])


def _repeats(table: pa.Table, window: int) -> pa.Table:
    """Runs of words in a shard that also start in a document with a smaller id."""
    known = table.filter(table.column("settled"))
    doc, text_hash, start, count = (_laid(known, c, np.int64) for c in ("docs", "texts", "starts", "windows"))
    found = [(doc, text_hash, start, start + count + window - 1)]
    fresh = table.filter(pc.invert(table.column("settled")))
    doc, text_hash, start, count = (_laid(fresh, c, np.int64) for c in ("docs", "texts", "starts", "windows"))
    if len(doc):
        text, prints = _laid(fresh, "symbols", np.uint8), _laid(fresh, "prints", np.uint32)
        at, place, _ = span_bytes(np.cumsum(count + window - 1) - count - window + 1, np.cumsum(count + window - 1) - window + 1)
        _, hit, low = FMIndex(text).matches(text, at, window)
        segment, word = np.repeat(np.arange(len(doc)), count)[hit], (np.repeat(start, count) + place)[hit]
        order = np.lexsort((doc[segment], prints[hit], low))
        low, mark, segment, word = low[order], prints[hit][order], segment[order], word[order]
        owner = doc[segment]
        new = np.ones(len(order), bool)
        new[1:] = (low[1:] != low[:-1]) | (mark[1:] != mark[:-1])
        smallest = owner[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else owner
        later = owner > smallest
        owner, own_text, word = owner[later], text_hash[segment[later]], word[later]
        order = np.lexsort((word, own_text, owner))
        owner, own_text, word = owner[order], own_text[order], word[order]
        new = np.ones(len(order), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (own_text[1:] != own_text[:-1]) | (word[1:] > word[:-1] + 1)
        head = np.flatnonzero(new)
        last = np.append(head[1:], len(owner))[: len(head)] - 1
        found.append((owner[head], own_text[head], word[head], word[last] + window))
    return pa.table([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["doc_id", "text_hash", "start", "stop"])


def repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``(doc_id, text_hash, start, stop)``: runs of words, by their number in the text, that repeat an earlier document.

    Each word lies in ``window`` successive words that also start in a document
    with a smaller ``doc_id``. Runs of one document may overlap. ``text_hash``
    (Spark's ``xxhash64``) tells the texts apart where several have one id.
    """
    if not 3 <= window < ORDERED_SYMBOLS:
        raise ValueError(f"window must be from 3 to {ORDERED_SYMBOLS - 1}")
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for block in text_blocks(batch.column(1)):
                rows = slice(block.first, block.first + len(block.offsets) - 1)
                yield from _segments(ids[rows], hashes[rows], block, window, shards)

    dealt = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).where("doc_id is not null").mapInArrow(deal, SEGMENTS)
    return dealt.groupBy("shard").applyInArrow(lambda table: _repeats(table, window), "doc_id long, text_hash long, start long, stop long")


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: every document without the words that repeat earlier ones.

    Kept words are joined by single spaces. Windows are judged on the input, not
    on what is left. A NULL text has no words. Rows with a NULL id are kept whole.
    Where several rows have one id, each loses what its own text repeats.
    """
    runs = store(repeated_passages(docs, window), "llm", "passages")
    runs = runs.groupBy(F.col("doc_id").alias("_id"), "text_hash").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    own = (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("text_hash"))
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(runs, own, "left").select("doc_id", "text", "starts", "stops")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                n = len(block.offsets) - 1
                words = split_words(block)
                per_row = np.bincount(words.row, minlength=n)
                first = np.cumsum(per_row) - per_row
                depth = np.zeros(len(words.row) + 1, np.int64)
                for name, step in (("starts", 1), ("stops", -1)):
                    lists = batch.column(name).slice(block.first, n)
                    held = lists.value_lengths().fill_null(0).to_numpy()
                    np.add.at(depth, np.repeat(first, held) + lists.flatten().to_numpy(), step)
                keep = np.cumsum(depth)[:-1] == 0
                left = np.bincount(words.row[keep], minlength=n)
                data = np.append(np.where(IS_SPACE[block.data], np.uint8(0x20), block.data), np.uint8(0x20))
                starts, ends = words.starts[keep], words.ends[keep]
                index, place, slots = span_bytes(starts, ends + 1)
                text = data[index]
                text[slots + ends - starts] = 0x20
                final = np.cumsum(left)[left > 0] - 1
                whole = np.ones(len(text), bool)
                whole[(slots + ends - starts)[final]] = False
                sizes = np.bincount(words.row[keep], ends - starts + 1, n).astype(np.int64) - (left > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), pa.array(per_row), pa.array(per_row - left), binary_column(text[whole], sizes).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def repeat_report(docs: DataFrame) -> DataFrame:
    """How many words of every document repeat earlier ones, and a fingerprint of the rest."""
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
