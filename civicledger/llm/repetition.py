"""Stretches of words that repeat with a period, as in looping or padded text.

Texts are indexed in blocks by an enhanced suffix array over words: suffix order,
inverse, and the longest common prefix (LCP) of neighbours. A word counts as
another symbol in every text, so suffixes of different texts have nothing in
common and copies of a text cost no more than other texts.

Where two neighbouring parts of an LCP interval of depth ``h`` meet, each suffix
``i`` of the smaller part is tested: if suffix ``i + h`` or ``i - h`` lies in the
other part, the ``2h`` words from the smaller of both are a square that can't move
right. Rotating it left as far as the words allow gives the whole run. Since only
the smaller parts are tested, a block of n words takes O(n log n) tests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicledger.llm.words import hash_spans, kept_text, mix, random_words, span_bytes, split_words, text_blocks

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_SALT = random_words(1, 13)[0]


def _prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: ranks of all suffixes by their first ``2 ** k`` symbols, until all differ.

    Each array ends with a rank for the empty suffix. Only suffixes that still
    have equals are sorted again.
    """
    order = np.argsort(symbols, kind="stable").astype(np.int32)
    new = np.append(True, symbols[order[1:]] != symbols[order[:-1]])
    group = np.maximum.accumulate(np.where(new, np.arange(len(order), dtype=np.int32), 0))
    rank = np.full(len(symbols) + 1, -1, np.int32)
    rank[order] = group
    ranks, width = [rank], 1
    while True:
        tied = ~(new & np.append(new[1:], True))
        order, group = order[tied], group[tied]
        if not len(order):
            return ranks
        key = group.astype(np.int64) << 32 | ranks[-1][order + width].astype(np.int64) + 1
        place = np.argsort(key, kind="stable")
        order, key = order[place], key[place]
        new = np.append(True, key[1:] != key[:-1])
        outer = np.append(True, group[1:] != group[:-1])
        at = np.arange(len(order), dtype=np.int32)
        group = group + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(outer, at, 0))
        rank = ranks[-1].copy()
        rank[order] = group
        ranks.append(rank)
        width *= 2


def _common(ranks: list[np.ndarray], first: np.ndarray, second: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols from two positions on (or before them) are the same."""
    length = np.zeros(len(first), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        if back:
            one, other = first - length - (1 << k), second - length - (1 << k)
            inside = np.minimum(one, other) >= 0
            same = inside & (ranks[k][np.where(inside, one, 0)] == ranks[k][np.where(inside, other, 0)])
        else:
            same = ranks[k][first + length] == ranks[k][second + length]
        length[same] += 1 << k
    return length


def _bounds(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the last one before it that is not larger, and the first one after it that is smaller."""
    values = lcp.tolist()
    before, after = [0] * len(values), [len(values)] * len(values)
    open_: list[int] = []
    for at, depth in enumerate(values):
        while open_ and values[open_[-1]] > depth:
            after[open_.pop()] = at
        before[at] = open_[-1] if open_ else 0
        open_.append(at)
    return np.array(before), np.array(after)


def find_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of all longest stretches with two periods or more, by start, then period."""
    if not len(symbols):
        return (np.zeros(0, np.int64),) * 3
    ranks = _prefix_ranks(symbols)
    held = np.flatnonzero((np.bincount(ranks[0][:-1]) > 1)[ranks[0][:-1]])
    suffixes = held[np.argsort(ranks[-1][held])]
    if not len(suffixes):
        return (np.zeros(0, np.int64),) * 3
    place = np.full(len(symbols), -1)
    place[suffixes] = np.arange(len(suffixes))
    lcp = np.append(0, _common(ranks, suffixes[:-1], suffixes[1:]))
    before, after = _bounds(lcp)
    meet = np.flatnonzero(lcp)
    low, high, depth = before[meet], after[meet], lcp[meet]
    left = meet - low <= high - meet
    from_, to = np.where(left, low, meet), np.where(left, meet, high)
    index, _, _ = span_bytes(from_, to)
    size = to - from_
    suffix, step = suffixes[index], np.repeat(depth, size)
    other_low, other_high = np.repeat(np.where(left, meet, low), size), np.repeat(np.where(left, high, meet), size)
    squares = []
    for partner, begin in ((suffix + step, suffix), (suffix - step, suffix - step)):
        inside = (partner >= 0) & (partner < len(symbols))
        at = place[np.where(inside, partner, 0)]
        hit = inside & (at >= other_low) & (at < other_high)
        squares.append((begin[hit], step[hit]))
    begin, period = (np.concatenate(x) for x in zip(*squares, strict=True))
    stop = begin + 2 * period
    start = begin - _common(ranks, begin, begin + period, back=True)
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    # A stretch of period 2 also has the periods 4, 6, ...; the smallest counts.
    smallest = np.append(True, (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])) if len(order) else np.zeros(0, bool)
    start, length, period = start[smallest], (stop - start)[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def with_runs(docs: DataFrame, periods: int = 4, words: int = 6) -> DataFrame:
    """All columns of ``docs`` with ``runs`` of repeated words, and ``collapsed``, the text without the repeats.

    A run is a longest stretch of at least ``words`` words and ``periods`` periods in
    which words one period apart are equal; words are numbered from 0. ``collapsed``
    keeps one period of every run and joins words by single spaces. A NULL text has
    no words. Columns of ``docs`` with these two names are replaced.
    """
    if periods < 2:
        raise ValueError("a run has at least two periods")
    rest = docs.drop("runs", "collapsed")
    schema = T.StructType([*rest.schema.fields, T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    names, text = schema.names, rest.columns.index("text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                n = len(block.offsets) - 1
                found = split_words(block)
                tokens = hash_spans(block.data, found.starts, found.ends)
                start, length, period = find_runs(mix(tokens + found.row.astype(np.uint64) * _SALT))
                long_ = length >= np.maximum(words, periods * period)
                start, length, period = start[long_], length[long_], period[long_]
                depth = np.zeros(len(tokens) + 1, np.int64)
                np.add.at(depth, start + period, 1)
                np.add.at(depth, start + length, -1)
                first = np.searchsorted(found.row, np.arange(n))
                row = found.row[start]
                parts = [pa.array(x.astype(np.int64)) for x in (start - first[row], length, period)]
                offsets = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
                runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
                kept = kept_text(block, found, np.cumsum(depth)[:-1] == 0)
                columns = [*batch.slice(block.first, n).columns, runs, kept]
                yield pa.RecordBatch.from_arrays(columns, names)

    return rest.mapInArrow(search, schema)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its longest run, and fingerprints of all runs and of the collapsed text."""
    found = with_runs(docs.select("doc_id", "text")).select("doc_id", "runs", "collapsed")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
