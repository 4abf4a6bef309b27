"""Likelihood of texts under a unigram model with a subword lattice.

A text is a sequence of words and one end. A word's probability mixes its
frequency in a language, its frequency in the corpus, and its spelling. The
spelling is scored on a lattice: every way to cut the word into pieces of an
existing vocabulary counts, weighted by the pieces' unigram scores in a
language, and a forward recursion in log space adds them up. The probability of
a text is the sum over the languages it may be in.

Each different word is counted, spelled and scored once, in a table that stays
distributed. Words that make up most of the text are few; the scores of about
``FREQUENT_WORDS`` of them go to every task, and all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.llm import bpe
from civicledger.llm.words import LOWER, TextBlock, Words, binary_column, hash_spans, span_bytes, split_words, text_blocks
from civicledger.session import discard, run_folder, write_table

FREQUENT_WORDS = 1 << 18
BORROWED = 0.02
SMALLEST_COUNT = 0.01
CELLS = 1 << 20
BLOCK_BYTES = 4 << 20
STOP = 0x0A  # no word holds a line feed
_LOG_10 = np.log(10)


class Lattice:
    """Marginal log probability of spellings under unigram scores of vocabulary pieces, one column of scores per language.

    The pieces form a prefix tree. ``child`` has a row for every prefix that goes
    on, and one of zeros for all that don't. It is large and quickly built, so
    every process builds its own.
    """

    def __init__(self, pieces: list[bytes]):
        self.pieces, self.scores, self.end = pieces, np.zeros((len(pieces), 1)), np.zeros(1)
        self._plant(pieces)

    def __getstate__(self) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        return self.pieces, self.scores, self.end

    def __setstate__(self, state: tuple[list[bytes], np.ndarray, np.ndarray]) -> None:
        self.pieces, self.scores, self.end = state
        self._plant(self.pieces)

    def _plant(self, pieces: list[bytes]) -> None:
        prefixes = {p[:k] for p in pieces for k in range(len(p) + 1)}
        inner = {p[:-1] for p in prefixes if p} | {b""}
        number = {p: i for i, p in enumerate(sorted(prefixes, key=lambda p: (p not in inner, len(p), p)))}
        self.inner = len(inner)
        self.child = np.zeros((self.inner + 1, 256), np.int32)
        for p, i in number.items():
            if p:
                self.child[number[p[:-1]], p[-1]] = i
        self.piece = np.full(len(number), -1, np.int32)
        self.piece[[number[p] for p in pieces]] = np.arange(len(pieces))

    def _edges(self, letters: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(from, to, piece), ordered by ``to``: where pieces fit. The letter behind the one at ``i`` is at ``i + step[i]``."""
        start = at = np.arange(len(letters), dtype=np.int32)
        node, found = np.zeros(len(at), np.int32), []
        while len(at):
            node = self.child[np.minimum(node, self.inner), letters[at]]
            live = np.flatnonzero(node)
            start, node, at = start[live], node[live], at[live]
            at = at + step[at]
            piece = self.piece[node]
            fits = np.flatnonzero(piece >= 0)
            found.append((start[fits], at[fits], piece[fits]))
        start, to, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(to)
        return start[order], to[order], piece[order]

    def _walk(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word in each language and, given the words' weights, the expected count of each piece.

        Words advance side by side, longest first, each behind a space. Cell ``first[j] + i``
        is the place before letter ``j`` of word ``i``.
        """
        order = np.argsort(starts - ends, kind="stable")
        lengths, languages = (ends - starts)[order], len(self.end)
        out, counts, done = np.empty((languages, len(order))), np.zeros((languages, len(self.scores))), 0
        scores = np.ascontiguousarray(self.scores.T)
        while done < len(order):
            part = order[done : done + max(1, CELLS // languages // (int(lengths[done]) + 2))]
            size = lengths[done : done + len(part)]
            done += len(part)
            alive = np.searchsorted(-size, -np.arange(-1, int(size[0]) + 1), "right")
            first = np.concatenate([[0], np.cumsum(alive)])
            depth = np.repeat(np.arange(len(alive)), alive)
            word = np.arange(first[-1]) - first[depth]
            letters = np.where(depth > size[word], STOP, data[np.minimum(starts[part][word] + np.maximum(depth - 1, 0), len(data) - 1)]).astype(np.uint8)
            letters[: len(part)] = 0x20
            start, to, piece = self._edges(letters, alive[depth].astype(np.int32))
            cuts = np.searchsorted(to, first)
            value = np.full((languages, first[-1]), -np.inf)
            value[:, : len(part)] = 0
            share = np.empty((languages, len(to) if weights is not None else 0))
            for low, high in zip(cuts[1:-1], cuts[2:], strict=True):
                if low == high:
                    continue
                target = to[low:high]
                new = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]]))
                times = np.diff(np.append(new, high - low))
                ways = value.take(start[low:high], axis=1) + scores.take(piece[low:high], axis=1)
                best = np.maximum(np.maximum.reduceat(ways, new, axis=1), -1e300)
                ways = np.exp(ways - np.repeat(best, times, axis=1))
                total = np.add.reduceat(ways, new, axis=1)
                value[:, target[new]] = best + np.log(total)
                if weights is not None:
                    share[:, low:high] = ways / np.repeat(total, times, axis=1)
            last = first[size + 1] + np.arange(len(part))
            out[:, part] = value[:, last] + self.end[:, None]
            if weights is None:
                continue
            # Backwards, each place hands its weight on to the pieces that lead to it.
            held = np.zeros_like(value)
            held[:, last] = weights[part].T
            for low, high in zip(cuts[-2:0:-1], cuts[:1:-1], strict=True):
                share[:, low:high] *= held.take(to[low:high], axis=1)
                held[:, start[low:high]] += share[:, low:high]
            for total, own in zip(counts, share, strict=True):
                total += np.bincount(piece, own, len(total))
        return out.T, counts.T

    def spell(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural log probability of each word's spelling in each language."""
        return self._walk(data, starts, ends, None)[0]

    def expected(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """(piece, language) how often each piece is expected in the words' spellings, each word with a weight per language."""
        return self._walk(data, starts, ends, weights)[1]


def _columns(batch: pa.RecordBatch, names: list[str], rows: slice) -> np.ndarray:
    return np.stack([batch.column(n).to_numpy()[rows] for n in names], axis=1)


def fit_lattice(counts: DataFrame, tokenizer: str, groups: list[str | None], rounds: int = 6) -> Lattice:
    """Score the pieces of a byte-level vocabulary for each language in ``groups``, by expectation maximization.

    Scores suit all different words that ``count_words`` found in a language. The
    vocabulary's own segmentation of these words gives the first scores. Every task
    adds up its words, so only a table of the vocabulary's size is gathered in each round.
    """
    spark = counts.sparkSession
    encoder = bpe.load(tokenizer)
    # Pieces that can be part of a lower-cased word behind a space.
    usable = np.array([i for i, p in enumerate(encoder.pieces) if p and p == p.lower() and len((b"." + p[1:] + b".").split()) == 1 and p[0] not in range(0x09, 0x0E)])
    n_pieces, n_vocabulary = len(usable), len(encoder.pieces)
    lattice = Lattice([encoder.pieces[i] for i in usable])
    shared = spark.sparkContext.broadcast(lattice)
    names = [f"n_{i}" for i in range(len(groups))]
    sums = [f"sum_{i}" for i in range(len(groups))]
    examples = counts.where(reduce(lambda a, b: a | b, (F.col(n) > 0 for n in names))).select("word", *names)

    def gather(scores: np.ndarray | None, end: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the pieces and of the words in each language."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((n_pieces + 1, len(names)))
            for batch in batches:
                for data, offsets, rows in _word_blocks(batch):
                    held = _columns(batch, names, rows) > 0
                    total[-1] += held.sum(axis=0)
                    if scores is not None:
                        model = shared.value
                        model.scores, model.end = scores, end
                        total[:-1] += model.expected(data, offsets[:-1], offsets[1:], held.astype(float))
                        continue
                    line = np.insert(data, offsets[:-1], 0x20)
                    for i, own in enumerate(held.T):
                        part = line[np.repeat(own, np.diff(offsets) + 1)]
                        ids, _ = bpe.load(tokenizer).encode_block(TextBlock(0, part, np.array([0, len(part)])))
                        total[:-1, i] += np.bincount(ids, minlength=n_vocabulary)[usable]
            some = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(c) for c in total[some].T)], ["piece", *sums])

        summed = examples.mapInArrow(run, ", ".join(["piece long", *(f"{c} double" for c in sums)])).groupBy("piece").agg(*(F.sum(c).alias(c) for c in sums)).toPandas()
        total = np.zeros((n_pieces + 1, len(names)))
        total[summed["piece"].to_numpy(np.int64)] = summed[sums].to_numpy(float)
        return total[:-1] + SMALLEST_COUNT, total[-1]

    scores = end = None
    for _ in range(rounds + 1):
        found, n_words = gather(scores, end)
        whole = found.sum(axis=0) + n_words
        scores, end = np.log(found / whole), np.log(np.maximum(n_words, SMALLEST_COUNT) / whole)
    lattice.scores, lattice.end = scores, end
    return lattice


def _word_blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
    """(bytes, offsets, rows) of the ``word`` column."""
    words = batch.column("word").cast(pa.large_binary())
    if len(words):
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        yield np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0], slice(0, len(words))


def _tokens(block: TextBlock) -> tuple[np.ndarray, Words, np.ndarray]:
    data = LOWER[block.data]
    words = split_words(block)
    return data, words, hash_spans(data, words.starts, words.ends)


def _spelled_out(data: np.ndarray, words: Words, which: np.ndarray) -> pa.Array:
    index, _, _ = span_bytes(words.starts[which], words.ends[which])
    return binary_column(data[index], (words.ends - words.starts)[which])


def count_words(texts: DataFrame, groups: list[str | None]) -> DataFrame:
    """``(word, seen, n_0, n_1, ...)``: occurrences of every lower-cased word in all texts, and in those of each group.

    ``texts`` has ``text``, ``lang`` and ``learn``; texts without ``learn`` are in no group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {name: i for i, name in enumerate(groups)}
        for batch in batches:
            group = np.array([place[x] if learn else len(groups) for x, learn in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)], np.int64)
            for block in text_blocks(batch.column(0), BLOCK_BYTES):
                data, words, hashes = _tokens(block)
                distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
                table = np.bincount(which * (len(groups) + 1) + group[block.first + words.row], minlength=len(distinct) * (len(groups) + 1)).reshape(-1, len(groups) + 1)
                yield pa.RecordBatch.from_arrays([_spelled_out(data, words, first), pa.array(table.sum(axis=1)), *(pa.array(c) for c in table.T[:-1])], ["word", "seen", *names])

    names = [f"n_{i}" for i in range(len(groups))]
    partial = texts.select("text", "lang", "learn").mapInArrow(run, ", ".join(["word binary", *(f"{c} long" for c in ["seen", *names])]))
    return partial.groupBy("word").agg(*(F.sum(n).alias(n) for n in ["seen", *names]))


def score_texts(docs: DataFrame, training: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    ``score`` is the base-10 log probability of the whole text, and ``base_score``
    that of a word unigram with add-one smoothing. A NULL text is empty: it
    consists of its end. Languages come from the training texts; NULL is one of
    them. Repeated rows and rows without an id have results of their own.
    """
    return _score(docs, _marked(training, F.lit(True)).unionByName(_marked(docs.withColumn("lang", F.lit(None)), F.lit(False))), tokenizer)


def _marked(texts: DataFrame, learn: Column) -> DataFrame:
    return texts.select("text", F.col("lang").cast("string").alias("lang"), learn.alias("learn"))


def _score(docs: DataFrame, corpus: DataFrame, tokenizer: str) -> DataFrame:
    """Scores of ``docs``; ``corpus`` holds their texts too, and marks those to learn from."""
    spark = docs.sparkSession
    per_group = corpus.where("learn").groupBy("lang").count().collect()
    groups = sorted((r["lang"] for r in per_group), key=lambda x: (x is None, x or "")) or [None]
    ends = np.array([next((r["count"] for r in per_group if r["lang"] == g), 0) for g in groups], float)
    names, logs_of = ([f"{kind}_{i}" for i in range(len(groups))] for kind in ("n", "log"))
    folder = run_folder(spark, "llm", "word_counts")
    counts = write_table(count_words(corpus, groups), folder)
    all_of = reduce(lambda a, b: a + b, (F.col(n) for n in names))
    sums = counts.agg(F.count_if(all_of > 0).alias("v"), *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names)).first()
    sizes = np.array([sums[n] for n in names], float) + ends
    size, distinct = float(sizes.sum()), float(sums["v"] + (ends.sum() > 0))
    lattice = spark.sparkContext.broadcast(fit_lattice(counts, tokenizer, groups))
    # Words of weight: counted in the language, borrowed from the corpus, and left to spelling, which
    # gets as much as there are different words.
    borrowed = BORROWED * sizes / max(size, 1)
    spelled = (distinct + 1) * (sizes + 1) / (size + len(sizes))
    weight = sizes + borrowed * size + spelled

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets, rows in _word_blocks(batch):
                table = _columns(batch, names, rows).astype(float)
                total = table.sum(axis=1)
                with np.errstate(divide="ignore"):
                    counted = np.log(table + borrowed * total[:, None])
                logs = (np.logaddexp(counted, np.log(spelled) + lattice.value.spell(data, offsets[:-1], offsets[1:])) - np.log(weight)) / _LOG_10
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("word", "seen")), *map(pa.array, (np.log10(total + 1), (total > 0).astype(float), *logs.T))], ["word", "seen", *parts])

    parts = ["base", "known", *logs_of]
    doubles = ", ".join(f"{c} double" for c in parts)
    scored = write_table(counts.mapInArrow(score_words, f"word binary, seen long, {doubles}"), run_folder(spark, "llm", "word_scores"))
    discard(spark, folder)
    step = F.floor(F.log2("seen") * 8)
    most, kept = 0, 0
    for r in sorted(scored.groupBy(step.alias("step")).count().collect(), reverse=True):
        kept += r["count"]
        if kept > FREQUENT_WORDS:
            most = r["step"] + 1
            break
    top = scored.where(step >= most).select("word", *parts).toArrow().combine_chunks()
    known = np.zeros(0, np.uint64)
    for batch in top.to_batches():
        for data, offsets, _ in _word_blocks(batch):
            known = np.append(known, hash_spans(data, offsets[:-1], offsets[1:]))
    order = np.argsort(known)
    of_end = [np.log10(ends.sum() + 1), float(ends.sum() > 0), *np.log10(np.maximum((ends + borrowed * ends.sum()) / weight, 1e-300))]
    frequent = spark.sparkContext.broadcast((known[order], np.vstack([np.stack([top.column(c).to_numpy() for c in parts], axis=1)[order], of_end])))

    def find(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = frequent.value[0]
        at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        return at, known[at] == hashes if len(known) else np.zeros(len(hashes), bool)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's end and frequent words."""
        table = frequent.value[1]
        for batch in batches:
            for block in text_blocks(batch.column(2), BLOCK_BYTES):
                n = len(block.offsets) - 1
                _, words, hashes = _tokens(block)
                at, hit = find(hashes)
                row, at = np.concatenate([words.row[hit], np.arange(n)]), np.concatenate([at[hit], np.full(n, len(table) - 1)])
                own = [batch.column(i).slice(block.first, n) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(np.ones(n, int)), pa.array(np.bincount(words.row, minlength=n) + 1), *(pa.array(np.bincount(row, x[at], n)) for x in table.T)], [*key, "copies", "n_tokens", *parts])

    def list_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's other words, and how often it has them."""
        for batch in batches:
            for block in text_blocks(batch.column(2), BLOCK_BYTES):
                data, words, hashes = _tokens(block)
                rare = np.flatnonzero(~find(hashes)[1])
                rare = rare[np.lexsort((hashes[rare], words.row[rare]))]
                new = np.ones(len(rare), bool)
                new[1:] = (hashes[rare[1:]] != hashes[rare[:-1]]) | (words.row[rare[1:]] != words.row[rare[:-1]])
                first = np.flatnonzero(new)
                row = pa.array(block.first + words.row[rare[first]])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), _spelled_out(data, words, rare[first]), pa.array(np.diff(np.append(first, len(rare))))], [*key, "word", "times"])

    # Rows with the same id and text are added up together and shared out again.
    key = ["doc_id", "text_hash"]
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    common = texts.mapInArrow(add_up, f"doc_id long, text_hash long, copies long, n_tokens long, {doubles}")
    rest = texts.mapInArrow(list_rest, "doc_id long, text_hash long, word binary, times long").join(scored.drop("seen"), "word")
    rest = rest.select(*key, F.lit(0).cast("long").alias("copies"), F.lit(0).cast("long").alias("n_tokens"), *((F.col(c) * F.col("times")).alias(c) for c in parts))
    summed = common.unionByName(rest).groupBy(*key).agg(*(F.sum(c).alias(c) for c in ("copies", "n_tokens", *parts)))
    each = summed.select("doc_id", F.explode(F.sequence(F.lit(1), "copies")), *((F.col(c) / F.col("copies")).alias(c) for c in ("n_tokens", *parts)))
    return each.select(
        "doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), F.round("known").cast("long").alias("n_known"), F.lit(int(size)).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(size + distinct + 1)))).alias("base_score"),
        _log_sum([F.col(c) + F.lit(float(np.log10((e + 1) / (ends.sum() + len(ends))))) for c, e in zip(logs_of, ends, strict=True)]).alias("score"),
    )


def _log_sum(logs: list[Column]) -> Column:
    """log10 of the sum of numbers given by their log10."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    return top + F.log10(reduce(lambda a, b: a + b, (F.pow(F.lit(10.0), x - top) for x in logs)))


def likelihood_report(docs: DataFrame, tokenizer: str, folds: int = 7, fold: int = 2) -> DataFrame:
    """Scores of every document under a model that never saw one fold of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
    return _score(docs, _marked(docs, ~held_out), tokenizer).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
