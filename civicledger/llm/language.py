"""Language identification of mixed-language text, word by word.

A model holds, for each language, log probabilities of the byte trigrams of its
words, and the scripts that its texts use. Scripts first narrow the candidates
of a word: a Greek word is never scored as Russian. Then the Viterbi algorithm
labels the words so that their scores, less a penalty for every switch of
language, add up to the most. Runs of equal labels are the spans.

Training is counting: partial counts are summed by Spark, and the finished
model has a fixed size per language, whatever the size of the corpus.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicledger.llm.words import LOWER, TextBlock, Words, split_words, text_blocks

UNKNOWN = "und"
GRAM_BITS = 16
SWITCH_PENALTY = 12.0
MIN_SCRIPT_SHARE = 0.01
EXAMPLES_PER_LANGUAGE = 5000
BLOCK_BYTES = 4 << 20

#: First code points of ranges, and the script of the letters from there on; None where hardly any letters are.
SCRIPTS = [
    (0x00, None), (0x41, "Latin"), (0x5B, None), (0x61, "Latin"), (0x7B, None), (0xAA, "Latin"), (0xAB, None),
    (0xB5, "Latin"), (0xB6, None), (0xBA, "Latin"), (0xBB, None), (0xC0, "Latin"), (0xD7, None), (0xD8, "Latin"),
    (0xF7, None), (0xF8, "Latin"), (0x2B0, None), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "Armenian"),
    (0x590, "Hebrew"), (0x600, "Arabic"), (0x700, "Other"), (0x900, "Devanagari"), (0x980, "Indic"), (0xE00, "Thai"),
    (0xE80, "Other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, None), (0x2C00, "Other"), (0x2E00, None), (0x3040, "Kana"), (0x3100, "Han"), (0x3130, "Hangul"),
    (0x3190, "Han"), (0x4E00, "Han"), (0xA000, "Other"), (0xAC00, "Hangul"), (0xD7B0, None), (0xF900, "Han"),
    (0xFB00, "Latin"), (0xFB07, "Other"), (0xFE00, None), (0xFF21, "Latin"), (0xFF3B, None), (0xFF41, "Latin"),
    (0xFF5B, None), (0xFF66, "Kana"), (0xFFA0, "Hangul"), (0xFFE0, None), (0x10000, "Other"), (0x1F000, None), (0x20000, "Han"),
]
SCRIPT_NAMES = sorted({s[1] for s in SCRIPTS if s[1]})


def _scripts_by_code() -> np.ndarray:
    """For each code point, the script of a letter as an index of ``SCRIPT_NAMES``, -1 for digits, marks and all else."""
    codes = np.arange(sys.maxunicode + 1)
    named = np.array([SCRIPT_NAMES.index(s[1] or "Other") for s in SCRIPTS], np.int8)
    script = named[np.searchsorted([s[0] for s in SCRIPTS], codes, "right") - 1]
    script[np.array([unicodedata.category(chr(c))[0] != "L" for c in codes])] = -1
    return script


_SCRIPT = _scripts_by_code()
# The same for single bytes; those of longer characters have no script of their own.
_SCRIPT_OF_BYTE = np.append(_SCRIPT[:0x80], np.full(0x80, -1, np.int8))


class LanguageModel(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # (language, trigram bucket): log probability
    scripts: np.ndarray  # (language, script): whether the language is written in it


def word_scripts(block: TextBlock, words: Words) -> np.ndarray:
    """The script of each word's first letter as an index of ``SCRIPT_NAMES``; -1 for words without letters."""
    data = block.data
    script = _SCRIPT_OF_BYTE[data]
    lead = np.flatnonzero(data >= 0xC0)
    first = data[lead].astype(np.int32)
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    for n in (2, 3, 4):
        at = np.flatnonzero(size == n)
        code = first[at] & (0x7F >> n)
        for k in range(1, n):
            code = code << 6 | data[lead[at] + k] & 0x3F
        script[lead[at]] = _SCRIPT[code]
    letters = np.flatnonzero(script >= 0)
    found = np.full(len(words.starts), -1)
    if len(letters):
        at = np.searchsorted(letters, words.starts)
        inside = at < len(letters)
        inside[inside] = letters[at[inside]] < words.ends[inside]
        found[inside] = script[letters[at[inside]]]
    return found


def trigrams(data: np.ndarray) -> np.ndarray:
    """A bucket for the trigram that ends at each byte, in lower case, with one kind of white space."""
    folded = np.concatenate([[0x20, 0x20], LOWER[data]]).astype(np.uint32)
    folded[folded <= 0x20] = 0x20
    mixed = folded[:-2] << 16
    mixed |= folded[1:-1] << 8
    mixed |= folded[2:]
    mixed *= np.uint32(0x9E3779B1)
    mixed >>= np.uint32(32 - GRAM_BITS)
    return mixed


def sample_examples(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` whole texts of each language (all of a rarer one), the same ones on every run."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    frequent = {name: per_language / n for name, n in counts.items() if n > per_language}
    chance = F.lit(1.0)
    for name, share in frequent.items():
        chance = F.when(F.col("lang") == name, share).otherwise(chance)
    return labelled.where(place < chance)


def train(examples: DataFrame, per_language: int = EXAMPLES_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``examples(text, lang)``; rows without text or language are ignored.

    Letter statistics settle early, so ``per_language`` texts of each language
    are enough. The model has ``2 ** GRAM_BITS`` numbers per language.
    """
    usable = examples.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    width = 1 << GRAM_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column(1).dictionary_encode()
            names, codes = coded.dictionary, coded.indices.to_numpy()
            grams = np.zeros(len(names) * width, np.int64)
            scripts = np.zeros(len(names) * len(SCRIPT_NAMES), np.int64)
            for block in text_blocks(batch.column(0)):
                own = codes[block.first : block.first + len(block.offsets) - 1].astype(np.int64)
                words = split_words(block)
                script = word_scripts(block, words)
                lettered = script >= 0
                grams += np.bincount(np.repeat(own * width, np.diff(block.offsets)) + trigrams(block.data), minlength=len(grams))
                scripts += np.bincount(own[words.row[lettered]] * len(SCRIPT_NAMES) + script[lettered], minlength=len(scripts))
            for part, counts in (("gram", grams), ("script", scripts)):
                at = np.flatnonzero(counts)
                per = len(counts) // max(len(names), 1)
                yield pa.RecordBatch.from_arrays([names.take(pa.array(at // per)), pa.array([part] * len(at), pa.string()), pa.array(at % per), pa.array(counts[at])], ["lang", "part", "at", "n"])

    counted = sample_examples(usable, per_language).mapInArrow(run, "lang string, part string, at long, n long")
    rows = counted.groupBy("lang", "part", "at").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    grams = np.full((len(languages), width), 0.5)
    scripts = np.zeros((len(languages), len(SCRIPT_NAMES)))
    for i, name in enumerate(languages):
        own = rows[rows["lang"] == name]
        for part, table in (("gram", grams), ("script", scripts)):
            some = own[own["part"] == part]
            table[i, some["at"]] += some["n"]
    grams = np.log(grams / grams.sum(axis=1, keepdims=True)) if languages else grams
    share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, grams.astype(np.float32), share >= MIN_SCRIPT_SHARE)


def word_scores(block: TextBlock, words: Words, script: np.ndarray, model: LanguageModel) -> np.ndarray:
    """(word, language) log probabilities, relative to the best; words without letters (``script`` -1) fit every language."""
    bucket = trigrams(block.data)
    spans = np.stack([words.starts, words.ends], axis=1).ravel()
    scores = np.empty((len(words.starts), len(model.languages)), np.float32)
    for i, table in enumerate(model.grams):
        scores[:, i] = np.add.reduceat(np.append(table[bucket], np.float32(0)), spans)[::2]
    known = model.scripts[:, np.maximum(script, 0)].T
    narrowed = known.any(axis=1) & (script >= 0)
    scores[narrowed[:, None] & ~known] = -1e6
    scores -= scores.max(axis=1, keepdims=True)
    scores[script < 0] = 0
    return scores


def best_labels(scores: np.ndarray, row: np.ndarray, n_rows: int, penalty: float) -> np.ndarray:
    """The labels of all words, each text's sequence on its own, by the Viterbi algorithm.

    Texts advance side by side, longest first, one word at a time.
    """
    counts = np.bincount(row, minlength=n_rows)
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    first, counts = first[order], counts[order]
    alive = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), "left")
    best = np.zeros((n_rows, scores.shape[1]), np.float32)
    switch = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    for t, n in enumerate(alive.tolist()):
        at, now = first[:n] + t, best[:n]
        top = now.argmax(axis=1)
        jump = now[np.arange(n), top] - penalty
        change = now < jump[:, None]
        switch[at], source[at] = change, top
        best[:n] = np.where(change, jump[:, None], now) + scores[at]
    labels = np.zeros(len(scores), np.int16)
    state = best.argmax(axis=1)
    for t in range(len(alive) - 1, -1, -1):
        n = int(alive[t])
        at = first[:n] + t
        labels[at] = state[:n]
        state[:n] = np.where(switch[at, state[:n]], source[at], state[:n])
    return labels


def identify(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``(doc_id, language, score, spans)`` for every row.

    ``language`` covers most of the text's letters and ``score`` is its share of
    them; ties go to the language whose name sorts first. ``spans`` lists runs of
    words: the number of the first word, the number of words, and their language.
    A text that is NULL or has no letter is ``und`` with score 0 and no spans.
    """
    return _identified(docs.select(F.col("doc_id").cast("long"), "text"), model, penalty)


def _identified(rows: DataFrame, model: LanguageModel, penalty: float) -> DataFrame:
    """The first column of ``rows``, whatever it holds, with the language of the text.

    The text is the second column or, if there is none, the field ``text`` of the
    first: a batch then holds each text once.
    """
    key, inside = rows.schema[0], len(rows.columns) == 1
    names = np.array([*model.languages, UNKNOWN], object)
    shared = rows.sparkSession.sparkContext.broadcast(model)  # of fixed size per language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            text = batch.column(0).field("text") if inside else batch.column(1)
            for block in text_blocks(text, BLOCK_BYTES):
                n, width = len(block.offsets) - 1, len(model.languages)
                words = split_words(block)
                script = word_scripts(block, words)
                lettered = script >= 0
                has = np.bincount(words.row[lettered], minlength=n) > 0
                if width and len(words.row):
                    labels = best_labels(word_scores(block, words, script, model), words.row, n, penalty)
                else:
                    labels = np.zeros(len(words.row), np.int16)
                amount = np.bincount(words.row * max(width, 1) + labels, (words.ends - words.starts) * lettered, n * max(width, 1)).reshape(n, -1)
                best = np.where(has & (width > 0), amount.argmax(axis=1), width)
                score = np.where(best < width, amount.max(axis=1) / np.maximum(amount.sum(axis=1), 1), 0.0)
                begins = np.ones(len(labels), bool)
                begins[1:] = (labels[1:] != labels[:-1]) | (words.row[1:] != words.row[:-1])
                begins &= (best < width)[words.row]
                at = np.flatnonzero(begins)
                per_row = np.bincount(words.row, minlength=n)
                first = (np.cumsum(per_row) - per_row)[words.row[at]]
                stop = np.minimum(np.append(at[1:], len(labels)), first + per_row[words.row[at]])
                offsets = np.concatenate([[0], np.cumsum(np.bincount(words.row[at], minlength=n))]).astype(np.int32)
                spans = pa.StructArray.from_arrays(
                    [pa.array(at - first, pa.int64()), pa.array(stop - at, pa.int64()), pa.array(names[labels[at]], pa.string())], ["first_word", "n_words", "language"]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), pa.array(names[best], pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                    [key.name, "language", "score", "spans"],
                )

    span = T.StructType().add("first_word", "long").add("n_words", "long").add("language", "string")
    found = T.StructType([key]).add("language", "string").add("score", "double").add("spans", T.ArrayType(span))
    return rows.mapInArrow(run, found)


def held_out(folds: int = 3, fold: int = 1):
    """Whether a document belongs to the fold that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every text, from a model trained on two of three folds."""
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score")


def in_known_language(docs: DataFrame, min_score: float = 0.25) -> DataFrame:
    """Documents with text in a language of the corpus, with all their columns; those without, or scattered over many, go."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"))
    found = _identified(rows, train(docs), SWITCH_PENALTY)
    return found.where((F.col("language") != UNKNOWN) & (F.col("score") >= min_score)).select("_row.*")
