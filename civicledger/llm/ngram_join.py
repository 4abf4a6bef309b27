"""Similarity join of documents by the Jaccard similarity of their word n-grams.

Documents and n-grams form a sparse incidence matrix. Its product with its own
transpose holds the number of n-grams that two documents share. The product is
taken by blocks of columns, and only where a pair can still reach the threshold:

* Two sets of sizes a and b that reach similarity t differ in at most
  (1 - t) / (1 + t) * (a + b) n-grams. If the columns are cut into more blocks
  than that, the two documents agree entirely in at least one block. So only
  documents with an equal block meet. The documents agree in some blocks more
  than that, so each can leave out as many of its most frequent blocks. These are
  the ones that a common phrase fills, which would bring together documents that
  have little else in common.
* For these pairs, overlaps are accumulated block by block. A pair is discarded
  as soon as it differs in more n-grams than its sizes allow.

Documents with equal sets are one node. Each document is first compared with
the most central document of its block. Pairs that this links, directly or
through others, need no comparison of their own. Other pairs near the same
centre are compared by what sets them apart from it, and pairs far from it by
their whole sets, unless their distances from it or their sketches already rule
them out. So the
components are exact, and a large group of near copies isn't spelled out in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicledger.llm.words import LOWER, TextBlock, hash_spans, mix, random_words, rows_of, split_words, text_blocks
from civicledger.llm.vectors import smallest_linked
from civicledger.operators.graph import connected_components
from civicledger.session import discard, run_folder, store, write_table

LARGEST_SET = 1 << 40
PRODUCT_BLOCKS = 8
COLUMN_SHARES = 4  # parts in which documents meet by their column blocks
NEAR = 6  # times the permitted difference within which a document is near its centre
STAR_ROWS = 2048
GROUP_ROWS = 8192
SKETCH_WORDS = 16
SETS_SCHEMA = "doc_id long, n_shingles long, mark_a long, mark_b long, blocks array<long>, spare array<int>"
_FACTORS = random_words(64, 3) | np.uint64(1)
_SALT = random_words(8, 4)


class Similarity(NamedTuple):
    """Sets of ``words``-word n-grams whose Jaccard similarity is at least ``percent`` / 100."""

    words: int = 5
    percent: int = 80

    def differing(self, total: np.ndarray) -> np.ndarray:
        """Most n-grams in which two sets of ``total`` members together may differ."""
        return total * (100 - self.percent) // (100 + self.percent)

    def similar(self, total: np.ndarray, differing: np.ndarray) -> np.ndarray:
        """Whether sets with ``total`` members together that differ in so many reach the similarity."""
        return (total > 0) & (100 * (total - differing) >= self.percent * (total + differing))

    def reach(self, size: np.ndarray) -> np.ndarray:
        """In how many n-grams a set of this size may differ from one of equal size."""
        return 2 * size * (100 - self.percent) / (100 + self.percent)

    def size_classes(self) -> np.ndarray:
        """Lower bounds of size classes such that similar sets lie in one class or in neighbouring ones."""
        bounds = [1]
        while bounds[-1] < LARGEST_SET:
            bounds.append(bounds[-1] * 100 // self.percent + 1)
        return np.array(bounds)


def shingle_sets(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, as (row, hash) in ascending order.

    A text with fewer words counts as a single n-gram, a text without words has none.
    """
    data = LOWER[block.data]
    found = split_words(block)
    tokens = hash_spans(data, found.starts, found.ends)
    n_rows = len(block.offsets) - 1
    per_row = np.bincount(found.row, minlength=n_rows)
    first = np.cumsum(per_row) - per_row
    left = (first + per_row)[found.row] - np.arange(len(tokens))
    sums = np.zeros(len(tokens), np.uint64)
    for k in range(words):
        inside = left > k
        sums[inside] += tokens[np.flatnonzero(inside) + k] * _FACTORS[k]
    keep = (left >= words) | ((per_row[found.row] < words) & (left == per_row[found.row]))
    short = per_row[found.row] < words
    sums[short] += np.uint64(1) * per_row[found.row][short].astype(np.uint64)
    row, hashes = found.row[keep], mix(sums[keep])
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def _block_marks(row: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, rule: Similarity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, mark) of the column blocks by which each set may meet similar ones, and how many of them it can spare.

    A set has marks of one or two neighbouring size classes, those of odd ones below zero.
    The spare marks are counted for each set: of its even size class, then of its odd one.
    """
    bounds = rule.size_classes()
    own = np.searchsorted(bounds, sizes, "right") - 1
    rows, marks, spares = [], [], np.zeros((len(sizes), 2), np.int32)
    for step in (0, 1):
        level = own + step
        reaches = (sizes > 0) & (sizes * 100 // rule.percent >= bounds[level])
        allowed = rule.differing(2 * (bounds[level + 1] - 1))
        reaches &= allowed > 0  # without a permitted difference, only equal sets are similar
        spare = 1 + allowed // 12
        blocks = (allowed + 1 + spare).astype(np.uint64)
        take = reaches[row]
        r, h = row[take], hashes[take]
        if not len(r):
            continue
        part = ((h >> np.uint64(32)) * blocks[r]) >> np.uint64(32)
        new = np.ones(len(r), bool)
        new[1:] = (r[1:] != r[:-1]) | (part[1:] != part[:-1])
        at = np.flatnonzero(new)
        salt = mix(level[r[at]].astype(np.uint64) * _SALT[0] + part[at] * _SALT[1])
        odd = (level & 1).astype(np.uint64) << np.uint64(63)
        rows.append(r[at])
        marks.append(mix(np.add.reduceat(mix(h ^ _SALT[2]), at) + salt) >> np.uint64(1) | odd[r[at]])
        # Sets with more empty blocks than are to spare may agree in empty blocks only. They also meet
        # by single n-grams: similar sets share one among their smallest hashes.
        filled = np.bincount(r[at], minlength=len(sizes))
        left = spare - (blocks.astype(np.int64) - filled)
        spares[np.arange(len(sizes)), level & 1] = np.where(reaches, np.maximum(left, 0), 0)
        sparse = reaches & (left < 0)
        begin = np.searchsorted(r, np.arange(len(sizes)))
        place = np.arange(len(r)) - begin[r]
        prefix = sizes - -(-sizes * rule.percent // 100) + 1
        single = sparse[r] & (place < prefix[r])
        rows.append(r[single])
        marks.append(mix(h[single] + _SALT[3] * level[r[single]].astype(np.uint64)) >> np.uint64(1) | odd[r[single]])
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), spares
    return np.concatenate(rows), np.concatenate(marks), spares


def document_sets(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Size, fingerprint and block marks of every document's n-gram set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                n = len(block.offsets) - 1
                row, hashes = shingle_sets(block, rule.words)
                sizes = np.bincount(row, minlength=n)
                begin = np.append(np.searchsorted(row, np.arange(n)), len(row))
                totals = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ s), dtype=np.uint64)]) for s in _SALT[4:6]]
                marks = [(t[begin[1:]] - t[begin[:-1]]).view(np.int64) for t in totals]
                at, blocks, spare = _block_marks(row, hashes, sizes, rule)
                order = np.argsort(at, kind="stable")
                offsets = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=n))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(blocks[order].view(np.int64)))
                spares = pa.ListArray.from_arrays(pa.array(np.arange(0, 2 * n + 1, 2, dtype=np.int32)), pa.array(spare.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n), pa.array(sizes), *map(pa.array, marks), lists, spares],
                    ["doc_id", "n_shingles", "mark_a", "mark_b", "blocks", "spare"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SETS_SCHEMA)


def _set_pairs(batch: pa.RecordBatch, rule: Similarity) -> Iterator[tuple]:
    """The sets of the texts in columns 2 and 3, laid together as (row, hash), with the first one's size and the total."""
    for block in text_blocks(batch.column(2)):
        n = len(block.offsets) - 1
        sets = [shingle_sets(block, rule.words)]
        for other in text_blocks(batch.column(3).slice(block.first, n)):
            row, hashes = shingle_sets(other, rule.words)
            sets.append((row + other.first, hashes))
        row, hashes = (np.concatenate(x) for x in zip(*sets, strict=True))
        yield block, row, hashes, np.bincount(sets[0][0], minlength=n), np.bincount(row, minlength=n)


def similar_pairs(pairs: DataFrame, docs: DataFrame, rule: Similarity) -> DataFrame:
    """The ``pairs(src, dst)`` of documents that reach the similarity, by accumulated overlap."""
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), "text")
    both = (
        pairs.join(texts, F.col("src") == F.col("_id")).select("src", "dst", F.col("text").alias("one"))
        .join(texts, F.col("dst") == F.col("_id")).select("src", "dst", "one", F.col("text").alias("other"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, row, hashes, size, total in _set_pairs(batch, rule):
                n = len(size)
                allowed = rule.differing(total)
                overlap, seen = np.zeros(n, np.int64), np.zeros(n, np.int64)
                column = (hashes >> np.uint64(61)).astype(np.int64)
                alive = total > 0
                for k in range(PRODUCT_BLOCKS):
                    here = (column == k) & alive[row]
                    r, h = row[here], hashes[here]
                    order = np.lexsort((h, r))
                    r, h = r[order], h[order]
                    overlap += np.bincount(r[1:][(r[1:] == r[:-1]) & (h[1:] == h[:-1])], minlength=n)
                    seen += np.bincount(r, minlength=n)
                    alive &= seen - 2 * overlap <= allowed
                alive &= rule.similar(total, total - 2 * overlap)
                keep = pa.array(alive)
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(block.first, n).filter(keep) for i in (0, 1)], ["src", "dst"])

    return both.mapInArrow(run, "src long, dst long")



def _sketch(row: np.ndarray, hashes: np.ndarray, n: int) -> pa.Array:
    """For each set, whether the number of its n-grams in each of 64 * SKETCH_WORDS bins is odd, as bits.

    Two sets differ in at least as many n-grams as their sketches in bits.
    """
    bits = np.zeros(n * SKETCH_WORDS, np.uint64)
    h = mix(hashes ^ _SALT[6])
    np.bitwise_xor.at(bits, row * SKETCH_WORDS + ((h >> np.uint64(6)) % np.uint64(SKETCH_WORDS)).astype(np.int64), np.uint64(1) << (h & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * SKETCH_WORDS), pa.array(bits.view(np.int64)))


def _star(pairs: DataFrame, docs: DataFrame, rule: Similarity) -> DataFrame:
    """Compare documents with their centre: set size, sketch, number of differing n-grams, and these n-grams if they are few."""
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), "text")
    both = (
        pairs.join(texts, F.col("doc_id") == F.col("_id")).select("doc_id", "centre", F.col("text").alias("one"))
        .join(texts, F.col("centre") == F.col("_id")).select("doc_id", "centre", "one", F.col("text").alias("other"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, row, hashes, size, total in _set_pairs(batch, rule):
                n, own = len(size), size.sum()
                sketch = _sketch(row[:own], hashes[:own], n)
                order = np.lexsort((hashes, row))
                row, hashes = row[order], hashes[order]
                twice = (row[1:] == row[:-1]) & (hashes[1:] == hashes[:-1])
                alone = ~(np.append(twice, False) | np.append(False, twice))
                differing = np.bincount(row[alone], minlength=n)
                alone &= (differing <= NEAR * rule.reach(size))[row]
                offsets = np.concatenate([[0], np.cumsum(np.bincount(row[alone], minlength=n))]).astype(np.int32)
                ids = batch.slice(block.first, n)
                yield pa.RecordBatch.from_arrays(
                    [ids.column(0), ids.column(1), pa.array(size), sketch, pa.array(differing), pa.array(rule.similar(total, differing)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[alone].view(np.int64)))],
                    ["doc_id", "centre", "size", "sketch", "differing", "similar", "delta"],
                )

    return both.mapInArrow(run, "doc_id long, centre long, size long, sketch array<long>, differing long, similar boolean, delta array<long>")


def _near_links(near: DataFrame, rule: Similarity) -> DataFrame:
    """Links among documents around the same centre, from the n-grams in which each differs from it.

    Two sets A and B differ in |A - C| + |B - C| - 2 |(A - C) & (B - C)| n-grams,
    where "-" is the symmetric difference with the centre C. So the product is
    taken over these few n-grams alone. Large stars are cut into row blocks.
    """
    members = near.groupBy("centre").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
    open_ = store(near.join(members.where("low < high").select("centre", "n"), "centre"), "llm", "ngram_near")
    groups = open_.count() // GROUP_ROWS + 1
    cuts = F.ceil(F.col("n") / F.lit(STAR_ROWS)).cast("int")
    own, other = F.pmod(F.xxhash64("doc_id"), "cuts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    blocks = open_.withColumn("cuts", cuts).withColumn("own", own).withColumn("other", other)
    blocks = blocks.select(
        F.pmod(F.xxhash64("centre"), F.lit(groups)).alias("part"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "centre", "doc_id", "label", "size", "differing", "delta",
    )

    def product(table: pa.Table) -> pa.Table:
        table = table.sort_by("centre").combine_chunks()
        centre, doc, label, size, differing = (table.column(c).to_numpy() for c in ("centre", "doc_id", "label", "size", "differing"))
        lists = table.column("delta").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        counts, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(centre)) + 1).tolist(), len(centre)]
        first = np.concatenate([[0], np.cumsum(counts)])
        found = []
        for a, b in zip(edges, edges[1:], strict=False):
            if b - a < 2 or (label[a:b] == label[a]).all():
                continue
            member, grams = np.repeat(np.arange(b - a), counts[a:b]), flat[first[a] : first[b]]
            order = np.argsort(grams, kind="stable")
            member, grams = member[order], grams[order]
            cut = np.flatnonzero(np.diff(grams)) + 1
            overlap = np.zeros((b - a, b - a), np.int32)
            for low, high in zip(np.append(0, cut), np.append(cut, len(grams)), strict=True):
                if high - low > 1:
                    overlap[np.ix_(member[low:high], member[low:high])] += 1
            apart = differing[a:b, None] + differing[a:b] - 2 * overlap
            one, two = np.nonzero(rule.similar(size[a:b, None] + size[a:b], apart) & (label[a:b, None] < label[a:b]))
            root = smallest_linked(one, two, b - a)
            moved = np.flatnonzero(root != np.arange(b - a))
            found.append((doc[a:b][moved], doc[a:b][root[moved]]))
        parts = zip(*found, strict=True) if found else ([np.zeros(0, np.int64)],) * 2
        return pa.table([pa.array(np.concatenate(x)) for x in parts], ["src", "dst"])

    return blocks.groupBy("part", "i", "j").applyInArrow(product, "src long, dst long")


def similar_groups(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Documents belong to one component if a chain of similar documents links
    them; it is named by its smallest ``doc_id``. Letters A-Z count as lower
    case. Documents without words are linked with nothing. Rows with a NULL id
    are left out, and rows that repeat an id count once, with one of their texts.
    """
    spark = docs.sparkSession
    work = run_folder(spark, "llm", "ngrams")
    keep = lambda name, table: write_table(table, f"{work}/{name}")
    sets = keep("sets", document_sets(docs.where("doc_id is not null"), rule))
    equal = sets.where("n_shingles > 0").groupBy("n_shingles", "mark_a", "mark_b").agg(F.min("doc_id").alias("node"))
    known = sets.select("doc_id", "n_shingles", "mark_a", "mark_b")
    nodes = keep("nodes", known.join(equal, ["n_shingles", "mark_a", "mark_b"], "left").select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")))
    single = nodes.where("doc_id = node").select("doc_id").distinct()
    # Only one share of the column blocks is shuffled at a time, so they never lie on disk together.
    for share in range(COLUMN_SHARES):
        held = F.filter("blocks", lambda mark: F.pmod(mark, F.lit(COLUMN_SHARES)) == share).alias("blocks")
        marks = sets.select("doc_id", held, "spare").join(single, "doc_id").select(F.explode("blocks").alias("mark"), "doc_id", "spare")
        marks = marks.select("mark", "doc_id", F.when(F.col("mark") < 0, F.col("spare")[1]).otherwise(F.col("spare")[0]).alias("spare"))
        common = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        keep(f"meetings/share={share}", marks.join(common, "mark").distinct())
    discard(spark, f"{work}/sets")
    met = spark.read.schema("mark long, doc_id long, spare int, n long").parquet(f"{work}/meetings")
    # Two similar documents share more marks than either can spare, so they keep the rarest shared one.
    frequent = Window.partitionBy("doc_id", F.col("mark") < 0).orderBy(F.desc("n"), F.desc("mark"))
    met = keep("rarer", met.withColumn("place", F.row_number().over(frequent)).where("place > spare").select("mark", "doc_id", "n").distinct())

    weight = met.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    central = met.join(weight, "doc_id").groupBy("mark").agg(F.max(F.struct("weight", "doc_id")).alias("top"))
    met = keep("stars", met.join(central.select("mark", F.col("top.doc_id").alias("centre")), "mark").where("doc_id != centre").select("mark", "doc_id", "centre"))
    discard(spark, f"{work}/meetings")
    star = keep("compared", _star(met.select("doc_id", "centre").distinct(), docs, rule))
    links = star.where("similar").select(F.col("doc_id").alias("src"), F.col("centre").alias("dst"))
    groups = connected_components(links)

    # What is left are pairs around one centre that this does not link yet.
    labelled = star.join(groups, F.col("doc_id") == F.col("node"), "left").withColumn("label", F.coalesce("component", "doc_id"))
    distance = F.col("differing") / F.lit(rule.reach(1)) / F.col("size")
    near = keep("near_links", _near_links(labelled.where(distance <= NEAR), rule))
    far = labelled.where(distance > NEAR * rule.percent / 100 - 1).select("doc_id", "centre", "label", "size", "sketch", "differing", (distance > NEAR).alias("far"))
    far = keep("far", met.join(far, ["doc_id", "centre"]))
    a, b = far.alias("a"), far.alias("b")
    apart = F.abs(F.col("a.differing") - F.col("b.differing"))
    total = F.col("a.size") + F.col("b.size")
    bits = sum(F.bit_count(F.col("a.sketch")[k].bitwiseXOR(F.col("b.sketch")[k])) for k in range(SKETCH_WORDS))
    left = a.join(
        b,
        (F.col("a.mark") == F.col("b.mark")) & (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.label") != F.col("b.label"))
        & (F.col("a.far") | F.col("b.far")) & (F.greatest(apart, bits) * (100 + rule.percent) <= total * (100 - rule.percent)),
    )
    left = keep("pairs", left.select(F.col("a.doc_id").alias("src"), F.col("b.doc_id").alias("dst")).distinct())
    more = keep("links", near.unionByName(similar_pairs(left, docs, rule)))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    found = nodes.join(groups.select(F.col("node").alias("_node"), "component"), F.col("node") == F.col("_node"), "left")
    found = found.select("doc_id", "n_shingles", "node", F.coalesce("component", "node").alias("component_id"))
    found = store(found.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id")), "llm", "similar_groups")
    discard(spark, work)
    return found


def without_near_copies(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest id, with all its columns.

    Rows with a NULL id all stay.
    """
    kept = similar_groups(docs, rule).where("doc_id = component_id").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi").unionByName(docs.where("doc_id is null"))
