"""The tree of shared beginnings of conversations, with what sharing them saves.

Equal conversations are counted as one sequence of turns. Sequences are dealt to
shards in the order of their turn fingerprints, so a shard holds a contiguous
part of the tree however many conversations begin alike. A task reads its shard in
blocks and packs each block's tree into a double array: from node ``s`` the turn
with number ``c`` leads to slot ``BASE[s] + c`` if ``CHECK`` of that slot is ``s``.
Walking all sequences through it gives the nodes.

Only nodes above the place where a block begins or ends can occur in other blocks
too. They are merged in Spark. All measures add up over blocks, because a node
counts as owned by the last block that has it: every block knows the sequence that
follows it.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.session import discard, run_folder, store, write_table

PRINT = 16  # bytes of a turn's fingerprint
BLOCK_TURNS = 1 << 18
IDS = 1 << 10  # span of conversation ids that are listed in one row
SAMPLES = 16  # sequences drawn for every shard, to choose where it begins
TRIES = 64
NODES = "node binary, parent binary, parent_conv_id long, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
MEASURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


class Sequence(NamedTuple):
    """Turns that one or more conversations consist of."""

    prints: bytes
    sizes: np.ndarray
    conversations: int
    first: int
    ends: str


def conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` from one row per turn: role and text in the order of ``turn``, NULL first.

    A NULL role or text becomes empty. Equal turn numbers are ordered by role,
    then text. Rows without a ``conv_id`` are left out.
    """
    filled = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(filled)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


class DoubleArray:
    """A tree over numbered turns. ``walk`` holds the slot that each turn of each sequence leads to."""

    def __init__(self, turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """``turns`` has the sequences end to end, in an order that keeps common beginnings together."""
        width = int(turns.max(initial=0)) + 1
        self.base = np.zeros(2 * (len(turns) + width) + 2, np.int64)
        self.check = np.full(len(self.base), -1, np.int64)
        self.check[0] = 0
        self.top = self.low = 1
        self.walk = np.zeros(len(turns), np.int64)
        at = np.zeros(len(lengths), np.int64)
        for depth in range(int(lengths.max(initial=0))):
            going = np.flatnonzero(lengths > depth)
            lengths, starts, at = lengths[going], starts[going], at[going]
            turn = turns[starts + depth]
            new = np.append(True, (at[1:] != at[:-1]) | (turn[1:] != turn[:-1]))
            self._place(at[new], turn[new])
            at = self.base[at] + turn
            self.walk[starts + depth] = at

    def _room(self, slots: int) -> None:
        if slots > len(self.base):
            more = slots + len(self.base)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _free(self, wanted: int) -> np.ndarray:
        """The first free slots from ``low`` on."""
        self._room(self.top + wanted + 1)
        reach = 2 * wanted
        while True:
            found = np.flatnonzero(self.check[self.low : self.low + reach] < 0)[:wanted] + self.low
            if len(found) == wanted:
                return found
            reach *= 2

    def _place(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give every parent a base at which the slots of all its children are free."""
        heads = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(heads, len(parents)))
        for head, size in zip(heads[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            held = turns[head : head + size]
            apart = held - held.min()
            self._room(self.top + TRIES + int(apart.max()) + 1)
            tried = self._free(TRIES if size <= TRIES else 1)
            fits = (self.check[tried[:, None] + apart] < 0).all(axis=1)
            slots = apart + (tried[fits.argmax()] if fits.any() else self.top)
            self.base[parents[head]], self.check[slots] = slots[0] - held[0], parents[head]
            self.top = max(self.top, int(slots.max()) + 1)
        # A single child fits anywhere.
        alone = heads[sizes == 1]
        if len(alone):
            slots = self._free(len(alone))
            self.base[parents[alone]], self.check[slots] = slots - turns[alone], parents[alone]
            self.low, self.top = int(slots[-1]) + 1, max(self.top, int(slots[-1]) + 1)


def _shared(one: bytes, other: bytes | None) -> int:
    """The number of turns that two sequences have in common from the start, -1 without another one."""
    if other is None:
        return -1
    n = min(len(one), len(other)) // PRINT
    a, b = (np.frombuffer(x, f"V{PRINT}", n) for x in (one, other))
    differ = np.flatnonzero(a != b)
    return int(differ[0]) if len(differ) else n


def _paths(sequence: Sequence, depth: int) -> list[bytes]:
    """Names of the nodes from the root down to ``depth``."""
    running = hashlib.md5()
    names = [running.digest()]
    for k in range(depth):
        running.update(sequence.prints[k * PRINT : (k + 1) * PRINT])
        names.append(running.digest())
    return names


def _nodes(block: list[Sequence], following: bytes | None) -> pa.RecordBatch:
    """All nodes of a block. Those that other blocks may have too carry a name."""
    lengths = np.array([len(s.sizes) for s in block])
    starts = np.cumsum(lengths) - lengths
    prints = pa.FixedSizeBinaryArray.from_buffers(pa.binary(PRINT), int(lengths.sum()), [None, pa.py_buffer(b"".join(s.prints for s in block))])
    walk = DoubleArray(prints.dictionary_encode().indices.to_numpy().astype(np.int64), starts, lengths)
    depth_of = np.arange(len(walk.walk)) - np.repeat(starts, lengths) + 1
    slots, at, number = np.unique(np.append(0, walk.walk), return_index=True, return_inverse=True)
    n = len(slots)
    depth = np.append(0, depth_of)[at]
    size = np.append(0, np.concatenate([s.sizes for s in block]))[at]
    parent = np.searchsorted(slots, walk.check[slots])
    held = np.array([s.conversations for s in block])
    first = np.array([s.first for s in block])
    convs, smallest = np.zeros(n, np.int64), np.full(n, first.max())
    np.add.at(convs, number[1:], np.repeat(held, lengths))
    np.minimum.at(smallest, number[1:], np.repeat(first, lengths))
    convs[0], smallest[0] = held.sum(), first.min()

    # Numbers of the nodes that the first and the last sequence pass.
    path = lambda k: np.append(0, number[1 + starts[k] : 1 + starts[k] + lengths[k]])
    onward = _shared(block[-1].prints, following) + 1
    left, right = path(0), path(-1)[:onward]
    names: dict[int, bytes] = dict(zip(right.tolist(), _paths(block[-1], onward - 1))) if onward else {}
    names |= dict(zip(left.tolist(), _paths(block[0], lengths[0]), strict=True))
    owned = np.ones(n, bool)
    owned[right] = False

    below = np.flatnonzero(depth > 0)
    children, inner = np.zeros(n, np.int64), np.zeros(n, bool)
    np.add.at(children, parent[below], owned[below])
    inner[parent[below]] = True
    leaves = (owned & ~inner).astype(np.int64)
    saved = convs * size - np.where(owned, size, 0)
    order = below[np.argsort(-depth[below], kind="stable")]
    edges = np.flatnonzero(np.append(True, np.diff(depth[order]) != 0)) if len(order) else []
    for level in np.split(order, edges[1:]):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])

    ends: list[str | None] = [None] * n
    for s, last in zip(block, np.where(lengths > 0, number[starts + lengths], 0).tolist(), strict=True):
        ends[last] = s.ends
    numbers = range(n)
    above = parent.tolist()
    known = [None if k == 0 or above[k] in names else int(smallest[above[k]]) for k in numbers]
    columns = [
        pa.array([names.get(k) for k in numbers], pa.binary()), pa.array([names.get(above[k]) if k else None for k in numbers], pa.binary()),
        pa.array(known, pa.int64()), *(pa.array(x.astype(np.int64)) for x in (smallest, depth, convs, children, leaves, saved)), pa.array(ends, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in NODES.split(", ")])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Sequence]]:
    """Sequences with their shard, from rows sorted by shard, fingerprints and span of ids."""
    key, sizes, held, first, digest = None, None, 0, 0, None
    for batch in batches:
        for shard, prints, lengths, n, smallest, ids in zip(*(c if pa.types.is_list(c.type) else c.to_pylist() for c in batch.columns), strict=True):
            if (shard, prints) != key:
                if key is not None:
                    yield key[0], Sequence(key[1], sizes, held, first, digest.hexdigest())
                key, held, first, digest = (shard, prints), 0, smallest, hashlib.sha256()
                sizes = lengths.values.to_numpy()
            digest.update((f",{ids}" if held else ids).encode())
            held, first = held + n, min(first, smallest)
    if key is not None:
        yield key[0], Sequence(key[1], sizes, held, first, digest.hexdigest())


def prefix_tree(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning of ``conversations(conv_id, turns)``, the empty one included.

    ``turns`` is an array of roles and texts; NULL counts as no turns, and a NULL
    role or text as empty. Each ``conv_id`` must occur once; rows without one are
    left out. A node is told by its smallest conversation and its depth. Columns:

    * ``conv_id``, ``n_convs``: smallest and number of the conversations that begin so;
    * ``parent_conv_id``: the ``conv_id`` of the node above, ``n_children``: nodes right below;
    * ``n_leaves``, ``saved_tokens``: over the node and all below it, the nodes without
      children, and the characters not stored again, ``(n_convs - 1)`` times the last text;
    * ``ends_sha256``: hash of the ids, in order, of the conversations that end here.

    A table without conversations gives no rows. A task holds ``block_turns`` turns
    at a time, or one conversation if that is longer.
    """
    spark = conversations.sparkSession
    turn = lambda t: (F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit("")))
    mark = lambda role, text: F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.unhex(F.array_join(F.transform(turns, lambda t: mark(*turn(t))), "")).alias("prints"),
        F.transform(turns, lambda t: F.char_length(turn(t)[1])).alias("sizes"),
    )
    listed = rows.groupBy("prints", "sizes", F.floor(F.col("conv_id") / IDS).alias("span")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    work = run_folder(spark, "llm", "sequences")
    listed = write_table(listed, work)

    # Shards begin at sequences drawn from the data: as many as there are shards reach the tasks.
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = listed.select("prints").distinct().orderBy(F.xxhash64("prints"), "prints").limit(shards * SAMPLES).collect()
    drawn = sorted(bytes(r.prints) for r in drawn)
    begins = drawn[SAMPLES // 2 :: SAMPLES][1:]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = pa.array([bisect_right(begins, p) for p in batch.column(0).to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], ["shard", *batch.schema.names])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[Sequence] = []
        held, at = 0, -1
        for shard, sequence in _sequences(batches):
            if block and (shard != at or held >= block_turns):
                yield _nodes(block, sequence.prints if shard == at else begins[at])
                block, held = [], 0
            block.append(sequence)
            held, at = held + len(sequence.sizes), shard
        if block:
            yield _nodes(block, begins[at] if at < len(begins) else None)

    dealt = listed.mapInArrow(deal, "shard int, prints binary, sizes array<int>, span long, n long, first long, ids string")
    placed = dealt.repartitionById(len(begins) + 1, "shard").sortWithinPartitions("shard", "prints", "span")
    nodes = store(placed.select("shard", "prints", "sizes", "n", "first", "ids").mapInArrow(grow, NODES), "llm", "prefix_tree")
    discard(spark, work)
    return _merged(nodes)


def _merged(nodes: DataFrame) -> DataFrame:
    """Put together the nodes that several blocks have, and give their children the parent's smallest conversation."""
    whole = ["conv_id", "depth", *MEASURES, "ends_sha256"]
    upper = nodes.where("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *(F.sum(m).alias(m) for m in MEASURES), F.max("ends_sha256").alias("ends_sha256"),
    )
    below = nodes.where("node is null and parent is not null").select("parent", *whole).unionByName(upper.where("parent is not null").select("parent", *whole))
    above = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = below.join(above, "parent").drop("parent")
    found = found.unionByName(nodes.where("parent is null and node is null").select("parent_conv_id", *whole))
    root = upper.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    empty = F.lit(hashlib.sha256().hexdigest())
    return found.unionByName(root.select("parent_conv_id", *whole)).select(
        "conv_id", "depth", "parent_conv_id", *MEASURES, F.coalesce("ends_sha256", empty).alias("ends_sha256")
    )
