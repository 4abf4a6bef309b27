"""Neighbours among embedding vectors by sorted orders: near duplicates and nearest neighbours.

Vectors are compared by cosine in double precision. A vector that is NULL, has
length zero, or holds a NULL or non-finite component is never a neighbour.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.llm.words import random_words
from civicledger.operators.graph import connected_components
from civicledger.session import store

WINDOW = 1024
HASH_BITS = 62
PASSES = 8  # at least
RECALL = 0.999
CURVES = 4
CURVE_DIMS = 6
CURVE_BITS = 10
SCAN_ROWS = 4096
ROUNDING = 1e-12


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)`` of the vectors that can be compared, as arrays of doubles."""
    v = F.col("v")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    some = F.exists(v, lambda x: x != 0)
    doubles = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    return doubles.where("vec_id is not null and v is not null").where(finite & some)


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, int)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(set(lengths.tolist())) <= 1:
        return flat.reshape(len(column), -1)
    out = np.zeros((len(column), int(lengths.max())))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def directions(n: int, dims: int, seed: int) -> np.ndarray:
    """``n`` fixed random directions in ``dims`` dimensions."""
    seeds = random_words(1, seed)
    return np.random.default_rng(int(seeds[0])).standard_normal((dims, n))


def sorted_orders(vectors: DataFrame, orders: int, key: Callable[[np.ndarray, int], np.ndarray]) -> DataFrame:
    """Every vector once per order, range-partitioned and sorted by order and key."""
    names = vectors.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = unit(matrix(batch.column("v")))
            for k in range(orders):
                keys = pa.array(key(rows, k).astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), k, np.int32)), keys, *batch.columns], ["order", "key", *names])

    laid = vectors.mapInArrow(run, f"order int, key long, {fields}")
    return laid.repartitionByRange("order", "key").sortWithinPartitions("order", "key", "vec_id")


def random_hashes(rows: np.ndarray, k: int) -> np.ndarray:
    """The signs of random projections, concatenated to one number."""
    bits = rows @ directions(HASH_BITS, rows.shape[1], 100 + k) > 0
    return bits @ (1 << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64))


def hilbert_keys(rows: np.ndarray, k: int) -> np.ndarray:
    """Place on a Hilbert curve through a projection of the vectors, rotated and shifted for each order.

    The curve index is found by undoing, from the highest bit down, the
    reflections and exchanges of axes that the curve makes in each cell.
    """
    flat = rows @ directions(CURVE_DIMS, rows.shape[1], 200 + k)
    shift = np.random.default_rng(300 + k).random(CURVE_DIMS)
    top = 1 << CURVE_BITS
    x = np.clip(((flat / 8 + 0.5) * top * 0.75 + shift * top * 0.25).astype(np.int64), 0, top - 1)
    for bit in range(CURVE_BITS - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(CURVE_DIMS):
            high = (x[:, i] >> bit & 1).astype(bool)
            swap = np.where(high, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(high, low, swap)
            x[:, i] ^= swap
    for i in range(1, CURVE_DIMS):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), np.int64)
    for bit in range(CURVE_BITS - 1, 0, -1):
        turn ^= np.where(x[:, -1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn[:, None]
    key = np.zeros(len(x), np.int64)
    for bit in range(CURVE_BITS - 1, -1, -1):
        for i in range(CURVE_DIMS):
            key = key << 1 | x[:, i] >> bit & 1
    return key


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For ``n`` nodes linked by (a, b), the smallest node each can reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def passes_for(n: int, spread: float, least: float, recall: float = RECALL) -> int:
    """Sorted orders that bring a pair of cosine ``least`` together with probability ``recall``.

    Neighbours among ``n`` vectors share the first log2(n / WINDOW) bits of their
    hashes. Taking off the centre leaves ``spread`` of a squared length of one, on
    average, which widens the angle between two vectors.
    """
    bits = max(0.0, np.log2(max(n, 1) / WINDOW))
    same = 1 - np.arccos(max(0.0, 1 - (1 - least) / max(spread, 1 - least))) / np.pi
    together = same**bits
    return PASSES if together >= 1 else max(PASSES, int(np.ceil(np.log(1 - recall) / np.log1p(-together))))


def centre_of(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and the mean of their directions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(0)
        for batch in batches:
            if batch.num_rows:
                part = unit(matrix(batch.column(0))).sum(axis=0)
                width = max(len(part), len(total))
                n, total = n + batch.num_rows, np.pad(total, (0, width - len(total))) + np.pad(part, (0, width - len(part)))
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tolist()], pa.list_(pa.float64()))], ["n", "total"])

    sums = vectors.select("v").mapInArrow(run, "n long, total array<double>").collect()  # one row per task
    total = np.zeros(max((len(r["total"]) for r in sums), default=0))
    for r in sums:
        total[: len(r["total"])] += r["total"]
    n = sum(r["n"] for r in sums)
    return n, total / max(n, 1)


def hash_blocks(vectors: DataFrame, centre: np.ndarray, passes: int) -> DataFrame:
    """``(order, block, early, vec_id)``: every vector's place in each order by random hashes.

    Blocks count ``WINDOW`` vectors each through the whole order, wherever its
    partitions end; ``early`` marks the first half of a block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = unit(matrix(batch.column("v")))
                rows = np.pad(rows, ((0, 0), (0, len(centre) - rows.shape[1]))) - centre
                for k in range(passes):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), k, np.int32)), pa.array(random_hashes(rows, k)), batch.column("vec_id")], ["order", "key", "vec_id"])

    keys = ["order", "key", "vec_id"]
    laid = vectors.select("vec_id", "v").mapInArrow(run, "order int, key long, vec_id long").repartitionByRange(*keys).sortWithinPartitions(*keys)
    laid = store(laid.select("order", "vec_id", F.monotonically_increasing_id().alias("at")), "llm", "hash_orders")
    part = F.shiftright("at", 33).alias("part")
    begins, seen = [], {}
    for r in sorted(laid.groupBy("order", part).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).collect()):  # a row per partition
        begins.append((r["order"], r["part"], seen.get(r["order"], 0) - r["first"]))
        seen[r["order"]] = seen.get(r["order"], 0) + r["n"]
    shifts = vectors.sparkSession.createDataFrame(begins, "order int, part long, shift long")
    place = F.col("at") + F.col("shift")
    placed = laid.withColumn("part", part).join(F.broadcast(shifts), ["order", "part"])
    return placed.select("order", F.floor(place / WINDOW).alias("block"), (place % WINDOW < WINDOW // 2).alias("early"), "vec_id")


def linked_in_blocks(sent: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """Links between the blocks ``target`` and ``target - back`` of an order, and for neighbours also within ``target``.

    Rows without a ``vec_id`` name the pairs of blocks whose far end still has links.
    """

    def compare(pair: pa.Table) -> pa.Table:
        pair = pair.combine_chunks()
        order, target, back = (pair.column(c)[0].as_py() for c in ("order", "target", "back"))
        ids, n, block, early = (pair.column(c).to_numpy() for c in ("vec_id", "n", "block", "early"))
        rows = unit(matrix(pair.column("v").combine_chunks().cast(pa.list_(pa.float64()))))
        new = np.flatnonzero(block == target)
        old = np.flatnonzero(block != target)
        seen = np.concatenate([old, new]) if back == 1 else old
        a, b = np.nonzero(rows[seen] @ rows[new].T >= least)
        a, b = seen[a], new[b]
        once = (block[a] != target) | (a < b)
        a, b = a[once], b[once]
        root = smallest_linked(a, b, len(ids)) if len(a) else np.zeros(0, int)
        one, other = np.concatenate([a, b]), np.concatenate([b, a])
        sort = np.argsort(one, kind="stable")
        one, other = one[sort], other[sort]
        node, first = np.unique(one, return_index=True)
        further = bool((early[a] & (block[a] != target)).any())
        partners = pa.StructArray.from_arrays([pa.array(ids[other]), pa.array(n[other])], ["id", "n"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(one)).astype(np.int32)), partners)
        out = pa.table([pa.array(ids[node]), pa.array(ids[root[node]]), lists], ["vec_id", "root", "partners"])
        pair_of = pa.table({"order": pa.array([order] * further, pa.int32()), "target": pa.array([target] * further, pa.int64()), "back": pa.array([back] * further, pa.int64())})
        return pa.concat_tables([out, pair_of], promote_options="default").select(["vec_id", "root", "partners", "order", "target", "back"])

    schema = "vec_id long, root long, partners array<struct<id: long, n: long>>, order int, target long, back long"
    return sent.join(vectors, "vec_id").groupBy("order", "target", "back").applyInArrow(compare, schema)


def near_duplicates(vectors: DataFrame, least: float = 0.95, passes: int | None = None) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Each pass sorts the vectors by another series of random hashes and compares
    every block of ``WINDOW`` vectors with itself and the one before, and with
    blocks further back as long as the far end still has links, so a dense group
    isn't cut. The number of passes grows with the table, for a recall of
    ``RECALL`` at the cosine ``least``. Hashes are taken from the centre of all
    vectors, as a direction common to all would leave them alike. Links that any
    pass verifies count; no pair below ``least`` does. Equal vectors are compared
    once and count as linked with one another. ``component_id`` is the smallest
    id that links can reach. Rows that cannot be compared stand alone.
    """
    equal = store(usable(vectors).groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n")), "llm", "distinct_vectors")
    size, centre = centre_of(equal)
    blocks = store(hash_blocks(equal, centre, passes or passes_for(size, 1 - float(centre @ centre), least)), "llm", "hash_blocks")
    given = equal.withColumn("v", F.col("v").cast(vectors.schema["embedding"].dataType))  # as narrow as they came
    back = F.lit(1).cast("long").alias("back")
    found = store(linked_in_blocks(blocks.select("*", F.explode(F.array("block", F.col("block") + 1)).alias("target"), back), given, least), "llm", "vector_links")
    latest, reach = found, 1
    while not (dense := latest.where((F.col("back") == reach) & F.col("vec_id").isNull())).isEmpty():
        further = dense.select("order", "target", F.explode(F.sequence(F.lit(reach + 1).cast("long"), F.lit(2 * reach + 1).cast("long"))).alias("back")).where("back <= target")
        sent = further.withColumn("block", F.explode(F.array("target", F.col("target") - F.col("back")))).join(blocks, ["order", "block"])
        latest, reach = store(linked_in_blocks(sent, given, least), "llm", "vector_links"), 2 * reach + 1
        found = found.unionByName(latest)
    found = found.where("vec_id is not null")
    groups = connected_components(found.where("vec_id != root").select(F.col("vec_id").alias("src"), F.col("root").alias("dst")).distinct())
    partners = F.array_distinct(F.flatten(F.collect_list("partners")))
    links = found.groupBy("vec_id").agg(F.aggregate(partners, F.lit(0).cast("long"), lambda s, x: s + x["n"]).alias("links"))
    of_equal = (
        equal.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    every = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    joined = every.join(of_equal, "v", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def best_of(queries: tuple[np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, ...]:
    """(query id, id, score) of the ``k`` nearest others of each query; ties go to smaller ids."""
    (q_ids, q), (ids, rows) = queries, others
    scores = unit(q) @ unit(rows).T
    scores[q_ids[:, None] == ids] = -np.inf
    cut = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q_ids), -2.0)
    a, b = np.nonzero(scores >= np.maximum(cut, -2.0)[:, None] - ROUNDING)
    exact = (q[a] * rows[b]).sum(axis=1) / (np.sqrt((q[a] * q[a]).sum(axis=1)) * np.sqrt((rows[b] * rows[b]).sum(axis=1)))
    order = np.lexsort((ids[b], -exact, a))
    a, b, exact = a[order], b[order], exact[order]
    first = np.searchsorted(a, np.arange(len(q_ids)))
    keep = np.arange(len(a)) - first[a] < k
    return q_ids[a[keep]], ids[b[keep]], exact[keep]


FOUND = "query_id long, vec_id long, score double"


def _found(parts: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in parts], ["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best different candidates of each query as an array, nearest first."""
    ranked = F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id")))
    return found.groupBy("query_id").agg(F.slice(ranked, 1, k).alias("best"))


def nearest(vectors: DataFrame, is_query: str, k: int = 5, curves: int = CURVES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other vectors of each query, nearest first.

    All vectors are sorted along several shifted Hilbert curves, and each query
    is compared with the window around its place on each. The best of these
    candidates bound what is still of interest. In high dimensions neighbours can
    lie anywhere on a curve, so the curve is also cut into runs with a centre and
    a radius, and each query scans the runs that may hold a nearer vector. This
    makes the result exact. Ties go to the smaller id.
    """
    data = usable(vectors).withColumn("is_query", F.expr(is_query))

    def window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[np.ndarray, ...] | None = None
        for batch in batches:
            order, ids, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("order", "vec_id", "is_query"))
            rows = matrix(batch.column("v")) if len(ids) else np.zeros((0, 1))
            for at in range(0, len(ids), WINDOW):
                new = tuple(x[at : at + WINDOW] for x in (order, ids, asks, rows))
                both = new if held is None or held[3].shape[1] != new[3].shape[1] else tuple(np.concatenate(x) for x in zip(held, new, strict=True))
                for curve in np.unique(both[0]):
                    here = both[0] == curve
                    ask = here & both[2].astype(bool)
                    if ask.any():
                        yield _found(best_of((both[1][ask], both[3][ask]), (both[1][here], both[3][here]), k))
                held = new

    laid = store(sorted_orders(data, curves, hilbert_keys), "llm", "curves")
    near = store(_best(laid.mapInArrow(window, FOUND), k), "llm", "curve_neighbours")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SCAN_ROWS):
                part = batch.slice(at, SCAN_ROWS)
                rows = matrix(part.column("v"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("vec_id").to_numpy().tobytes()]), pa.array([rows.tobytes()]), pa.array([part.column("bound").to_numpy(zero_copy_only=False).astype(float).tobytes()])],
                    ["ids", "rows", "bounds"],
                )

    packed = "ids binary, rows binary, bounds binary"
    first = laid.where("order = 0")
    runs = first.select("vec_id", "v", F.lit(0.0).alias("bound")).mapInArrow(pack, packed)
    bound = F.when(F.size("best") >= k, -F.element_at("best", k)["far"]).otherwise(F.lit(-2.0))
    asked = first.where("is_query").join(near.select(F.col("query_id").alias("vec_id"), bound.alias("bound")), "vec_id", "left")
    asked = asked.select("vec_id", "v", F.coalesce("bound", F.lit(-2.0)).alias("bound")).mapInArrow(pack, packed)
    asked = store(asked.select(*(F.col(c).alias(f"q_{c}") for c in ("ids", "rows", "bounds")), F.monotonically_increasing_id().alias("part")), "llm", "query_blocks")
    parts = [r["part"] for r in asked.select("part").collect()]  # one number for thousands of queries

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, q_ids = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["q_ids"], np.int64)
                rows, q = np.frombuffer(r["rows"]).reshape(len(ids), -1), np.frombuffer(r["q_rows"]).reshape(len(q_ids), -1)
                width = max(rows.shape[1], q.shape[1])
                rows, q = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (rows, q))
                units = unit(rows)
                centre = units.sum(axis=0)
                centre /= np.sqrt((centre * centre).sum()) or 1.0
                radius = np.arccos(np.clip((units @ centre).min(), -1, 1))
                nearest_angle = np.maximum(np.arccos(np.clip(unit(q) @ centre, -1, 1)) - radius, 0)
                open_ = np.cos(nearest_angle) >= np.frombuffer(r["q_bounds"]) - 1e-9
                if open_.any():
                    yield _found(best_of((q_ids[open_], q[open_]), (ids, rows), k))

    met = runs.withColumn("part", F.explode(F.array(*map(F.lit, parts)))).join(asked, "part") if parts else runs.withColumn("part", F.lit(0)).join(asked, "part")
    scanned = met.select("ids", "rows", "q_ids", "q_rows", "q_bounds").mapInArrow(scan, FOUND)
    again = near.select("query_id", F.explode("best").alias("b")).select("query_id", "b.vec_id", (-F.col("b.far")).alias("score"))
    best = _best(scanned.unionByName(again), k).select("query_id", F.posexplode("best").alias("place", "b"))
    return best.select("query_id", (F.col("place") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"), (-F.col("b.far")).alias("score"))
