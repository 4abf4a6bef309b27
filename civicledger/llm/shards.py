"""Placement of rows in a tree of regions, racks and shards by weighted hash draws.

A row walks down the tree. At every level each child draws a length from a hash
of its name and the row's key, ``-ln(u) / weight``, and the shortest one wins, so
a child gets rows in proportion to its weight. Draws of different children don't
depend on each other. Changing weights inside a rack therefore moves rows only
into or out of the subtrees whose weights change, and a shard that joins as a
region of its own takes rows only into itself.

All of it is column expressions: placing rows needs no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Shard numbers with their weights, by rack, by region.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

BUCKETS = 1 << 16  # parts in which all shards together number their rows
COPIES = 1 << 12  # equal rows that are numbered as one


def even_tree(shards: int = 16, per_rack: int = 2, per_region: int = 4) -> Tree:
    """Shards of equal weight, ``per_rack`` in a rack and ``per_region`` in a region."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for n in range(shards):
        tree.setdefault(f"region{n // per_region}", {}).setdefault(f"rack{n // per_rack}", {})[n] = 1.0
    return tree


def numbers(tree: Tree) -> list[int]:
    return [n for racks in tree.values() for shards in racks.values() for n in shards]


def with_one_more(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with the next shard number in a new region; no row moves between the older shards."""
    new = max(numbers(tree), default=-1) + 1
    return {**tree, f"added{new}": {f"added{new}": {new: weight}}}


def _children(tree: Tree) -> dict[str, dict[str, float]]:
    """Names and weights of the children of every inner node, by its path; nodes without weight are left out."""
    found: dict[str, dict[str, float]] = {"": {}}
    for region, racks in tree.items():
        for rack, shards in racks.items():
            for n, weight in shards.items():
                if weight < 0:
                    raise ValueError(f"shard {n} has a negative weight")
                if weight:
                    path = ["", f"/{region}", f"/{region}/{rack}", f"/{region}/{rack}/{n}"]
                    for above, below in zip(path, path[1:]):
                        held = found.setdefault(above, {})
                        held[below] = held.get(below, 0.0) + weight
    if not found[""]:
        raise ValueError("no shard has any weight")
    return found


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of each key, compared as text. Rows without a key share one shard."""
    entries = []
    for path, held in _children(tree).items():
        named = [F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight")) for name, weight in held.items()]
        entries += [F.lit(path), F.array(*named)]
    children, text = F.create_map(*entries), key.cast("string")

    def draw(child: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(child["name"], text), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.ln(even) / child["weight"]).alias("length"), child["name"].alias("name"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.element_at(children, node), draw))["name"]
    return F.substring_index(node, "/", -1).cast("int")


def write_shards(docs: DataFrame, path: str, tree: Tree, key: str = "doc_id", files: int = 8) -> None:
    """Write every row below ``path/shard=N``, each shard in up to ``files`` files.

    A column named ``shard`` is replaced. Rows are dealt by all their columns, so
    many rows with one key don't end up in one task.
    """
    placed = docs.withColumn("shard", shard_of(F.col(key), tree))
    part = F.pmod(F.xxhash64(*docs.columns), F.lit(files))
    placed.repartition("shard", part).write.partitionBy("shard").parquet(path)


def with_slots(rows: DataFrame, shard: str, shards: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as column ``slot``.

    The order follows a hash of the whole row, so the same rows get the same
    slots in every run. Shards are numbered in many parts at a time, each
    starting where the one before ends. Equal rows are counted before they are
    shuffled, and numbered in runs of up to ``COPIES``.
    """
    bits = max(0, (BUCKETS // shards).bit_length() - 1)
    runs = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    runs = runs.withColumn("_run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / COPIES))))
    runs = runs.withColumn("_size", F.least(F.lit(COPIES).cast("long"), F.col("_n") - F.col("_run") * COPIES))
    runs = runs.withColumn("_place", F.xxhash64(*rows.columns, "_run"))
    runs = runs.withColumn("_part", F.shiftright("_place", 64 - bits) if bits else F.lit(0).cast("long"))
    part = [F.col(shard).alias("_shard"), F.col("_part").alias("_of")]
    before = Window.partitionBy("_shard").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    sizes = runs.groupBy(*part).agg(F.sum("_size").alias("_held"))
    starts = sizes.select("_shard", "_of", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_part").orderBy("_place", *rows.columns, "_run").rowsBetween(Window.unboundedPreceding, -1)
    placed = runs.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0)))
    # At most one row per part of a shard: BUCKETS rows.
    found = placed.join(F.broadcast(starts), F.col(shard).eqNullSafe(F.col("_shard")) & F.col("_part").eqNullSafe(F.col("_of")))
    first = F.col("_start") + F.col("_before")
    return found.select(*rows.columns, F.explode(F.sequence(first, first + F.col("_size") - 1)).alias("slot"))


def placement_report(docs: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more.

    ``size`` is the text's length in UTF-8 plus 1; a NULL text counts as empty.
    Rows without a ``doc_id`` share one shard. Repeated rows each get a slot.
    """
    tree = even_tree() if tree is None else tree
    text = F.coalesce("text", F.lit(""))
    grown = shard_of(F.col("doc_id"), with_one_more(tree)).alias("grown_shard")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"), grown,
    )
    named = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return with_slots(rows, "shard", len(numbers(tree))).select(*named)
