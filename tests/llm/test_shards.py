"""Placement in shards: weights, movement, and slots without gaps."""

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from civicledger.llm import shards

SCHEMA = "doc_id long, text string, shard string, slot int"
TEXTS = [None, "", "é", "long " * 40_000]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented rows: repeated ones, NULL ids and texts, and columns named like the result's."""
    rows = [(i, TEXTS[i % 4] if i < 40 else f"text {i}", "x", 1) for i in range(3000)]
    rows += [(7, "copy", None, None)] * 9000 + [(None, "no id", "y", 2), (None, None, None, None)] * 3
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


def test_report(docs):
    rows = shards.placement_report(docs).collect()
    source = docs.collect()
    assert len(rows) == len(source)
    held = sorted((str(r.doc_id), len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in source)
    assert sorted((str(r.doc_id), r["size"], r.text_crc32) for r in rows) == held
    slots, places = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        places[r.doc_id].add((r.shard, r.grown_shard))
        assert r.law == "key" and r.grown_shard in (r.shard, 16)
    assert set(slots) == set(range(16)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in places.values())


def test_slots_do_not_depend_on_partitions(docs):
    again = shards.placement_report(docs.repartition(3, "text"))
    assert shards.placement_report(docs).exceptAll(again).isEmpty()


def test_empty_table(docs):
    assert shards.placement_report(docs.limit(0)).isEmpty()


def _placed(spark, tree, n=40_000):
    rows = spark.range(n).select("id", shards.shard_of(F.col("id"), tree).alias("shard")).collect()
    return {r.id: r.shard for r in rows}


def test_weights_and_movement(spark):
    tree = {"north": {"a": {0: 1, 1: 3}, "b": {2: 2}}, "south": {"c": {3: 2, 4: 0}}}
    before = _placed(spark, tree)
    counts = [sum(s == n for s in before.values()) / len(before) for n in range(5)]
    assert counts == pytest.approx([1 / 8, 3 / 8, 2 / 8, 2 / 8, 0], abs=0.01)
    # Weight moves within one rack: rows move between its shards only.
    after = _placed(spark, {**tree, "north": {"a": {0: 3, 1: 1}, "b": {2: 2}}})
    assert {(before[i], after[i]) for i in before if before[i] != after[i]} == {(1, 0)}
    # Every further shard takes rows only into itself.
    for new in (5, 6, 7):
        tree = shards.with_one_more(tree)
        after = _placed(spark, tree)
        assert {after[i] for i in before if before[i] != after[i]} == {new}
        before = after


def test_written_shards(docs, tmp_path):
    path = str(tmp_path / "shards")
    shards.write_shards(docs, path, shards.even_tree(4))
    found = docs.sparkSession.read.parquet(path)
    assert found.count() == docs.count() and set(found.columns) == set(docs.columns)
    wrong = found.where(F.col("shard") != shards.shard_of(F.col("doc_id"), shards.even_tree(4)))
    assert wrong.isEmpty()


def test_tree_without_weight():
    with pytest.raises(ValueError):
        shards.shard_of(F.lit(1), {"north": {"a": {0: 0}}})
