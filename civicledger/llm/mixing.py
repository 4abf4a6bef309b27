"""Mixing sources to target weights by fitting document lengths to each source's budget.

A source's budget is met in three steps. Whole passes over the source come
first. Of the rest, all but a small reserve is met by a proportional share of the
documents of every length. The reserve is a subset-sum problem over the documents
left, solved by bounded-knapsack dynamic programming on a bit set. All of it
works on counts by exact length, never on documents. Which documents fill a
length's count is decided by a seeded hash of their id.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicledger.llm.words import WORD_PATTERN
from civicledger.session import store

RESERVE = 1 << 14
TICKET_BUCKETS = 4096


def source_targets(sizes: dict[str | None, int], weights: Iterable[float], share: float, most: float) -> dict[str | None, float]:
    """Words wanted from each source.

    The budget is ``share`` of all words, dealt by weight. Weights repeat over
    the sources in code point order, NULL last. No target exceeds ``most`` times
    its source's size; what that leaves over is dealt again to the others.
    """
    cycle = list(weights)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: cycle[i % len(cycle)] for i, s in enumerate(order)}
    budget, free, targets = share * sum(sizes.values()), set(order), dict.fromkeys(order, 0.0)
    while free:
        whole = sum(weight[s] for s in free)
        full = {s for s in free if budget * weight[s] / whole >= most * sizes[s]}
        if not full:
            return targets | {s: budget * weight[s] / whole for s in free}
        for s in full:
            targets[s] = most * sizes[s]
        budget -= sum(targets[s] for s in full)
        free -= full
    return targets


def fit_lengths(counts: dict[int, int], budget: int, seed: int) -> dict[int, int]:
    """How many documents of each length to take so that their words come closest to ``budget`` from below."""
    total = sum(n * c for n, c in counts.items())
    taken = {n: c * max(0, budget - RESERVE) // total if total else 0 for n, c in counts.items()}
    rest = budget - sum(n * c for n, c in taken.items())
    order = sorted(n for n in counts if n > 0)
    random.Random(seed).shuffle(order)
    for n in order:
        more = min(counts[n] - taken[n], max(0, (rest - RESERVE) // n))
        taken[n] += more
        rest -= more * n
    reach, steps, full = 1, [], (1 << (rest + 1)) - 1
    for n in order:
        left, pack = min(counts[n] - taken[n], rest // n), 1
        while left > 0 and not reach >> rest & 1:
            pack = min(pack, left)
            steps.append((n, pack, reach))
            reach |= reach << n * pack & full
            left, pack = left - pack, pack * 2
    at = reach.bit_length() - 1
    for n, pack, before in reversed(steps):
        if not before >> at & 1:
            taken[n] += pack
            at -= n * pack
    return taken


def mix(docs: DataFrame, weights: Iterable[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)``: how often the mix takes each document.

    Size is the number of words (0 for NULL texts). Documents without words are
    never taken. The same rows give the same mix on every run. Documents that
    share an id are taken alike where their lengths allow only some of them.
    """
    sized = store(
        docs.select("doc_id", F.col("source").cast("string"), F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")),
        "document_sizes",
    )
    lengths = store(sized.groupBy("source", "size").count(), "length_counts")
    sizes = {r["source"]: r["n"] for r in lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("n")).collect()}
    targets = source_targets(sizes, weights, share, most)

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        name = group["source"].iloc[0]
        name = None if pd.isna(name) else name
        size, target = sizes[name], targets[name]
        passes = int(target // size) if size else 0
        counts = dict(zip(group["size"].tolist(), group["count"].tolist(), strict=True))
        extra = fit_lengths(counts, round(target - passes * size), seed) if size else {}
        return pd.DataFrame(
            {"source": group["source"], "size": group["size"], "n": group["count"], "source_size": size, "target": float(target),
             "passes": [passes if n else 0 for n in counts], "extra": [extra.get(n, 0) if n else 0 for n in counts]}
        )

    planned = store(lengths.groupBy("source").applyInPandas(plan, "source string, size long, n long, source_size long, target double, passes long, extra long"), "length_plan")
    ticket = F.xxhash64(F.lit(seed), "doc_id")
    wanted = (
        sized.alias("d").join(planned.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.size") == F.col("p.size")))
        .select("doc_id", "d.source", "d.size", "n", "source_size", "target", "passes", "extra", ticket.alias("ticket"))
        .withColumn("bucket", F.pmod("ticket", F.lit(TICKET_BUCKETS)))
    )
    # Documents of one length are drawn bucket by bucket. Only the bucket in which the count
    # runs out has to be ordered, so a length shared by very many documents is never sorted in one task.
    key = ["source", "size", "bucket"]
    some = (F.col("extra") > 0) & (F.col("extra") < F.col("n"))
    buckets = wanted.where(some).groupBy(*key).agg(F.count(F.lit(1)).alias("in_bucket"), F.first("extra").alias("wanted"))
    upto = F.sum("in_bucket").over(Window.partitionBy("source", "size").orderBy("bucket"))
    buckets = buckets.withColumn("upto", upto).select(*(F.col(c).alias(f"b_{c}") for c in key), (F.col("wanted") - F.col("upto") + F.col("in_bucket")).alias("room"), "in_bucket")
    drawn = wanted.join(buckets, F.col("source").eqNullSafe(F.col("b_source")) & (F.col("size") == F.col("b_size")) & (F.col("bucket") == F.col("b_bucket")) & some, "left")
    split = F.coalesce((F.col("room") > 0) & (F.col("room") < F.col("in_bucket")), F.lit(False))
    whole = drawn.where(~split).withColumn("more", F.when(some, F.col("room") > 0).otherwise(F.col("extra") > 0))
    place = F.row_number().over(Window.partitionBy(*key).orderBy("ticket", "doc_id"))
    part = drawn.where(split).withColumn("more", place <= F.col("room"))
    return whole.unionByName(part).select("doc_id", "size", "source_size", "target", (F.col("passes") + F.col("more").cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    copies = mix(docs, **settings).where("copies > 0").groupBy(F.col("doc_id").alias("_taken_id")).agg(F.max("copies").alias("_copies"))
    times = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_taken_id"))).withColumn("_copy", times).select(*(docs[c] for c in docs.columns))


def mix_report(docs: DataFrame) -> DataFrame:
    """Words taken from every document when its sources are mixed 3 : 1 : 2 to 150% of the corpus."""
    return mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
