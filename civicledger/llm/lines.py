"""Removal of boilerplate lines that spread over many sites.

The sites of every different line are counted with HyperLogLog sketches, which
merge before and after the shuffle, so a line on a third of all pages costs one
small row per task. Where the estimate lies close to the limit, the sites are
counted exactly.

Copies of a document carry its lines to many sites too, without making them
boilerplate. Equal texts are therefore reduced to one row with one of their sites
before anything is counted, so copies neither condemn a line nor shield it. Texts
that differ in any line count as different.

Everything runs on built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.session import store

SKETCH_LOG_SIZE = 10
NEAR = 0.15  # more than four standard errors of a sketch of this size


def line_hashes(text: Column) -> Column:
    """A hash for each line, ignoring spaces at its ends; 0 for blank lines."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.when(F.trim(line) == "", F.lit(0)).otherwise(F.xxhash64(F.trim(line))))


def different_texts(docs: DataFrame, site: str) -> DataFrame:
    """``(site, lines)``: the line hashes of every different text, without blank lines, and one of its sites.

    The site is drawn by a hash, so that texts copied to the same sites don't all count for one of them.
    """
    hashed = docs.where("text is not null").select(F.col(site).cast("string").alias("site"), F.array_remove(line_hashes(F.col("text")), 0).alias("lines"))
    keyed = hashed.where(F.size("lines") > 0).withColumn("print", F.xxhash64("lines"))
    draw = F.when(F.col("site").isNotNull(), F.xxhash64("print", "site"))
    return keyed.groupBy("print").agg(F.min_by("site", draw).alias("site"), F.first("lines").alias("lines")).select("site", F.array_distinct("lines").alias("lines"))


def spread_lines(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``(line, n_texts, n_sites)`` for the hash of every line that different texts carry to ``min_sites`` sites or more.

    A NULL site counts as no site.
    """
    held = store(different_texts(docs, site), "llm", "different_texts").select("site", F.explode("lines").alias("line"))
    counted = held.groupBy("line").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG_SIZE)).alias("n_sites"),
    )
    likely = store(counted.where((F.col("n_texts") >= min_sites) & (F.col("n_sites") >= min_sites * (1 - NEAR))), "llm", "spread_lines")
    near = likely.where(F.col("n_sites") <= min_sites * (1 + NEAR)).select("line", "n_texts")
    exact = held.where("site is not null").join(near, "line").groupBy("line", "n_texts", "site").agg(F.lit(1).alias("one"))
    exact = exact.groupBy("line", "n_texts").agg(F.count("site").alias("n_sites")).where(F.col("n_sites") >= min_sites)
    return likely.where(F.col("n_sites") > min_sites * (1 + NEAR)).select("line", "n_texts", "n_sites").unionByName(exact)


def without_boilerplate(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and the counts ``_lines`` and ``_removed``.

    Every row stays, also where no line is left. NULL texts stay NULL, with no
    lines. Rows that share an id lose the same lines.
    """
    spread = store(spread_lines(docs, **settings).select("line"), "llm", "boilerplate")
    held = docs.select("doc_id", F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line"))
    drop = held.join(spread, "line").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_drop"))
    lines = F.split("text", "\n", -1)
    paired = F.arrays_zip(lines.alias("line"), line_hashes(F.col("text")).alias("hash"))
    kept = F.filter(paired, lambda x: ~F.array_contains(F.col("_drop"), x["hash"]))
    joined = docs.join(drop, docs.doc_id == F.col("_id"), "left").withColumn("_kept", F.when(F.col("_drop").isNotNull(), F.transform(kept, lambda x: x["line"])))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    return joined.select(
        *(docs[c] for c in docs.columns if c != "text"),
        F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")).alias("text"),
        F.when(F.col("text").isNull(), F.lit(0)).otherwise(n_lines).alias("_lines"),
        F.when(F.col("_kept").isNull(), F.lit(0)).otherwise(n_lines - F.size("_kept")).alias("_removed"),
    )


def boilerplate_report(docs: DataFrame) -> DataFrame:
    """Every document's text without cross-site boilerplate, with its number of lines before and removed."""
    return without_boilerplate(docs.select("doc_id", "source", "text")).select(
        "doc_id", F.col("_lines").alias("n_lines"), F.col("_removed").alias("n_removed"), "text"
    )
