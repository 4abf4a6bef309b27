"""Connected components of an undirected graph given as an edge DataFrame.

Labels spread by joins and aggregations: every node starts with its own id as
label. In each round it takes the smallest among its own label, its neighbours'
labels and the label of its label, which halves the remaining distance along
chains. Rounds go on until no label changes.

Each round's labels are one table in the shared folder, so the plan does not
grow with the rounds, and the table of the round before is deleted once it has
been used. Each row keeps its previous label, so noticing the end takes no
further join. A node with many neighbours costs one row per neighbour, and the
minimum per node is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.session import discard, run_folder, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``.

    A component is labelled by its smallest node.
    """
    spark = edges.sparkSession
    root = run_folder(spark, "components")
    one_way = edges.select("src", "dst")
    both = write_table(
        one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(),
        f"{root}/edges",
    )
    first = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("near"))
    labels = write_table(
        first.select("node", F.least("node", "near").alias("label"), F.col("node").alias("previous")),
        f"{root}/round-0",
    )
    done = 0
    while not labels.where("label < previous").isEmpty():
        known = labels.select("node", "label")
        near = both.join(known, both.src == known.node).select(F.col("dst").alias("node"), F.col("label").alias("offer"))
        further = known.alias("a").join(known.alias("b"), F.col("a.label") == F.col("b.node"))
        offers = known.select("node", F.col("label").alias("offer"), F.col("label").alias("own"))
        for more in (near, further.select("a.node", F.col("b.label").alias("offer"))):
            offers = offers.unionByName(more, allowMissingColumns=True)
        step = offers.groupBy("node").agg(F.min("offer").alias("label"), F.max("own").alias("previous"))
        labels = write_table(step, f"{root}/round-{done + 1}")
        discard(spark, f"{root}/round-{done}")
        done += 1
    discard(spark, f"{root}/edges")
    return labels.select("node", F.col("label").alias("component"))
