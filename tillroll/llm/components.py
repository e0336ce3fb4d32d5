"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node that links lead to, for every node
    of ``links`` (columns ``a`` and ``b``, both long, in any order).

    Each round gives every node the smallest root among its neighbours and then the root
    of its root, so long chains shorten geometrically. It goes on until nothing changes.
    Every round is written to the shared folder: a lost executor repeats one round at most.
    """
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        nearer = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("far"))
        new = materialize(nearer.join(jump, "root", "left").select("node", "old", F.least("root", "far").alias("root")), "roots")
        roots = new.select("node", "root")
        if new.filter("root != old").isEmpty():
            return roots
