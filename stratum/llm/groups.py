"""Connected components of a large set of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from stratum.session import work_root


def _stored(table: DataFrame) -> DataFrame:
    """The table written to the shared folder and read again.

    A checkpoint would keep the size that Spark guessed for the plan behind it.  Over
    the passes below such guesses multiply into numbers that the driver cannot hold.
    """
    path = f"{work_root(table.sparkSession)}/links-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is linked with over any path, as ``component``.

    ``links`` has two columns of node ids, in either order; repeats and links of a
    node with itself do no harm.  Only nodes that have a link to another node are
    returned.  Each pass points every node at its smallest neighbour, follows the
    pointers once more and merges the nodes, so the number of links shrinks fast
    and the passes grow with the logarithm of the longest path.
    """
    a, b = (F.col(c) for c in links.columns)
    left = _stored(links.where(a != b).select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
    labels = None
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        points = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        further = points.select(F.col("a").alias("to"), F.col("to").alias("component"))
        points = _stored(points.join(further, "to").select(F.col("a").alias("node"), "component"))
        if labels is None:
            labels = points
        else:
            step = points.select(F.col("node").alias("component"), F.col("component").alias("_to"))
            labels = _stored(labels.join(step, "component", "left")
                             .select("node", F.coalesce("_to", "component").alias("component")))
        ends = [points.select(F.col("node").alias(c), F.col("component").alias(f"_{c}"))
                for c in ("a", "b")]
        left = _stored(left.join(ends[0], "a").join(ends[1], "b").where("_a != _b").select(
            F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct())
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
