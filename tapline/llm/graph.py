"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: root is the
    smallest node that can be reached.

    Each round hangs every node's larger neighbours on its smallest one, then
    does the same among the smaller neighbours, until nothing changes.  The
    number of rounds grows with the logarithm of the longest chain.  Minimums
    combine before the shuffle.  The join that follows brings all links of a
    node to one task, which streams them: a very large group makes a long task.
    Every round is checkpointed to the cluster's shared folder, from which a
    lost executor's part is read again.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        hung = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        # The smallest neighbour takes the others and the node itself.
        others = hung.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = others.unionByName(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == tuple(row):
            break
        state = tuple(row)
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
