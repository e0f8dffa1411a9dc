"""Connected components of a graph of any size, by large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.session import materialise


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (columns ``a``, ``b``) but the roots themselves.

    The root is the smallest node that can be reached.  Each round ties the
    larger neighbours of a node to its smallest one, and then the smaller ones;
    it is stored in the shared folder, so a lost executor repeats one round at
    most.  Loops and repeated links do no harm.
    """
    spark = links.sparkSession

    def stored(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        made = materialise(spark, pairs.distinct(), "components")
        return made, tuple(made.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())

    pairs, state = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")))
    while state[0]:
        both = pairs.union(pairs.select("root", "node")).toDF("x", "y")
        lowest = both.groupBy("x").agg(F.min("y").alias("low")).select("x", F.least("x", "low").alias("low"))
        large = both.join(lowest, "x").where("y > x").select(F.col("y").alias("node"), F.col("low").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs, new = stored(small.union(least))
        if new == state:
            break
        state = new
    return pairs
