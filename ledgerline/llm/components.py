"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches: ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b``, each pair in one direction, and
    no null. In each round a node takes the smallest root among its neighbours,
    then its root's root, so that long chains shorten by half. Rounds end when
    no root changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")))
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        nearest = (
            both.join(roots, F.col("b") == F.col("node"))
            .groupBy("a")
            .agg(F.min("root").alias("nearest"))
        )
        hooked = stored(
            roots.join(nearest, F.col("node") == F.col("a"))
            .select("node", F.col("root").alias("was"), F.least("root", "nearest").alias("root"))
        )
        above = hooked.select(F.col("node").alias("upper"), F.col("root").alias("top"))
        roots = stored(
            hooked.join(above, F.col("root") == F.col("upper")).select("node", "was", F.col("top").alias("root"))
        )
        if roots.where("root <> was").isEmpty():
            return roots.select("node", "root")
        roots = roots.select("node", "root")
