"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cradle.llm.staging import Staged


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id is connected to: (id, root), from links (a, b).

    Every round first hangs the larger neighbours of each id on its smallest one, then does the same
    with the smaller ones. The number of rounds grows with the logarithm of the number of ids. Nothing
    but the links is shuffled, and each round's links are written, so no round is repeated.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = Staged(links, "links")
    mark = None
    while True:
        both = now.df.unionByName(now.df.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = Staged(large.filter("a != b").distinct(), "links")
        now.drop()
        least = large.df.groupBy("a").agg(F.min("b").alias("m"))
        small = large.df.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        now = Staged(small.select("x.*").filter("a != b").distinct(), "links")
        large.drop()
        new = now.df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            return now.df.select(F.col("a").alias("id"), F.col("b").alias("root"))
        mark = new
