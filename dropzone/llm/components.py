"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.words import written


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours, and with ``larger_only`` False the node itself, at the least of them all."""
    both = links if not larger_only else links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    moved = joined.where("b > a") if larger_only else joined
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved if larger_only else moved.union(least.select("a", F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node reaches: columns ``node`` and ``component``.

    ``links`` has two columns of one orderable type, in any direction; links
    from a node to itself are ignored.  Alternates two steps until nothing
    changes: every node hands its larger neighbours to the least one, then
    its smaller ones.  No step gathers a component in one place.
    """
    a, b = links.columns
    down = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    down, before = written(down.distinct(), "links"), None
    while True:
        mark = down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(down.select("b", "b").distinct())
        before = mark
        large = _to_least(down, larger_only=True).where("a != b").distinct()
        down = written(_to_least(written(large, "links"), larger_only=False).where("a != b").distinct(), "links")
