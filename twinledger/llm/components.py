"""Connected components of a table of links, by joins and minima alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked with) for every node of ``links`` (a, b) but the smallest.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to the smallest of them
    instead.  Links turn into stars in a few rounds; each round is written to
    the shared folder, so that lineage stays short.
    """
    spark = links.sparkSession
    stars, before = written(spark, links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        state = stars.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = written(spark, least.select("a", F.col("m").alias("b")).union(smaller).distinct(), "links")
