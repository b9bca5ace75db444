"""The feeds as they are loaded: a profile of every load, and a layout by the top-ups' own day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinledger.functions.text import month_of_day, year_of_day
from twinledger.plans import topup as tp
from twinledger.plans.ledger import load_month
from twinledger.sources.workspace import new_run_dir

PARTS = ["year", "month", "day"]


def profile_feed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, distinct values and values not seen in earlier months, for each column of each feed's loads.

    Rows are counted by column and value first, so a value that fills a
    column sends one row from each task.
    """
    f = tp.read_feeds(spark, data_dir)
    feeds = []
    for side, raw in ((tp.IN_SIDE, f.in_raw), (tp.ZEBRA_SIDE, f.zebra_raw)):
        columns = [c for c in raw.columns if c not in ("year", "month")]
        texts = raw.select(F.lit(side).alias("feed"), load_month().alias("load_month"), *[F.col(c).cast("string") for c in columns])
        feeds.append(texts.unpivot(["feed", "load_month"], columns, "column_name", "value"))
    values = feeds[0].union(feeds[1]).groupBy("feed", "load_month", "column_name", "value").agg(F.count("*").alias("n"))
    first = F.min("load_month").over(Window.partitionBy("feed", "column_name", "value"))  # a value has one row for each load
    values = values.withColumn("_new", F.col("value").isNotNull() & (F.col("load_month") == first))
    profile = values.groupBy("feed", "load_month", "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.count_if("_new").alias("new_values"),
    )
    return profile.withColumn("new_values", F.when(F.col("load_month").isNotNull(), F.col("new_values")))


def store_by_day(raw: DataFrame, location: str) -> None:
    """Write a feed to folders by the year, month and day of its ``day``, with the stored ones kept as ``load_year`` and ``load_month``.

    Every row is written once.  Null and empty text share a folder and read back as null.
    """
    moved = raw.withColumnsRenamed({"year": "load_year", "month": "load_month"})
    moved = moved.withColumns({"year": year_of_day("day"), "month": month_of_day("day")})
    moved.hint("rebalance", *PARTS).write.partitionBy(*PARTS).parquet(location)


def rebuild_feed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both feeds anew in folders by the top-ups' own day, and return what each folder holds.

    A run that reads a month's folders then misses no row that was loaded late.
    """
    f, root = tp.read_feeds(spark, data_dir), new_run_dir(spark, "feeds-by-day")
    filled = lambda c: F.nullif(F.col(c), F.lit(""))
    held = []
    for side, raw, amount in ((tp.IN_SIDE, f.in_raw, "montant"), (tp.ZEBRA_SIDE, f.zebra_raw, "montant_recharge")):
        store_by_day(raw, f"{root}/{side}")
        kept = [field for field in raw.schema if field.name not in PARTS]
        schema = ", ".join([f"`{field.name}` {field.dataType.simpleString()}" for field in kept] + [f"{c} string" for c in ("load_year", "load_month", *PARTS)])
        stored = spark.read.schema(schema).parquet(f"{root}/{side}")
        stays = filled("load_year").eqNullSafe(F.col("year")) & F.lpad(filled("load_month"), 2, "0").eqNullSafe(F.lpad("month", 2, "0"))
        held.append(stored.select(F.lit(side).alias("feed"), *PARTS, F.col(amount).cast("double").alias("amount"), (~stays).alias("moved")))
    return held[0].union(held[1]).groupBy("feed", *PARTS).agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"), F.count_if("moved").alias("moved"))
