"""What IN's rows say about subscribers, and ZEBRA's gaps split by it.

Only IN knows where a subscriber is.  Numbers are compared by their digits
with the country code, so it doesn't matter how a feed writes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.text import digits_only_number, strict_date
from twinledger.operators.diff import LEFT_COPIES, RIGHT_COPIES
from twinledger.plans import batch
from twinledger.plans import topup as tp
from twinledger.plans.matching import COUNTRY_CODE, LOCAL_NUMBER_LENGTH


def clean_number(msisdn: str) -> Column:
    """The digits of a number with the country code; null for one without digits."""
    return F.nullif(digits_only_number(msisdn, COUNTRY_CODE, LOCAL_NUMBER_LENGTH), F.lit(""))


def most_frequent(column: str) -> Column:
    """The most frequent non-null value of a group, on a tie the first by code point."""
    return F.mode(column, deterministic=True)


def build_subscriber_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record for each subscriber of the IN feed: place, segment, market, plan, first and last day, and rows.

    The place is chosen step by step: the region of most rows, then the
    department of most of its rows, then the commune of most of theirs.
    Rows are counted by place before anything is compared, so an account with
    a large share of all rows sends few of them through the shuffle.
    """
    rows = tp.read_feeds(spark, data_dir).in_raw.withColumn("numero", clean_number("msisdn")).where("numero IS NOT NULL")
    places = rows.groupBy("numero", "region", "departement").agg(F.count("*").alias("n"), most_frequent("commune_arrondissement").alias("commune"))
    # In a struct, the smallest is the one with most rows and then the first by text.
    department = F.min(F.when(F.col("departement").isNotNull(), F.struct(-F.col("n"), "departement", "commune")))
    regions = places.where("region IS NOT NULL").groupBy("numero", "region").agg(F.sum("n").alias("n"), department.alias("within"))
    chosen = regions.groupBy("numero").agg(F.min(F.struct(-F.col("n"), "region", "within")).alias("place"))
    day = F.when(strict_date("day").isNotNull(), F.col("day"))
    traits = rows.groupBy("numero").agg(
        *[most_frequent(c).alias(c) for c in ("segment", "marche", "formule")],
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count("*").alias("rows"),
    )
    return traits.join(chosen, "numero", "left").select(
        "numero", "place.region", "place.within.departement", F.col("place.within.commune").alias("commune_arrondissement"),
        "segment", "marche", "formule", "first_day", "last_day", "rows",
    )


def zebra_gaps_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZEBRA top-ups missing from IN per region of the subscriber, which IN's rows supply: rows, amount, subscribers.

    Unmatched top-ups are summed up by number before they meet the regions.
    """
    missing = batch.copy_counts(spark, data_dir).where((F.col(LEFT_COPIES) == 0) & (F.col(RIGHT_COPIES) > 0))
    gaps = missing.groupBy(clean_number("numero").alias("number")).agg(
        F.sum(RIGHT_COPIES).alias("rows"), F.sum(F.col("montant") * F.col(RIGHT_COPIES)).alias("amount")
    )
    known = tp.read_feeds(spark, data_dir).in_raw.groupBy(clean_number("msisdn").alias("number")).agg(most_frequent("region").alias("region"))
    return gaps.join(known.where("number IS NOT NULL"), "number", "left").groupBy("region").agg(
        F.sum("rows").alias("rows"), F.sum("amount").alias("amount"), F.count("number").alias("subscribers")
    )
