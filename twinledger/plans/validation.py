"""Row checks: which kept feed rows are unfit to match, and why.

A kept row (one the conforming step keeps) fails a check when its number
is null (``null_number``), its day is not an exact eight-digit real date
(``bad_day``), its amount is null (``null_amount``), or, for IN, no rule
gives it a type (``no_type``).  A row yields one output row per failed
check; text is not trimmed.  All checks are column expressions evaluated
in the scan's stage; an ``explode`` of the failed reasons emits the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.text import strict_date
from twinledger.plans import topup as tp
from twinledger.sources.workspace import new_run_dir

QUARANTINE_COLUMNS = ["feed", "reason", "msisdn", "day", "amount"]


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(arr, lambda x: x.isNotNull())


def in_failures(in_raw: DataFrame, types: DataFrame) -> DataFrame:
    """Failed checks of the IN rows that reconciliation keeps."""
    kept = tp.in_keep_and_label(tp.filter_in_channels(in_raw, types), types).where("_keep")
    checks = [
        ("null_number", F.col("msisdn").isNull()),
        ("bad_day", strict_date("day").isNull()),
        ("null_amount", F.col("montant").isNull()),
        ("no_type", F.col("_label").isNull()),
    ]
    return kept.select(
        F.lit(tp.IN_SIDE).alias("feed"),
        F.explode(_reasons(checks)).alias("reason"),
        "msisdn",
        "day",
        F.col("montant").cast("double").alias("amount"),
    )


def zebra_failures(zebra_raw: DataFrame, types: DataFrame) -> DataFrame:
    """Failed checks of the ZEBRA rows that reconciliation keeps."""
    kept = tp.filter_zebra_codes(zebra_raw, types)
    checks = [
        ("null_number", F.col("msisdn").isNull()),
        ("bad_day", strict_date("day").isNull()),
        ("null_amount", F.col("montant_recharge").isNull()),
    ]
    return kept.select(
        F.lit(tp.ZEBRA_SIDE).alias("feed"),
        F.explode(_reasons(checks)).alias("reason"),
        "msisdn",
        "day",
        F.col("montant_recharge").alias("amount"),
    )


def failures(f: tp.Feeds) -> DataFrame:
    """Failed checks of both feeds' kept rows."""
    return in_failures(f.in_raw, f.types).unionByName(zebra_failures(f.zebra_raw, f.types))


def failure_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per feed and reason."""
    return quarantined.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rows"))


def validate_feed_rows(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Kept rows of both feeds that are unfit to match, one row per failed check, with the reason.

    The failing rows are written to the ``quarantine`` folder (a new folder
    under the shared folder by default) and returned as read back;
    their counts per feed and reason lie beside it, in ``<quarantine>-counts``.
    """
    location = quarantine or new_run_dir(spark, "quarantine")
    failures(tp.read_feeds(spark, data_dir)).write.mode("overwrite").parquet(location)
    quarantined = spark.read.parquet(location).select(*QUARANTINE_COLUMNS)
    failure_counts(quarantined).write.mode("overwrite").parquet(f"{location.rstrip('/')}-counts")
    return quarantined
