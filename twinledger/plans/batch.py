"""The core reconciliation queries over a data folder.

Each function takes a SparkSession and the folder holding ``in_topups``,
``zebra_topups`` and ``topup_types`` and returns a lazy DataFrame.

Plan shape of the reconciliation (see ``twinledger.operators.diff``):
scan + filter + classify in one code-generated stage per feed, then one
hash-partitioned aggregation on the seven conformed columns that counts
each feed's copies (partial aggregation runs before the shuffle), then
filters for the detail and a second, small aggregation for the summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.operators import compare
from twinledger.plans import topup as tp


def conform_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN top-ups of the reconciled channels in the common shape, with their type."""
    f = tp.read_feeds(spark, data_dir)
    return tp.conform_in(f.in_raw, f.types)


def conform_zebra_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZEBRA top-ups with one of the eight codes in the common shape, code decoded, prefix stripped."""
    f = tp.read_feeds(spark, data_dir)
    return tp.conform_zebra(f.zebra_raw, f.types)


def copy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct conformed top-up with the copies each feed holds."""
    a, b = tp.conformed_sides(tp.read_feeds(spark, data_dir))
    return tp.copy_counts(a, b)


def reconcile_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct conformed top-ups only one feed has, tagged with the feed that has them."""
    return tp.detail_from_counts(copy_counts(spark, data_dir))


def reconcile_detail_keep_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail keeping surplus copies: a top-up logged twice on one side and once on the other shows once."""
    return tp.detail_keep_duplicates_from_counts(copy_counts(spark, data_dir))


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and amount gaps of the unmatched top-ups per day and type, with the default rules:
    unmatched rows only, gap computed before zero filling, null keys never paired."""
    return tp.summary(reconcile_detail(spark, data_dir))


def reconcile_summary_keep_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary over the copy-keeping detail, so double charges count in the gaps."""
    return tp.summary_keep_duplicates(copy_counts(spark, data_dir))


def reconcile_summary_missing_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary whose gaps treat a missing side or sum as zero, so one-sided groups show their real gap."""
    return tp.summary(reconcile_detail(spark, data_dir), missing_as_zero=True)


def reconcile_summary_null_safe_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary in which groups with null keys pair across the feeds: one row per group."""
    return tp.summary(reconcile_detail(spark, data_dir), null_safe=True)


def reconcile_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary with all three corrections: copies count, missing sides count as zero, null keys pair."""
    return tp.summary_keep_duplicates(copy_counts(spark, data_dir), null_safe=True, missing_as_zero=True)


def decimal_sides(spark: SparkSession, data_dir: str, scale: int = 2) -> tuple[DataFrame, DataFrame]:
    """Conformed feeds with ``montant`` as an exact decimal(38, scale).

    IN amounts convert from bigint without loss; ZEBRA amounts are rounded
    half up to ``scale`` places.
    """
    dec = f"decimal(38,{scale})"
    f = tp.read_feeds(spark, data_dir)
    in_dec = tp.conform_in(f.in_raw, f.types, amount=F.col("montant").cast(dec))
    ze_dec = tp.conform_zebra(f.zebra_raw, f.types, amount=F.col("montant_recharge").cast(dec))
    return in_dec, ze_dec


def reconcile_summary_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default summary with amounts as exact decimals: order-independent sums, large amounts distinct."""
    a, b = decimal_sides(spark, data_dir)
    detail = tp.detail(a, b)
    zero = F.lit(0).cast("decimal(38,2)")
    out = tp.summary_unordered(detail, zero=zero)
    out = out.select(
        *[
            F.col(c).cast("decimal(38,2)").alias(c) if c in ("ecart_mnt", "in_mnt", "ze_mnt") else F.col(c)
            for c in tp.SUMMARY_COLUMNS
        ]
    )
    return compare.order_nulls_first(out, tp.GROUP_KEYS)
