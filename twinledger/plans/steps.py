"""The single steps of the reconciliation, each runnable on its own over a data folder.

The whole job composes these; exposing them separately lets a data team
inspect any intermediate result (what the channel filter keeps, how codes
decode, what one side alone holds, the per-side totals before the gaps
are filled) without running the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions import rules as R
from twinledger.functions.text import month_of_day, strip_leading_prefix, year_of_day
from twinledger.operators import compare, diff
from twinledger.plans import batch
from twinledger.plans import topup as tp


def kept_in_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN rows of the reconciled channels, all 19 columns, copies kept."""
    f = tp.read_feeds(spark, data_dir)
    return tp.filter_in_channels(f.in_raw, f.types)


def kept_zebra_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZEBRA rows with one of the type codes, all 12 columns, copies kept."""
    f = tp.read_feeds(spark, data_dir)
    return tp.filter_zebra_codes(f.zebra_raw, f.types)


def zebra_with_common_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ZEBRA feed with the shared names: ``msisdn`` as ``numero``, ``montant_recharge`` as ``montant``."""
    f = tp.read_feeds(spark, data_dir)
    return f.zebra_raw.withColumnsRenamed({"msisdn": "numero", "montant_recharge": "montant"})


def in_used_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six IN columns reconciliation uses, in a fixed order."""
    f = tp.read_feeds(spark, data_dir)
    return f.in_raw.select("msisdn", "canal_recharge", "channel_name", "montant", "formule", "day")


def in_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept IN row's channel, sub-channel and top-up type (null when no rule types it)."""
    f = tp.read_feeds(spark, data_dir)
    marked = tp.in_keep_and_label(tp.filter_in_channels(f.in_raw, f.types), f.types).where("_keep")
    return marked.select("msisdn", "canal_recharge", "channel_name", F.col("_label").alias("type_recharge"))


def zebra_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept ZEBRA row's code and the top-up type it decodes to."""
    f = tp.read_feeds(spark, data_dir)
    rules = R.load_rules(f.types)
    if rules is None:
        return R.right_rules_by_join(f.zebra_raw, f.types, "type_recharge", "_label").select(
            "msisdn", F.col("type_recharge").alias("code"), F.col("_label").alias("type_recharge")
        )
    kept = f.zebra_raw.where(R.right_keep(rules, F.col("type_recharge")))
    return kept.select("msisdn", F.col("type_recharge").alias("code"), R.right_label(rules, F.col("type_recharge")).alias("type_recharge"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN days with the year and month sliced from them (characters 1-4 and 5-6)."""
    f = tp.read_feeds(spark, data_dir)
    return f.in_raw.select("day", year_of_day("day").alias("year"), month_of_day("day").alias("month"))


def stripped_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZEBRA plans before and after removing one leading billing prefix."""
    f = tp.read_feeds(spark, data_dir)
    return f.zebra_raw.select("formule", strip_leading_prefix("formule", tp.BILLING_PREFIXES).alias("stripped"))


def in_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN amounts as stored (bigint) and as compared (double)."""
    f = tp.read_feeds(spark, data_dir)
    return f.in_raw.select("montant", F.col("montant").cast("double").alias("montant_double"))


def in_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct conformed IN rows that ZEBRA lacks (IN except ZEBRA)."""
    return diff.left_only(batch.copy_counts(spark, data_dir), tp.CONFORMED_COLUMNS)


def zebra_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct conformed ZEBRA rows that IN lacks (ZEBRA except IN)."""
    return diff.right_only(batch.copy_counts(spark, data_dir), tp.CONFORMED_COLUMNS)


def in_only_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN-only rows with the source column, in detail column order."""
    return diff.tag_rows(in_only(spark, data_dir), tp.SOURCE, tp.IN_SIDE, position=4)


def in_only_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount sum of the IN-only rows per year, month, day and type."""
    return compare.totals_by_group(in_only(spark, data_dir), tp.GROUP_KEYS, "montant", "in_cnt", "in_mnt")


def side_totals_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-side totals of the unmatched rows, paired by a full outer join on the four keys.

    This is the textbook form of the summary's pairing (null keys never
    pair); the summary itself computes the same pairs in one aggregation.
    """
    counts = batch.copy_counts(spark, data_dir)
    ins = compare.totals_by_group(diff.left_only(counts, tp.CONFORMED_COLUMNS), tp.GROUP_KEYS, "montant", "in_cnt", "in_mnt")
    zes = compare.totals_by_group(diff.right_only(counts, tp.CONFORMED_COLUMNS), tp.GROUP_KEYS, "montant", "ze_cnt", "ze_mnt")
    return compare.full_outer_join(ins, zes, tp.GROUP_KEYS)


def gaps_before_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined per-side totals with the signed gaps, before nulls become 0."""
    j = side_totals_joined(spark, data_dir)
    return j.select(
        *tp.GROUP_KEYS,
        compare.signed_gap(F.col("in_cnt"), F.col("ze_cnt")).alias("ecart_cnt"),
        compare.signed_gap(F.col("in_mnt"), F.col("ze_mnt")).alias("ecart_mnt"),
        "in_cnt",
        "in_mnt",
        "ze_cnt",
        "ze_mnt",
    )
