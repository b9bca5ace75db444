"""The mobile top-up preset: how the IN and ZEBRA feeds become comparable rows.

IN (the charging platform) and ZEBRA (the distribution platform) should
record the same airtime top-ups.  Both are brought to one seven-column
shape; the whole conformed row is the match key, since no column
identifies a top-up.

    numero, type_recharge, formule, montant, year, month, day

Everything below is a DataFrame-to-DataFrame function; scans and sinks
live in ``twinledger.sources``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from twinledger.functions import rules as R
from twinledger.functions.text import month_of_day, strip_leading_prefix, year_of_day
from twinledger.operators import compare, diff
from twinledger.sources import feeds

# Side tags, written to the detail's source column.
IN_SIDE = "IN"
ZEBRA_SIDE = "ZEBRA"
SOURCE = "source_in_zebra"

CONFORMED_COLUMNS = ["numero", "type_recharge", "formule", "montant", "year", "month", "day"]
DETAIL_COLUMNS = ["numero", "type_recharge", "formule", "montant", SOURCE, "year", "month", "day"]
GROUP_KEYS = ["year", "month", "day", "type_recharge"]
SUMMARY_COLUMNS = [
    "type_recharge", "ecart_cnt", "ecart_mnt", "in_cnt", "in_mnt", "ze_cnt", "ze_mnt", "year", "month", "day",
]
MEASURES = compare.MeasureNames()
# The columns of each feed that checks and conforming read.
IN_USED_COLUMNS = ["msisdn", "canal_recharge", "channel_name", "montant", "formule", "day"]
ZEBRA_USED_COLUMNS = ["msisdn", "type_recharge", "montant_recharge", "formule", "day"]

# IN channel kept for reconciliation even when no rule gives it a type.
ALWAYS_KEPT_IN_CANALS = ("Ca Seddo",)
# Billing prefixes that ZEBRA puts in front of the tariff plan, removed once.
BILLING_PREFIXES = ("HYBRIDE-", "POSTPAID-", "PREPAID-")


@dataclass(frozen=True)
class Feeds:
    """The raw inputs of a reconciliation, with the locations they were read from (if any)."""

    in_raw: DataFrame
    zebra_raw: DataFrame
    types: DataFrame
    locations: tuple[str, ...] = ()


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Both feeds and the rule table of a data folder, under their declared schemas."""
    return Feeds(
        feeds.read_in_feed(spark, data_dir),
        feeds.read_zebra_feed(spark, data_dir),
        feeds.read_topup_types(spark, data_dir),
        tuple(feeds.table_path(data_dir, t) for t in (feeds.IN_TABLE, feeds.ZEBRA_TABLE, feeds.TYPES_TABLE)),
    )


# -- conforming ---------------------------------------------------------------------------------


def in_keep_and_label(in_raw: DataFrame, types: DataFrame, max_rules: int = R.MAX_INLINE_RULES) -> DataFrame:
    """IN rows with ``_keep`` (reconciled channel) and ``_label`` (top-up type or null)."""
    rules = R.load_rules(types, max_rules=max_rules)
    if rules is None:
        return R.left_rules_by_join(
            in_raw, types, "canal_recharge", "channel_name", ALWAYS_KEPT_IN_CANALS, "_label", "_keep"
        )
    canal, channel = F.col("canal_recharge"), F.col("channel_name")
    return in_raw.withColumns(
        {
            "_keep": R.is_true(R.left_keep(rules, canal, channel, ALWAYS_KEPT_IN_CANALS)),
            "_label": R.left_label(rules, canal, channel),
        }
    )


def filter_in_channels(in_raw: DataFrame, types: DataFrame, max_rules: int = R.MAX_INLINE_RULES) -> DataFrame:
    """IN rows that reconciliation keeps: some rule matches, or the channel is always kept."""
    rules = R.load_rules(types, max_rules=max_rules)
    if rules is None:
        marked = in_keep_and_label(in_raw, types, max_rules)
        return marked.where("_keep").drop("_keep", "_label")
    return in_raw.where(R.left_keep(rules, F.col("canal_recharge"), F.col("channel_name"), ALWAYS_KEPT_IN_CANALS))


def filter_zebra_codes(zebra_raw: DataFrame, types: DataFrame, max_rules: int = R.MAX_INLINE_RULES) -> DataFrame:
    """ZEBRA rows whose one-letter code is one of the rule table's codes, exactly."""
    rules = R.load_rules(types, max_rules=max_rules)
    if rules is None:
        return R.right_rules_by_join(zebra_raw, types, "type_recharge", "_label").drop("_label")
    return zebra_raw.where(R.right_keep(rules, F.col("type_recharge")))


def conformed_in_columns(label: Column, amount: Column | None = None) -> list[Column]:
    """The seven conformed columns of an IN row, given its type label (amount as double by default)."""
    return [
        F.col("msisdn").alias("numero"),
        label.alias("type_recharge"),
        F.col("formule"),
        (F.col("montant").cast("double") if amount is None else amount).alias("montant"),
        year_of_day("day").alias("year"),
        month_of_day("day").alias("month"),
        F.col("day"),
    ]


def conformed_zebra_columns(label: Column, amount: Column | None = None) -> list[Column]:
    """The seven conformed columns of a ZEBRA row, given its decoded type label."""
    return [
        F.col("msisdn").alias("numero"),
        label.alias("type_recharge"),
        strip_leading_prefix("formule", BILLING_PREFIXES).alias("formule"),
        (F.col("montant_recharge") if amount is None else amount).alias("montant"),
        year_of_day("day").alias("year"),
        month_of_day("day").alias("month"),
        F.col("day"),
    ]


def conform_in(
    in_raw: DataFrame, types: DataFrame, max_rules: int = R.MAX_INLINE_RULES, amount: Column | None = None,
    further: Sequence[str] = (),
) -> DataFrame:
    """Kept IN rows in the conformed shape; repeated rows stay repeated.

    The type is the label of the lowest-numbered matching rule, else null.
    ``year`` and ``month`` are slices of ``day``; the stored ones are ignored.
    ``further`` columns of the feed follow the conformed ones.
    """
    rules = R.load_rules(types, max_rules=max_rules)
    if rules is None:
        marked = in_keep_and_label(in_raw, types, max_rules)
        return marked.where("_keep").select(*conformed_in_columns(F.col("_label"), amount), *further)
    canal, channel = F.col("canal_recharge"), F.col("channel_name")
    kept = in_raw.where(R.left_keep(rules, canal, channel, ALWAYS_KEPT_IN_CANALS))
    return kept.select(*conformed_in_columns(R.left_label(rules, canal, channel), amount), *further)


def conform_zebra(
    zebra_raw: DataFrame, types: DataFrame, max_rules: int = R.MAX_INLINE_RULES, amount: Column | None = None,
    further: Sequence[str] = (),
) -> DataFrame:
    """ZEBRA rows with one of the type codes, in the conformed shape; repeats stay.

    The code is decoded to its type label and one leading billing prefix is
    removed from the plan (exact case, only at the start, only once).
    ``further`` columns of the feed follow the conformed ones.
    """
    rules = R.load_rules(types, max_rules=max_rules)
    if rules is None:
        joined = R.right_rules_by_join(zebra_raw, types, "type_recharge", "_label")
        return joined.select(*conformed_zebra_columns(F.col("_label"), amount), *further)
    code = F.col("type_recharge")
    kept = zebra_raw.where(R.right_keep(rules, code))
    return kept.select(*conformed_zebra_columns(R.right_label(rules, code), amount), *further)


def conformed_sides(f: Feeds) -> tuple[DataFrame, DataFrame]:
    """Conformed IN and ZEBRA rows."""
    return conform_in(f.in_raw, f.types), conform_zebra(f.zebra_raw, f.types)


# -- reconciliation -----------------------------------------------------------------------------


# The conformed row's year and month are slices of its day, so five columns decide a match.
MATCH_COLUMNS = ["numero", "type_recharge", "formule", "montant", "day"]


def grouped(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """``rows`` by ``keys``, which include number and day, dealt to tasks by these two before they are counted.

    Most top-ups differ.  Counted before the shuffle, they would all have to
    be held by the task that reads them, however many it reads.
    """
    return rows.repartition("numero", "day").groupBy(*keys)


def copy_counts(conformed_in: DataFrame, conformed_zebra: DataFrame) -> DataFrame:
    """Every distinct conformed row of either feed with the copies IN and ZEBRA hold.

    The rows are grouped on the five columns that decide a match and year
    and month are sliced from day afterwards, so the shuffle carries two
    columns fewer per row.  This relies on the conformed shape, where year
    and month are always derived from day.
    """
    counts = diff.side_counts(
        conformed_in.select(*MATCH_COLUMNS), conformed_zebra.select(*MATCH_COLUMNS), MATCH_COLUMNS
    )
    return counts.select(
        "numero", "type_recharge", "formule", "montant",
        year_of_day("day").alias("year"), month_of_day("day").alias("month"), "day",
        diff.LEFT_COPIES, diff.RIGHT_COPIES,
    )


def detail_from_counts(counts: DataFrame) -> DataFrame:
    """Distinct conformed rows only one feed has, tagged with that feed (set semantics)."""
    tagged = diff.one_sided(counts, CONFORMED_COLUMNS, SOURCE, IN_SIDE, ZEBRA_SIDE)
    return tagged.select(*DETAIL_COLUMNS)


def detail_keep_duplicates_from_counts(counts: DataFrame) -> DataFrame:
    """Surplus copies of each conformed row on the side holding more (multiset semantics)."""
    tagged = diff.surplus_copies(counts, CONFORMED_COLUMNS, SOURCE, IN_SIDE, ZEBRA_SIDE)
    return tagged.select(*DETAIL_COLUMNS)


def detail(conformed_in: DataFrame, conformed_zebra: DataFrame) -> DataFrame:
    """The reconciliation detail of two conformed feeds."""
    return detail_from_counts(copy_counts(conformed_in, conformed_zebra))


def summary_unordered(
    detail_rows: DataFrame, null_safe: bool = False, missing_as_zero: bool = False, zero: Column | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Per (year, month, day, type): counts and sums of each side's detail rows and their gaps.

    With ``copies`` each detail row stands for that many equal ones.
    """
    out = compare.compare_sides(
        detail_rows,
        GROUP_KEYS,
        SOURCE,
        "montant",
        IN_SIDE,
        ZEBRA_SIDE,
        MEASURES,
        null_safe=null_safe,
        missing_as_zero=missing_as_zero,
        zero=zero,
        copies=copies,
    )
    return out.select(*SUMMARY_COLUMNS)


def summary(detail_rows: DataFrame, null_safe: bool = False, missing_as_zero: bool = False) -> DataFrame:
    """The summary in report order: year, month, day, type ascending, nulls first."""
    return compare.order_nulls_first(summary_unordered(detail_rows, null_safe, missing_as_zero), GROUP_KEYS)


def summary_keep_duplicates(counts: DataFrame, null_safe: bool = False, missing_as_zero: bool = False) -> DataFrame:
    """The summary of the copy-keeping detail, from ``copy_counts`` without writing out any copy."""
    surplus = diff.surplus_counts(counts, CONFORMED_COLUMNS, SOURCE, IN_SIDE, ZEBRA_SIDE, "_copies")
    out = summary_unordered(surplus, null_safe, missing_as_zero, copies="_copies")
    return compare.order_nulls_first(out, GROUP_KEYS)


def reconcile(
    conformed_in: DataFrame,
    conformed_zebra: DataFrame,
    keep_duplicates: bool = False,
    missing_as_zero: bool = False,
    null_safe_groups: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Detail and summary of two conformed feeds, with the corrections switched on one by one.

    The defaults keep the established rules.  ``keep_duplicates`` keeps
    surplus copies (a double charge shows up), ``missing_as_zero`` counts an
    absent side as 0 before taking the gap, ``null_safe_groups`` pairs
    groups whose keys hold nulls.  Both results come from one aggregation
    of the two feeds.
    """
    counts = copy_counts(conformed_in, conformed_zebra)
    if keep_duplicates:
        return detail_keep_duplicates_from_counts(counts), summary_keep_duplicates(counts, null_safe_groups, missing_as_zero)
    rows = detail_from_counts(counts)
    return rows, summary(rows, null_safe=null_safe_groups, missing_as_zero=missing_as_zero)
