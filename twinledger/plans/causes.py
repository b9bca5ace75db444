"""Probable causes of discrepancies: what keeps an unmatched top-up from its counterpart.

Every unmatched top-up looks for a counterpart with one field left out in
turn.  All these searches are one grouping: a row enters it once for each
field, under the values that must be equal, and sees whether the other feed
has entered there too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinledger.functions.text import strict_date, strip_leading_prefix
from twinledger.plans import topup as tp
from twinledger.plans.subscribers import clean_number

#: Causes in the order in which they are tried.
CAUSES = ("dropped", "number", "plan", "type", "amount", "day", "no_counterpart")
KEY = ("number", "type", "plan", "amount", "on")


def _entry(cause: str, seeks: bool, shows: bool, when: Column | None = None, **changed) -> Column:
    """What a detail row must share with a counterpart; fields in ``changed`` are replaced, or left out if null."""
    own = {"number": F.col("numero"), "type": F.col("type_recharge"), "plan": F.col("formule"), "amount": F.col("montant"), "on": F.col("day")}
    kinds = {"amount": "double"}
    values = [(F.lit(None) if name in changed and changed[name] is None else changed.get(name, own[name])).cast(kinds.get(name, "string")).alias(name) for name in KEY]
    found = F.struct(F.lit(CAUSES.index(cause)).alias("cause"), *values, F.lit(seeks).alias("seeks"), F.lit(shows).alias("shows"))
    return F.when(F.col("numero").isNotNull() if when is None else when, found)


def dropped_rows(f: tp.Feeds) -> DataFrame:
    """Distinct number, plan, amount and day of the rows that reconciliation leaves out of either feed, with their side."""
    in_rows = tp.in_keep_and_label(f.in_raw, f.types).where(~F.col("_keep"))
    in_rows = in_rows.select("msisdn", "formule", F.col("montant").cast("double"), "day", F.lit(tp.IN_SIDE).alias(tp.SOURCE))
    codes = f.types.select(F.col("zebra_code").alias("type_recharge"))
    ze_rows = f.zebra_raw.join(codes, "type_recharge", "left_anti")
    plan = strip_leading_prefix("formule", tp.BILLING_PREFIXES)
    ze_rows = ze_rows.select("msisdn", plan.alias("formule"), F.col("montant_recharge").alias("montant"), "day", F.lit(tp.ZEBRA_SIDE).alias(tp.SOURCE))
    return in_rows.union(ze_rows).where("msisdn IS NOT NULL").withColumnRenamed("msisdn", "numero").distinct()


def explained(f: tp.Feeds) -> DataFrame:
    """Every detail row with its probable ``cause``, the first of ``CAUSES`` that holds."""
    detail = tp.detail(*tp.conformed_sides(f))
    date, clean = strict_date("day"), clean_number("numero")
    shifted = lambda days: F.date_format(F.date_add(date, days), "yyyyMMdd")
    dated = F.col("numero").isNotNull() & date.isNotNull()
    entries = F.array(
        _entry("dropped", True, False, type=None),
        _entry("number", True, True, clean.isNotNull(), number=clean),
        _entry("plan", True, True, plan=None),
        _entry("type", True, True, type=None),
        _entry("amount", True, True, amount=None),
        _entry("day", False, True, dated),
        _entry("day", True, False, dated, on=shifted(-1)),
        _entry("day", True, False, dated, on=shifted(1)),
        _entry("no_counterpart", False, False, F.lit(True)),
    )
    asking = detail.withColumn("entry", F.explode(entries)).where("entry IS NOT NULL")
    shown = dropped_rows(f).withColumn("type_recharge", F.lit(None).cast("string")).withColumn("entry", _entry("dropped", False, True))
    both = asking.unionByName(shown, allowMissingColumns=True)
    same = Window.partitionBy("entry.cause", *[f"entry.{name}" for name in KEY])
    other = F.when(F.col(tp.SOURCE) == tp.IN_SIDE, F.max(_shown_by(tp.ZEBRA_SIDE)).over(same)).otherwise(F.max(_shown_by(tp.IN_SIDE)).over(same))
    last = len(CAUSES) - 1
    tried = both.withColumn("holds", F.when(F.col("entry.seeks") & other, F.col("entry.cause")).otherwise(F.lit(last)))
    # Rows that only show themselves for dropped input belong to no detail row.
    tried = tried.where(F.col("entry.seeks") | (F.col("entry.cause") > 0))
    cause = F.get(F.array(*map(F.lit, CAUSES)), F.min("holds"))
    return tried.groupBy(*tp.DETAIL_COLUMNS).agg(cause.alias("cause"))


def _shown_by(side: str) -> Column:
    return F.col("entry.shows") & (F.col(tp.SOURCE) == side)


def explain_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unmatched top-up with its probable cause, to tell feed faults from top-ups that are really missing."""
    return explained(tp.read_feeds(spark, data_dir))
