"""Rule tables turned into filters and labels.

A rule table has one row per category: its order (lower wins), its label,
the left-feed channel and optional sub-channels that mark it, and the
right-feed code that marks it.  The top-up preset reads it from the
``topup_types`` table.

Two ways to apply rules, chosen by the size of the table:

* up to ``MAX_INLINE_RULES`` rules, the table is read once (bounded by a
  ``limit``) and compiled into ``CASE WHEN`` / ``IN`` expressions.  They
  run inside the scan's code-generated stage and the filter part is pushed
  down to the Parquet reader; nothing is joined or shuffled.
* beyond that, rules are applied by equi-joins against the rule table, so
  their number is not limited by what the driver should hold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Above this many rules, rules are applied by joins instead of expressions.
MAX_INLINE_RULES = 256


@dataclass(frozen=True)
class Rule:
    """One category rule.  ``channels`` is None when any sub-channel (or none) matches."""

    order: int
    label: str
    canal: str
    channels: tuple[str, ...] | None
    code: str


@dataclass(frozen=True)
class RuleColumns:
    """Column names of a rule table."""

    order: str = "rule_no"
    label: str = "label"
    canal: str = "in_canal"
    channels: str = "in_channels"
    code: str = "zebra_code"


def load_rules(rules_df: DataFrame, cols: RuleColumns = RuleColumns(), max_rules: int = MAX_INLINE_RULES) -> list[Rule] | None:
    """Read a rule table into ``Rule`` objects, or return None when it has more than ``max_rules`` rows.

    Only ``max_rules + 1`` rows ever reach the driver.
    """
    rows = (
        rules_df.select(cols.order, cols.label, cols.canal, cols.channels, cols.code)
        .limit(max_rules + 1)
        .collect()
    )
    if len(rows) > max_rules:
        return None
    rules = [
        Rule(
            order=r[0],
            label=r[1],
            canal=r[2],
            channels=None if r[3] is None else tuple(r[3]),
            code=r[4],
        )
        for r in rows
    ]
    return sorted(rules, key=lambda r: (r.order is None, r.order))


def _rule_condition(rule: Rule, canal: Column, channel: Column) -> Column:
    cond = canal == F.lit(rule.canal)
    if rule.channels is not None:
        cond = cond & channel.isin(list(rule.channels))
    return cond


def left_label(rules: Sequence[Rule], canal: Column, channel: Column) -> Column:
    """Label of the first rule (lowest order) matching a left-feed row, else null.

    Comparison is exact and a null channel or sub-channel never matches a
    listed value; a rule without sub-channels matches any sub-channel, null included.
    """
    expr = None
    for rule in rules:
        cond = _rule_condition(rule, canal, channel)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return F.lit(None).cast("string") if expr is None else expr


def left_keep(rules: Sequence[Rule], canal: Column, channel: Column, keep_canals: Sequence[str] = ()) -> Column:
    """True when some rule matches a left-feed row or its channel is one of ``keep_canals``.

    Null where a null text leaves it undecided: as a filter that keeps the
    row out, and the plain OR of equalities is pushed into the Parquet
    scan.  Wrap it in ``is_true`` where a stored boolean is wanted.
    """
    cond = canal.isin(list(keep_canals)) if keep_canals else F.lit(False)
    for rule in rules:
        cond = cond | _rule_condition(rule, canal, channel)
    return cond


def is_true(cond: Column) -> Column:
    """``cond`` with null read as false."""
    return F.coalesce(cond, F.lit(False))


def right_label(rules: Sequence[Rule], code: Column) -> Column:
    """Label of the first rule whose right-feed code equals ``code`` exactly, else null."""
    expr = None
    for rule in rules:
        cond = code == F.lit(rule.code)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return F.lit(None).cast("string") if expr is None else expr


def right_keep(rules: Sequence[Rule], code: Column) -> Column:
    """True when ``code`` equals some rule's right-feed code exactly (null for a null code)."""
    codes = [r.code for r in rules if r.code is not None]
    return code.isin(codes) if codes else F.lit(False)


# -- join-based application, for rule tables too large to inline -----------------------------


def left_rules_by_join(
    df: DataFrame,
    rules_df: DataFrame,
    canal: str,
    channel: str,
    keep_canals: Sequence[str],
    label_name: str,
    keep_name: str,
    cols: RuleColumns = RuleColumns(),
) -> DataFrame:
    """Add ``label_name`` and ``keep_name`` to ``df`` by joining the rule table.

    Rules with sub-channels are exploded to one (channel, sub-channel) key
    each and rules without sub-channels keyed by channel alone; each key
    keeps its lowest-order rule, so both joins are many-to-one and the row
    count of ``df`` is preserved.  The better of the two matches wins.
    """
    listed = (
        rules_df.where(F.col(cols.channels).isNotNull())
        .select(
            F.col(cols.canal).alias("_r_canal"),
            F.explode(cols.channels).alias("_r_channel"),
            F.struct(F.col(cols.order).alias("o"), F.col(cols.label).alias("l")).alias("_r"),
        )
        .where(F.col("_r_canal").isNotNull() & F.col("_r_channel").isNotNull())
        .groupBy("_r_canal", "_r_channel")
        .agg(F.min("_r").alias("_r_listed"))
    )
    anyc = (
        rules_df.where(F.col(cols.channels).isNull() & F.col(cols.canal).isNotNull())
        .select(
            F.col(cols.canal).alias("_a_canal"),
            F.struct(F.col(cols.order).alias("o"), F.col(cols.label).alias("l")).alias("_r"),
        )
        .groupBy("_a_canal")
        .agg(F.min("_r").alias("_r_any"))
    )
    joined = df.join(
        listed,
        (df[canal] == listed["_r_canal"]) & (df[channel] == listed["_r_channel"]),
        "left",
    ).join(anyc, df[canal] == anyc["_a_canal"], "left")
    best = F.least(F.col("_r_listed"), F.col("_r_any"))
    out = joined.withColumn(label_name, best.getField("l")).withColumn(
        keep_name,
        best.isNotNull() | F.coalesce(F.col(canal).isin(list(keep_canals)), F.lit(False))
        if keep_canals
        else best.isNotNull(),
    )
    return out.drop("_r_canal", "_r_channel", "_r_listed", "_a_canal", "_r_any")


def right_rules_by_join(
    df: DataFrame, rules_df: DataFrame, code: str, label_name: str, cols: RuleColumns = RuleColumns()
) -> DataFrame:
    """Keep rows of ``df`` whose ``code`` is a rule's code and add that rule's label (lowest order wins)."""
    codes = (
        rules_df.where(F.col(cols.code).isNotNull())
        .groupBy(F.col(cols.code).alias("_c_code"))
        .agg(F.min(F.struct(F.col(cols.order).alias("o"), F.col(cols.label).alias("l"))).alias("_c_rule"))
    )
    out = df.join(codes, df[code] == codes["_c_code"], "inner")
    return out.withColumn(label_name, F.col("_c_rule").getField("l")).drop("_c_code", "_c_rule")
