"""Checks of the top-up type rules: what the data suggest, and what a change would do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinledger.functions.text import strip_leading_prefix
from twinledger.plans import topup as tp

#: What makes two rows one top-up when nothing is known about types.
TOPUP = ["numero", "formule", "montant", "day"]


def suggest_type_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ZEBRA code each IN channel pair goes with, learned from top-ups that both feeds hold.

    ``share`` is the part of a channel pair's shared top-ups that ZEBRA has
    under the code.  Repeats collapse before the feeds meet.
    """
    f = tp.read_feeds(spark, data_dir)
    known = " AND ".join(f"{c} IS NOT NULL" for c in TOPUP)
    in_rows = f.in_raw.select(F.col("msisdn").alias("numero"), "formule", F.col("montant").cast("double"), "day", "canal_recharge", "channel_name")
    plan = strip_leading_prefix("formule", tp.BILLING_PREFIXES)
    ze_rows = f.zebra_raw.select(F.col("msisdn").alias("numero"), plan.alias("formule"), F.col("montant_recharge").alias("montant"), "day", "type_recharge")
    # A top-up has few codes; the first one stands for it where top-ups are counted without regard to codes.
    codes = ze_rows.where(known).groupBy(*TOPUP).agg(F.collect_set(F.struct("type_recharge")).alias("codes"))
    shared = in_rows.where(known).distinct().join(codes, TOPUP).select("canal_recharge", "channel_name", F.posexplode("codes").alias("at", "code"))
    pairs = shared.groupBy("canal_recharge", "channel_name", F.col("code.type_recharge").alias("zebra_code")).agg(
        F.count("*").alias("topups"), F.count_if(F.col("at") == 0).alias("first")
    )
    channel = Window.partitionBy("canal_recharge", "channel_name")
    pairs = pairs.withColumn("shared_topups", F.sum("first").over(channel))
    labels = f.types.groupBy("zebra_code").agg(F.min_by("label", "rule_no").alias("zebra_label"))
    return tp.in_keep_and_label(pairs, f.types).join(labels, "zebra_code", "left").select(
        "canal_recharge", "channel_name", "zebra_code", "topups", "shared_topups",
        (F.col("topups") / F.col("shared_topups")).alias("share"), F.col("_label").alias("in_label"), "zebra_label",
    )


def with_open_channels_typed(types: DataFrame, canal: str = "Ca Seddo", label: str = "Recharge C2S") -> DataFrame:
    """The rules with one more after them: any other sub-channel of ``canal`` is ``label``."""
    last = types.agg((F.coalesce(F.max("rule_no"), F.lit(0)) + 1).alias("rule_no"))
    return types.unionByName(last.select("rule_no", F.lit(label).alias("label"), F.lit(canal).alias("in_canal")), allowMissingColumns=True)


def rule_change_impact(spark: SparkSession, data_dir: str, proposed: DataFrame | None = None) -> DataFrame:
    """What ``proposed`` type rules for IN would do to the discrepancies, per side and type.

    Without an argument, they are the present rules and one that types the
    sub-channels kept without a type.  IN is read once for both sets of rules.
    """
    f = tp.read_feeds(spark, data_dir)
    marked = f.in_raw
    for name, rules in (("now", f.types), ("then", with_open_channels_typed(f.types) if proposed is None else proposed)):
        marked = tp.in_keep_and_label(marked, rules).withColumn(name, F.struct(F.col("_keep").alias("keep"), F.col("_label").alias("label"))).drop("_keep", "_label")
    states = F.array(*[F.struct(F.lit(name).alias("name"), f"{name}.keep", f"{name}.label") for name in ("now", "then")])
    in_rows = marked.withColumn("state", F.explode(states)).where("state.keep")
    in_rows = in_rows.select(*tp.conformed_in_columns(F.col("state.label")), F.col("state.name").alias("held")).drop("year", "month")
    ze_rows = tp.conform_zebra(f.zebra_raw, f.types).select(*tp.MATCH_COLUMNS, F.lit("zebra").alias("held"))
    rows = in_rows.unionByName(ze_rows).groupBy(*tp.MATCH_COLUMNS).agg(*[F.bool_or(F.col("held") == name).alias(name) for name in ("now", "then", "zebra")])
    before, after = F.col("now") != F.col("zebra"), F.col("then") != F.col("zebra")
    side = F.when(F.col("zebra"), F.lit(tp.ZEBRA_SIDE)).otherwise(F.lit(tp.IN_SIDE))
    return rows.where(before | after).groupBy(side.alias(tp.SOURCE), "type_recharge").agg(
        F.count_if(before).alias("rows_before"), F.count_if(after).alias("rows_after"),
        F.count_if(before & ~after).alias("cleared"), F.count_if(after & ~before).alias("added"),
        F.coalesce(F.sum(F.when(before, F.col("montant"))), F.lit(0.0)).alias("amount_before"),
        F.coalesce(F.sum(F.when(after, F.col("montant"))), F.lit(0.0)).alias("amount_after"),
    )
