"""Small hand-made feeds for tests.

All subscriber numbers, amounts and plans here are made up for the tests.
The rule table lists the eight top-up types as the feeds mark them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from twinledger.plans.topup import Feeds
from twinledger.sources.schemas import IN_FEED_SCHEMA, TOPUP_TYPES_SCHEMA, ZEBRA_FEED_SCHEMA

# The eight top-up types: rule order, label, IN channel, IN sub-channels (None = any), ZEBRA code.
TYPE_RULES = [
    (1, "Recharge Orange Money O&M", "Ca Credit OM", ["Rech_OM_O&M"], "M"),
    (2, "Recharge Orange Money S2S", "Ca Credit OM", ["Webservices Recharge(Orange Money)"], "O"),
    (3, "Recharge Orange Money Distri", "Ca Credit OM", ["Rech_OM_Distri"], "D"),
    (4, "Recharge Wave", "CA Wave", None, "W"),
    (5, "Recharge IAH", "Ca IAH", None, "V"),
    (6, "Seddo Corporate", "Ca Seddo", ["Corporate Recharge"], "A"),
    (7, "Recharge C2S", "Ca Seddo", ["MobileSelfService", "IT Subscription", "RMS Charging", "Webservices Recharge(C2S)"], "E"),
    (8, "Recharge Carte", "Ca Cartes", None, "C"),
]

# Made-up IN rows: msisdn, canal_recharge, channel_name, montant, formule, day.
GOLDEN_IN = [
    ("u01", "Ca Credit OM", "Rech_OM_O&M", 1000, "BASIC", "20240101"),
    ("u02", "Ca Credit OM", "Webservices Recharge(Orange Money)", 500, "PLUS", "20240101"),
    ("u03", "Ca Credit OM", "Rech_OM_Distri", 200, "MAX", "20240101"),
    ("u04", "Ca Seddo", "Corporate Recharge", 5000, "BASIC", "20240101"),
    ("u05", "Ca Seddo", "MobileSelfService", 100, "BASIC", "20240101"),
    ("u06", "Ca Seddo", "IT Subscription", 100, None, "20240101"),
    ("u07", "Ca Seddo", "RMS Charging", 100, "BASIC", "20240101"),
    ("u07", "Ca Seddo", "Webservices Recharge(C2S)", 100, "BASIC", "20240101"),
    ("u08", "CA Wave", None, 1000, "BASIC", "20240101"),
    ("u09", "CA Wave", "Other", 300, "PLUS", "20240101"),
    ("u09", "CA Wave", "Other", 300, "PLUS", "20240101"),
    ("u10", "Ca IAH", "Other", 700, "BASIC", "20240101"),
    ("u12", "Ca Seddo", "Other", 400, "BASIC", "20240101"),
    ("u13", "Ca Credit OM", "Other", 900, "BASIC", "20240101"),
    ("u14", "Ca Wave", "Other", 900, "BASIC", "20240101"),
    ("u15", None, "Other", 900, "BASIC", "20240101"),
    ("u16", "Ca Cartes", "Other", 1000, "PREPAID-BASIC", "20240102"),
    ("u18", "Ca IAH", "Other", None, "BASIC", "20240102"),
    ("u19", "CA Wave", "Other", 800, "BASIC", "20240131"),
    ("u20", "Ca Cartes", "Other", 50, "BASIC", None),
]

# Made-up ZEBRA rows: msisdn, type_recharge, montant_recharge, formule, day.
GOLDEN_ZEBRA = [
    ("u01", "M", 1000.0, "PREPAID-BASIC", "20240101"),
    ("u02", "O", 500.0, "POSTPAID-PLUS", "20240101"),
    ("u03", "D", 200.0, "HYBRIDE-MAX", "20240101"),
    ("u04", "A", 5000.0, "BASIC", "20240101"),
    ("u05", "E", 100.0, "BASIC", "20240101"),
    ("u06", "E", 100.0, None, "20240101"),
    ("u07", "E", 100.0, "BASIC", "20240101"),
    ("u08", "W", 900.5, "BASIC", "20240101"),
    ("u11", "C", 2500.0, "PREPAID-PLUS", "20240101"),
    ("u13", "X", 900.0, "BASIC", "20240101"),
    ("u14", "w", 900.0, "BASIC", "20240101"),
    ("u15", None, 900.0, "BASIC", "20240101"),
    ("u16", "C", 1000.0, "PREPAID-BASIC", "20240102"),
    ("u17", "C", 600.0, "PREPAID-HYBRIDE-MAX", "20240102"),
    ("u18", "V", 250.0, "BASIC", "20240102"),
    ("u19", "W", 800.0, "BASIC", "20240201"),
    ("u21", "C", 60.0, "BASIC", None),
]


def _stored(day):
    return (day[:4], day[4:6]) if day else (None, None)


def in_rows(rows) -> list[tuple]:
    out = []
    for msisdn, canal, channel, amount, plan, day in rows:
        y, m = _stored(day)
        out.append((msisdn, channel, None, None, canal, amount, None, plan, None, None, None, None, None, None, None, None, y, m, day))
    return out


def zebra_rows(rows) -> list[tuple]:
    out = []
    for msisdn, code, amount, plan, day in rows:
        y, m = _stored(day)
        out.append((None, None, None, None, amount, code, None, msisdn, plan, y, m, day))
    return out


def types_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TYPE_RULES, TOPUP_TYPES_SCHEMA)


def feeds_of(spark: SparkSession, in_list, zebra_list) -> Feeds:
    return Feeds(
        spark.createDataFrame(in_rows(in_list), IN_FEED_SCHEMA),
        spark.createDataFrame(zebra_rows(zebra_list), ZEBRA_FEED_SCHEMA),
        types_df(spark),
    )


def write_data_dir(spark: SparkSession, folder: str, f: Feeds) -> str:
    """Write feeds as a data folder the query functions can read."""
    os.makedirs(folder, exist_ok=True)
    f.in_raw.write.mode("overwrite").parquet(os.path.join(folder, "in_topups.parquet"))
    f.zebra_raw.write.mode("overwrite").parquet(os.path.join(folder, "zebra_topups.parquet"))
    f.types.write.mode("overwrite").parquet(os.path.join(folder, "topup_types.parquet"))
    return folder


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))
