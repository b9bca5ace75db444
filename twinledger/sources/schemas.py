"""Declared schemas of the two top-up feeds.

Both feeds are read under these schemas rather than inferred ones, so a
missing column reads as null, a column of another type fails the read and
the stored partition columns stay text (``'01'`` is not turned into 1).
"""

from pyspark.sql import types as T

# The IN (charging platform) feed: 19 columns, all nullable, in stored order.
IN_FEED_SCHEMA = T.StructType(
    [
        T.StructField("msisdn", T.StringType(), True),
        T.StructField("channel_name", T.StringType(), True),
        T.StructField("channel_ca_recharge", T.StringType(), True),
        T.StructField("type_recharge", T.StringType(), True),
        T.StructField("canal_recharge", T.StringType(), True),
        T.StructField("montant", T.LongType(), True),
        T.StructField("segment", T.StringType(), True),
        T.StructField("formule", T.StringType(), True),
        T.StructField("marche", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("departement", T.StringType(), True),
        T.StructField("commune_arrondissement", T.StringType(), True),
        T.StructField("zone_drv", T.StringType(), True),
        T.StructField("zone_drvnew", T.StringType(), True),
        T.StructField("zone_dvri", T.StringType(), True),
        T.StructField("zone_dvrinew", T.StringType(), True),
        T.StructField("year", T.StringType(), True),
        T.StructField("month", T.StringType(), True),
        T.StructField("day", T.StringType(), True),
    ]
)

# The ZEBRA (distribution platform) feed: 12 columns, all nullable, in stored order.
ZEBRA_FEED_SCHEMA = T.StructType(
    [
        T.StructField("date_recharge", T.TimestampType(), True),
        T.StructField("heure_recharge", T.StringType(), True),
        T.StructField("canal_recharge", T.StringType(), True),
        T.StructField("rech_carte_verte", T.StringType(), True),
        T.StructField("montant_recharge", T.DoubleType(), True),
        T.StructField("type_recharge", T.StringType(), True),
        T.StructField("type_recharge_desc", T.StringType(), True),
        T.StructField("msisdn", T.StringType(), True),
        T.StructField("formule", T.StringType(), True),
        T.StructField("year", T.StringType(), True),
        T.StructField("month", T.StringType(), True),
        T.StructField("day", T.StringType(), True),
    ]
)

# The rule table of top-up types: one row per type, ordered by rule_no.
TOPUP_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("rule_no", T.LongType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("in_canal", T.StringType(), True),
        T.StructField("in_channels", T.ArrayType(T.StringType(), True), True),
        T.StructField("zebra_code", T.StringType(), True),
    ]
)

# Shapes produced by the reconciliation, in column order.
CONFORMED_SCHEMA = T.StructType(
    [
        T.StructField("numero", T.StringType(), True),
        T.StructField("type_recharge", T.StringType(), True),
        T.StructField("formule", T.StringType(), True),
        T.StructField("montant", T.DoubleType(), True),
        T.StructField("year", T.StringType(), True),
        T.StructField("month", T.StringType(), True),
        T.StructField("day", T.StringType(), True),
    ]
)

DETAIL_SCHEMA = T.StructType(
    CONFORMED_SCHEMA.fields[:4]
    + [T.StructField("source_in_zebra", T.StringType(), True)]
    + CONFORMED_SCHEMA.fields[4:]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("type_recharge", T.StringType(), True),
        T.StructField("ecart_cnt", T.LongType(), True),
        T.StructField("ecart_mnt", T.DoubleType(), True),
        T.StructField("in_cnt", T.LongType(), True),
        T.StructField("in_mnt", T.DoubleType(), True),
        T.StructField("ze_cnt", T.LongType(), True),
        T.StructField("ze_mnt", T.DoubleType(), True),
        T.StructField("year", T.StringType(), True),
        T.StructField("month", T.StringType(), True),
        T.StructField("day", T.StringType(), True),
    ]
)
