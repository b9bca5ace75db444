"""Rule tables: lowest rule wins, nulls never match, both ways of applying rules agree."""

from __future__ import annotations

from fixtures import feeds_of, rows_of
from pyspark.sql import functions as F

from twinledger.functions import rules as R
from twinledger.functions.text import display_date, strict_date, strip_leading_prefix
from twinledger.plans import topup as tp
from twinledger.sources.schemas import TOPUP_TYPES_SCHEMA

# Made-up overlapping rules: rule 2 lists a sub-channel that rule 5 covers by channel,
# rule 3 has a null in its list, and two rules share the code 'Q'.
OVERLAPPING = [
    (5, "Any X", "X", None, "Q"),
    (2, "X listed", "X", ["a", "b"], "P"),
    (3, "Y with null", "Y", ["c", None], "Q"),
    (9, "Never", None, ["d"], None),
]


def test_lowest_rule_wins_and_nulls_never_match(spark):
    types = spark.createDataFrame(OVERLAPPING, TOPUP_TYPES_SCHEMA)
    f = feeds_of(
        spark,
        [
            ("n1", "X", "a", 1, "p", "20240101"),
            ("n2", "X", "z", 1, "p", "20240101"),
            ("n3", "X", None, 1, "p", "20240101"),
            ("n4", "Y", None, 1, "p", "20240101"),
            ("n5", "Y", "c", 1, "p", "20240101"),
            ("n6", None, "d", 1, "p", "20240101"),
        ],
        [("n1", "Q", 1.0, "p", "20240101"), ("n2", "P", 1.0, "p", "20240101"), ("n3", None, 1.0, "p", "20240101")],
    )
    for max_rules in (R.MAX_INLINE_RULES, 0):
        a = {r.numero: r.type_recharge for r in tp.conform_in(f.in_raw, types, max_rules=max_rules).collect()}
        assert a == {"n1": "X listed", "n2": "Any X", "n3": "Any X", "n5": "Y with null"}
        b = {r.numero: r.type_recharge for r in tp.conform_zebra(f.zebra_raw, types, max_rules=max_rules).collect()}
        assert b == {"n1": "Y with null", "n2": "X listed"}


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("20250107",), ("20241305",), ("2024-12-05",), ("",), (" 20250107",), ("20250107\n",), (None,)], "d string"
    )
    got = [r[0] for r in df.select(display_date("d")).collect()]
    assert got == ["07/01/2025", None, None, None, None, None, None]
    assert df.where(strict_date("d").isNotNull()).count() == 1
    plans = spark.createDataFrame([("PREPAID-HYBRIDE-MAX",), ("prepaid-BASIC",), ("POSTPAID -PLUS",), ("X-PREPAID-",), (None,), ("PREPAID\u2003-\u00a0MAX",)], "p string")
    exact = [r[0] for r in plans.select(strip_leading_prefix("p", tp.BILLING_PREFIXES)).collect()]
    assert exact == ["HYBRIDE-MAX", "prepaid-BASIC", "POSTPAID -PLUS", "X-PREPAID-", None, "PREPAID\u2003-\u00a0MAX"]
    loose = [r[0] for r in plans.select(strip_leading_prefix("p", tp.BILLING_PREFIXES, ignore_case=True, loose_dash=True)).collect()]
    assert loose == ["HYBRIDE-MAX", "BASIC", "PLUS", "X-PREPAID-", None, "MAX"]


def test_channel_coverage_marks_kept_and_typed_pairs(spark, small_dir):
    from twinledger.plans import reports

    cov = {(r.canal_recharge, r.channel_name): (r.kept, r.label) for r in reports.channel_coverage(spark, small_dir).collect()}
    for (canal, channel), (kept, label) in cov.items():
        if canal == "Ca Seddo":
            assert kept
        if label is not None:
            assert kept
        if canal is not None and canal.strip().lower() == "ca wave" and canal != "CA Wave":
            assert not kept
    assert rows_of(reports.channel_coverage(spark, small_dir).where(F.col("rows") <= 0)) == []
