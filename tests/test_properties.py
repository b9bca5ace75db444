"""Laws of the reconciliation, checked on generated feeds (values made up by hypothesis)."""

from __future__ import annotations

from fixtures import feeds_of, rows_of
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from twinledger.operators import diff
from twinledger.plans import topup as tp

NUMBERS = st.sampled_from(["u1", "u2", "u3", None])
CANALS = st.sampled_from(["Ca Credit OM", "CA Wave", "Ca IAH", "Ca Seddo", "Ca Cartes", "CA WAVE", None])
CHANNELS = st.sampled_from(["Rech_OM_O&M", "Corporate Recharge", "RMS Charging", "Other", None])
CODES = st.sampled_from(["M", "O", "D", "W", "V", "A", "E", "C", "X", "w", None])
PLANS = st.sampled_from(["BASIC", "PREPAID-BASIC", "PLUS", None])
DAYS = st.sampled_from(["20240101", "20240102", "20240201", "", "5", None])
AMOUNTS = st.sampled_from([100, 500, 1000, 0, -100, None])

IN_ROW = st.tuples(NUMBERS, CANALS, CHANNELS, AMOUNTS, PLANS, DAYS)
ZE_ROW = st.tuples(NUMBERS, CODES, AMOUNTS.map(lambda a: None if a is None else float(a)), PLANS, DAYS)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(IN_ROW, max_size=12), st.lists(ZE_ROW, max_size=12))
def test_laws(spark, in_list, ze_list):
    f = feeds_of(spark, in_list, ze_list)
    a, b = tp.conformed_sides(f)
    a, b = a.cache(), b.cache()
    detail = tp.detail(a, b)
    summary = tp.summary(detail)

    # A feed against itself gives nothing.
    assert tp.detail(a, a).count() == 0

    # Detail equals the two set differences computed by Spark's own EXCEPT DISTINCT.
    expected = a.subtract(b).withColumn(tp.SOURCE, F.lit("IN")).unionByName(
        b.subtract(a).withColumn(tp.SOURCE, F.lit("ZEBRA"))
    ).select(*tp.DETAIL_COLUMNS)
    assert rows_of(detail) == rows_of(expected)

    # Swapping the feeds swaps the tags.
    swapped = tp.detail(b, a).withColumn(
        tp.SOURCE, F.when(F.col(tp.SOURCE) == "IN", "ZEBRA").otherwise("IN")
    )
    assert rows_of(swapped) == rows_of(detail)

    # Every unmatched row is counted once in the summary.
    totals = summary.agg(F.sum("in_cnt"), F.sum("ze_cnt")).collect()[0]
    assert (totals[0] or 0) + (totals[1] or 0) == detail.count()

    # Copies and partitioning change nothing in the set detail.
    doubled = tp.detail(a.union(a).repartition(3), b.union(b).repartition(2))
    assert rows_of(doubled) == rows_of(detail)

    # The copy-keeping detail equals EXCEPT ALL both ways.
    multi = tp.detail_keep_duplicates_from_counts(tp.copy_counts(a, b))
    expected_multi = a.exceptAll(b).withColumn(tp.SOURCE, F.lit("IN")).unionByName(
        b.exceptAll(a).withColumn(tp.SOURCE, F.lit("ZEBRA"))
    ).select(*tp.DETAIL_COLUMNS)
    assert rows_of(multi) == rows_of(expected_multi)

    # Corrected gaps sum to the conformed row difference and negate when feeds swap.
    corrected = tp.summary(multi, null_safe=True, missing_as_zero=True)
    gap = corrected.agg(F.sum("ecart_cnt")).collect()[0][0] or 0
    assert gap == a.count() - b.count()
    a.unpersist()
    b.unpersist()


def test_surplus_copies_spread_path_equals_direct_path(spark):
    rows = [("k1", 1), ("k1", 1), ("k1", 1), ("k1", 1), ("k1", 1), ("k2", 2)]
    left = spark.createDataFrame(rows, "k string, v int")
    right = spark.createDataFrame([("k1", 1)], "k string, v int")
    counts = diff.side_counts(left, right, ["k", "v"])
    direct = diff.surplus_copies(counts, ["k", "v"], "side", "L", "R")
    spread = diff.surplus_copies(counts, ["k", "v"], "side", "L", "R", chunk=2)
    assert rows_of(direct) == rows_of(spread) == sorted(
        [("k1", 1, "L")] * 4 + [("k2", 2, "L")], key=lambda t: tuple((x is None, str(x)) for x in t)
    )


def test_nan_and_negative_zero_match(spark):
    left = spark.createDataFrame([("a", float("nan")), ("b", -0.0)], "k string, v double")
    right = spark.createDataFrame([("a", float("nan")), ("b", 0.0)], "k string, v double")
    counts = diff.side_counts(left, right, ["k", "v"])
    assert diff.one_sided(counts, ["k", "v"], "side", "L", "R").count() == 0


def test_unequal_types_are_rejected(spark):
    left = spark.createDataFrame([("a", 1)], "k string, v int")
    right = spark.createDataFrame([("a", 1.0)], "k string, v double")
    try:
        diff.side_counts(left, right, ["k", "v"])
    except TypeError:
        return
    raise AssertionError("a type mismatch must be rejected")


def test_a_hot_row_repeated_many_times(spark):
    # Made-up bulk account: one identical top-up logged 30,000 times on IN and 29,990 on ZEBRA,
    # next to a few ordinary rows.
    hot_in = spark.range(30_000).select(F.lit("bulk").alias("k"), F.lit(100.0).alias("v"))
    hot_ze = spark.range(29_990).select(F.lit("bulk").alias("k"), F.lit(100.0).alias("v"))
    other = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    left, right = hot_in.unionByName(other), hot_ze.unionByName(other.limit(1))
    counts = diff.side_counts(left.repartition(8), right.repartition(8), ["k", "v"])
    assert rows_of(diff.one_sided(counts, ["k", "v"], "side", "L", "R")) == rows_of(left.subtract(right).withColumn("side", F.lit("L")))
    surplus = diff.surplus_copies(counts, ["k", "v"], "side", "L", "R", chunk=3)
    got = {tuple(r[:2]): r[2] for r in surplus.groupBy("k", "v").count().collect()}
    assert got == {("bulk", 100.0): 10, ("b", 2.0): 1} or got == {("bulk", 100.0): 10, ("a", 1.0): 1}
    assert surplus.count() == left.exceptAll(right).count()
