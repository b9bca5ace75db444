"""Hand-worked edge cases of conforming, the detail and the summary."""

from __future__ import annotations

import pytest
from fixtures import GOLDEN_IN, GOLDEN_ZEBRA, feeds_of, rows_of, write_data_dir
from pyspark.sql import functions as F

from twinledger.plans import topup as tp
from twinledger.sources import feeds

EXPECTED_DETAIL = [
    ("u08", "Recharge Wave", "BASIC", 1000.0, "IN", "20240101"),
    ("u09", "Recharge Wave", "PLUS", 300.0, "IN", "20240101"),
    ("u10", "Recharge IAH", "BASIC", 700.0, "IN", "20240101"),
    ("u12", None, "BASIC", 400.0, "IN", "20240101"),
    ("u16", "Recharge Carte", "PREPAID-BASIC", 1000.0, "IN", "20240102"),
    ("u18", "Recharge IAH", "BASIC", None, "IN", "20240102"),
    ("u19", "Recharge Wave", "BASIC", 800.0, "IN", "20240131"),
    ("u20", "Recharge Carte", "BASIC", 50.0, "IN", None),
    ("u08", "Recharge Wave", "BASIC", 900.5, "ZEBRA", "20240101"),
    ("u11", "Recharge Carte", "PLUS", 2500.0, "ZEBRA", "20240101"),
    ("u16", "Recharge Carte", "BASIC", 1000.0, "ZEBRA", "20240102"),
    ("u17", "Recharge Carte", "HYBRIDE-MAX", 600.0, "ZEBRA", "20240102"),
    ("u18", "Recharge IAH", "BASIC", 250.0, "ZEBRA", "20240102"),
    ("u19", "Recharge Wave", "BASIC", 800.0, "ZEBRA", "20240201"),
    ("u21", "Recharge Carte", "BASIC", 60.0, "ZEBRA", None),
]

# type, ecart_cnt, ecart_mnt, in_cnt, in_mnt, ze_cnt, ze_mnt, day, then the gaps when missing sides count as zero.
EXPECTED_SUMMARY = [
    ("Recharge Carte", 0, 0.0, 1, 50.0, 0, 0.0, None, 1, 50.0),
    ("Recharge Carte", 0, 0.0, 0, 0.0, 1, 60.0, None, -1, -60.0),
    (None, 0, 0.0, 1, 400.0, 0, 0.0, "20240101", 1, 400.0),
    ("Recharge Carte", 0, 0.0, 0, 0.0, 1, 2500.0, "20240101", -1, -2500.0),
    ("Recharge IAH", 0, 0.0, 1, 700.0, 0, 0.0, "20240101", 1, 700.0),
    ("Recharge Wave", 1, 399.5, 2, 1300.0, 1, 900.5, "20240101", 1, 399.5),
    ("Recharge Carte", -1, -600.0, 1, 1000.0, 2, 1600.0, "20240102", -1, -600.0),
    ("Recharge IAH", 0, 0.0, 1, 0.0, 1, 250.0, "20240102", 0, -250.0),
    ("Recharge Wave", 0, 0.0, 1, 800.0, 0, 0.0, "20240131", 1, 800.0),
    ("Recharge Wave", 0, 0.0, 0, 0.0, 1, 800.0, "20240201", -1, -800.0),
]


def _golden(spark):
    f = feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA)
    return tp.conformed_sides(f)


def test_conformed_shapes_and_filters(spark):
    a, b = _golden(spark)
    assert a.columns == tp.CONFORMED_COLUMNS and b.columns == tp.CONFORMED_COLUMNS
    in_numbers = {r.numero for r in a.collect()}
    # Unlisted sub-channel of 'Ca Credit OM', wrong case, null channel: dropped.
    assert not in_numbers & {"u13", "u14", "u15"}
    # 'Ca Seddo' with an unlisted sub-channel is kept without a type.
    assert [r.type_recharge for r in a.collect() if r.numero == "u12"] == [None]
    # Year and month are slices of day.
    assert {(r.year, r.month) for r in a.collect() if r.day == "20240131"} == {("2024", "01")}
    ze = {r.numero: r for r in b.collect()}
    assert not {"u13", "u14", "u15"} & set(ze)
    assert ze["u17"].formule == "HYBRIDE-MAX"
    assert ze["u01"].formule == "BASIC"


def test_detail(spark):
    a, b = _golden(spark)
    d = tp.detail(a, b)
    assert d.columns == tp.DETAIL_COLUMNS
    got = rows_of(d.select("numero", "type_recharge", "formule", "montant", tp.SOURCE, "day"))
    assert got == sorted(EXPECTED_DETAIL, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_summary_in_order(spark):
    a, b = _golden(spark)
    s = tp.summary(tp.detail(a, b))
    assert s.columns == tp.SUMMARY_COLUMNS
    rows = [tuple(r) for r in s.collect()]
    got = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[9]) for r in rows]
    # The first two rows tie on every sort key, so compare them as a set.
    assert sorted(got[:2], key=str) == sorted([e[:8] for e in EXPECTED_SUMMARY[:2]], key=str)
    assert got[2:] == [e[:8] for e in EXPECTED_SUMMARY[2:]]


def test_summary_missing_as_zero(spark):
    a, b = _golden(spark)
    s = tp.summary(tp.detail(a, b), missing_as_zero=True)
    got = sorted(((r.type_recharge, r.day, r.in_cnt, r.ze_cnt, r.ecart_cnt, r.ecart_mnt) for r in s.collect()), key=str)
    want = sorted(((e[0], e[7], e[3], e[5], e[8], e[9]) for e in EXPECTED_SUMMARY), key=str)
    assert got == want


def test_null_safe_groups_pair_null_keys(spark):
    a, b = _golden(spark)
    s = tp.summary(tp.detail(a, b), null_safe=True)
    null_day = [r for r in s.collect() if r.day is None]
    assert len(null_day) == 1 and null_day[0].in_cnt == 1 and null_day[0].ze_cnt == 1


def test_keep_duplicates_counts_copies(spark):
    a, b = _golden(spark)
    counts = tp.copy_counts(a, b)
    multi = tp.detail_keep_duplicates_from_counts(counts)
    u09 = [r for r in multi.collect() if r.numero == "u09"]
    # Two identical IN copies and no ZEBRA copy: two rows kept.
    assert len(u09) == 2
    u07 = [r for r in multi.collect() if r.numero == "u07"]
    # Two IN copies against one ZEBRA copy: one surplus IN row.
    assert len(u07) == 1 and u07[0][tp.SOURCE] == "IN"


def test_reconcile_options_match_the_named_variants(spark):
    a, b = _golden(spark)
    detail, summary = tp.reconcile(a, b)
    assert rows_of(detail) == rows_of(tp.detail(a, b))
    assert rows_of(summary) == rows_of(tp.summary(tp.detail(a, b)))
    multi, corrected = tp.reconcile(a, b, keep_duplicates=True, missing_as_zero=True, null_safe_groups=True)
    gap = sum(r.ecart_cnt for r in corrected.collect())
    assert gap == a.count() - b.count()
    assert len(multi.collect()) >= len(detail.collect())


def test_feed_scans_reject_narrower_types(spark, scratch_dir):
    folder = write_data_dir(spark, scratch_dir, feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA))
    assert feeds.read_in_feed(spark, folder).count() == len(GOLDEN_IN)
    # One later delivery of each feed stores its amounts in a narrower type.
    for read, table, amount, narrow in (
        (feeds.read_in_feed, "in_topups", "montant", "int"),
        (feeds.read_zebra_feed, "zebra_topups", "montant_recharge", "float"),
    ):
        rows = read(spark, folder)
        rows.withColumn(amount, F.col(amount).cast(narrow)).write.parquet(f"{scratch_dir}/{narrow}/{table}.parquet")
        with pytest.raises(TypeError, match=amount):
            read(spark, f"{scratch_dir}/{narrow}")
        rows.withColumn(amount, F.col(amount).cast(narrow)).write.mode("append").parquet(f"{folder}/{table}.parquet")
        with pytest.raises(Exception):
            read(spark, folder)
