"""Streaming jobs fed in several loads, stopped and restarted, against the batch results."""

from __future__ import annotations

import math
import os
from datetime import datetime

from fixtures import GOLDEN_IN, GOLDEN_ZEBRA, feeds_of, rows_of, types_df, write_data_dir
from pyspark.sql import functions as F

from twinledger.plans import reports, validation
from twinledger.plans import topup as tp
from twinledger.sources.schemas import CONFORMED_SCHEMA, ZEBRA_FEED_SCHEMA
from twinledger.streaming import jobs
from twinledger.streaming.feeds import run_until_drained


def _land(df, folder: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _loads(spark, root):
    """Land the golden feeds in three loads each, under two feed folders."""
    f = feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA)
    in_dir, ze_dir = os.path.join(root, "in"), os.path.join(root, "zebra")
    in_parts = [f.in_raw.where(F.col("msisdn") < "u07"), f.in_raw.where((F.col("msisdn") >= "u07") & (F.col("msisdn") < "u15")),
                f.in_raw.where((F.col("msisdn") >= "u15") | F.col("msisdn").isNull())]
    ze_parts = [f.zebra_raw.where(F.col("msisdn") >= "u15"), f.zebra_raw.where((F.col("msisdn") >= "u07") & (F.col("msisdn") < "u15")),
                f.zebra_raw.where((F.col("msisdn") < "u07") | F.col("msisdn").isNull())]
    return f, in_dir, ze_dir, in_parts, ze_parts


def _nullif(rows, cols):
    idx = [cols.index(c) for c in ("year", "month", "day")]
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] == "":
                r[i] = None
        out.append(tuple(r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_conform_stream_survives_restarts(spark, scratch_dir):
    f, in_dir, _, in_parts, _ = _loads(spark, scratch_dir)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    for i, part in enumerate(in_parts):
        _land(part, in_dir, f"load{i}")
        run_until_drained(jobs.conform_in_stream(spark, in_dir, f.types, sink, ckpt, max_files_per_trigger=1))
    # A restart with nothing new changes nothing.
    run_until_drained(jobs.conform_in_stream(spark, in_dir, f.types, sink, ckpt))
    got = spark.read.schema(CONFORMED_SCHEMA).parquet(sink)
    want = tp.conform_in(f.in_raw, f.types)
    assert rows_of(got) == _nullif(rows_of(want), tp.CONFORMED_COLUMNS)


def test_detail_summary_and_totals_streams_end_as_batch(spark, scratch_dir):
    f, in_dir, ze_dir, in_parts, ze_parts = _loads(spark, scratch_dir)
    d_sink, d_ckpt = os.path.join(scratch_dir, "d"), os.path.join(scratch_dir, "dc")
    t_sink, t_ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "tc")
    a, b = tp.conformed_sides(f)
    batch_detail = tp.detail(a, b)
    seen_u01_alone = False
    snapshot = None
    for i in range(3):
        _land(in_parts[i], in_dir, f"load{i}")
        _land(ze_parts[i], ze_dir, f"load{i}")
        run_until_drained(jobs.detail_stream(spark, in_dir, ze_dir, f.types, d_sink, d_ckpt, summary_sink=d_sink + "-s"))
        run_until_drained(jobs.feed_totals_stream(spark, in_dir, ze_dir, f.types, t_sink, t_ckpt))
        now = {(r.numero, r[tp.SOURCE]) for r in jobs.current_detail(spark, d_sink).collect()}
        seen_u01_alone |= ("u01", "IN") in now
        if i == 1:
            # Compact after the second load; the third load's batch is read on top of the snapshot.
            snapshot = jobs.compact_counts(spark, d_sink, d_sink + "-snapshots")
    assert rows_of(jobs.current_detail(spark, d_sink, snapshot)) == rows_of(batch_detail)
    # u01 was one-sided after the first load and left the detail once ZEBRA's copy arrived.
    assert seen_u01_alone
    assert rows_of(jobs.current_detail(spark, d_sink)) == rows_of(batch_detail)
    assert rows_of(jobs.current_summary(spark, d_sink)) == rows_of(tp.summary(batch_detail))
    assert rows_of(jobs.current_summary_table(spark, d_sink + "-s")) == rows_of(tp.summary(batch_detail))
    totals = jobs.latest_batch(spark, t_sink)
    rows = a.withColumn(tp.SOURCE, F.lit("IN")).unionByName(b.withColumn(tp.SOURCE, F.lit("ZEBRA")))
    from twinledger.operators import compare

    want = compare.compare_sides(
        rows, tp.GROUP_KEYS, tp.SOURCE, "montant", "IN", "ZEBRA", reports.FEED_TOTAL_NAMES, null_safe=True, missing_as_zero=True
    ).select(*tp.GROUP_KEYS, "in_cnt", "in_mnt", "ze_cnt", "ze_mnt", "gap_cnt", "gap_mnt")
    assert rows_of(totals) == rows_of(want)


def test_validation_stream_matches_batch(spark, scratch_dir):
    f, in_dir, ze_dir, in_parts, ze_parts = _loads(spark, scratch_dir)
    sink, ckpt = os.path.join(scratch_dir, "v"), os.path.join(scratch_dir, "vc")
    for i in range(3):
        _land(in_parts[i], in_dir, f"load{i}")
        _land(ze_parts[i], ze_dir, f"load{i}")
        run_until_drained(jobs.validate_stream(spark, in_dir, ze_dir, f.types, sink, ckpt))
    got = spark.read.parquet(os.path.join(sink, "quarantine")).select(*validation.QUARANTINE_COLUMNS)
    assert rows_of(got) == rows_of(validation.failures(f))


def test_counts_are_added_up_after_the_shuffle(spark):
    """A task that reads many different top-ups does not hold them all."""
    columns = {f.name: F.lit(None).cast(f.dataType) for f in CONFORMED_SCHEMA}
    counts = spark.range(9).select(*[c.alias(name) for name, c in columns.items()], *[F.col("id").alias(c) for c in jobs.COUNT_COLUMNS])
    plan = jobs._summed(counts)._jdf.queryExecution().sparkPlan().toString()
    shuffled = jobs._summed(counts)._jdf.queryExecution().executedPlan().toString()
    assert shuffled.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex("Aggregate")


def test_validation_stream_keeps_only_used_columns(spark, scratch_dir, monkeypatch):
    f, in_dir, ze_dir, in_parts, ze_parts = _loads(spark, scratch_dir)
    _land(in_parts[0], in_dir, "load1")
    _land(ze_parts[0], ze_dir, "load1")
    kept, persist = [], type(f.in_raw).persist
    monkeypatch.setattr(type(f.in_raw), "persist", lambda df, *level: kept.append(set(df.columns)) or persist(df, *level))
    run_until_drained(jobs.validate_stream(spark, in_dir, ze_dir, f.types, f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"))
    assert kept and all(columns == {*tp.IN_USED_COLUMNS, *tp.ZEBRA_USED_COLUMNS, "_feed"} for columns in kept)


def test_burst_alerts_and_watermark(spark, scratch_dir):
    # Made-up ZEBRA traffic: 25 top-ups for one subscriber within one hour, 3 for another.
    base = datetime(2024, 1, 5, 10, 0, 0)
    rows = [(base.replace(minute=i), None, None, None, 100.0, "W", None, "u90", "BASIC", "2024", "01", "20240105") for i in range(25)]
    rows += [(base.replace(minute=i), None, None, None, 100.0, "W", None, "u91", "BASIC", "2024", "01", "20240105") for i in range(3)]
    ze_dir = os.path.join(scratch_dir, "zebra")
    _land(spark.createDataFrame(rows[:10], ZEBRA_FEED_SCHEMA), ze_dir, "a")
    sink, ckpt = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "alerts_ck")
    run_until_drained(jobs.burst_alert_stream(spark, ze_dir, sink, ckpt))
    _land(spark.createDataFrame(rows[10:], ZEBRA_FEED_SCHEMA), ze_dir, "b")
    run_until_drained(jobs.burst_alert_stream(spark, ze_dir, sink, ckpt))
    alerts = [tuple(r) for r in jobs.current_alerts(spark, sink).collect()]
    assert alerts == [("u90", datetime(2024, 1, 5, 10, 0, 0), 25, 2500.0)]

    # Watermarked totals: a day closes two days after the latest day seen; later rows for it are ignored.
    types = types_df(spark)
    in_dir = os.path.join(scratch_dir, "in_w")
    ze_w = os.path.join(scratch_dir, "ze_w")
    wm_sink, wm_ckpt = os.path.join(scratch_dir, "wm"), os.path.join(scratch_dir, "wm_ck")
    early = feeds_of(spark, [("u1", "CA Wave", None, 100, "B", "20240101")], [("u1", "W", 100.0, "B", "20240101")])
    later = feeds_of(spark, [("u2", "CA Wave", None, 100, "B", "20240110")], [("u2", "W", 100.0, "B", "20240110")])
    late = feeds_of(spark, [("u3", "CA Wave", None, 100, "B", "20240101")], [])
    after = feeds_of(spark, [("u4", "CA Wave", None, 100, "B", "20240120")], [])
    for i, batch in enumerate((early, later, late, after)):
        _land(batch.in_raw, in_dir, f"l{i}")
        _land(batch.zebra_raw, ze_w, f"l{i}")
        run_until_drained(jobs.daily_totals_watermark_stream(spark, in_dir, ze_w, types, wm_sink, wm_ckpt))
    closed = {(r.day, r.in_cnt, r.ze_cnt) for r in spark.read.parquet(wm_sink).collect()}
    assert ("20240101", 1, 1) in closed


def test_validation_stream_passes_fit_rows_on(spark, scratch_dir):
    from datetime import date as _date

    def valid_day(d):
        if d is None or len(d) != 8 or not d.isdigit():
            return False
        try:
            _date(int(d[:4]), int(d[4:6]), int(d[6:]))
            return True
        except ValueError:
            return False

    f, in_dir, ze_dir, in_parts, ze_parts = _loads(spark, scratch_dir)
    sink, ckpt = os.path.join(scratch_dir, "v2"), os.path.join(scratch_dir, "v2c")
    for i in range(3):
        _land(in_parts[i], in_dir, f"load{i}")
        _land(ze_parts[i], ze_dir, f"load{i}")
    run_until_drained(jobs.validate_stream(spark, in_dir, ze_dir, f.types, sink, ckpt))
    clean_in = spark.read.parquet(os.path.join(sink, "clean_in")).drop("batch_id").select(*tp.CONFORMED_COLUMNS)
    want = [
        r for r in tp.conform_in(f.in_raw, f.types).collect()
        if r.numero is not None and valid_day(r.day) and r.montant is not None and r.type_recharge is not None
    ]
    assert rows_of(clean_in) == sorted((tuple(r) for r in want), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_streams_over_partition_folders_end_as_batch(spark, scratch_dir):
    # Made-up feeds, with a day that folder names must escape.
    odd = [("u30", "CA Wave", None, 100, "B", "2024/1+1 %"), ("u31", "CA Wave", None, 100, "B", "20240103")]
    f = feeds_of(spark, GOLDEN_IN + odd, GOLDEN_ZEBRA)
    in_dir, ze_dir = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "zebra")
    sink, ckpt = os.path.join(scratch_dir, "d"), os.path.join(scratch_dir, "dc")
    for early in (True, False):
        for raw, folder in ((f.in_raw, in_dir), (f.zebra_raw, ze_dir)):
            load = raw.where(F.coalesce(F.col("msisdn") < "u10", F.lit(False)) == early)
            load.write.mode("append").partitionBy("year", "month", "day").parquet(folder)
        run_until_drained(jobs.detail_stream(spark, in_dir, ze_dir, f.types, sink, ckpt))
    assert rows_of(jobs.current_detail(spark, sink)) == rows_of(tp.detail(*tp.conformed_sides(f)))


def test_nan_amounts_stay_in_batch_and_streaming_totals(spark, scratch_dir):
    f = feeds_of(spark, [("u1", "CA Wave", None, 100, "B", "20240101")], [("u1", "W", float("nan"), "B", "20240101"), ("u2", "W", 5.0, "B", "20240101")])
    folder = write_data_dir(spark, os.path.join(scratch_dir, "data"), f)
    for totals in (reports.feed_totals_by_day_type, jobs.stream_feed_totals):
        row = totals(spark, folder).collect()[0]
        assert (row.in_mnt, row.ze_cnt) == (100.0, 2) and math.isnan(row.ze_mnt) and math.isnan(row.gap_mnt)
    assert {r.ze_mnt for r in tp.summary(tp.detail(*tp.conformed_sides(f))).collect()} == {0.0}
