"""Scans, sinks and publishing jobs on small made-up feeds."""

from __future__ import annotations

import os

import pytest
from fixtures import GOLDEN_IN, GOLDEN_ZEBRA, feeds_of, rows_of, write_data_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.readwriter import DataFrameWriter

from twinledger.operators import diff
from twinledger.plans import loads, publish
from twinledger.plans import topup as tp
from twinledger.sources import feeds, sinks
from twinledger.sources.schemas import IN_FEED_SCHEMA, SUMMARY_SCHEMA, ZEBRA_FEED_SCHEMA


def _nullif_partitions(rows, cols):
    idx = [cols.index(c) for c in ("year", "month", "day")]
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] == "":
                r[i] = None
        out.append(tuple(r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_declared_schema_nulls_missing_columns_and_rejects_other_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in_topups.parquet")
    spark.createDataFrame([("u1", 5)], "msisdn string, montant bigint").write.parquet(path)
    df = feeds.read_in_feed(spark, scratch_dir)
    assert df.schema == IN_FEED_SCHEMA
    row = df.collect()[0]
    assert row.msisdn == "u1" and row.montant == 5 and row.day is None
    bad = os.path.join(scratch_dir, "bad", "in_topups.parquet")
    spark.createDataFrame([("u1", 5.5)], "msisdn string, montant double").write.parquet(bad)
    with pytest.raises(Exception):
        feeds.read_in_feed(spark, os.path.dirname(bad)).collect()
    zbad = os.path.join(scratch_dir, "zbad", "zebra_topups.parquet")
    spark.createDataFrame([("u1", 5)], "msisdn string, montant_recharge bigint").write.parquet(zbad)
    with pytest.raises(Exception):
        feeds.read_zebra_feed(spark, os.path.dirname(zbad)).collect()


def test_partition_folders_stay_text(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tree")
    rows = [("u1", "2024", "01", "20240105"), ("u2", "2025", "1", "20250107"), ("u3", "", None, "")]
    spark.createDataFrame(rows, "msisdn string, year string, month string, day string").write.partitionBy(
        "year", "month", "day"
    ).parquet(root)
    got = {(r.msisdn, r.year, r.month, r.day) for r in feeds.read_partitioned(spark, root, IN_FEED_SCHEMA).collect()}
    assert got == {("u1", "2024", "01", "20240105"), ("u2", "2025", "1", "20250107"), ("u3", None, None, None)}


def test_previous_month_reads_stored_partitions_as_integers(spark, scratch_dir):
    rows = [("a", "2025", "1", "20250131"), ("b", "2025", "01", "20241231"), ("c", "2025", "2", "20250201"),
            ("d", None, "1", "20250105"), ("e", "2024", "12", "20241201"), ("f", "x", "1", "20250105")]
    df = spark.createDataFrame(rows, "msisdn string, year string, month string, day string")
    df.write.parquet(f"{scratch_dir}/files/in_topups.parquet")
    df.write.partitionBy("year", "month", "day").parquet(f"{scratch_dir}/folders/in_topups.parquet")
    for layout in ("files", "folders"):
        for run_date, want in {"20250214": {"a", "b"}, "20250103": {"e"}, "20230103": set()}.items():
            got = publish.scan_previous_month(spark, f"{scratch_dir}/{layout}", run_date)
            assert {r.msisdn for r in got.collect()} == want and got.columns == IN_FEED_SCHEMA.fieldNames()


def test_previous_month_opens_no_other_months_files(spark, scratch_dir):
    root = f"{scratch_dir}/in_topups.parquet"
    spark.createDataFrame([("a", "2025", "01", "20250131")], "msisdn string, year string, month string, day string").write.partitionBy(
        "year", "month", "day"
    ).parquet(root)
    other = os.path.join(root, "year=2025", "month=02", "day=20250201")
    os.makedirs(other)
    with open(os.path.join(other, "part-0.parquet"), "w") as broken:
        broken.write("made up for the test: a file that fails to open as Parquet")
    assert [r.msisdn for r in publish.scan_previous_month(spark, scratch_dir, "20250201").collect()] == ["a"]


def test_empty_and_one_sided_feeds(spark):
    empty = feeds_of(spark, [], [])
    a, b = tp.conformed_sides(empty)
    assert tp.detail(a, b).count() == 0 and tp.summary(tp.detail(a, b)).count() == 0
    got = [(x.name, x.dataType) for x in tp.summary(tp.detail(a, b)).schema.fields]
    assert got == [(x.name, x.dataType) for x in SUMMARY_SCHEMA.fields]
    only_in = feeds_of(spark, GOLDEN_IN, [])
    a, b = tp.conformed_sides(only_in)
    d = tp.detail(a, b)
    assert d.count() == a.distinct().count()
    s = tp.summary(d)
    assert s.where((F.col("ecart_cnt") != 0) | (F.col("ecart_mnt") != 0)).count() == 0


def test_run_date_is_checked_before_any_write(spark, scratch_dir):
    f = feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA)
    targets = publish.Targets(os.path.join(scratch_dir, "pub"), "t_detail_bad", "t_summary_bad")
    for bad in (None, "2024", "2024ab01", "20241301"):
        with pytest.raises(ValueError):
            publish.run_reconciliation(spark, f, bad, targets)
    assert not os.path.exists(os.path.join(scratch_dir, "pub"))


def test_whole_run_publishes_tables_and_report(spark, scratch_dir):
    f = feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA)
    targets = publish.Targets(os.path.join(scratch_dir, "pub"), "t_detail_run", "t_summary_run").resolved()
    summary = publish.run_reconciliation(spark, f, "20240215", targets)
    a, b = tp.conformed_sides(f)
    detail = tp.detail(a, b)
    assert rows_of(summary) == rows_of(tp.summary(detail))
    table = spark.table("t_detail_run")
    assert table.columns == tp.DETAIL_COLUMNS
    assert rows_of(table) == _nullif_partitions(rows_of(detail), tp.DETAIL_COLUMNS)
    report_dir = targets.report_location("202402")
    files = [p for p in os.listdir(report_dir) if p.endswith(".csv")]
    assert len(files) == 1
    lines = open(os.path.join(report_dir, files[0]), encoding="utf-8").read().splitlines()
    assert lines[0].split(",") == tp.SUMMARY_COLUMNS and len(lines) == 11
    back = sinks.read_report(spark, report_dir, SUMMARY_SCHEMA)
    assert [tuple(r) for r in back.collect()][2:] == [tuple(r) for r in summary.collect()][2:]

    # Rerunning on fewer days replaces the whole table, even in dynamic overwrite mode.
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        fewer = feeds_of(spark, [r for r in GOLDEN_IN if r[5] == "20240101"], [r for r in GOLDEN_ZEBRA if r[4] == "20240101"])
        publish.run_reconciliation(spark, fewer, "20240216", targets)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert {r.day for r in spark.table("t_detail_run").collect()} == {"20240101"}


def test_resume_after_stop_equals_one_run(spark, scratch_dir):
    f = feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA)
    once = publish.Targets(os.path.join(scratch_dir, "once"), "t_detail_once", "t_summary_once").resolved()
    publish.run_reconciliation(spark, f, "20240215", once)
    for stop in ("stage_detail", "publish_detail", "stage_summary", "publish_summary"):
        t = publish.Targets(os.path.join(scratch_dir, f"stop_{stop}"), f"t_d_{stop}", f"t_s_{stop}").resolved()
        publish.run_reconciliation(spark, f, "20240215", t, stop_after=stop)
        publish.run_reconciliation(spark, f, "20240215", t)
        publish.run_reconciliation(spark, f, "20240215", t)
        assert rows_of(spark.table(t.detail_table)) == rows_of(spark.table("t_detail_once"))
        assert rows_of(spark.table(t.summary_table)) == rows_of(spark.table("t_summary_once"))


def test_a_rerun_publishes_over_another_run(spark, scratch_dir):
    first = feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA)
    second = feeds_of(spark, GOLDEN_IN[:1], [])
    t = publish.Targets(os.path.join(scratch_dir, "aba"), "t_detail_aba", "t_summary_aba").resolved()
    publish.run_reconciliation(spark, first, "20240215", t)
    want = rows_of(spark.table(t.detail_table)), rows_of(spark.table(t.summary_table))
    publish.run_reconciliation(spark, second, "20240215", t)
    assert rows_of(spark.table(t.detail_table)) != want[0]
    publish.run_reconciliation(spark, first, "20240215", t)
    assert (rows_of(spark.table(t.detail_table)), rows_of(spark.table(t.summary_table))) == want
    other = publish.Targets(t.root, "t_detail_other", "t_summary_other").resolved()
    publish.run_reconciliation(spark, first, "20240215", other)
    assert rows_of(spark.table("t_detail_other")) == want[0]


def test_period_rerun_replaces_only_that_month(spark, scratch_dir):
    f = feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA)
    t = publish.Targets(os.path.join(scratch_dir, "period"), "t_detail_p", "t_summary_p").resolved()
    publish.run_reconciliation(spark, f, "20240215", t)
    before_feb = {tuple(r) for r in spark.table(t.detail_table).where("month = '02'").collect()}
    # Made-up correction: ZEBRA now has u18's amount and u08's amount right, and u10 arrives.
    fixed_ze = [r for r in GOLDEN_ZEBRA if r[0] not in ("u18", "u08", "u16", "u17")] + [
        ("u18", "V", None, "BASIC", "20240102"),
        ("u08", "W", 1000.0, "BASIC", "20240101"),
        ("u10", "V", 700.0, "BASIC", "20240101"),
        ("u16", "C", 1000.0, "PREPAID-BASIC", "20240102"),
    ]
    fixed_in = [r for r in GOLDEN_IN if r[0] != "u16"] + [("u16", "Ca Cartes", "Other", 1000, "BASIC", "20240102")]
    g = feeds_of(spark, fixed_in, fixed_ze)
    out = publish.run_period(spark, g, "202401", t)
    a, b = tp.conformed_sides(g)
    full = tp.summary(tp.detail(a, b))
    assert rows_of(out) == rows_of(full.where(F.col("day").startswith("202401")))
    days = {r.day for r in spark.table(t.detail_table).where("month = '01'").collect()}
    assert "20240102" not in days
    assert {tuple(r) for r in spark.table(t.detail_table).where("month = '02'").collect()} == before_feb
    with pytest.raises(ValueError):
        publish.run_period(spark, g, "2024-1", t)


def test_incremental_loads_end_as_a_full_run(spark, scratch_dir):
    in_list = [r for r in GOLDEN_IN]
    ze_list = [r for r in GOLDEN_ZEBRA]
    f = feeds_of(spark, in_list, ze_list)
    # Made-up late load: one ZEBRA row stored in February for a January day.
    late = spark.createDataFrame(
        [(None, None, None, None, 1000.0, "W", None, "u08", "BASIC", "2024", "02", "20240101")], ZEBRA_FEED_SCHEMA
    )
    f = tp.Feeds(f.in_raw, f.zebra_raw.unionByName(late), f.types)
    t = publish.Targets(os.path.join(scratch_dir, "incr"), "t_detail_i", "t_summary_i").resolved()
    final = loads.run_incremental(spark, f, t)
    a, b = tp.conformed_sides(f)
    detail = tp.detail(a, b)
    assert rows_of(final) == _nullif_partitions(rows_of(detail), tp.DETAIL_COLUMNS)
    summary = tp.summary_unordered(detail)
    assert rows_of(spark.table(t.summary_table)) == _nullif_partitions(rows_of(summary), tp.SUMMARY_COLUMNS)


def test_query_functions_read_a_data_folder(spark, scratch_dir):
    folder = write_data_dir(spark, os.path.join(scratch_dir, "data"), feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA))
    s = publish.reconcile_topups(spark, folder, "20240215")
    assert s.count() == 10
    assert publish.write_unpartitioned_summary(spark, folder).count() == 10
    # January loads: every row but the February one and the two without a day.
    january = feeds_of(
        spark, [r for r in GOLDEN_IN if r[5] and r[5] < "20240201"], [r for r in GOLDEN_ZEBRA if r[4] and r[4] < "20240201"]
    )
    a, b = tp.conformed_sides(january)
    assert rows_of(publish.reconcile_previous_month(spark, folder, "20240201")) == rows_of(tp.summary(tp.detail(a, b)))
    assert isinstance(s.schema, T.StructType)


def test_input_fingerprint_changes_when_a_file_arrives(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    spark.createDataFrame([("u1", 5)], "msisdn string, montant bigint").write.parquet(os.path.join(folder, "a"))
    before = publish.input_fingerprint(spark, (folder,))
    assert before == publish.input_fingerprint(spark, (folder,))
    spark.createDataFrame([("u2", 6)], "msisdn string, montant bigint").write.parquet(os.path.join(folder, "b"))
    assert publish.input_fingerprint(spark, (folder,)) != before


def test_incremental_loads_empty_days_that_become_matched(spark, scratch_dir):
    # Made-up loads: January brings two IN-only top-ups, one on a normal day and one on the
    # malformed day '5'; February's late ZEBRA rows match both, so both days must end empty.
    in_rows = [
        (None, None, None, None, "CA Wave", 100, None, "B", None, None, None, None, None, None, None, None, "2024", "01", "20240105"),
        (None, None, None, None, "CA Wave", 200, None, "B", None, None, None, None, None, None, None, None, "2024", "01", "5"),
        (None, None, None, None, "CA Wave", 300, None, "B", None, None, None, None, None, None, None, None, "2024", "01", "20240106"),
    ]
    in_rows = [("u1",) + r[1:] for r in in_rows]
    ze_rows = [
        (None, None, None, None, 100.0, "W", None, "u1", "B", "2024", "02", "20240105"),
        (None, None, None, None, 200.0, "W", None, "u1", "B", "2024", "02", "5"),
    ]
    from twinledger.sources.schemas import IN_FEED_SCHEMA as IN_S
    from fixtures import types_df

    f = tp.Feeds(spark.createDataFrame(in_rows, IN_S), spark.createDataFrame(ze_rows, ZEBRA_FEED_SCHEMA), types_df(spark))
    t = publish.Targets(os.path.join(scratch_dir, "incr2"), "t_detail_i2", "t_summary_i2").resolved()
    final = loads.run_incremental(spark, f, t)
    assert [(r.montant, r.day) for r in final.collect()] == [(300.0, "20240106")]
    assert {r.day for r in spark.table(t.summary_table).collect()} == {"20240106"}


def test_report_rerun_replaces_its_month_and_keeps_others(spark, scratch_dir):
    folder = write_data_dir(spark, os.path.join(scratch_dir, "data"), feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA))
    t = publish.Targets(os.path.join(scratch_dir, "reports"), "t_d_rep", "t_s_rep").resolved()
    first = [tuple(r) for r in publish.export_period_report(spark, folder, "20240215", t).collect()]
    publish.export_period_report(spark, folder, "20240315", t)
    again = publish.export_period_report(spark, folder, "20240220", t)
    assert sorted(os.listdir(t.report_root)) == ["report_202402", "report_202403"]
    csvs = [p for p in os.listdir(t.report_location("202402")) if p.endswith(".csv")]
    assert len(csvs) == 1
    assert [tuple(r) for r in again.collect()] == first
    with pytest.raises(ValueError):
        publish.export_period_report(spark, folder, "2024", t)


def test_only_arrived_loads_are_taken_in_and_a_load_can_be_replaced(spark, scratch_dir):
    f = feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA)
    t = publish.Targets(os.path.join(scratch_dir, "again"), "t_detail_a", "t_summary_a").resolved()
    book = loads.LoadBook(spark, t.root)

    def same_as_full_run(f):
        detail = tp.detail(*tp.conformed_sides(f))
        assert rows_of(spark.table(t.detail_table)) == _nullif_partitions(rows_of(detail), tp.DETAIL_COLUMNS)
        summary = tp.summary_unordered(detail)
        assert rows_of(spark.table(t.summary_table)) == _nullif_partitions(rows_of(summary), tp.SUMMARY_COLUMNS)

    # Made-up first delivery: January's IN load lost its amounts, and the undated ZEBRA rows are still missing.
    january = loads.load_key() == "202401"
    wrong = f.in_raw.withColumn("montant", F.when(~january, F.col("montant")))
    first = tp.Feeds(wrong, f.zebra_raw.where(loads.load_key() != loads.UNDATED), f.types)
    loads.run_incremental(spark, first, t)
    same_as_full_run(first)
    before = book.record()

    loads.run_incremental(spark, tp.Feeds(wrong, f.zebra_raw, f.types), t)
    after = book.record()
    assert {load for load in after if after[load] != before.get(load)} == {(tp.ZEBRA_SIDE, loads.UNDATED)}

    for _ in range(2):
        loads.redeliver(spark, f, t, tp.IN_SIDE, "202401")
        same_as_full_run(f)

    # The load is taken back altogether: it comes again without rows.
    rest = tp.Feeds(f.in_raw.where(~january), f.zebra_raw, f.types)
    loads.redeliver(spark, rest, t, tp.IN_SIDE, "202401")
    same_as_full_run(rest)


def test_loads_are_counted_once_and_summed_once_for_each_step(spark, scratch_dir, monkeypatch):
    f = feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA)
    t = publish.Targets(os.path.join(scratch_dir, "once"), "t_detail_once", "t_summary_once").resolved()
    counted, replaced, sizes, replace = [], [], loads.load_sizes, loads.replace_days
    monkeypatch.setattr(loads, "load_sizes", lambda f: counted.append(f) or sizes(f))
    monkeypatch.setattr(loads, "replace_days", lambda spark, fresh, *rest: replaced.append(fresh) or replace(spark, fresh, *rest))
    loads.run_incremental(spark, f, t)
    assert len(counted) == 1 and len(replaced) > 2
    assert not any("Aggregate" in rows._jdf.queryExecution().optimizedPlan().toString() for rows in replaced)


def test_loads_taken_in_together_share_one_pass_and_each_step_is_published(spark, scratch_dir, monkeypatch):
    f = feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA)
    # Made-up late rows: one without an amount that comes twice, and the counterparts of two January top-ups.
    late = [(None, None, None, None, None, "W", None, "u91", "BASIC", "2024", "03", "20240101")] * 2
    late += [(None, None, None, None, 5.0, "W", None, n, "BASIC", "2024", "04", "20240102") for n in ("u92", None)]
    early = [(n, None, None, None, "CA Wave", 5, None, "BASIC", *[None] * 8, "2024", "01", "20240102") for n in ("u92", None)]
    f = tp.Feeds(f.in_raw.unionByName(spark.createDataFrame(early, IN_FEED_SCHEMA)), f.zebra_raw.unionByName(spark.createDataFrame(late, ZEBRA_FEED_SCHEMA)), f.types)
    t = publish.Targets(os.path.join(scratch_dir, "steps"), "t_detail_steps", "t_summary_steps").resolved()
    grouped, published, group, note = [], [], tp.grouped, loads.LoadBook.note

    def noted(book, deliveries, *rest):
        published.append((set(deliveries), rows_of(spark.table(t.detail_table)), rows_of(spark.table(t.summary_table))))
        note(book, deliveries, *rest)

    monkeypatch.setattr(tp, "grouped", lambda rows, keys: grouped.append(keys) or group(rows, keys))
    monkeypatch.setattr(loads.LoadBook, "note", noted)
    loads.run_incremental(spark, f, t)
    assert len(published) > 3 and grouped.count(tp.MATCH_COLUMNS) == 1

    arrived = set()
    for taken, detail_rows, summary_rows in published:
        arrived |= taken
        so_far = [raw.where(loads.load_key().isin([load for owner, load in arrived if owner == side])) for side, raw in ((tp.IN_SIDE, f.in_raw), (tp.ZEBRA_SIDE, f.zebra_raw))]
        detail = tp.detail(*tp.conformed_sides(tp.Feeds(*so_far, f.types)))
        assert detail_rows == _nullif_partitions(rows_of(detail), tp.DETAIL_COLUMNS)
        assert summary_rows == _nullif_partitions(rows_of(tp.summary_unordered(detail)), tp.SUMMARY_COLUMNS)


def test_steps_are_joined_until_a_load_is_replaced():
    a, b, c = [("IN", "202401")], [("IN", "202402")], [("IN", "202403")]
    assert loads.joint_steps([a, b, c], {}) == [[a, b, c]]
    assert loads.joint_steps([a, b, c], {b[0]: "earlier"}) == [[a], [b, c]]
    assert loads.joint_steps([a, b, a], {}) == [[a, b], [a]]


def test_a_delivery_is_stored_with_one_shuffle_and_keeps_every_copy(spark, scratch_dir, monkeypatch):
    f = feeds_of(spark, GOLDEN_IN * 2, GOLDEN_ZEBRA * 3)
    book, plans, write = loads.LoadBook(spark, scratch_dir), [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda w, *to: plans.append(w._df._jdf.queryExecution().executedPlan().toString()) or write(w, *to))
    names = book.add(f, loads.load_sizes(f))
    assert [plan.count("Exchange") for plan in plans] == [1]
    copies = [diff.LEFT_COPIES, diff.RIGHT_COPIES]
    stored = book.counts(names.values()).groupBy(*tp.MATCH_COLUMNS).agg(*[F.sum(c).alias(c) for c in copies])
    assert rows_of(stored) == rows_of(tp.copy_counts(*tp.conformed_sides(f)).select(*tp.MATCH_COLUMNS, *copies))


def test_one_step_stages_its_rows_without_a_further_shuffle(spark, scratch_dir, monkeypatch):
    f = feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA)
    book = loads.LoadBook(spark, scratch_dir)
    names = book.add(f, loads.load_sizes(f))
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda w, *to: plans.append(w._df._jdf.queryExecution().executedPlan().toString()) or write(w, *to))
    parts = sorted(set().union(*book.days(names.values()).values()))
    staged = [book.one_sided(dict.fromkeys(names.values(), 1), parts, f"{scratch_dir}/staged-{by_day}", by_day) for by_day in (False, True)]
    assert [plan.count(" Exchange") for plan in plans] == [1, 2]
    assert rows_of(staged[0]) == rows_of(staged[1]) and staged[0].count() == tp.detail(*tp.conformed_sides(f)).count()
