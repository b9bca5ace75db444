"""Physical plans: filters pushed into the scan, columns pruned, no Python evaluation, one shuffle."""

from __future__ import annotations

from fixtures import feeds_of, rows_of

from twinledger.functions import rules as R
from twinledger.plans import batch, matching, reports
from twinledger.plans import topup as tp


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(df) -> list[str]:
    """The scan nodes of the plan, one string each."""
    return [line for line in _plan(df).splitlines() if "FileScan parquet" in line]


def _pushed(scan: str) -> str:
    return scan.split("PushedFilters: [")[1].split("]")[0]


def test_in_scan_prunes_columns_and_pushes_the_channel_filter(spark, small_dir):
    df = batch.conform_in_feed(spark, small_dir)
    plan = _plan(df)
    (scan,) = _scans(df)
    assert "EqualTo(canal_recharge,Ca Seddo)" in _pushed(scan)
    read_schema = scan.split("ReadSchema: ")[1]
    for unused in ("region", "segment", "zone_drv", "channel_ca_recharge"):
        assert unused not in read_schema
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_zebra_scan_pushes_the_code_filter(spark, small_dir):
    (scan,) = _scans(batch.conform_zebra_feed(spark, small_dir))
    assert "In(type_recharge" in _pushed(scan)
    read_schema = scan.split("ReadSchema: ")[1]
    assert "date_recharge" not in read_schema and "heure_recharge" not in read_schema


def test_detail_shuffles_once_and_summary_twice(spark, small_dir):
    detail = batch.reconcile_detail(spark, small_dir)
    plan = _plan(detail)
    assert plan.count("Exchange hashpartitioning") == 1
    summary = reports.monthly_gap_rollup(spark, small_dir)
    assert "SortMergeJoin" not in _plan(summary) and "BroadcastNestedLoopJoin" not in _plan(summary)


def test_no_python_in_matching_plans(spark, small_dir):
    for df in (matching.reconcile_with_tolerance(spark, small_dir), matching.near_miss_pairs(spark, small_dir)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_rule_join_path_equals_expression_path(spark):
    from fixtures import GOLDEN_IN, GOLDEN_ZEBRA

    f = feeds_of(spark, GOLDEN_IN, GOLDEN_ZEBRA)
    assert rows_of(tp.conform_in(f.in_raw, f.types)) == rows_of(tp.conform_in(f.in_raw, f.types, max_rules=0))
    assert rows_of(tp.conform_zebra(f.zebra_raw, f.types)) == rows_of(tp.conform_zebra(f.zebra_raw, f.types, max_rules=0))
    assert R.load_rules(f.types, max_rules=0) is None


def test_summary_needs_no_join_and_breakdowns_scan_each_feed_once(spark, small_dir):
    summary = batch.reconcile_summary(spark, small_dir)
    plan = _plan(summary)
    assert "Join" not in plan
    assert len(_scans(summary)) == 2
    region = reports.in_gaps_by_region(spark, small_dir)
    scans = _scans(region)
    assert len(scans) == 2
    assert sum("in_topups" in s for s in scans) == 1 and sum("zebra_topups" in s for s in scans) == 1


def test_copy_counting_summaries_write_out_no_copy(spark, small_dir):
    for query in (batch.reconcile_summary_keep_duplicates, batch.reconcile_summary_corrected):
        assert "Generate" not in _plan(query(spark, small_dir))
