"""Publishing jobs: the whole reconciliation run, period reruns and resumable runs.

A run stages its detail once as a plain Parquet dataset in the shared
folder (a lineage cut that also keeps empty-string keys intact), then
derives the summary from that staged copy, then publishes.  Nothing is
evaluated twice, and a lost executor only recomputes the current step.

Published tables are partitioned by ``year, month, day``; empty-string or
null partition values read back as null, as for any partitioned table.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.text import strict_date
from twinledger.operators import compare
from twinledger.plans import topup as tp
from twinledger.sources import feeds, sinks
from twinledger.sources.schemas import DETAIL_SCHEMA, IN_FEED_SCHEMA, SUMMARY_SCHEMA, ZEBRA_FEED_SCHEMA
from twinledger.sources.workspace import new_run_dir, unique_table_name

PARTITION_COLUMNS = ["year", "month", "day"]
STEPS = ("stage_detail", "publish_detail", "stage_summary", "publish_summary", "export_report")


@dataclass(frozen=True)
class Targets:
    """Where a run publishes: two catalog tables, their locations and the report folder."""

    root: str
    detail_table: str = "topup_reconciliation_detail"
    summary_table: str = "topup_reconciliation_summary"
    detail_location: str = field(default="")
    summary_location: str = field(default="")
    report_root: str = field(default="")

    def resolved(self) -> "Targets":
        return Targets(
            self.root,
            self.detail_table,
            self.summary_table,
            self.detail_location or f"{self.root}/tables/detail",
            self.summary_location or f"{self.root}/tables/summary",
            self.report_root or f"{self.root}/reports",
        )

    def report_location(self, month: str) -> str:
        return f"{self.resolved().report_root}/report_{month}"


def fresh_targets(spark: SparkSession, name: str) -> Targets:
    """Targets in a new folder under the shared folder, with table names no other run uses."""
    root = new_run_dir(spark, name)
    return Targets(
        root,
        detail_table=unique_table_name("topup_reconciliation_detail"),
        summary_table=unique_table_name("topup_reconciliation_summary"),
    ).resolved()


def validate_period(period: str) -> tuple[str, str]:
    """A period is ``yyyyMM`` with a month 01-12; returns (year, month) text."""
    if not isinstance(period, str) or len(period) != 6 or not period.isascii() or not period.isdigit():
        raise ValueError(f"period must be yyyyMM, got {period!r}")
    if not 1 <= int(period[4:]) <= 12:
        raise ValueError(f"period has no valid month: {period!r}")
    return period[:4], period[4:]


# -- run state ----------------------------------------------------------------------------------


def input_fingerprint(spark: SparkSession, locations: tuple[str, ...]) -> str:
    """A fingerprint of the files under ``locations``: their count and an order-free
    checksum of (path, size, modification time), computed by a Spark job over the
    file listing; file contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(locations))
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
    ).collect()[0]
    return f"{row['n']}:{row['h']}"


def _run_key(spark: SparkSession, f: tp.Feeds, run_date: str) -> str:
    """Identifies a run by its run date and its inputs: the fingerprint of the files it reads,
    or, for feeds built in memory, the plans of the three inputs."""
    if f.locations:
        inputs = "|".join(f.locations) + "#" + input_fingerprint(spark, f.locations)
    else:
        inputs = "|".join(df.semanticHash().__str__() for df in (f.in_raw, f.zebra_raw, f.types))
    return hashlib.sha256(f"{run_date}\n{inputs}".encode("utf-8")).hexdigest()[:20]


class RunState:
    """Completion markers of a run's steps, written as tiny datasets in the shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _marker(self, step: str) -> str:
        return f"{self.folder}/done/{step}"

    def done(self, step: str) -> bool:
        return sinks.path_exists(self.spark, self._marker(step))

    def mark(self, step: str) -> None:
        self.spark.createDataFrame([(step,)], "step string").coalesce(1).write.mode("overwrite").json(self._marker(step))

    def staged(self, name: str) -> str:
        return f"{self.folder}/staged/{name}"


def _ordered_summary(df: DataFrame) -> DataFrame:
    return compare.order_nulls_first(df, tp.GROUP_KEYS)


def run_reconciliation(
    spark: SparkSession, f: tp.Feeds, run_date: str, targets: Targets, stop_after: str | None = None
) -> DataFrame:
    """Reconcile all history of both feeds, publish both tables and the month's report.

    ``run_date`` (text starting ``yyyyMM``) only names the report; it is
    checked before anything is written.  What an earlier run with the same run date and
    input files has staged is used again, and every publication is a full
    overwrite, so a rerun or a restarted run ends exactly as a first one.  ``stop_after`` ends the run
    after the named step (staging without publishing, for instance).
    Returns the summary in report order.
    """
    month = feeds.validate_run_date(run_date)
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}; steps are {STEPS}")
    t = targets.resolved()
    state = RunState(spark, f"{t.root}/runs/{_run_key(spark, f, run_date)}")
    detail_path, summary_path = state.staged("detail"), state.staged("summary")

    def step(name: str, action) -> bool:
        # Staged results follow from the inputs alone and serve again; the targets may have
        # been overwritten by another run meanwhile, so they are always published anew.
        if not (name.startswith("stage_") and state.done(name)):
            action()
            state.mark(name)
        return stop_after == name

    def stage_detail() -> None:
        a, b = tp.conformed_sides(f)
        tp.detail(a, b).write.mode("overwrite").parquet(detail_path)

    def publish_detail() -> None:
        staged = spark.read.schema(DETAIL_SCHEMA).parquet(detail_path)
        sinks.write_partitioned_table(staged, t.detail_table, t.detail_location, PARTITION_COLUMNS)

    def stage_summary() -> None:
        staged = spark.read.schema(DETAIL_SCHEMA).parquet(detail_path)
        tp.summary_unordered(staged).write.mode("overwrite").parquet(summary_path)

    def publish_summary() -> None:
        staged = spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path)
        sinks.write_partitioned_table(staged, t.summary_table, t.summary_location, PARTITION_COLUMNS)

    def export() -> None:
        staged = spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path)
        sinks.export_report(staged, t.report_location(month), tp.GROUP_KEYS)

    for name, action in zip(STEPS, (stage_detail, publish_detail, stage_summary, publish_summary, export)):
        if step(name, action):
            break
    return _ordered_summary(spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path)) if state.done("stage_summary") else None


def run_period(spark: SparkSession, f: tp.Feeds, period: str, targets: Targets) -> DataFrame:
    """Reconcile one month (rows whose ``day`` starts with ``period``) and replace only that month.

    Since ``day`` is part of every key, reconciling the month alone gives
    exactly the month's share of a full run.  Both tables' partitions
    ``year=yyyy/month=MM`` are cleared and rewritten, so a day that now has
    no discrepancy ends empty; other months are untouched.  Returns the
    month's summary in report order.
    """
    year, month = validate_period(period)
    t = targets.resolved()
    sinks.create_partitioned_table(spark, t.detail_table, t.detail_location, DETAIL_SCHEMA, PARTITION_COLUMNS)
    sinks.create_partitioned_table(spark, t.summary_table, t.summary_location, SUMMARY_SCHEMA, PARTITION_COLUMNS)
    in_month = F.col("day").startswith(period)
    month_feeds = tp.Feeds(f.in_raw.where(in_month), f.zebra_raw.where(in_month), f.types, f.locations)
    run_dir = new_run_dir(spark, f"period-{period}")
    a, b = tp.conformed_sides(month_feeds)
    tp.detail(a, b).write.mode("overwrite").parquet(f"{run_dir}/detail")
    detail = spark.read.schema(DETAIL_SCHEMA).parquet(f"{run_dir}/detail")
    tp.summary_unordered(detail).write.mode("overwrite").parquet(f"{run_dir}/summary")
    summary = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{run_dir}/summary")
    static = {"year": year, "month": month}
    sinks.replace_partitions(spark, detail.select(*[c for c in tp.DETAIL_COLUMNS if c not in ("year", "month")]), t.detail_table, static, ["day"])
    sinks.replace_partitions(spark, summary.select(*[c for c in tp.SUMMARY_COLUMNS if c not in ("year", "month")]), t.summary_table, static, ["day"])
    return _ordered_summary(summary)


# -- queries over a data folder -----------------------------------------------------------------


def default_run_date(f: tp.Feeds) -> str:
    """The day after the latest valid top-up day of the IN feed, as ``yyyyMMdd``: a run the
    morning after the data ends, whose previous month is the last month on record."""
    latest = f.in_raw.select(F.max(strict_date("day")).alias("d")).collect()[0]["d"]
    if latest is None:
        raise ValueError("the IN feed has no valid day; pass run_date")
    return (latest + timedelta(days=1)).strftime("%Y%m%d")


def reconcile_topups(spark: SparkSession, data_dir: str, run_date: str | None = None, targets: Targets | None = None) -> DataFrame:
    """The whole run: read both feeds, publish detail and summary tables and the month's report,
    and return the summary in report order."""
    f = tp.read_feeds(spark, data_dir)
    if run_date is None:
        run_date = default_run_date(f)
    feeds.validate_run_date(run_date)
    return run_reconciliation(spark, f, run_date, targets or fresh_targets(spark, "reconcile-topups"))


def reconcile_topups_resume(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """A run stopped after publishing the detail, then restarted: returns the detail table after the restart.

    The restart skips the completed steps and ends with the same tables and
    report as one uninterrupted run.
    """
    f = tp.read_feeds(spark, data_dir)
    if run_date is None:
        run_date = default_run_date(f)
    targets = fresh_targets(spark, "reconcile-resume")
    run_reconciliation(spark, f, run_date, targets, stop_after="publish_detail")
    run_reconciliation(spark, f, run_date, targets)
    return spark.table(targets.detail_table)


def write_detail_table(spark: SparkSession, data_dir: str, targets: Targets | None = None) -> DataFrame:
    """Publish the detail as an external table partitioned by year, month, day; return it as read back."""
    t = (targets or fresh_targets(spark, "detail-table")).resolved()
    a, b = tp.conformed_sides(tp.read_feeds(spark, data_dir))
    sinks.write_partitioned_table(tp.detail(a, b), t.detail_table, t.detail_location, PARTITION_COLUMNS)
    return spark.table(t.detail_table)


def _staged_summary(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    a, b = tp.conformed_sides(tp.read_feeds(spark, data_dir))
    tp.summary_unordered(tp.detail(a, b)).write.mode("overwrite").parquet(f"{folder}/staged-summary")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{folder}/staged-summary")


def write_summary_table(spark: SparkSession, data_dir: str, targets: Targets | None = None) -> DataFrame:
    """Publish the summary as an external table partitioned by year, month, day; return it as read back."""
    t = (targets or fresh_targets(spark, "summary-table")).resolved()
    summary = _staged_summary(spark, data_dir, t.root)
    sinks.write_partitioned_table(summary, t.summary_table, t.summary_location, PARTITION_COLUMNS)
    return spark.table(t.summary_table)


def write_unpartitioned_summary(spark: SparkSession, data_dir: str, targets: Targets | None = None) -> DataFrame:
    """Publish the summary as an unpartitioned external table (full overwrite); return it as read back."""
    t = (targets or fresh_targets(spark, "summary-flat")).resolved()
    summary = _staged_summary(spark, data_dir, t.root)
    sinks.write_table(summary, t.summary_table, t.summary_location)
    return spark.table(t.summary_table)


def export_period_report(spark: SparkSession, data_dir: str, run_date: str | None = None, targets: Targets | None = None) -> DataFrame:
    """Export the summary (all history) in report order with a header row, at a location named
    by the run month; return the report as read back."""
    f = tp.read_feeds(spark, data_dir)
    if run_date is None:
        run_date = default_run_date(f)
    month = feeds.validate_run_date(run_date)
    t = (targets or fresh_targets(spark, "report")).resolved()
    summary = _staged_summary(spark, data_dir, t.root)
    location = t.report_location(month)
    sinks.export_report(summary, location, tp.GROUP_KEYS)
    return sinks.read_report(spark, location, SUMMARY_SCHEMA)


def reconcile_topups_period(spark: SparkSession, data_dir: str, period: str | None = None, targets: Targets | None = None) -> DataFrame:
    """Rerun one month (``yyyyMM``, by default the last month on record) and replace only its partitions."""
    f = tp.read_feeds(spark, data_dir)
    if period is None:
        last = default_run_date(f)
        period = _previous_month_text(last)
    return run_period(spark, f, period, targets or fresh_targets(spark, "reconcile-period"))


def _previous_month_text(run_date: str) -> str:
    y, m = int(run_date[:4]), int(run_date[4:6])
    y, m = (y - 1, 12) if m == 1 else (y, m - 1)
    return f"{y:04d}{m:02d}"


def _last_loaded_month(spark: SparkSession, data_dir: str, run_date: str | None) -> str:
    """The month before ``run_date``, which starts with yyyyMM; without one, the last month on record."""
    return _previous_month_text(feeds.validate_run_date(run_date or default_run_date(tp.read_feeds(spark, data_dir))))


def reconcile_previous_month(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """The summary of the feed partitions stored (loaded) in the month before ``run_date`` (yyyyMMdd)."""
    month = _last_loaded_month(spark, data_dir, run_date)
    loaded = tp.Feeds(
        feeds.read_stored_month(spark, feeds.table_path(data_dir, feeds.IN_TABLE), IN_FEED_SCHEMA, month),
        feeds.read_stored_month(spark, feeds.table_path(data_dir, feeds.ZEBRA_TABLE), ZEBRA_FEED_SCHEMA, month),
        feeds.read_topup_types(spark, data_dir),
    )
    return tp.summary(tp.detail(*tp.conformed_sides(loaded)))


def scan_previous_month(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """IN rows whose stored year and month (as integers) are the calendar month before ``run_date`` (yyyyMMdd).

    On a feed laid out in ``year=/month=`` folders only that month's files are opened.
    """
    month = _last_loaded_month(spark, data_dir, run_date)
    return feeds.read_stored_month(spark, feeds.table_path(data_dir, feeds.IN_TABLE), IN_FEED_SCHEMA, month)
