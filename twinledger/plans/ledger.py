"""The ledger of top-ups, and what each monthly run reports, clears and totals.

The ledger has one row for each distinct top-up of either feed, with each
feed's copies and the month in which it was first loaded.  A run of a month
reconciles all that was loaded up to then.  So a top-up is one-sided from the
run in which the first feed has it until the run in which the other one has it
too, and the results of all runs follow from one pass over the feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.text import month_of_day, year_of_day
from twinledger.operators import compare
from twinledger.plans import topup as tp
from twinledger.plans.publish import Targets, fresh_targets
from twinledger.sources import sinks
from twinledger.sources.workspace import stage

HISTORY_SCHEMA = "detail_rows long, summary_rows long, net_cnt long, net_mnt double, run_month string"
#: The run in which a feed first has a top-up, and the position after the last run for one that it never has.
IN_RUN, ZEBRA_RUN = "_in_run", "_ze_run"


def load_month(year: str = "year", month: str = "month") -> Column:
    """A row's load month as ``yyyyMM``: a year of four digits and a month from 1 to 12 ('1' is '01'), else null."""
    dated = F.col(year).rlike(r"\A[0-9]{4}\z") & F.col(month).rlike(r"\A(0?[1-9]|1[0-2])\z")
    return F.when(dated, F.concat(year, F.lpad(month, 2, "0")))


def ledger(f: tp.Feeds) -> DataFrame:
    """Every distinct conformed top-up with each feed's copies and first load month, and whether a copy has no load month.

    Columns: the conformed ones, then ``in_copies``, ``ze_copies``,
    ``in_load``, ``ze_load``, ``in_undated`` and ``ze_undated``.  One
    aggregation serves both feeds; copies collapse before the shuffle.
    """
    sides = []
    for side, raw, conform in ((tp.IN_SIDE, f.in_raw, tp.conform_in), (tp.ZEBRA_SIDE, f.zebra_raw, tp.conform_zebra)):
        rows = conform(raw.withColumn("_load", load_month()), f.types, further=["_load"])
        sides.append(rows.select(*tp.MATCH_COLUMNS, "_load", F.lit(side == tp.IN_SIDE).alias("_in")))
    has = {"in": F.col("_in"), "ze": ~F.col("_in")}
    found = sides[0].unionByName(sides[1]).groupBy(*tp.MATCH_COLUMNS).agg(
        *[F.count_if(own).alias(f"{side}_copies") for side, own in has.items()],
        *[F.min(F.when(own, F.col("_load"))).alias(f"{side}_load") for side, own in has.items()],
        *[F.coalesce(F.bool_or(own & F.col("_load").isNull()), F.lit(False)).alias(f"{side}_undated") for side, own in has.items()],
    )
    slices = {"year": year_of_day("day"), "month": month_of_day("day")}
    return found.withColumns(slices).select(*tp.CONFORMED_COLUMNS, *found.columns[len(tp.MATCH_COLUMNS) :])


def publish_topup_ledger(spark: SparkSession, data_dir: str, targets: Targets | None = None) -> DataFrame:
    """Publish the ledger as a catalog table, replacing its earlier content, and return it as read back.

    Null and empty text stay apart, as the table has no partitions; its rows
    are clustered by day and number, so a look-up of either opens few row groups.
    """
    t = (targets or fresh_targets(spark, "ledger")).resolved()
    rows = ledger(tp.read_feeds(spark, data_dir)).drop("in_undated", "ze_undated")
    table = t.detail_table.replace("reconciliation_detail", "ledger")
    sinks.write_table(rows.repartitionByRange("day", "numero").sortWithinPartitions("day", "numero"), table, f"{t.root}/tables/ledger")
    return spark.table(table)


def run_months(f: tp.Feeds) -> list[str]:
    """The load months of either feed, one run for each, also where reconciliation drops all their rows."""
    months = f.in_raw.select(load_month().alias("m")).union(f.zebra_raw.select(load_month().alias("m")))
    return [row.m for row in months.where("m IS NOT NULL").distinct().orderBy("m").collect()]  # bounded by the calendar


def one_sided_spans(f: tp.Feeds, months: list[str]) -> DataFrame:
    """Detail rows of all runs, each once, with the positions in ``months`` of its first run (``start``) and of the first one without it (``end``).

    A row without a load month belongs to every run.
    """
    runs = F.array(*[F.lit(month) for month in months])
    first = lambda side: (
        F.when(F.col(f"{side}_copies") == 0, F.lit(len(months)))
        .when(F.col(f"{side}_undated"), F.lit(0))
        .otherwise(F.array_position(runs, F.col(f"{side}_load")).cast("int") - 1)
    )
    rows = ledger(f).withColumns({IN_RUN: first("in"), ZEBRA_RUN: first("ze")}).where(F.col(IN_RUN) != F.col(ZEBRA_RUN))
    source = F.when(F.col(IN_RUN) < F.col(ZEBRA_RUN), F.lit(tp.IN_SIDE)).otherwise(F.lit(tp.ZEBRA_SIDE))
    return rows.withColumn(tp.SOURCE, source).select(*tp.DETAIL_COLUMNS, F.least(IN_RUN, ZEBRA_RUN).alias("start"), F.greatest(IN_RUN, ZEBRA_RUN).alias("end"))


def discrepancy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each monthly run newly reports and what it clears, compared with the run before."""
    f = tp.read_feeds(spark, data_dir)
    months = run_months(f)
    runs = F.array(*[F.lit(month) for month in months]).cast("array<string>")
    events = F.array(F.struct(F.lit("new").alias("change"), F.col("start").alias("run")), F.struct(F.lit("cleared").alias("change"), F.col("end").alias("run")))
    rows = one_sided_spans(f, months).withColumn("_event", F.explode(events)).where(F.col("_event.run") < len(months))
    return rows.select(F.get(runs, F.col("_event.run")).alias("run_month"), F.col("_event.change").alias("change"), *tp.DETAIL_COLUMNS)


def run_totals(spark: SparkSession, f: tp.Feeds, only: list[str] | None = None) -> DataFrame:
    """One row for each monthly run (or those of ``only``): its detail and summary rows and its net gaps.

    Detail rows are summed up by the runs that report them before they are
    spread over these runs, so the work after the feeds' aggregation depends
    on the calendar and the number of types alone.
    """
    months = run_months(f)
    wanted = spark.createDataFrame([(run, month) for run, month in enumerate(months) if only is None or month in only], "run int, run_month string")
    unpaired = F.when(compare.any_null(tp.GROUP_KEYS), F.col(tp.SOURCE)).alias("unpaired")  # as in the summary, null keys never pair
    groups = one_sided_spans(f, months).groupBy(*tp.GROUP_KEYS, unpaired, tp.SOURCE, "start", "end").agg(F.count("*").alias("n"), F.sum("montant").alias("amount"))
    reported = stage(spark, groups).join(F.broadcast(wanted), (F.col("run") >= F.col("start")) & (F.col("run") < F.col("end")))
    is_in = F.col(tp.SOURCE) == tp.IN_SIDE
    by_group = reported.groupBy("run_month", *tp.GROUP_KEYS, "unpaired").agg(
        F.sum("n").alias("n"), F.sum(F.when(is_in, F.col("n")).otherwise(-F.col("n"))).alias("net"),
        F.sum(F.when(is_in, F.col("amount"))).alias("in_amount"), F.sum(F.when(~is_in, F.col("amount"))).alias("ze_amount"),
    )
    totals = by_group.groupBy("run_month").agg(
        F.sum("n").alias("detail_rows"), F.count("*").alias("summary_rows"), F.sum("net").alias("net_cnt"),
        (F.coalesce(F.sum("in_amount"), F.lit(0.0)) - F.coalesce(F.sum("ze_amount"), F.lit(0.0))).alias("net_mnt"),
    )
    none = {"detail_rows": 0, "summary_rows": 0, "net_cnt": 0, "net_mnt": 0.0}
    return F.broadcast(wanted).join(totals, "run_month", "left").fillna(none, list(none)[:3]).select(
        "run_month", "detail_rows", "summary_rows", "net_cnt", F.coalesce("net_mnt", F.lit(0.0)).alias("net_mnt")
    )


def record_history(spark: SparkSession, f: tp.Feeds, table: str, location: str, only: list[str] | None = None) -> DataFrame:
    """Write the totals of all monthly runs, or of the months of ``only``, to the history table and return it.

    The table outlives the run: a month that is run again replaces its own
    row, and the rows of all other months stay.
    """
    columns = ["detail_rows", "summary_rows", "net_cnt", "net_mnt", "run_month"]
    empty = spark.createDataFrame([], HISTORY_SCHEMA)
    sinks.create_partitioned_table(spark, table, location, empty.schema, ["run_month"])
    sinks.overwrite_present_partitions(spark, run_totals(spark, f, only).select(*columns), table, ["run_month"])
    return spark.table(table).select("run_month", *columns[:-1])


def reconciliation_history(spark: SparkSession, data_dir: str, targets: Targets | None = None) -> DataFrame:
    """The history table after every monthly run of a data folder: rows and net gaps of each."""
    t = (targets or fresh_targets(spark, "history")).resolved()
    table = t.detail_table.replace("reconciliation_detail", "reconciliation_history")
    return record_history(spark, tp.read_feeds(spark, data_dir), table, f"{t.root}/tables/history")
