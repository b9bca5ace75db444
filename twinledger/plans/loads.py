"""Keeps the published tables current as loads arrive, also when a load is delivered again.

A load is the rows of one feed stored with one year and month.  Each delivery
of a load is conformed once and kept as copy counts in folders by delivery and
day; a record names the delivery that counts for each load.  Taking in a load
replaces the days it touches in both published tables.  Loads that are taken in
one after another share one pass over the counts of all their days, which finds
the step since which each feed has a top-up.  A load delivered again takes the
place of its earlier delivery, whose counts then no longer count.  Nothing else
is read or written, however long the history is.

A delivery is recorded after both tables hold it, so a run that stopped part
way takes the same loads in again and ends the same.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Container, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.text import month_of_day, stored_month_key, strict_date, year_of_day
from twinledger.operators import diff
from twinledger.plans import topup as tp
from twinledger.plans.publish import PARTITION_COLUMNS, Targets, fresh_targets
from twinledger.sources import sinks
from twinledger.sources.schemas import DETAIL_SCHEMA, SUMMARY_SCHEMA

#: A load as (side, month key).
Load = tuple[str, str]

UNDATED = "undated"
COUNTS_SCHEMA = (
    "numero string, type_recharge string, formule string, montant double, day string, "
    f"{diff.LEFT_COPIES} long, {diff.RIGHT_COPIES} long, delivery string, day_part string"
)
#: For each feed's copies, the column with the first step at which the feed has a top-up.
SINCE = {diff.LEFT_COPIES: "in_since", diff.RIGHT_COPIES: "zebra_since"}
SINCE_SCHEMA = (
    "numero string, type_recharge string, formule string, montant double, day string, "
    f"{', '.join(f'{c} long' for c in SINCE.values())}, day_part string"
)
RECORD_SCHEMA = "side string, load string, delivery string, rows long, step long"


def load_key(year: str = "year", month: str = "month") -> Column:
    """A row's load: its stored year and month as ``yyyyMM``; rows without two integers form one load, which sorts last."""
    return F.coalesce(stored_month_key(year, month), F.lit(UNDATED))


def day_part(day: str = "day") -> Column:
    """The folder of a day's counts: the day itself if it is a real date, one common folder for all other texts and null.

    So the number of folders is bounded by the calendar.
    """
    return F.when(strict_date(day).isNotNull(), F.col(day)).otherwise("other")


def load_sizes(f: tp.Feeds) -> dict[Load, int]:
    """The rows of each load of both feeds, counted from the two stored columns alone."""
    sides = [raw.select(F.lit(side).alias("side"), load_key().alias("load")) for side, raw in ((tp.IN_SIDE, f.in_raw), (tp.ZEBRA_SIDE, f.zebra_raw))]
    counted = sides[0].union(sides[1]).groupBy("side", "load").count()
    return {(side, load): n for side, load, n in counted.collect()}  # one row for each month and feed


@dataclass(frozen=True)
class LoadBook:
    """The copy counts of all deliveries under ``root``, and the record of those that count."""

    spark: SparkSession
    root: str

    def record(self) -> dict[Load, dict]:
        """The delivery that counts for each load, with the rows it had."""
        path = f"{self.root}/load-record"
        if not sinks.path_exists(self.spark, path):
            return {}
        rows = self.spark.read.schema(RECORD_SCHEMA).parquet(path).orderBy("step").collect()  # one row for each delivery
        return {(row.side, row.load): row.asDict() for row in rows}

    def note(self, deliveries: dict[Load, str], sizes: dict[Load, int], step: int) -> None:
        """Let ``deliveries`` count from now on."""
        rows = [(*load, delivery, sizes.get(load, 0), step) for load, delivery in deliveries.items()]
        self.spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/load-record")

    def add(self, f: tp.Feeds, loads: Iterable[Load]) -> dict[Load, str]:
        """Conform ``loads`` in one pass over each feed and write their copy counts; returns the new deliveries' names.

        Each row counts for itself.  Equal top-ups come together where days are
        compared, across loads, so they need no shuffle of their own here.
        """
        run = uuid.uuid4().hex[:12]
        names = {load: f"{run}-{load[0]}-{load[1]}" for load in loads}
        sides = []
        for side, raw, conform in ((tp.IN_SIDE, f.in_raw, tp.conform_in), (tp.ZEBRA_SIDE, f.zebra_raw, tp.conform_zebra)):
            wanted = raw.withColumn("load", load_key()).where(F.col("load").isin([load for owner, load in names if owner == side]))
            sides.append(conform(wanted, f.types, further=["load"]).select(*tp.MATCH_COLUMNS, F.lit(side).alias("side"), "load"))
        # The other columns follow from these, so they are added after the shuffle.
        rows = sides[0].unionByName(sides[1]).hint("rebalance", "side", "load", "day")
        rows = rows.select(
            *tp.MATCH_COLUMNS,
            (F.col("side") == tp.IN_SIDE).cast("long").alias(diff.LEFT_COPIES),
            (F.col("side") == tp.ZEBRA_SIDE).cast("long").alias(diff.RIGHT_COPIES),
            F.concat_ws("-", F.lit(run), "side", "load").alias("delivery"),
            day_part().alias("day_part"),
        )
        rows.write.mode("append").partitionBy("delivery", "day_part").parquet(f"{self.root}/load-counts")
        return names

    def counts(self, deliveries: Iterable[str], parts: list[str] | None = None) -> DataFrame:
        """The stored counts of some deliveries, all or of some days; Spark opens only their folders."""
        stored = self.spark.read.schema(COUNTS_SCHEMA).parquet(f"{self.root}/load-counts")
        stored = stored.where(F.col("delivery").isin(list(deliveries)))
        return stored if parts is None else stored.where(F.col("day_part").isin(parts))

    def days(self, deliveries: Iterable[str]) -> dict[str, set[str]]:
        """The day folders of each of some deliveries."""
        found = defaultdict(set)
        for row in self.counts(deliveries).select("delivery", "day_part").distinct().collect():  # bounded by the calendar
            found[row.delivery].add(row.day_part)
        return found

    def one_sided(self, since: dict[str, int], parts: list[str], folder: str, by_day: bool) -> DataFrame:
        """The top-ups of some days that only one feed has after some step, with the step since which each feed has them.

        ``since`` gives the step at which each delivery begins to count.  The
        rows are kept in ``folder``; ``by_day`` costs a shuffle and lets each of
        several steps read its own days only.
        """
        starts = self.spark.createDataFrame(list(since.items()), "delivery string, step long")
        rows = self.counts(since, parts).join(F.broadcast(starts), "delivery")  # one row for each load
        steps = rows.select(*tp.MATCH_COLUMNS, *[F.when(F.col(copies) > 0, F.col("step")).alias(c) for copies, c in SINCE.items()])
        first = tp.grouped(steps, tp.MATCH_COLUMNS).agg(*[F.min(c).alias(c) for c in SINCE.values()])
        apart = first.where(~F.equal_null(*SINCE.values()))
        staged = (apart.hint("rebalance", "day") if by_day else apart).withColumn("day_part", day_part()).write.mode("overwrite")
        (staged.partitionBy("day_part") if by_day else staged).parquet(folder)
        return self.spark.read.schema(SINCE_SCHEMA).parquet(folder)


def joint_steps(steps: list[list[Load]], known: Container[Load]) -> list[list[list[Load]]]:
    """``steps`` in groups of which only the first step replaces loads taken in before.

    The other steps of a group only add top-ups, so a feed that has one keeps it to the group's end.
    """
    groups, seen = [], set()
    for step in steps:
        if not groups or any(load in known or load in seen for load in step):
            groups.append([])
        groups[-1].append(step)
        seen.update(step)
    return groups


def replace_days(spark: SparkSession, fresh: DataFrame, present: DataFrame, parts: list[str], table: str) -> None:
    """Replace the days of ``parts`` in a published table with the rows of ``fresh``; other days stay as they are.

    ``present`` has at least one row for each day of ``fresh``, and for no other.
    Days that still have rows are overwritten together.  A day left without
    any is emptied on its own, also where a partition value is null.
    """
    values = [F.nullif(F.col(c), F.lit("")).alias(f"_{c}") for c in PARTITION_COLUMNS]
    present = present.select(*values).distinct()
    published = spark.table(table).where(day_part().isin(parts)).select(*PARTITION_COLUMNS).distinct()
    same = [published[c].eqNullSafe(present[f"_{c}"]) for c in PARTITION_COLUMNS]
    emptied = published.join(present, same, "left_anti").collect()  # partitions, not rows
    columns = [c for c in fresh.columns if c not in PARTITION_COLUMNS]
    sinks.overwrite_present_partitions(spark, fresh.select(*columns, *PARTITION_COLUMNS), table, PARTITION_COLUMNS)
    nothing = spark.createDataFrame([], fresh.select(*columns).schema)
    for partition in emptied:
        sinks.replace_partitions(spark, nothing, table, partition.asDict(), [])


def take_in(spark: SparkSession, f: tp.Feeds, targets: Targets, steps: list[list[Load]], sizes: dict[Load, int] | None = None) -> DataFrame:
    """Take in loads of ``f``, those of each step together, and return the detail table.

    A load taken in before is replaced in full, also by one that has become
    empty.  After each step both tables equal a reconciliation of all loads
    that count by then; empty text in year, month and day reads back as null.
    ``sizes`` are the ``load_sizes`` of ``f``, if they are known.
    """
    t = targets.resolved()
    sinks.create_partitioned_table(spark, t.detail_table, t.detail_location, DETAIL_SCHEMA, PARTITION_COLUMNS)
    sinks.create_partitioned_table(spark, t.summary_table, t.summary_location, SUMMARY_SCHEMA, PARTITION_COLUMNS)
    book, sizes = LoadBook(spark, t.root), load_sizes(f) if sizes is None else sizes
    record = book.record()
    counting = {load: row["delivery"] for load, row in record.items()}
    last = max((row["step"] for row in record.values()), default=0)
    if not steps:
        return spark.table(t.detail_table)
    names = book.add(f, [load for step in steps for load in step])
    days = book.days([*names.values(), *(counting[load] for load in names if load in counting)])
    number, staging = last, f"{t.root}/load-steps/{uuid.uuid4().hex[:12]}"
    for group in joint_steps(steps, counting):
        touched = [{part for load in step for name in (names[load], counting.get(load)) for part in days.get(name, ())} for step in group]
        counting |= {load: names[load] for step in group for load in step}
        begun = {names[load]: n for n, step in enumerate(group, number + 1) for load in step}
        since = {name: begun.get(name, 0) for name in counting.values()}
        one_sided = book.one_sided(since, sorted(set().union(*touched)), f"{staging}/one-sided-{number}", by_day=len(group) > 1)
        for step, parts in zip(group, map(sorted, touched), strict=True):
            number += 1
            if parts:
                held = {copies: F.coalesce(F.col(c) <= number, F.lit(False)).cast("long") for copies, c in SINCE.items()}
                known = one_sided.where(F.col("day_part").isin(parts)).withColumns({**held, "year": year_of_day("day"), "month": month_of_day("day")})
                detail = tp.detail_from_counts(known)
                # The summary has the same days in far fewer rows, so it is stored once for all that read it.
                tp.summary_unordered(detail).write.mode("overwrite").parquet(f"{staging}/summary-{number}")
                summary = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{staging}/summary-{number}")
                replace_days(spark, detail, summary, parts, t.detail_table)
                replace_days(spark, summary, summary, parts, t.summary_table)
            book.note({load: names[load] for load in step}, sizes, number)
    return spark.table(t.detail_table)


def run_incremental(spark: SparkSession, f: tp.Feeds, targets: Targets) -> DataFrame:
    """Take in the loads that have arrived since the last call, month by month, and return the detail table.

    A load counts as arrived if it is new or its number of rows has changed.
    A corrected load with as many rows as before needs ``redeliver``.
    """
    known, sizes = LoadBook(spark, targets.resolved().root).record(), load_sizes(f)
    arrived = sorted(load for load, rows in sizes.items() if load not in known or known[load]["rows"] != rows)
    months = sorted({month for _, month in arrived})
    return take_in(spark, f, targets, [[load for load in arrived if load[1] == month] for month in months], sizes)


def redeliver(spark: SparkSession, f: tp.Feeds, targets: Targets, side: str, month: str) -> DataFrame:
    """Put the load of ``side`` and ``month`` (yyyyMM), as ``f`` has it now, in the place of its earlier delivery."""
    return take_in(spark, f, targets, [[(side, month)]])


def reconcile_incremental_loads(spark: SparkSession, data_dir: str, targets: Targets | None = None) -> DataFrame:
    """Apply the feeds load by load, upserting the days each load touches; return the final detail table."""
    return run_incremental(spark, tp.read_feeds(spark, data_dir), targets or fresh_targets(spark, "incremental"))
