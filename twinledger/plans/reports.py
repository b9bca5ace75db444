"""Reports built on the reconciliation: coverage, totals, rates, rollups, streaks and alerts.

Every report reads whole feeds (or the reconciliation derived from them)
and is a short chain of aggregations.  Aggregations run partially before
their shuffle, so a hot key (a bulk account holding a tenth of all rows)
costs one record per map task, not one per row.  Windows are used only
over per-day or per-type results, whose size depends on the calendar and
the number of types, not on data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinledger.functions import rules as R
from twinledger.functions.text import display_date, stored_month_key, strict_date
from twinledger.operators import compare
from twinledger.operators.diff import LEFT_COPIES, RIGHT_COPIES
from twinledger.plans import batch
from twinledger.plans import topup as tp

FEED_TOTAL_NAMES = compare.MeasureNames(gap_count="gap_cnt", gap_amount="gap_mnt")


# -- feed coverage ------------------------------------------------------------------------------


def channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every IN (channel, sub-channel) pair with its volume, and whether reconciliation keeps and types it.

    The feed is aggregated first; rules are then applied to the few distinct pairs.
    """
    f = tp.read_feeds(spark, data_dir)
    pairs = f.in_raw.groupBy("canal_recharge", "channel_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("montant").alias("amount")
    )
    marked = tp.in_keep_and_label(pairs, f.types)
    return marked.select(
        "canal_recharge",
        "channel_name",
        "rows",
        "amount",
        F.col("_keep").alias("kept"),
        F.when(F.col("_keep"), F.col("_label")).alias("label"),
    )


def zebra_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ZEBRA type code as stored, with its volume, and whether reconciliation keeps it."""
    f = tp.read_feeds(spark, data_dir)
    codes = f.zebra_raw.groupBy("type_recharge").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("montant_recharge").alias("amount")
    )
    rules = R.load_rules(f.types)
    if rules is None:
        labelled = R.right_rules_by_join(codes, f.types, "type_recharge", "label")
        labelled = codes.join(labelled.select("type_recharge", "label"), "type_recharge", "left")
        return labelled.select(
            "type_recharge", "rows", "amount", F.col("label").isNotNull().alias("kept"), "label"
        )
    code = F.col("type_recharge")
    return codes.select(
        "type_recharge", "rows", "amount", R.is_true(R.right_keep(rules, code)).alias("kept"), R.right_label(rules, code).alias("label")
    )


def plan_prefix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZEBRA plan texts that still carry a billing word after stripping, with volume and subscribers."""
    z = batch.conform_zebra_feed(spark, data_dir)
    flagged = z.where(F.col("formule").rlike("(?i)PREPAID|POSTPAID|HYBRIDE"))
    return flagged.groupBy("formule").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("numero").alias("subscribers")
    )


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose stored load month differs from the month of their day, per feed and month pair."""
    f = tp.read_feeds(spark, data_dir)
    both = f.in_raw.select(F.lit(tp.IN_SIDE).alias("feed"), "year", "month", "day").unionByName(
        f.zebra_raw.select(F.lit(tp.ZEBRA_SIDE).alias("feed"), "year", "month", "day")
    )
    marked = both.select(
        "feed",
        stored_month_key("year", "month").alias("stored_month"),
        F.when(strict_date("day").isNotNull(), F.substring("day", 1, 6)).alias("day_month"),
    )
    late = marked.where(
        F.col("stored_month").isNull() | F.col("day_month").isNull() | (F.col("stored_month") != F.col("day_month"))
    )
    return late.groupBy("feed", "stored_month", "day_month").agg(F.count(F.lit(1)).alias("rows"))


# -- totals and rates ---------------------------------------------------------------------------


def _tagged_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = tp.conformed_sides(tp.read_feeds(spark, data_dir))
    return a.withColumn(tp.SOURCE, F.lit(tp.IN_SIDE)).unionByName(b.withColumn(tp.SOURCE, F.lit(tp.ZEBRA_SIDE)))


def feed_totals_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full daily totals of both feeds per type, matched and unmatched alike, with the true net gap."""
    rows = _tagged_conformed(spark, data_dir)
    out = compare.compare_sides(
        rows, tp.GROUP_KEYS, tp.SOURCE, "montant", tp.IN_SIDE, tp.ZEBRA_SIDE, FEED_TOTAL_NAMES,
        null_safe=True, missing_as_zero=True, fill_zero=False,
    )
    return out.select(*tp.GROUP_KEYS, "in_cnt", "in_mnt", "ze_cnt", "ze_mnt", "gap_cnt", "gap_mnt")


def match_rate_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each feed's distinct conformed top-ups that the other feed also has, per day and type."""
    counts = batch.copy_counts(spark, data_dir)
    l, r = F.col(LEFT_COPIES) > 0, F.col(RIGHT_COPIES) > 0
    g = counts.groupBy(*tp.GROUP_KEYS).agg(
        F.count_if(l).alias("in_rows"), F.count_if(r).alias("ze_rows"), F.count_if(l & r).alias("matched")
    )
    return g.select(
        *tp.GROUP_KEYS,
        "in_rows",
        "ze_rows",
        "matched",
        F.when(F.col("in_rows") > 0, F.col("matched") / F.col("in_rows")).alias("in_rate"),
        F.when(F.col("ze_rows") > 0, F.col("matched") / F.col("ze_rows")).alias("ze_rate"),
    )


def duplicate_topups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed top-ups a feed holds more than once, with the copies the other feed holds."""
    counts = batch.copy_counts(spark, data_dir)
    l, r = F.col(LEFT_COPIES), F.col(RIGHT_COPIES)
    in_dups = counts.where(l >= 2).select(
        F.lit(tp.IN_SIDE).alias("feed"), *tp.CONFORMED_COLUMNS, l.alias("copies"), r.alias("other_copies")
    )
    ze_dups = counts.where(r >= 2).select(
        F.lit(tp.ZEBRA_SIDE).alias("feed"), *tp.CONFORMED_COLUMNS, r.alias("copies"), l.alias("other_copies")
    )
    return in_dups.unionByName(ze_dups)


def subscriber_month_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber and month, both feeds' counts and amounts where they disagree."""
    rows = _tagged_conformed(spark, data_dir).where(F.col("numero").isNotNull())
    out = compare.compare_sides(
        rows, ["numero", "year", "month"], tp.SOURCE, "montant", tp.IN_SIDE, tp.ZEBRA_SIDE,
        null_safe=True, missing_as_zero=True, fill_zero=False,
    )
    return out.where((F.col("in_cnt") != F.col("ze_cnt")) | (F.col("in_mnt") != F.col("ze_mnt"))).select(
        "numero", "year", "month", "in_cnt", "in_mnt", "ze_cnt", "ze_mnt"
    )


# -- views of the detail ------------------------------------------------------------------------


def gap_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched top-ups per tariff plan and feed: rows, amount and distinct subscribers."""
    d = batch.reconcile_detail(spark, data_dir)
    return d.groupBy(tp.SOURCE, "formule").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("montant").alias("amount"), F.count_distinct("numero").alias("subscribers")
    )


def top_subscribers_by_gap(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` subscribers with the largest unmatched amount (absolute, both feeds)."""
    d = batch.reconcile_detail(spark, data_dir).where(F.col("numero").isNotNull())
    is_in, is_ze = F.col(tp.SOURCE) == tp.IN_SIDE, F.col(tp.SOURCE) == tp.ZEBRA_SIDE
    per = d.groupBy("numero").agg(
        F.count_if(is_in).alias("in_rows"),
        F.count_if(is_ze).alias("ze_rows"),
        F.coalesce(F.sum(F.when(is_in, F.col("montant"))), F.lit(0.0)).alias("in_amount"),
        F.coalesce(F.sum(F.when(is_ze, F.col("montant"))), F.lit(0.0)).alias("ze_amount"),
        F.coalesce(F.sum(F.abs("montant")), F.lit(0.0)).alias("unmatched"),
    )
    # A top-k: Spark plans orderBy + limit as one TakeOrderedAndProject; the window then ranks 20 rows.
    best = per.orderBy(F.col("unmatched").desc(), F.col("numero").asc()).limit(top)
    w = Window.orderBy(F.col("unmatched").desc(), F.col("numero").asc())
    return best.select(
        F.row_number().over(w).alias("rank"), "numero", "in_rows", "ze_rows", "in_amount", "ze_amount", "unmatched"
    )


def in_gaps_by(spark: SparkSession, data_dir: str, by: list[str]) -> DataFrame:
    """IN top-ups missing from ZEBRA, counted per raw IN columns ``by``: rows, amount, subscribers.

    The kept IN rows whose conformed row is IN-only count, repeats included.
    One scan of each feed: both conformed feeds are aggregated together on
    the match columns plus ``by`` (null for ZEBRA rows), with partial
    aggregation before the shuffle; a window over the match columns then
    adds the ZEBRA copies of the same top-up to every breakdown row.  The
    window's exchange moves only the aggregated rows.
    """
    f = tp.read_feeds(spark, data_dir)
    marked = tp.in_keep_and_label(tp.filter_in_channels(f.in_raw, f.types), f.types).where("_keep")
    extra = [F.col(c).alias(f"_by_{c}") for c in by]
    # Year and month are slices of day, so the five match columns identify a conformed row.
    key = tp.MATCH_COLUMNS
    in_rows = marked.select(
        *tp.conformed_in_columns(F.col("_label")), *extra, F.col("montant").alias("_raw"),
        F.lit(1).alias("_l"), F.lit(0).alias("_r"),
    ).drop("year", "month")
    ze_rows = tp.conform_zebra(f.zebra_raw, f.types).select(
        *key, *[F.lit(None).cast("string").alias(f"_by_{c}") for c in by],
        F.lit(None).cast("long").alias("_raw"), F.lit(0).alias("_l"), F.lit(1).alias("_r"),
    )
    g = in_rows.unionByName(ze_rows).groupBy(*key, *[f"_by_{c}" for c in by]).agg(
        F.sum("_l").alias("_rows"), F.sum("_r").alias("_ze"), F.sum("_raw").alias("_amount")
    )
    w = Window.partitionBy(*key)
    in_only = g.withColumn("_ze_total", F.sum("_ze").over(w)).where((F.col("_rows") > 0) & (F.col("_ze_total") == 0))
    return in_only.groupBy(*[F.col(f"_by_{c}").alias(c) for c in by]).agg(
        F.sum("_rows").alias("rows"), F.sum("_amount").alias("amount"), F.count_distinct("numero").alias("subscribers")
    )


def in_gaps_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN top-ups missing from ZEBRA per subscriber region, for field follow-up."""
    return in_gaps_by(spark, data_dir, ["region"])


def in_gaps_by_channel_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN top-ups missing from ZEBRA per raw channel, sub-channel and day, to tell a channel
    outage (one channel, a few days) from a feed fault (every channel)."""
    return in_gaps_by(spark, data_dir, ["canal_recharge", "channel_name", "day"])


def gap_alert_days(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Days and types where unmatched top-ups exceed ``threshold`` of what both feeds recorded.

    Feed totals and unmatched counts both come from the per-row copy counts,
    so the feeds are scanned and shuffled once.
    """
    counts = batch.copy_counts(spark, data_dir)
    l, r = F.col(LEFT_COPIES), F.col(RIGHT_COPIES)
    g = counts.groupBy(*tp.GROUP_KEYS).agg(
        F.count_if((l > 0) & (r == 0)).alias("in_unmatched"),
        F.count_if((r > 0) & (l == 0)).alias("ze_unmatched"),
        F.sum(l).alias("in_cnt"),
        F.sum(r).alias("ze_cnt"),
    )
    total = F.col("in_cnt") + F.col("ze_cnt")
    share = (F.col("in_unmatched") + F.col("ze_unmatched")) / total
    out = g.where(total > 0).select(
        *tp.GROUP_KEYS, "in_unmatched", "ze_unmatched", "in_cnt", "ze_cnt", share.alias("unmatched_share")
    )
    return out.where(F.col("unmatched_share") > threshold)


# -- views of the summary -----------------------------------------------------------------------


def monthly_gap_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary rolled up to month and type: days and plain sums of the six measures."""
    s = batch.reconcile_summary(spark, data_dir)
    keys = ["year", "month", "type_recharge"]
    g = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.sum(c).alias(c) for c in ("ecart_cnt", "ecart_mnt", "in_cnt", "in_mnt", "ze_cnt", "ze_mnt")],
    )
    return compare.order_nulls_first(g, keys)


def reformat_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary with a display date dd/MM/yyyy; order stays on the original text."""
    s = batch.reconcile_summary(spark, data_dir)
    return s.withColumn("date_display", display_date("day"))


def preview_summary_top100(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` summary rows in report order, as shown for inspection."""
    return batch.reconcile_summary(spark, data_dir).limit(n)


def _valid_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    s = batch.reconcile_summary_corrected(spark, data_dir)
    return s.where(strict_date("day").isNotNull())


def cumulative_gap_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running net count and amount gap per type over the days, from the corrected summary."""
    s = _valid_corrected(spark, data_dir)
    w = Window.partitionBy("type_recharge").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return s.select(
        "type_recharge",
        "day",
        "ecart_cnt",
        "ecart_mnt",
        F.sum("ecart_cnt").over(w).alias("cum_cnt"),
        F.sum("ecart_mnt").over(w).alias("cum_mnt"),
    )


def gap_anomaly_days(spark: SparkSession, data_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Days whose net count gap strays more than ``sigmas`` standard deviations from its type's mean."""
    s = _valid_corrected(spark, data_dir)
    w = Window.partitionBy("type_recharge")
    stats = s.select(
        "type_recharge",
        "day",
        "ecart_cnt",
        F.avg("ecart_cnt").over(w).alias("mean"),
        F.stddev_pop("ecart_cnt").over(w).alias("sd"),
    )
    dev = F.col("ecart_cnt") - F.col("mean")
    return stats.where((F.col("sd") > 0) & (F.abs(dev) > sigmas * F.col("sd"))).select(
        "type_recharge", "day", "ecart_cnt", "mean", "sd", (dev / F.col("sd")).alias("z")
    )


def gap_streaks_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive calendar days on which a type has unmatched top-ups.

    Gaps and islands: per type, a day's date minus its rank among the type's
    days is constant within a run of consecutive dates.
    """
    d = batch.reconcile_detail(spark, data_dir)
    per_day = (
        d.select("type_recharge", "day", strict_date("day").alias("_date"))
        .where(F.col("_date").isNotNull())
        .groupBy("type_recharge", "day", "_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    w = Window.partitionBy("type_recharge").orderBy("_date")
    runs = per_day.withColumn("_run", F.date_sub(F.col("_date"), F.row_number().over(w).cast("int")))
    g = runs.groupBy("type_recharge", "_run").agg(
        F.min("_date").alias("_first"), F.max("_date").alias("_last"), F.count(F.lit(1)).alias("days"), F.sum("_rows").alias("rows")
    )
    return g.select(
        "type_recharge",
        F.date_format("_first", "yyyyMMdd").alias("first_day"),
        F.date_format("_last", "yyyyMMdd").alias("last_day"),
        F.col("days").cast("int").alias("days"),
        "rows",
    )
