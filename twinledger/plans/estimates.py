"""Approximate and predictive queries: sketches, sampling and a volume forecast.

* Distinct subscribers use mergeable HyperLogLog sketches (``hll_sketch_agg``):
  one pass, partial sketches merged after the shuffle, small groups exact.
* Quantiles use ``percentile_approx`` with a rank error of 1/``accuracy``.
* Heavy subscribers are counted exactly with a partial aggregation; the
  per-feed total joins as a one-row-per-feed table.
* Sampling keeps a subscriber's day when a seeded hash of both falls under the
  fraction, so a sample is reproducible and holds both feeds' top-ups of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinledger.functions.text import strict_date
from twinledger.operators import compare
from twinledger.plans import batch
from twinledger.plans import topup as tp
from twinledger.sources.workspace import stage

# log2 of the HyperLogLog bucket count: relative standard error about 1.04 / 2**(14/2) = 0.8%.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
SAMPLE_BUCKETS = 1_000_000


def approx_distinct_subscribers_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed side and day: detail rows (exact) and distinct subscribers (HyperLogLog estimate)."""
    d = batch.reconcile_detail(spark, data_dir)
    g = d.groupBy(tp.SOURCE, "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(F.concat(F.lit("n"), "numero"), HLL_LG_K).alias("_sketch")  # sketches skip empty text,
    )
    return g.select(tp.SOURCE, "day", "rows", F.hll_sketch_estimate("_sketch").alias("subscribers"))


def approx_unmatched_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of unmatched amounts per type and side."""
    d = batch.reconcile_detail(spark, data_dir).where(F.col("montant").isNotNull())
    g = d.groupBy(tp.SOURCE, "type_recharge").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("montant", [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
    )
    return g.select(tp.SOURCE, "type_recharge", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_heavy_subscribers(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Subscriber numbers holding at least ``share`` of a feed's rows (repeats counted)."""
    f = tp.read_feeds(spark, data_dir)
    rows = f.in_raw.select(F.lit(tp.IN_SIDE).alias("feed"), "msisdn").unionByName(
        f.zebra_raw.select(F.lit(tp.ZEBRA_SIDE).alias("feed"), "msisdn")
    )
    # Two branches read the per-subscriber counts, so they are staged.
    per = stage(spark, rows.groupBy("feed", "msisdn").agg(F.count(F.lit(1)).alias("rows")))
    # One row per feed, summed from the per-subscriber counts (null numbers included):
    # the broadcast side has exactly two rows and the feeds are scanned once.
    totals = per.groupBy("feed").agg(F.sum("rows").alias("_feed_rows"))
    j = per.where(F.col("msisdn").isNotNull()).join(F.broadcast(totals), "feed")
    out = j.select("feed", "msisdn", "rows", (F.col("rows") / F.col("_feed_rows")).alias("share"))
    return out.where(F.col("share") >= share)


def subscriber_day_sample(fraction: float, seed: int):
    """True for all top-ups of a subscriber and day in a reproducible share of about ``fraction`` of them."""
    return F.pmod(F.xxhash64("msisdn", "day", F.lit(seed)), F.lit(SAMPLE_BUCKETS)) < F.lit(round(fraction * SAMPLE_BUCKETS))


def sampled_gap_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Monthly reconciliation gaps per type, estimated from a sample of subscribers' days, each with its 95% range.

    Top-ups match only within a subscriber and day, so the sampled ones are
    reconciled exactly, and a bulk account is in the sample with some of its
    days.  All else is dropped before the shuffle, which makes a preview
    cheap.  The range follows from how much the gap differs between
    subscribers' days; where none of a group's rare, very large amounts is
    sampled, the amount range can't tell of them.  With ``fraction`` 1 the
    gaps are exact: distinct IN-only top-ups minus distinct ZEBRA-only ones.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    f = tp.read_feeds(spark, data_dir)
    sampled = subscriber_day_sample(fraction, seed)
    detail = tp.detail(*tp.conformed_sides(tp.Feeds(f.in_raw.where(sampled), f.zebra_raw.where(sampled), f.types)))
    sign = F.when(F.col(tp.SOURCE) == tp.IN_SIDE, F.lit(1.0)).otherwise(F.lit(-1.0))
    units = detail.groupBy("year", "month", "type_recharge", "numero", "day").agg(
        F.sum(sign).alias("cnt"), F.coalesce(F.sum(sign * F.col("montant")), F.lit(0.0)).alias("mnt"), F.count("*").alias("rows")
    )
    gaps = units.groupBy("year", "month", "type_recharge").agg(
        F.sum("rows").alias("sampled_rows"),
        *[F.sum(F.col(name) / fraction).alias(f"est_gap_{name}") for name in ("cnt", "mnt")],
        *[(1.96 * F.sqrt(F.sum(F.col(name) ** 2) * (1 - fraction)) / fraction).alias(f"_{name}") for name in ("cnt", "mnt")],
    )
    ranges = [
        column.alias(f"{name}_{end}") for name in ("cnt", "mnt")
        for end, column in (("low", F.col(f"est_gap_{name}") - F.col(f"_{name}")), ("high", F.col(f"est_gap_{name}") + F.col(f"_{name}")))
    ]
    out = gaps.select("year", "month", "type_recharge", F.lit(fraction).alias("sample_fraction"), "sampled_rows", "est_gap_cnt", "est_gap_mnt", *ranges)
    return compare.order_nulls_first(out, ["year", "month", "type_recharge"])


def daily_series(conformed: DataFrame) -> DataFrame:
    """Per type and valid day: top-up count and amount (copies counted)."""
    return (
        conformed.withColumn("_date", strict_date("day"))
        .where(F.col("_date").isNotNull())
        .groupBy("type_recharge", "_date")
        .agg(F.count(F.lit(1)).alias("cnt"), F.coalesce(F.sum("montant"), F.lit(0.0)).alias("amount"))
    )


def forecast(series: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast ``horizon`` days after the last day of each type.

    A day's level is the median of the week around it, which neither a
    weekday's habit nor one huge day moves, however much the series grows.
    The trend is a line through the logarithms of the last four weeks'
    levels, and a weekday's factor is its median ratio to the level.  A
    forecast is the trend at that day times the factor.  A stray date, more
    than a week after all others, does not count as the last day.  Series are
    tiny (days x types), so all of it is a few small aggregations in Spark.
    """
    by_day = Window.partitionBy("type_recharge").orderBy("_date")
    last_near = F.max(F.when(F.datediff("_date", "_before") <= 7, F.col("_date")))
    dated = series.withColumn("_before", F.lag("_date").over(by_day))
    last = dated.groupBy(F.col("type_recharge").alias("_t")).agg(F.coalesce(last_near, F.max("_date")).alias("_last"))
    recent = series.join(last, F.col("type_recharge").eqNullSafe(F.col("_t"))).where(F.col("_date") <= F.col("_last"))
    recent = recent.withColumn("_x", F.datediff("_date", "_last"))
    week = Window.partitionBy("type_recharge").orderBy("_x").rangeBetween(-3, 3)
    whole = Window.partitionBy("type_recharge")
    # Weeks around the first and last days are cut off and would lean to one side.
    inner = (F.min("_x").over(whole) > -14) | ((F.col("_x") <= -3) & (F.col("_x") >= F.min("_x").over(whole) + 3))
    levels = recent.withColumn("_inner", inner).withColumn("_dow", F.dayofweek("_date"))
    measures = ("cnt", "amount")
    for name in measures:
        level = F.percentile(name, F.lit(0.5)).over(week)
        levels = levels.withColumn(f"_level_{name}", level)
    positive = lambda name: F.when(F.col("_inner") & (F.col(f"_level_{name}") > 0), F.col(f"_level_{name}"))
    factors = levels.groupBy(F.col("type_recharge").alias("_wt"), F.col("_dow").alias("_wdow")).agg(
        *[F.median(F.col(name) / positive(name)).alias(f"_factor_{name}") for name in measures]
    )
    late = lambda name: F.when(F.col("_x") > -31, F.log(positive(name)))
    x = F.col("_x").cast("double")
    fit = levels.groupBy("type_recharge", "_last").agg(
        F.count("*").alias("basis_days"),
        *[F.regr_slope(late(name), x).alias(f"_slope_{name}") for name in measures],
        *[F.avg(late(name)).alias(f"_mean_{name}") for name in measures],
        *[F.avg(F.when(late(name).isNotNull(), x)).alias(f"_at_{name}") for name in measures],
    )
    future = fit.withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("_date", F.date_add("_last", F.col("_h")))
    future = future.join(factors, F.col("type_recharge").eqNullSafe(F.col("_wt")) & (F.dayofweek("_date") == F.col("_wdow")), "left")

    def value(name: str):
        trend = F.exp(F.col(f"_mean_{name}") + F.coalesce(F.col(f"_slope_{name}"), F.lit(0.0)) * (F.col("_h") - F.col(f"_at_{name}")))
        return F.coalesce(trend * F.coalesce(F.col(f"_factor_{name}"), F.lit(1.0)), F.lit(0.0))

    return future.select(
        "type_recharge", F.date_format("_date", "yyyyMMdd").alias("day"),
        value("cnt").alias("forecast_cnt"), value("amount").alias("forecast_mnt"), "basis_days",
    )


def forecast_daily_volume(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Expected daily IN top-up counts and amounts per type for the ``horizon`` days after the data ends."""
    f = tp.read_feeds(spark, data_dir)
    return forecast(daily_series(tp.conform_in(f.in_raw, f.types)), horizon)
