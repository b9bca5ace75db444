"""Streaming versions of the reconciliation jobs.

Every job takes the feeds' locations, a sink folder and a checkpoint
folder.  ``trigger`` defaults to ``availableNow`` (process what has
landed, then stop); pass ``{"processingTime": "1 minute"}`` for a
continuously running query.  Restarting with the same checkpoint folder
resumes after the last committed batch.

State and its size:

* conforming and validation are stateless;
* feed totals keep one row per (day, type): bounded by the calendar;
* the detail and the summary keep none: each batch's copy counts lie in the
  sink, in folders by batch and day;
* the burst alerts keep one count per (subscriber, hour) and drop no late
  rows, so their state grows with the data; use the RocksDB state store
  provider (``spark.sql.streaming.stateStore.providerClass``) on a cluster;
* the watermarked daily totals forget a day once it closes.

The burst alerts write a change log: each batch appends the new state of the
keys it touched, and the current table is the latest entry per key
(``latest_per_key``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.text import month_of_day, strict_date, year_of_day
from twinledger.operators import compare
from twinledger.operators.diff import LEFT_COPIES, RIGHT_COPIES
from twinledger.plans import topup as tp
from twinledger.plans import validation
from twinledger.sources import feeds
from twinledger.sources.schemas import CONFORMED_SCHEMA
from twinledger.sources.workspace import new_run_dir
from twinledger.streaming.feeds import BATCH_COLUMN, batch_writer, in_stream, run_until_drained, table_paths, zebra_stream

PARTITION_COLUMNS = ["year", "month", "day"]
AVAILABLE_NOW = {"availableNow": True}


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


# -- stateless ----------------------------------------------------------------------------------


def conform_in_stream(
    spark: SparkSession, in_path: str, types: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Append conformed IN rows to a Parquet table partitioned by year, month, day (exactly once)."""
    conformed = tp.conform_in(in_stream(spark, in_path, max_files_per_trigger), types)
    w = conformed.writeStream.format("parquet").partitionBy(*PARTITION_COLUMNS).option("checkpointLocation", checkpoint).option("path", sink)
    return _start(w, trigger)


def conform_zebra_stream(
    spark: SparkSession, zebra_path: str, types: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Append conformed ZEBRA rows to a Parquet table partitioned by year, month, day (exactly once)."""
    conformed = tp.conform_zebra(zebra_stream(spark, zebra_path, max_files_per_trigger), types)
    w = conformed.writeStream.format("parquet").partitionBy(*PARTITION_COLUMNS).option("checkpointLocation", checkpoint).option("path", sink)
    return _start(w, trigger)


def validate_stream(
    spark: SparkSession, in_path: str, zebra_path: str, types: DataFrame, sink: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """Quarantine unfit kept rows of both feeds (``sink/quarantine``) and pass fit rows on
    (``sink/clean_in``, ``sink/clean_zebra``), one folder per batch."""
    # Only the columns that the checks and the conformed rows use are kept while a batch is written three times.
    ins = in_stream(spark, in_path, max_files_per_trigger).select(*tp.IN_USED_COLUMNS, F.lit(tp.IN_SIDE).alias("_feed"))
    zes = zebra_stream(spark, zebra_path, max_files_per_trigger).select(*tp.ZEBRA_USED_COLUMNS, F.lit(tp.ZEBRA_SIDE).alias("_feed"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            in_rows = batch.where(F.col("_feed") == tp.IN_SIDE).select(*tp.IN_USED_COLUMNS)
            ze_rows = batch.where(F.col("_feed") == tp.ZEBRA_SIDE).select(*tp.ZEBRA_USED_COLUMNS)
            bad = validation.in_failures(in_rows, types).unionByName(
                validation.zebra_failures(ze_rows, types)
            )
            bad.write.mode("overwrite").parquet(f"{sink}/quarantine/{BATCH_COLUMN}={batch_id}")
            clean_in = tp.conform_in(in_rows, types).where(_fit())
            clean_ze = tp.conform_zebra(ze_rows, types).where(_fit(False))
            clean_in.write.mode("overwrite").parquet(f"{sink}/clean_in/{BATCH_COLUMN}={batch_id}")
            clean_ze.write.mode("overwrite").parquet(f"{sink}/clean_zebra/{BATCH_COLUMN}={batch_id}")
        finally:
            batch.unpersist()

    union = ins.unionByName(zes, allowMissingColumns=True)
    w = union.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(w, trigger)


def _fit(typed: bool = True):
    cond = F.col("numero").isNotNull() & strict_date("day").isNotNull() & F.col("montant").isNotNull()
    return cond & F.col("type_recharge").isNotNull() if typed else cond


# -- totals -------------------------------------------------------------------------------------


def _tagged_conformed_streams(spark, in_path, zebra_path, types, max_files_per_trigger=None, prepare=lambda rows: rows) -> DataFrame:
    """Both conformed feeds, each passed through ``prepare``, with their source."""
    a = tp.conform_in(in_stream(spark, in_path, max_files_per_trigger), types)
    b = tp.conform_zebra(zebra_stream(spark, zebra_path, max_files_per_trigger), types)
    return prepare(a).withColumn(tp.SOURCE, F.lit(tp.IN_SIDE)).unionByName(prepare(b).withColumn(tp.SOURCE, F.lit(tp.ZEBRA_SIDE)))


def feed_totals_stream(
    spark: SparkSession, in_path: str, zebra_path: str, types: DataFrame, sink: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """Running per-day, per-type totals of both feeds; every row counts whenever it arrives.

    The state holds one row per (day, type), so the complete result is
    small; each batch rewrites it as ``sink/batch_id=<id>`` and the latest
    batch folder is the current table (``latest_batch``).
    """
    rows = _tagged_conformed_streams(spark, in_path, zebra_path, types, max_files_per_trigger)
    is_in, is_ze = F.col(tp.SOURCE) == tp.IN_SIDE, F.col(tp.SOURCE) == tp.ZEBRA_SIDE
    agg = rows.groupBy(*tp.GROUP_KEYS).agg(
        F.count_if(is_in).alias("in_cnt"),
        F.coalesce(F.sum(F.when(is_in, F.col("montant"))), F.lit(0.0)).alias("in_mnt"),
        F.count_if(is_ze).alias("ze_cnt"),
        F.coalesce(F.sum(F.when(is_ze, F.col("montant"))), F.lit(0.0)).alias("ze_mnt"),
    )

    def finish(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.select(
            *tp.GROUP_KEYS, "in_cnt", "in_mnt", "ze_cnt", "ze_mnt",
            (F.col("in_cnt") - F.col("ze_cnt")).alias("gap_cnt"), (F.col("in_mnt") - F.col("ze_mnt")).alias("gap_mnt"),
        )

    w = agg.writeStream.outputMode("complete").foreachBatch(batch_writer(sink, finish)).option("checkpointLocation", checkpoint)
    return _start(w, trigger)


def latest_batch(spark: SparkSession, sink: str) -> DataFrame:
    """The folder of the highest batch id under ``sink`` (for complete-mode results)."""
    all_batches = spark.read.parquet(sink)
    last = all_batches.agg(F.max(BATCH_COLUMN)).collect()[0][0]
    return all_batches.where(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)


def daily_totals_watermark_stream(
    spark: SparkSession, in_path: str, zebra_path: str, types: DataFrame, sink: str, checkpoint: str,
    lateness: str = "2 days", trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """Per-day, per-type totals that close a day once the watermark passes it plus ``lateness``.

    Event time is the top-up day.  A closed day is appended once to the
    sink (a file sink, exactly once) and forgotten; rows for a closed day
    that arrive later are ignored.  Rows without a valid day have no event
    time and are left out.
    """

    def timed(rows: DataFrame) -> DataFrame:
        dated = rows.withColumn("event_day", strict_date("day").cast("timestamp")).where(F.col("event_day").isNotNull())
        return dated.withWatermark("event_day", lateness)  # the slower feed's watermark closes a day

    rows = _tagged_conformed_streams(spark, in_path, zebra_path, types, max_files_per_trigger, timed)
    is_in, is_ze = F.col(tp.SOURCE) == tp.IN_SIDE, F.col(tp.SOURCE) == tp.ZEBRA_SIDE
    agg = rows.groupBy("event_day", "type_recharge").agg(
        F.count_if(is_in).alias("in_cnt"),
        F.coalesce(F.sum(F.when(is_in, F.col("montant"))), F.lit(0.0)).alias("in_mnt"),
        F.count_if(is_ze).alias("ze_cnt"),
        F.coalesce(F.sum(F.when(is_ze, F.col("montant"))), F.lit(0.0)).alias("ze_mnt"),
    )
    out = agg.select(
        F.date_format("event_day", "yyyyMMdd").alias("day"),
        "type_recharge", "in_cnt", "in_mnt", "ze_cnt", "ze_mnt",
        (F.col("in_cnt") - F.col("ze_cnt")).alias("gap_cnt"),
        (F.col("in_mnt") - F.col("ze_mnt")).alias("gap_mnt"),
    )
    w = out.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    return _start(w, trigger)


# -- results kept in the sink --------------------------------------------------------------------


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest entry of each key in a change log (null equal to null in keys).

    A ``max_by`` aggregation: each map task keeps only its newest entry per
    key before the shuffle, so a key touched by many batches costs little.
    """
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col("_v").getField(c).alias(c) for c in values]).select(
        *[c for c in changes.columns if c != BATCH_COLUMN]
    )


DAY_PART = "_day_part"


def _day_part(day: Column) -> Column:
    """A partition value per day that keeps empty text and null apart ('d' + day, null for null)."""
    return F.concat(F.lit("d"), day)


COUNT_COLUMNS = [LEFT_COPIES, RIGHT_COPIES]
COUNTS_SCHEMA = f"{', '.join(f'{field.name} {field.dataType.simpleString()}' for field in CONFORMED_SCHEMA)}, {LEFT_COPIES} long, {RIGHT_COPIES} long, {BATCH_COLUMN} long, {DAY_PART} string"


def _summed(counts: DataFrame) -> DataFrame:
    """Copy counts added up per conformed top-up."""
    return tp.grouped(counts, tp.CONFORMED_COLUMNS).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def detail_stream(
    spark: SparkSession, in_path: str, zebra_path: str, types: DataFrame, sink: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None, summary_sink: str | None = None,
):
    """Keep the copy counts of every conformed top-up current while both feeds stream in.

    Each batch writes the copies that it brought to ``sink``, in folders by
    batch and day, so the stream holds no state in memory however long it
    runs.  ``current_detail`` adds the batches up and reads the rows present
    on one side only, so a row leaves the detail as soon as its counterpart
    arrives.  With ``summary_sink`` each batch also recomputes the summary of
    the days it touched, from those days' folders only, and appends it with
    the list of touched days; ``current_summary_table`` reads the latest
    summary of every day.
    """
    rows = _tagged_conformed_streams(spark, in_path, zebra_path, types, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = tp.grouped(batch, tp.MATCH_COLUMNS).agg(
            F.count_if(F.col(tp.SOURCE) == tp.IN_SIDE).alias(LEFT_COPIES),
            F.count_if(F.col(tp.SOURCE) == tp.ZEBRA_SIDE).alias(RIGHT_COPIES),
        )
        counts = counts.withColumns({"year": year_of_day("day"), "month": month_of_day("day"), DAY_PART: _day_part(F.col("day"))})
        # The rebalance gives each day few files and splits an oversized day.
        by_day = counts.select(*tp.CONFORMED_COLUMNS, *COUNT_COLUMNS, DAY_PART).hint("rebalance", DAY_PART)
        by_day.write.mode("overwrite").partitionBy(DAY_PART).parquet(f"{sink}/{BATCH_COLUMN}={batch_id}")
        if summary_sink is None:
            return
        log = spark.read.schema(COUNTS_SCHEMA).parquet(sink)
        days = f"{summary_sink}/days/{BATCH_COLUMN}={batch_id}"
        log.where(F.col(BATCH_COLUMN) == batch_id).select(DAY_PART).distinct().write.mode("overwrite").parquet(days)
        touched = spark.read.schema(f"{DAY_PART} string").parquet(days)
        affected = log.join(F.broadcast(touched), log[DAY_PART].eqNullSafe(touched[DAY_PART]), "left_semi")  # one row for each day
        summary = tp.summary_unordered(tp.detail_from_counts(_summed(affected)))
        summary.withColumn(DAY_PART, _day_part(F.col("day"))).write.mode("overwrite").parquet(
            f"{summary_sink}/rows/{BATCH_COLUMN}={batch_id}"
        )

    return _start(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def compact_counts(spark: SparkSession, sink: str, snapshot_root: str) -> str:
    """Add up all batches so far in a snapshot and return its folder.

    The snapshot's name has the last batch it covers (``upto=<id>``); reads
    given the snapshot start from it and open only later batches' folders.
    Nothing is deleted.
    """
    log = spark.read.schema(COUNTS_SCHEMA).parquet(sink)
    upto = log.agg(F.max(BATCH_COLUMN)).collect()[0][0]
    folder = f"{snapshot_root}/upto={upto}"
    _summed(log.where(F.col(BATCH_COLUMN) <= upto)).write.mode("overwrite").parquet(folder)
    return folder


def current_counts(spark: SparkSession, sink: str, snapshot: str | None = None) -> DataFrame:
    """Current copy counts per conformed top-up, from all batches or from a snapshot and the batches after it."""
    log = spark.read.schema(COUNTS_SCHEMA).parquet(sink)
    if snapshot is None:
        return _summed(log)
    upto = int(snapshot.rstrip("/").rsplit("upto=", 1)[1])
    base = spark.read.parquet(snapshot)
    return _summed(base.unionByName(log.where(F.col(BATCH_COLUMN) > upto).select(*base.columns)))


def current_detail(spark: SparkSession, sink: str, snapshot: str | None = None) -> DataFrame:
    """The reconciliation detail as of the last committed batch."""
    return tp.detail_from_counts(current_counts(spark, sink, snapshot))


def current_summary(spark: SparkSession, sink: str) -> DataFrame:
    """The reconciliation summary computed from the detail change log, in report order."""
    return tp.summary(current_detail(spark, sink))


def current_summary_table(spark: SparkSession, summary_sink: str) -> DataFrame:
    """The maintained summary: for every day, the rows written by the last batch that touched it."""
    days = spark.read.parquet(f"{summary_sink}/days")
    latest = days.groupBy(DAY_PART).agg(F.max(BATCH_COLUMN).alias("_latest"))
    rows = spark.read.parquet(f"{summary_sink}/rows")
    cur = rows.join(
        latest, rows[DAY_PART].eqNullSafe(latest[DAY_PART]) & (rows[BATCH_COLUMN] == latest["_latest"]), "left_semi"
    )
    return compare.order_nulls_first(cur.select(*tp.SUMMARY_COLUMNS), tp.GROUP_KEYS)


def burst_alert_stream(
    spark: SparkSession, zebra_path: str, sink: str, checkpoint: str, threshold: int = 20,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """Subscribers receiving at least ``threshold`` ZEBRA top-ups within one clock hour (UTC).

    Counts per (subscriber, hour) only grow, so each batch appends the keys
    that reached the threshold with their new totals; ``current_alerts``
    reads the latest entry per key.
    """
    z = zebra_stream(spark, zebra_path, max_files_per_trigger).where(
        F.col("msisdn").isNotNull() & F.col("date_recharge").isNotNull()
    )
    counts = z.groupBy("msisdn", F.window("date_recharge", "1 hour").alias("_w")).agg(
        F.count(F.lit(1)).alias("topups"), F.sum("montant_recharge").alias("amount")
    )

    def alerts(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.where(F.col("topups") >= threshold).select(
            "msisdn", F.col("_w.start").alias("hour_start"), "topups", "amount"
        )

    w = counts.writeStream.outputMode("update").foreachBatch(batch_writer(sink, alerts)).option("checkpointLocation", checkpoint)
    return _start(w, trigger)


def current_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Subscriber-hours at or above the alert threshold, as of the last committed batch."""
    return latest_per_key(spark.read.parquet(sink), ["msisdn", "hour_start"])


# -- queries over a data folder: drain the feeds once, then read the result ---------------------


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_run_dir(spark, name)
    return f"{root}/sink", f"{root}/checkpoint"


def _paths_and_types(spark: SparkSession, data_dir: str):
    in_path, zebra_path = table_paths(data_dir)
    return in_path, zebra_path, feeds.read_topup_types(spark, data_dir)


def stream_conform_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed IN rows appended by a stream over the IN feed, read back after the feed is drained."""
    in_path, _, types = _paths_and_types(spark, data_dir)
    sink, ckpt = _folders(spark, "stream-conform-in")
    run_until_drained(conform_in_stream(spark, in_path, types, sink, ckpt))
    return spark.read.schema(CONFORMED_SCHEMA).parquet(sink)


def stream_conform_zebra_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed ZEBRA rows appended by a stream over the ZEBRA feed, read back after the feed is drained."""
    _, zebra_path, types = _paths_and_types(spark, data_dir)
    sink, ckpt = _folders(spark, "stream-conform-zebra")
    run_until_drained(conform_zebra_stream(spark, zebra_path, types, sink, ckpt))
    return spark.read.schema(CONFORMED_SCHEMA).parquet(sink)


def stream_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day, per-type totals of both feeds kept by a stream, after both feeds are drained."""
    in_path, zebra_path, types = _paths_and_types(spark, data_dir)
    sink, ckpt = _folders(spark, "stream-feed-totals")
    run_until_drained(feed_totals_stream(spark, in_path, zebra_path, types, sink, ckpt))
    return latest_batch(spark, sink)


def stream_daily_totals_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day totals closed two days after the watermark passes them, after both feeds are drained."""
    in_path, zebra_path, types = _paths_and_types(spark, data_dir)
    sink, ckpt = _folders(spark, "stream-daily-watermark")
    run_until_drained(daily_totals_watermark_stream(spark, in_path, zebra_path, types, sink, ckpt))
    return spark.read.parquet(sink)


def stream_reconcile_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail maintained by a stream over both feeds, after both are drained."""
    in_path, zebra_path, types = _paths_and_types(spark, data_dir)
    sink, ckpt = _folders(spark, "stream-detail")
    run_until_drained(detail_stream(spark, in_path, zebra_path, types, sink, ckpt))
    return current_detail(spark, sink)


def stream_reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary maintained by a stream over both feeds, after both are drained."""
    in_path, zebra_path, types = _paths_and_types(spark, data_dir)
    sink, ckpt = _folders(spark, "stream-summary")
    summary_sink = f"{sink}-summary"
    run_until_drained(detail_stream(spark, in_path, zebra_path, types, sink, ckpt, summary_sink=summary_sink))
    return current_summary_table(spark, summary_sink)


def stream_validate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows quarantined by a validating stream over both feeds, after both are drained."""
    in_path, zebra_path, types = _paths_and_types(spark, data_dir)
    sink, ckpt = _folders(spark, "stream-validate")
    run_until_drained(validate_stream(spark, in_path, zebra_path, types, sink, ckpt))
    return spark.read.parquet(f"{sink}/quarantine").select(*validation.QUARANTINE_COLUMNS)


def stream_subscriber_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber-hours with at least 20 ZEBRA top-ups, from a stream over the ZEBRA feed."""
    _, zebra_path, _ = _paths_and_types(spark, data_dir)
    sink, ckpt = _folders(spark, "stream-bursts")
    run_until_drained(burst_alert_stream(spark, zebra_path, sink, ckpt))
    return current_alerts(spark, sink)
