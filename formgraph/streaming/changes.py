"""Change-feed analytics from a deduplicated event table kept by a stream.

Every micro-batch of the feed is reduced on its own to event grain -- one
row per distinct ``(sid, changed, webform_id, uid)`` with its delivery count
and first and last arrival -- and written to its own folder of the event
table (rewriting the folder if the batch is replayed after a restart, with
the same input files). The stream therefore keeps no state store at all:
nothing grows with the length of the feed except the table, and writes grow
with the batch. Reading the table combines an event's rows across batches.
The reports below are exact over the whole feed: redeliveries are counted
once and late events are placed at their change time, whatever order they
arrived in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EVENT_KEYS = ["sid", "changed", "webform_id", "uid"]


def events_of_batch(changes: DataFrame) -> DataFrame:
    """One row per distinct event of a batch of feed rows, with its deliveries."""
    return changes.groupBy(*EVENT_KEYS).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived").alias("first_arrived"),
        F.max("arrived").alias("last_arrived"),
    )


def start_event_table(changes: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Maintain the event table from a streaming DataFrame of the feed."""
    table_dir = table_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        events_of_batch(batch).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id:012d}")

    writer = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current events: each event's deliveries and arrivals summed over all batches."""
    raw = spark.read.parquet(table_dir)
    return raw.groupBy(*EVENT_KEYS).agg(
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.min("first_arrived").alias("first_arrived"),
        F.max("last_arrived").alias("last_arrived"),
    )


def latest_submission_changes(events: DataFrame) -> DataFrame:
    """The newest change of every submission, with change and delivery counts."""
    return events.groupBy("sid").agg(
        F.timestamp_seconds(F.max("changed")).alias("latest_changed"),
        F.max_by("webform_id", "changed").alias("webform_id"),
        F.max_by("uid", "changed").alias("uid"),
        F.count_distinct("changed").alias("n_changes"),
        F.sum("deliveries").cast("long").alias("n_deliveries"),
        F.max("last_arrived").alias("last_arrived"),
    ).select("sid", "webform_id", "uid", "latest_changed", "n_changes", "n_deliveries", "last_arrived")


def late_change_events(events: DataFrame, min_delay_seconds: int = 180) -> DataFrame:
    """Changes whose first arrival came more than ``min_delay_seconds`` after them."""
    per_change = events.groupBy("sid", "changed").agg(
        F.min("first_arrived").alias("first_arrived"), F.sum("deliveries").cast("long").alias("deliveries")
    )
    delay = (F.unix_micros("first_arrived") - F.col("changed") * 1_000_000) / F.lit(1_000_000.0)
    return per_change.withColumn("delay_seconds", delay).where(F.col("delay_seconds") > min_delay_seconds).select(
        "sid", "changed", "first_arrived", "delay_seconds", "deliveries"
    )


def hourly_change_counts(events: DataFrame) -> DataFrame:
    """Changes, submissions and deliveries per form and UTC hour of change."""
    hour = F.timestamp_seconds(F.col("changed") - F.pmod(F.col("changed"), F.lit(3600)))
    return events.groupBy("webform_id", hour.alias("window_start")).agg(
        F.count_distinct("sid", "changed").alias("n_changes"),
        F.count_distinct("sid").alias("n_submissions"),
        F.sum("deliveries").cast("long").alias("n_deliveries"),
    )


def submission_edit_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Bursts of changes per submission separated by more than ``gap_seconds``.

    Change times are first cut into buckets ``gap_seconds`` wide. No gap
    inside a bucket can exceed ``gap_seconds``, so each ``(sid, bucket)`` lies
    within one session and reduces to its first and last change and a count,
    with map-side aggregation. Sessions are then stitched over the buckets
    alone: a submission has at most one bucket per ``gap_seconds`` of its
    active time span, however many changes it receives, so a very busy
    submission never puts its raw changes into one task.
    """
    changes = events.select("sid", "changed").distinct()
    buckets = changes.groupBy("sid", F.floor(F.col("changed") / F.lit(gap_seconds)).alias("bucket")).agg(
        F.min("changed").alias("first"), F.max("changed").alias("last"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("sid").orderBy("bucket")
    prev_last = F.lag("last").over(w)
    opens = F.when(prev_last.isNull() | ((F.col("first") - prev_last) > gap_seconds), F.col("first"))
    stitched = buckets.withColumn("start", F.max(opens).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy("sid", "start").agg(
        F.timestamp_seconds(F.min("first")).alias("session_start"),
        F.timestamp_seconds(F.max("last")).alias("session_end"),
        F.sum("n").cast("long").alias("n_changes"),
    ).select("sid", "session_start", "session_end", "n_changes")


def start_account_hours(changes: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Keep the distinct accounts of every form and hour of change as stream state.

    The state holds one row per ``(hour, webform_id, uid)`` -- the hours an
    account was active, not its raw changes -- checkpointed with the query.
    There is no watermark: a change arriving days late still lands in its
    hour, so the windows built from this table are exact whatever the
    arrival order. Each micro-batch writes the rows it updated to its own
    folder, rewritten if the batch is replayed.
    """
    hours = changes.groupBy(
        F.window(F.timestamp_seconds("changed"), "1 hour").alias("hour"), "webform_id", "uid"
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    table_dir = table_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.unix_seconds(F.col("hour.start")).alias("hour_start"), "webform_id", "uid") \
            .write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id:012d}")

    writer = hours.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_account_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct ``(hour_start, webform_id, uid)`` of the account-hours table."""
    return spark.read.parquet(table_dir).select("hour_start", "webform_id", "uid").distinct()


def _covering_windows(hour_start: Column, window_hours: int) -> Column:
    """Starts of the hourly-sliding windows of ``window_hours`` containing an hour."""
    return F.explode(F.sequence(hour_start - F.lit(3600 * (window_hours - 1)), hour_start, F.lit(3600)))


def rolling_active_accounts(account_hours: DataFrame, events: DataFrame, window_hours: int = 24) -> DataFrame:
    """Distinct accounts and changes per form in windows of ``window_hours`` sliding by an hour.

    Windows start on every whole UTC hour. Accounts come from the
    account-hours state: each active hour is spread over the windows that
    contain it and counted distinct per window. Changes are distinct
    ``(sid, changed)`` of the event table; each falls in exactly one hour,
    so per-hour counts simply add up over a window's hours. Both sides expand
    reduced rows, never raw feed rows, by the window length.
    """
    accounts = account_hours.select(_covering_windows(F.col("hour_start"), window_hours).alias("start"),
                                    "webform_id", "uid") \
        .groupBy("start", "webform_id").agg(F.count_distinct("uid").alias("n_accounts"))
    hour = F.floor(F.col("changed") / F.lit(3600)) * F.lit(3600)
    per_hour = events.select("webform_id", "sid", "changed").distinct() \
        .groupBy("webform_id", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
    changes = per_hour.select(_covering_windows(F.col("hour_start"), window_hours).alias("start"), "webform_id", "n") \
        .groupBy("start", "webform_id").agg(F.sum("n").cast("long").alias("n_changes"))
    return accounts.join(changes, ["start", "webform_id"]).select(
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + F.lit(3600 * window_hours)).alias("window_end"),
        "webform_id", F.col("n_accounts").cast("long"), "n_changes",
    )
