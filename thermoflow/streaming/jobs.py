"""Structured Streaming jobs of the monitoring system.

* ``start_window_job``: per-sensor 5-minute windows with a 10-minute
  watermark, each window emitted once when the watermark closes it; the
  windows that break the rules are published as alert messages.
* ``start_instant_job``: one alert message per HIGH or CRITICAL reading, as
  soon as it arrives, late or not.
* ``start_alert_job``: both of these over one reading of the topic.
* ``start_recent_job``: keeps the dashboard's last-N readings or alerts as
  a versioned snapshot, one version per micro-batch.
* ``start_severity_counts``: running count per sensor and severity.
* ``start_reading_archive`` / ``start_alert_archive``: replay-safe archives
  with a quarantine of records that cannot be keyed.
* ``tap_batches``: hands each classified micro-batch to a callback.

Every job needs a checkpoint folder; restarting on the same checkpoint
resumes where the last committed micro-batch ended.  Outputs are written
with ``thermoflow.streaming.sinks`` (append-only, batch-stamped), and the
``read_*`` functions resolve them into results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoflow.functions import json as J
from thermoflow.functions.timefmt import epoch_seconds_utc_date
from thermoflow.operators import alerts as A
from thermoflow.operators import readings as R
from thermoflow.operators import views as V
from thermoflow.operators import windows as W
from thermoflow.operators.archive import latest_per_key
from thermoflow.rules import DEFAULT_RULES, AlertRules
from thermoflow.sources.tables import ARRIVAL_ORDER, RECORD_KEY
from thermoflow.streaming import offsets, open_windows, sinks


def _start(df: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, name: str | None = None, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def classified_stream(messages: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Decode the fixed three-field reading schema and grade severity."""
    decoded = R.with_reading_fields(messages).select(*R.READING_COLUMNS)
    return R.classify_severity(decoded, rules)


def new_records(batch: DataFrame, output: str, batch_id: int) -> DataFrame:
    """The records of a batch that neither it nor an earlier one held before.

    A partition may lag behind the others by any time, so no age tells a copy
    from a late record: ``output/seen`` keeps the offsets met, as ranges."""
    # Copies are alike in every column; grouping by all of them needs no sort.
    rows = batch.distinct()
    seen = sinks.latest_version(batch.sparkSession, f"{output}/seen", before=batch_id)
    return rows if seen is None else offsets.unseen(rows, seen)


def remember_records(batch: DataFrame, output: str, batch_id: int) -> None:
    """Add the batch's offsets to those met; call it when its results are written."""
    met = offsets.ranges(batch)
    seen = sinks.latest_version(batch.sparkSession, f"{output}/seen", before=batch_id)
    if seen is not None:
        met = offsets.joined(met.unionByName(seen.drop("batch_id")))
    sinks.append_batch(met, f"{output}/seen", batch_id)


# --------------------------------------------------------------- alert job


def start_window_job(messages: DataFrame, output: str, checkpoint: str,
                     rules: AlertRules = DEFAULT_RULES, available_now: bool = False,
                     publish: sinks.AlertSink | None = None, step: str = "1 hour") -> StreamingQuery:
    """Closed windows to ``output/emitted``: their statistics, the step of
    arrival that closed them (``closed_in``) and, for windows that break the
    rules, the alert message published for them in ``value`` (null otherwise).
    With ``publish`` the messages also go to the alert topic or folder.

    The watermark trails the greatest event time by ``rules.watermark``.  A
    reading whose window closed before its step of arrival is dropped, and each
    window is emitted once, when ``window_end <= watermark``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        timed = new_records(batch, output, batch_id).where(F.col("event_time").isNotNull())
        timed = timed.persist(StorageLevel.MEMORY_AND_DISK)
        _emit_windows(timed, output, batch_id, rules, publish, step)
        remember_records(batch, output, batch_id)
        timed.unpersist()
        batch.unpersist()

    return _start(classified_stream(messages, rules), write, checkpoint, available_now, "window_alerts")


def _emit_windows(timed: DataFrame, output: str, batch_id: int, rules: AlertRules,
                  publish: sinks.AlertSink | None, step: str) -> None:
    """Add new readings with an event time to their windows; write and publish those that close."""
    spark = timed.sparkSession
    size = F.lit(W.duration_seconds(rules.window)).cast("bigint")
    marks = open_windows.watermarks(spark, timed, output, batch_id, rules.watermark, step)
    closed = open_windows.add_up(timed, size, marks, output, batch_id, step, rules=rules)
    stats = open_windows.with_closing_step(closed, marks).select(
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds(open_windows.window_end()).alias("window_end"),
        "sensor_id", "n_rows", "avg_temp", "alert_ratio", "closed_in")
    alerting = W.alert_condition(rules)
    emitted = stats.withColumn("alert_type", F.lit("windowed_alert")).withColumn(
        "value", F.when(alerting, A.windowed_value())
    ).withColumn("alert_type", F.when(alerting, F.col("alert_type")))
    sinks.append_batch(emitted, f"{output}/emitted", batch_id)
    if publish is not None:
        written = sinks.read_version(spark, f"{output}/emitted", batch_id, emitted.schema)
        sinks.publish_alerts(written, publish, "window", batch_id)
    open_windows.keep_watermark(spark, marks, output, batch_id)


def start_instant_job(messages: DataFrame, output: str, checkpoint: str,
                      rules: AlertRules = DEFAULT_RULES, available_now: bool = False,
                      publish: sinks.AlertSink | None = None) -> StreamingQuery:
    """Instant alerts, encoded as topic messages, to ``output/alerts`` (and
    to ``publish`` when given).  No event-time watermark: late readings
    still alert.  A record that lands in several batches alerts once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        _emit_instant(new_records(batch, output, batch_id), output, batch_id, rules, publish)
        remember_records(batch, output, batch_id)
        batch.unpersist()

    return _start(classified_stream(messages, rules), write, checkpoint, available_now, "instant_alerts")


def _emit_instant(readings: DataFrame, output: str, batch_id: int, rules: AlertRules,
                  publish: sinks.AlertSink | None) -> None:
    """Write and publish the instant alerts of new readings."""
    alerts = R.instant_alerts(readings, rules, keep=("ingest_time",))
    sinks.append_batch(_published(W.to_feed_shape(alerts, ("ingest_time",))), f"{output}/alerts", batch_id)
    if publish is not None:
        written = sinks.read_version(readings.sparkSession, f"{output}/alerts", batch_id)
        sinks.publish_alerts(written, publish, "instant", batch_id)


def start_alert_job(messages: DataFrame, window_output: str, instant_output: str, checkpoint: str,
                    rules: AlertRules = DEFAULT_RULES, available_now: bool = False,
                    publish: sinks.AlertSink | None = None, step: str = "1 hour") -> StreamingQuery:
    """``start_window_job`` and ``start_instant_job`` in one: the topic is read,
    decoded and cleared of copies once for both kinds of alerts."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        readings = new_records(batch, window_output, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        _emit_instant(readings, instant_output, batch_id, rules, publish)
        _emit_windows(readings.where(F.col("event_time").isNotNull()), window_output, batch_id, rules, publish, step)
        remember_records(batch, window_output, batch_id)
        readings.unpersist()
        batch.unpersist()

    return _start(classified_stream(messages, rules), write, checkpoint, available_now, "alerts")


def _published(feed: DataFrame) -> DataFrame:
    """Feed rows with their topic message."""
    return feed.withColumn("value", A.alert_value())


ALERT_KEY = ["alert_type", "msg_partition", "msg_offset", "window_start", "sensor_id"]


def read_window_stats(spark: SparkSession, window_output: str) -> DataFrame:
    """Emitted windows with the micro-batch that emitted them."""
    df = sinks.read_output(spark, f"{window_output}/emitted")
    return sinks.first_emission(df, ["window_start", "sensor_id"])


def read_alerts(spark: SparkSession, window_output: str, instant_output: str) -> DataFrame:
    """Alerts published by the window and instant jobs: the feed columns
    plus ``value``, one row per alert."""
    windowed = W.to_feed_shape(
        read_window_stats(spark, window_output).where(F.col("value").isNotNull()),
        ("value", "batch_id"),
    )
    instant = sinks.first_emission(sinks.read_output(spark, f"{instant_output}/alerts"), ALERT_KEY)
    return windowed.unionByName(W.to_feed_shape(instant, ("value", "batch_id")))


# ------------------------------------------------------------ recent lists


def reading_candidates(messages: DataFrame) -> DataFrame:
    """Readings the dashboard can show (they have an event timestamp)."""
    return R.with_reading_fields(messages).where(F.col("event_timestamp").isNotNull()).select(
        *RECORD_KEY, "ingest_time", "event_timestamp", "sensor_id", "temperature", "event_time"
    )


def alert_candidates(messages: DataFrame) -> DataFrame:
    """Normalised alerts (the dashboard's alert shape)."""
    return A.normalize_alerts(A.with_alert_fields(messages))


#: Newest records of a batch that are looked at first, for each place of the snapshot.
READ_AHEAD = 100


def _last(rows: DataFrame, n: int) -> DataFrame:
    """The last ``n`` arrivals (a per-partition top-N, so ``rows`` are never sorted as a whole)."""
    return rows.orderBy(*[F.col(c).desc() for c in ARRIVAL_ORDER]).limit(n)


def _last_shown(batch: DataFrame, shown: Callable[[DataFrame], DataFrame], n: int) -> DataFrame:
    """The last ``n`` different records of a batch that ``shown`` keeps.

    ``shown`` decodes payloads, so it gets the newest arrivals first.  Only if
    these hold fewer than ``n`` such records does it go through the whole batch."""
    def pick(rows: DataFrame) -> DataFrame:
        return _last(shown(rows).dropDuplicates(list(RECORD_KEY)), n)

    newest = pick(_last(batch, n * READ_AHEAD)).persist(StorageLevel.MEMORY_AND_DISK)
    if newest.count() == n:
        return newest
    newest.unpersist()
    return pick(batch).persist(StorageLevel.MEMORY_AND_DISK)


def start_recent_job(records: DataFrame, output: str, checkpoint: str, n: int = V.RECENT_N,
                     available_now: bool = False,
                     shown: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> StreamingQuery:
    """Keep the last ``n`` arrivals current as a snapshot table.

    ``shown`` turns topic records into what the dashboard shows and drops the
    others (``reading_candidates`` or ``alert_candidates``); without it,
    ``records`` are taken as they are.

    Each micro-batch loses its landing copies, which would take up places,
    and merges the previous snapshot with its own last ``n`` arrivals; the job
    then drops records met before (replays, later copies), keeps
    the last ``n`` and appends them as the snapshot version of this batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        newest = _last_shown(batch, shown, n)
        previous = sinks.latest_version(batch.sparkSession, output, before=batch_id)
        pool = newest
        if previous is not None:
            pool = pool.unionByName(previous.select(*newest.columns))
        sinks.append_batch(_last(pool.dropDuplicates(list(RECORD_KEY)), n), output, batch_id)
        newest.unpersist()

    return _start(records, write, checkpoint, available_now)


def read_recent(spark: SparkSession, output: str, view: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current snapshot shaped by ``view`` (for example
    ``views.recent_readings``)."""
    return view(sinks.latest_version(spark, output).drop("batch_id"))


def read_dashboard(spark: SparkSession, readings_snapshot: str, alerts_snapshot: str) -> DataFrame:
    """One row: both dashboard lists as ordered arrays and their sizes."""
    r = read_recent(spark, readings_snapshot, V.recent_readings)
    a = read_recent(spark, alerts_snapshot, V.recent_alerts)
    return V.dashboard_snapshot(r, a).select(
        "temperature",
        "alerts",
        F.size("temperature").cast("bigint").alias("data_points"),
        F.size("alerts").cast("bigint").alias("active_alerts"),
    )


# ---------------------------------------------------------- running counts


def start_severity_counts(messages: DataFrame, output: str, checkpoint: str,
                          rules: AlertRules = DEFAULT_RULES,
                          available_now: bool = False) -> StreamingQuery:
    """Running count of readings per (sensor, severity); every record counts
    once, late or undecodable ones included.  Each batch appends the counts of
    its new records."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        counts = new_records(batch, output, batch_id).groupBy("sensor_id", "severity").agg(F.count(F.lit(1)).alias("n_readings"))
        sinks.append_batch(counts, f"{output}/counts", batch_id)
        remember_records(batch, output, batch_id)
        batch.unpersist()

    return _start(classified_stream(messages, rules), write, checkpoint, available_now, "severity_counts")


def read_severity_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts as of now.  A batch that ran twice wrote the same rows again."""
    df = sinks.read_output(spark, f"{output}/counts").dropDuplicates()
    return df.groupBy("sensor_id", "severity").agg(F.sum("n_readings").alias("n_readings"))


# ------------------------------------------------------------------- taps


def tap_batches(classified: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = False) -> StreamingQuery:
    """Hand each classified micro-batch to ``fn(batch, batch_id)``."""
    return _start(classified, fn, checkpoint, available_now, "classified_tap")


# --------------------------------------------------------------- archives


ARCHIVE_COLUMNS = (
    "sensor_id",
    "event_timestamp",
    "event_date",
    "temperature",
    "payload",
    "msg_partition",
    "msg_offset",
    "ingest_time",
)


def start_reading_archive(messages: DataFrame, output: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Archive every keyed reading (partitioned by event date, extra payload
    fields kept) and quarantine records without sensor or timestamp."""
    decoded = R.with_reading_fields(messages)
    reason = (
        F.when(~F.col("decodable"), "undecodable")
        .when(F.col("event_timestamp").isNull(), "missing_timestamp")
        .when(F.col("sensor_id").isNull(), "missing_sensor")
    )
    rows = decoded.select(
        *RECORD_KEY,
        "ingest_time",
        "sensor_id",
        "event_timestamp",
        F.when(F.col("event_time").isNotNull(), epoch_seconds_utc_date(F.col("event_timestamp"))).alias("event_date"),
        "temperature",
        J.utf8_text(F.col("value")).alias("payload"),
        reason.alias("reason"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        sinks.append_batch(
            batch.where(F.col("reason").isNull()).select(*ARCHIVE_COLUMNS),
            f"{output}/archive", batch_id, partition_by=("event_date",),
        )
        sinks.append_batch(
            batch.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "ingest_time", "payload", "reason"),
            f"{output}/quarantine", batch_id,
        )
        batch.unpersist()

    return _start(rows, write, checkpoint, available_now, "reading_archive")


def read_reading_archive(spark: SparkSession, output: str) -> DataFrame:
    """The archive as of now: last arrival per (sensor_id, event_timestamp)."""
    df = sinks.read_output(spark, f"{output}/archive")
    return latest_per_key(
        df, ["sensor_id", "event_timestamp"],
        value_cols=["event_date", "temperature", "payload", "msg_partition", "msg_offset",
                    "ingest_time"],
    ).select(*ARCHIVE_COLUMNS)


ALERT_ARCHIVE_COLUMNS = (
    "kind",
    "archive_key",
    "sensor_id",
    "event_key",
    "payload",
    "msg_partition",
    "msg_offset",
    "ingest_time",
)


def start_alert_archive(messages: DataFrame, output: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Archive instant alerts by (sensor, event time) and windowed alerts by
    (sensor, window start), in separate ``kind`` partitions; undecodable or
    keyless records go to the quarantine."""
    routed = A.with_route(A.with_alert_fields(messages))
    event_key = F.when(F.col("kind") == "avg_temp", F.col("window_start")).otherwise(
        F.col("event_timestamp").cast("string")
    )
    rows = routed.select(
        *RECORD_KEY,
        "ingest_time",
        "decodable",
        "kind",
        "archive_key",
        "sensor_id",
        event_key.alias("event_key"),
        J.utf8_text(F.col("value")).alias("payload"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        keyed = F.col("decodable") & (F.col("kind") != "rejected")
        sinks.append_batch(batch.where(keyed).select(*ALERT_ARCHIVE_COLUMNS),
                           f"{output}/archive", batch_id, partition_by=("kind",))
        reason = F.when(~F.col("decodable"), "undecodable").otherwise("missing_key")
        sinks.append_batch(
            batch.where(~keyed).select(*RECORD_KEY, "ingest_time", "payload", reason.alias("reason")),
            f"{output}/quarantine", batch_id,
        )
        batch.unpersist()

    return _start(rows, write, checkpoint, available_now, "alert_archive")


def read_alert_archive(spark: SparkSession, output: str) -> DataFrame:
    """The alert archive as of now: last arrival per archive key."""
    df = sinks.read_output(spark, f"{output}/archive")
    return latest_per_key(
        df, ["archive_key"],
        value_cols=["kind", "sensor_id", "event_key", "payload", "msg_partition", "msg_offset",
                    "ingest_time"],
    ).select(*ALERT_ARCHIVE_COLUMNS)


def read_archived_alerts(spark: SparkSession, output: str) -> DataFrame:
    """``(kind, archive_key, sensor_id, n_alerts, payload)`` of an archive of published alerts.

    Several alerts can share a key, such as those of a reading that was sent
    twice: ``payload`` is the message whose reading arrived last.  An alert
    that was published or archived again counts once.
    """
    df = sinks.read_output(spark, f"{output}/archive").dropDuplicates(["archive_key", *RECORD_KEY])
    last = F.max_by(F.struct("kind", "sensor_id", "payload"), F.struct(*ARRIVAL_ORDER)).alias("last")
    return df.groupBy("archive_key").agg(F.count(F.lit(1)).alias("n_alerts"), last).select(
        "last.kind", "archive_key", "last.sensor_id", "n_alerts", "last.payload")
