"""Batch queries over a data folder holding the landed topics and the
archive listing.

Each function takes ``(spark, base)``, where ``base`` is the folder with
``reading_messages``, ``alert_messages``, ``archive_files`` and
``alert_rules`` as Parquet, and returns a lazy DataFrame; nothing is
collected.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import alerts as A
from thermoflow.operators import analytics as AN
from thermoflow.operators import archive as AR
from thermoflow.operators import audits as AU
from thermoflow.operators import backfill as BF
from thermoflow.operators import readings as R
from thermoflow.operators import rules as RU
from thermoflow.operators import views as V
from thermoflow.operators import watermark as WM
from thermoflow.operators import windows as W
from thermoflow.plans import history
from thermoflow.rules import DEFAULT_RULES
from thermoflow.sources import tables as S
from thermoflow.session import work_folder
from thermoflow.sources.tables import distinct_records
from thermoflow.operators.windows import duration_seconds


# ------------------------------------------------------------------ readings


def decoded_readings(spark: SparkSession, base: str) -> DataFrame:
    return R.decode_readings(S.reading_messages(spark, base))


def classified_readings(spark: SparkSession, base: str) -> DataFrame:
    return R.classify_severity(decoded_readings(spark, base))


def decode_readings(spark: SparkSession, base: str) -> DataFrame:
    return decoded_readings(spark, base)


def reading_rejects(spark: SparkSession, base: str) -> DataFrame:
    return R.reading_rejects(S.reading_messages(spark, base))


def classify_severity(spark: SparkSession, base: str) -> DataFrame:
    return classified_readings(spark, base)


def instant_alerts(spark: SparkSession, base: str) -> DataFrame:
    return R.instant_alerts(classified_readings(spark, base))


def window_stats(spark: SparkSession, base: str) -> DataFrame:
    return W.window_stats(classified_readings(spark, base))


def windowed_alerts(spark: SparkSession, base: str) -> DataFrame:
    return W.windowed_alerts(window_stats(spark, base))


def alert_feed(spark: SparkSession, base: str) -> DataFrame:
    return W.readings_alert_feed(classified_readings(spark, base))


def encode_alerts(spark: SparkSession, base: str) -> DataFrame:
    return A.encode_alerts(alert_feed(spark, base))


def closed_window_alerts(spark: SparkSession, base: str) -> DataFrame:
    return W.closed_window_alerts(classified_readings(spark, base))


def late_reading_report(spark: SparkSession, base: str) -> DataFrame:
    n_batches = WM.batches_spanned(S.read_table(spark, base, S.READING_TOPIC))
    return WM.late_readings(classified_readings(spark, base), n_batches=n_batches)


def late_window_corrections(spark: SparkSession, base: str) -> DataFrame:
    n_batches = WM.batches_spanned(S.read_table(spark, base, S.READING_TOPIC))
    return WM.late_window_corrections(classified_readings(spark, base), n_batches=n_batches)


def stream_alert_latency(spark: SparkSession, base: str, batch: str = "1 hour", delay: str = "10 minutes") -> DataFrame:
    n_batches = WM.batches_spanned(S.read_table(spark, base, S.READING_TOPIC), batch)
    return WM.published_alert_latency(classified_readings(spark, base), replace(DEFAULT_RULES, watermark=delay), batch, n_batches)


def sliding_stats(spark: SparkSession, base: str) -> DataFrame:
    return W.sliding_stats(classified_readings(spark, base))


def sliding_window_alerts(spark: SparkSession, base: str) -> DataFrame:
    return sliding_stats(spark, base).where(W.alert_condition())


def hourly_means(spark: SparkSession, base: str) -> DataFrame:
    return W.hourly_means(decoded_readings(spark, base))


def greatest_ingest_time(df: DataFrame):
    """``max(ingest_time)`` as a scalar subquery column."""
    return df.select(F.max("ingest_time")).scalar()


def retain_recent(spark: SparkSession, base: str, as_of: str | None = None,
                  horizon: str = "1 hour") -> DataFrame:
    messages = S.reading_messages(spark, base)
    bound = F.to_timestamp(F.lit(as_of)) if as_of else greatest_ingest_time(messages)
    # Landing copies share their append time, so older records need no decoding.
    return R.decode_readings(R.retain_recent(messages, bound, duration_seconds(horizon)))


def latest_reading_per_key(spark: SparkSession, base: str) -> DataFrame:
    return AR.latest_reading_per_key(S.reading_messages(spark, base))


# -------------------------------------------------------------------- alerts


def decoded_alerts(spark: SparkSession, base: str) -> DataFrame:
    return A.decode_alerts(S.alert_messages(spark, base))


def decode_alerts(spark: SparkSession, base: str) -> DataFrame:
    return decoded_alerts(spark, base)


def normalize_alerts(spark: SparkSession, base: str) -> DataFrame:
    return A.normalize_alerts(decoded_alerts(spark, base))


def route_alerts(spark: SparkSession, base: str) -> DataFrame:
    return A.route_alerts(decoded_alerts(spark, base))


def alert_rejects(spark: SparkSession, base: str) -> DataFrame:
    return A.alert_rejects(S.alert_messages(spark, base))


def hourly_alert_counts(spark: SparkSession, base: str) -> DataFrame:
    return AN.hourly_alert_counts(normalize_alerts(spark, base))


def duplicate_alert_report(spark: SparkSession, base: str) -> DataFrame:
    records = distinct_records(S.alert_messages(spark, base))
    return AN.duplicate_alert_report(records)


def alert_latency_stats(spark: SparkSession, base: str) -> DataFrame:
    return AN.alert_latency_stats(normalize_alerts(spark, base))


def alert_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return AN.alert_reconciliation(normalize_alerts(spark, base), windowed_alerts(spark, base))


# --------------------------------------------------------------------- views


def recent_readings(spark: SparkSession, base: str) -> DataFrame:
    return V.recent_readings(decoded_readings(spark, base)).drop("event_time")


def recent_readings_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    return V.recent_readings_per_sensor(decoded_readings(spark, base))


def recent_stats(spark: SparkSession, base: str) -> DataFrame:
    return V.recent_stats(V.recent_readings(decoded_readings(spark, base)))


def recent_stats_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    return V.recent_stats_per_sensor(V.recent_readings_per_sensor(decoded_readings(spark, base)))


def trend_series(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return V.trend_series(V.recent_readings(decoded_readings(spark, base)), tz)


def recent_alerts(spark: SparkSession, base: str) -> DataFrame:
    return V.recent_alerts(normalize_alerts(spark, base))


def recent_alerts_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    return V.recent_alerts_per_sensor(normalize_alerts(spark, base))


def alert_report(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return V.alert_report(recent_alerts(spark, base), tz)


def dashboard_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return V.dashboard_snapshot(recent_readings(spark, base), recent_alerts(spark, base))


def feed_health(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    if as_of:
        bound = F.to_timestamp(F.lit(as_of))
    else:
        both = S.reading_messages(spark, base).select("ingest_time").unionByName(
            S.alert_messages(spark, base).select("ingest_time")
        )
        bound = greatest_ingest_time(both)
    return V.feed_health(recent_readings(spark, base), recent_alerts(spark, base), bound)


def sensor_status_board(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    messages = S.reading_messages(spark, base)
    bound = F.to_timestamp(F.lit(as_of)) if as_of else greatest_ingest_time(messages)
    classified = R.classify_severity(R.decode_readings(messages))
    return V.sensor_status_board(classified, W.windowed_alerts(W.window_stats(classified)), bound)


# ------------------------------------------------------------------- archive


def list_sensors(spark: SparkSession, base: str) -> DataFrame:
    return AR.list_sensors(S.archive_files(spark, base))


def archive_inventory(spark: SparkSession, base: str) -> DataFrame:
    return AR.archive_inventory(S.archive_files(spark, base))


def archive_missing_readings(spark: SparkSession, base: str) -> DataFrame:
    return AR.archive_missing_readings(latest_reading_per_key(spark, base),
                                       S.archive_files(spark, base))


def archive_compaction(spark: SparkSession, base: str) -> DataFrame:
    folder = work_folder(spark, "compacted-archive")
    table, _ = AR.compact_archive(S.archive_files(spark, base), folder)
    return spark.read.parquet(table).select(*AR.COMPACTED_COLUMNS)


def archive_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return AR.quarantined_files(AR.classify_archive_files(S.archive_files(spark, base)))


def alert_archive_backfill(spark: SparkSession, base: str) -> DataFrame:
    files = S.archive_files(spark, base)
    path = work_folder(spark, "missing-alerts")
    BF.missing_alert_files(files).write.parquet(path)
    return spark.read.parquet(path)


def history_read(spark: SparkSession, base: str,
                 sensors: tuple[str, ...] = ("sensor-000001", "probe1"),
                 start: str = "2025-02-05T00:00:00Z", end: str = "2025-02-07T00:00:00Z") -> DataFrame:
    return AR.archived_history(S.archive_files(spark, base), list(sensors), start, end)


def archive_merge(spark: SparkSession, base: str) -> DataFrame:
    merged = AR.archive_merge(S.archive_files(spark, base), latest_reading_per_key(spark, base))
    path = AR.write_merged(merged, work_folder(spark, "merged-archive"))
    return spark.read.parquet(path)


def reading_backfill_replay(spark: SparkSession, base: str) -> DataFrame:
    compacted = AR.archive_compaction(S.archive_files(spark, base))
    path = AR.write_replay(AR.backfill_replay(compacted), work_folder(spark, "replay"))
    return spark.read.parquet(path)


def alert_history_read(spark: SparkSession, base: str, start: str = "2025-02-05T00:00:00Z",
                       end: str = "2025-02-07T00:00:00Z") -> DataFrame:
    return AR.alert_history(S.archive_files(spark, base), start, end)


# ----------------------------------------------------------------- analytics


def sensor_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return AN.sensor_daily_summary(classified_readings(spark, base))


def top_alerting_sensors(spark: SparkSession, base: str) -> DataFrame:
    classified = classified_readings(spark, base)
    return AN.top_alerting_sensors(
        R.instant_alerts(classified), W.windowed_alerts(W.window_stats(classified))
    )


def alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    return AN.alert_episodes(windowed_alerts(spark, base))


def sensor_last_seen(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    messages = S.reading_messages(spark, base)
    bound = F.to_timestamp(F.lit(as_of)) if as_of else greatest_ingest_time(messages)
    return AN.sensor_last_seen(R.decode_readings(messages), bound)


def duplicate_reading_report(spark: SparkSession, base: str) -> DataFrame:
    return AN.duplicate_reading_report(decoded_readings(spark, base))


def ingest_lag_stats(spark: SparkSession, base: str) -> DataFrame:
    return AN.ingest_lag_stats(decoded_readings(spark, base))


def schema_drift_report(spark: SparkSession, base: str) -> DataFrame:
    decoded = R.decode_readings(S.reading_messages(spark, base), keep=("value", "decodable"))
    return AN.schema_drift_report(decoded)


def approx_sensor_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return AN.approx_sensor_percentiles(decoded_readings(spark, base))


def approx_distinct_sensors(spark: SparkSession, base: str) -> DataFrame:
    return AN.approx_distinct_sensors(decoded_readings(spark, base))


def approx_heavy_sensors(spark: SparkSession, base: str) -> DataFrame:
    return AN.approx_heavy_sensors(decoded_readings(spark, base))


def ingest_rate(spark: SparkSession, base: str) -> DataFrame:
    records = distinct_records(
        S.reading_messages(spark, base).select(
            "msg_partition", "msg_offset", "ingest_time",
            F.octet_length("value").alias("value_bytes"),
        )
    )
    return AN.ingest_rate(records)


def sensor_id_variants(spark: SparkSession, base: str) -> DataFrame:
    return AN.sensor_id_variants(decoded_readings(spark, base))


def anomaly_detection(spark: SparkSession, base: str) -> DataFrame:
    return AN.anomaly_detection(decoded_readings(spark, base))


def custom_threshold_alerts(spark: SparkSession, base: str) -> DataFrame:
    return RU.custom_threshold_alerts(decoded_readings(spark, base), S.alert_rules(spark, base))


def rule_coverage(spark: SparkSession, base: str) -> DataFrame:
    return RU.rule_coverage(decoded_readings(spark, base), S.alert_rules(spark, base))


def threshold_impact(spark: SparkSession, base: str) -> DataFrame:
    return RU.threshold_impact(decoded_readings(spark, base), S.alert_rules(spark, base))


# -------------------------------------------------------------------- audits


def topic_loss_audit(spark: SparkSession, base: str) -> DataFrame:
    return AU.topic_losses(S.read_table(spark, base, S.READING_TOPIC), "temperature_data").unionByName(
        AU.topic_losses(S.read_table(spark, base, S.ALERT_TOPIC), "temperature_alerts"))


def sensor_outages(spark: SparkSession, base: str, as_of: str | None = None, min_gap: str = "10 minutes") -> DataFrame:
    messages = S.reading_messages(spark, base)
    bound = F.to_timestamp(F.lit(as_of)) if as_of else greatest_ingest_time(messages)
    return AU.sensor_outages(R.decode_readings(messages), bound, duration_seconds(min_gap))


# ------------------------------------------------ independent SQL statements
# DuckDB statements of what some queries return, over views named after the
# tables.  Tests compare the Spark queries with them.

INGEST_RATE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, ingest_time) AS minute_start,
       count(*) AS n_records,
       coalesce(sum(octet_length(value)), 0) AS n_bytes,
       count(DISTINCT msg_partition) AS n_partitions
FROM (SELECT DISTINCT msg_partition, msg_offset, ingest_time, value FROM reading_messages)
GROUP BY 1
"""

DUPLICATE_ALERT_REPORT_SQL = """
SELECT value, count(*) AS n_records, min(ingest_time) AS first_ingest,
       max(ingest_time) AS last_ingest
FROM (SELECT DISTINCT msg_partition, msg_offset, ingest_time, value FROM alert_messages)
WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value
HAVING count(*) >= 2
"""

LIST_SENSORS_SQL = """
SELECT split_part(path, '/', 3) AS sensor_id, count(*) AS n_files
FROM archive_files
WHERE starts_with(path, '/temperature_data/')
GROUP BY 1
"""


def clean_history(spark: SparkSession, base: str) -> DataFrame:
    """The clean reading history of archive and topic, published as a whole."""
    store = work_folder(spark, "readings")
    history.extend_store(store, S.reading_messages(spark, base), S.archive_files(spark, base))
    return history.publish_history(spark, store)


def history_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Hourly, daily and monthly statistics, from the archive first and then from what the topic adds."""
    store = work_folder(spark, "readings")
    messages, files = S.reading_messages(spark, base), S.archive_files(spark, base)
    for new in (messages.limit(0), messages):
        run = history.extend_store(store, new, files)
        history.refresh_statistics(spark, store, run)
    return history.read_statistics(spark, store)
