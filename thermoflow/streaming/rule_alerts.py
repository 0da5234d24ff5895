"""Live alerts under a rules table that may change while the job runs.

Every micro-batch reads the rules anew, grades its readings by them and adds
the readings to the open windows of their rules, each as long as its rule says.
What is kept from batch to batch is described in ``open_windows``.

A reading whose clock runs ahead raises its instant alert, but neither joins a
window nor moves the watermark: one sensor with a wrong clock would otherwise
close the windows of all others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoflow.operators import alerts as A
from thermoflow.operators import readings as R
from thermoflow.operators import rules as rule_table
from thermoflow.operators.windows import FEED_COLUMNS, duration_seconds, to_feed_shape
from thermoflow.rules import DEFAULT_RULES
from thermoflow.streaming import jobs, open_windows, sinks

#: A window that readings join, for each rule.
WINDOW_KEY = ("rule_id", *open_windows.WINDOW_KEY)
ALERT_KEY = [*jobs.ALERT_KEY, "rule_id"]

# How far a reading's clock may run ahead of its arrival.
MAX_AHEAD = "10 minutes"


def start_rule_alerts(messages: DataFrame, rules: Callable[[], DataFrame], output: str, checkpoint: str,
                      delay: str = DEFAULT_RULES.watermark, step: str = "1 hour", available_now: bool = False,
                      publish: sinks.AlertSink | None = None) -> StreamingQuery:
    """Instant and windowed alerts under the table that ``rules()`` reads.

    ``rules`` is called once for each micro-batch, so a changed table takes
    effect with the next one, without a restart.  A batch that runs again
    keeps the rules it had.  Severities follow the rules of the batch in which
    a reading arrives, window tests those of the batch that closes the window.
    Windows close ``delay`` behind the latest event time.  Alerts go to
    ``output/alerts`` and, with ``publish``, to the alert topic or folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        used = _rules_of_batch(spark, rules, f"{output}/rules", batch_id)
        intervals = rule_table.rule_intervals(used)
        timed = jobs.new_records(batch, output, batch_id).where(F.col("event_time").isNotNull())
        timed = timed.persist(StorageLevel.MEMORY_AND_DISK)

        in_time = timed.where(~_ahead())
        marks = open_windows.watermarks(spark, in_time, output, batch_id, delay, step)

        graded = rule_table.with_rule(timed, intervals, used.count()).withColumn("severity", rule_table.rule_severity())
        size = F.col("window_minutes").cast("bigint") * 60
        closed = open_windows.add_up(graded.where(~_ahead()), size, marks, output, batch_id, step, WINDOW_KEY)
        own = used.select("rule_id", F.col("mean_above").alias("_mean_own"), F.col("ratio_above").alias("_ratio_own"))
        closed = closed.join(own, "rule_id", "left").withColumns(
            {"window_start": F.timestamp_seconds("_ws"), "window_end": F.timestamp_seconds(open_windows.window_end()),
             "ingest_time": F.lit(None).cast("timestamp")})
        instant = R.instant_alerts(graded, keep=("ingest_time", "rule_id"))
        extra = ("ingest_time", "rule_id")
        found = to_feed_shape(instant, extra).unionByName(
            to_feed_shape(rule_table.alerting_windows(closed, intervals), extra))
        sinks.append_batch(found.withColumn("value", A.alert_value()), f"{output}/alerts", batch_id)
        if publish is not None:
            written = sinks.read_version(spark, f"{output}/alerts", batch_id).dropDuplicates(ALERT_KEY)
            sinks.publish_alerts(written, publish, "rules", batch_id)

        open_windows.keep_watermark(spark, marks, output, batch_id)
        jobs.remember_records(batch, output, batch_id)
        timed.unpersist()
        batch.unpersist()

    readings = R.with_reading_fields(messages).select(*R.READING_COLUMNS)
    return jobs._start(readings, write, checkpoint, available_now, "rule_alerts")


def read_rule_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts raised so far, each once: the feed's columns and ``rule_id``."""
    found = sinks.first_emission(sinks.read_output(spark, f"{output}/alerts"), ALERT_KEY)
    return found.select("alert_type", F.col("rule_id").cast("bigint"), *FEED_COLUMNS[1:])


def _rules_of_batch(spark: SparkSession, rules: Callable[[], DataFrame], path: str, batch_id: int) -> DataFrame:
    """The rules as they were when the batch first ran, written down as one file."""
    if batch_id not in sinks.complete_batches(spark, path):
        sinks.append_batch(rules().coalesce(1), path, batch_id)
    return sinks.read_version(spark, path, batch_id)


def _ahead() -> Column:
    lead = F.unix_micros("event_time") - F.unix_micros("ingest_time")
    return lead > duration_seconds(MAX_AHEAD) * 1_000_000
