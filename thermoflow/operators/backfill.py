"""Alert files that archived readings call for but the alert archive lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.timefmt import utc_iso_millis
from thermoflow.operators.alerts import alert_value, with_route
from thermoflow.operators.archive import READING_PREFIX, classify_archive_files
from thermoflow.operators.readings import classify_severity
from thermoflow.operators.windows import readings_alert_feed


def missing_alert_files(files: DataFrame) -> DataFrame:
    """Instant and windowed alerts of the archived readings that have no file,
    each with its path and text.

    Only readings stored under their own sensor and second count.  A file
    that exists is never listed, even if it is empty or torn, so writing the
    listed ones leaves the others as they are and a second run finds nothing.
    """
    stored_at = F.concat(F.lit(READING_PREFIX), "folder", F.lit("/"), F.col("stamp").cast("string"), F.lit(".json"))
    readings = classify_archive_files(files).where(F.col("reason").isNull() & (F.col("path") == stored_at)).select(
        F.lit(None).cast("int").alias("msg_partition"), F.lit(None).cast("bigint").alias("msg_offset"),
        F.col("folder").alias("sensor_id"), F.col("stamp").alias("event_timestamp"), "temperature")
    alerts = readings_alert_feed(classify_severity(readings)).withColumn("payload", alert_value())
    routed = with_route(alerts.withColumns(
        {"has_window": F.col("window_start").isNotNull(), "window_start": utc_iso_millis(F.col("window_start"))}))
    known = files.select(F.col("path").alias("archive_key"))
    return routed.join(known, "archive_key", "left_anti").select("kind", "archive_key", "sensor_id", "payload")
