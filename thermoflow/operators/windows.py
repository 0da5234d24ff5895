"""Per-sensor window statistics, windowed alerts and the alert feed.

Windows are epoch-aligned and half-open ``[start, end)``.  Batch windows are
computed from integer epoch seconds (a projection inside whole-stage
codegen) rather than ``window()``, and the aggregate is algebraic, so Spark
runs a partial aggregate before the shuffle: a sensor that sends a third of
all readings costs one partial row per window and map task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions import timefmt
from thermoflow.functions.numeric import mean_of_parts, mean_parts, reproducible_mean
from thermoflow.operators.readings import (
    INSTANT_COLUMNS,
    MAX_EPOCH_SECONDS,
    MIN_EPOCH_SECONDS,
    instant_alerts,
    is_alerting,
)
from thermoflow.rules import DEFAULT_RULES, AlertRules

WINDOW_STAT_COLUMNS = (
    "window_start",
    "window_end",
    "sensor_id",
    "n_rows",
    "avg_temp",
    "alert_ratio",
)


def duration_seconds(text: str) -> int:
    """Seconds in a duration such as '5 minutes', '1 hour' or '30 seconds'."""
    amount, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * scale


def window_aggregates(rules: AlertRules = DEFAULT_RULES) -> list[Column]:
    """n_rows, avg_temp (NaN-propagating mean of non-null temperatures) and
    alert_ratio (HIGH/CRITICAL rows over all rows, nulls included)."""
    return [
        F.count(F.lit(1)).alias("n_rows"),
        reproducible_mean(F.col("temperature")).alias("avg_temp"),
        (
            F.count_if(is_alerting(F.col("severity"), rules)) / F.count(F.lit(1))
        ).alias("alert_ratio"),
    ]


def _event_seconds(df: DataFrame) -> Column:
    # Epoch seconds straight from the payload field; with the range test
    # below this equals unix_seconds(event_time), and it lets a query that
    # also lists instant alerts read the same decoded columns in both
    # branches, so Spark shares one shuffle of the decoded records.
    return F.col("event_timestamp")


def _has_event_time() -> Column:
    return F.col("event_timestamp").between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def window_stats(classified: DataFrame, rules: AlertRules = DEFAULT_RULES,
                 size: str | None = None) -> DataFrame:
    """Per (sensor, tumbling window): n_rows, avg_temp and alert_ratio.

    Rows without an event time fall in no window; a null sensor forms its
    own group; repeated payloads count again.
    """
    size_s = duration_seconds(size or rules.window)
    sec = _event_seconds(classified)
    start = sec - F.pmod(sec, F.lit(size_s))
    return (
        classified.where(_has_event_time())
        .withColumn("_ws", start)
        .groupBy("_ws", "sensor_id")
        .agg(*window_aggregates(rules))
        .select(
            F.timestamp_seconds("_ws").alias("window_start"),
            F.timestamp_seconds(F.col("_ws") + size_s).alias("window_end"),
            "sensor_id",
            "n_rows",
            "avg_temp",
            "alert_ratio",
        )
    )


def sliding_stats(classified: DataFrame, size: str = "5 minutes", slide: str = "1 minute",
                  rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Moving window statistics: every row belongs to each window of length
    ``size`` whose start is a multiple of ``slide`` and that contains it.

    Readings are first summed up in panes of ``slide``, and a window adds up
    the panes it covers, so no reading is copied.  ``size`` is a multiple of
    ``slide``."""
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    if size_s % slide_s:
        raise ValueError(f"{size} is no multiple of {slide}")
    sec = _event_seconds(classified)
    panes = (
        classified.where(_has_event_time())
        .groupBy((sec - F.pmod(sec, F.lit(slide_s))).alias("_pane"), "sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(is_alerting(F.col("severity"), rules)).alias("_alerting"),
            *mean_parts(F.col("temperature")),
        )
    )
    starts = F.sequence(F.col("_pane") - (size_s - slide_s), F.col("_pane"), F.lit(slide_s).cast("bigint"))
    return (
        panes.withColumn("_ws", F.explode(starts))
        .groupBy("_ws", "sensor_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            mean_of_parts().alias("avg_temp"),
            (F.sum("_alerting") / F.sum("n_rows")).alias("alert_ratio"),
        )
        .select(
            F.timestamp_seconds("_ws").alias("window_start"),
            F.timestamp_seconds(F.col("_ws") + size_s).alias("window_end"),
            "sensor_id",
            "n_rows",
            "avg_temp",
            "alert_ratio",
        )
    )


def alert_condition(rules: AlertRules = DEFAULT_RULES, mean_above: Column | None = None,
                    ratio_above: Column | None = None, mean: Column | None = None,
                    ratio: Column | None = None) -> Column:
    """Strict window alert test: NaN mean passes, null mean fails.  ``mean``
    and ``ratio`` are ``avg_temp`` and ``alert_ratio`` unless given."""
    mean = F.col("avg_temp") if mean is None else mean
    ratio = F.col("alert_ratio") if ratio is None else ratio
    mean_t = F.lit(rules.mean_above) if mean_above is None else mean_above
    ratio_t = F.lit(rules.ratio_above) if ratio_above is None else ratio_above
    return F.coalesce(mean > mean_t, F.lit(False)) | F.coalesce(ratio > ratio_t, F.lit(False))


WINDOWED_COLUMNS = (
    "window_start",
    "window_end",
    "sensor_id",
    "avg_temp",
    "alert_ratio",
    "alert_type",
)


def windowed_alerts(stats: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Windows whose mean exceeds ``mean_above`` or whose HIGH/CRITICAL share
    exceeds ``ratio_above``."""
    return (
        stats.where(alert_condition(rules))
        .withColumn("alert_type", F.lit("windowed_alert"))
        .select(*WINDOWED_COLUMNS)
    )


def hourly_means(readings: DataFrame) -> DataFrame:
    """Per (sensor, UTC hour of event time): rows, non-null temperatures and
    their mean."""
    return (
        readings.where(F.col("event_time").isNotNull())
        .groupBy(timefmt.hour_start(F.col("event_time")).alias("hour_start"), "sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("temperature").alias("n_temps"),
            reproducible_mean(F.col("temperature")).alias("avg_temp"),
        )
    )


FEED_COLUMNS = (
    "alert_type",
    "msg_partition",
    "msg_offset",
    "window_start",
    "window_end",
    "sensor_id",
    "event_timestamp",
    "temperature",
    "severity",
    "alert_timestamp",
    "avg_temp",
    "alert_ratio",
)

FEED_TYPES = {
    "alert_type": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "sensor_id": "string",
    "event_timestamp": "bigint",
    "temperature": "double",
    "severity": "string",
    "alert_timestamp": "bigint",
    "avg_temp": "double",
    "alert_ratio": "double",
}


def to_feed_shape(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project onto the feed's nullable superset of columns (plus ``extra``
    columns kept as they are)."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(c) if c in present else F.lit(None)).cast(FEED_TYPES[c]).alias(c)
            for c in FEED_COLUMNS
        ],
        *extra,
    )


def alert_feed(instant: DataFrame, windowed: DataFrame) -> DataFrame:
    """UNION ALL of instant and windowed alerts in one superset shape; one
    reading can contribute to both."""
    return to_feed_shape(instant).unionByName(to_feed_shape(windowed))


def readings_alert_feed(classified: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """The alert feed the streaming job publishes, computed in batch."""
    return alert_feed(
        instant_alerts(classified, rules),
        windowed_alerts(window_stats(classified, rules), rules),
    )


def closed_window_alerts(classified: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Windowed alerts whose window the final watermark has closed:
    ``window_end <= max(event_time) - watermark``.  Equals the streaming
    result when rows arrive in event-time order."""
    delay = duration_seconds(rules.watermark)
    # The final watermark is one value: a scalar subquery, not a join.
    max_event = classified.select(F.max("event_time")).scalar()
    alerts = windowed_alerts(window_stats(classified, rules), rules)
    return alerts.where(
        F.col("window_end") <= max_event - F.make_dt_interval(secs=F.lit(delay))
    ).select(*WINDOWED_COLUMNS)


__all__ = [
    "INSTANT_COLUMNS",
    "alert_feed",
    "closed_window_alerts",
    "hourly_means",
    "readings_alert_feed",
    "sliding_stats",
    "window_stats",
    "windowed_alerts",
]
