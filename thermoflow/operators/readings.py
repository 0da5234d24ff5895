"""Reading decoding, severity grading and instant alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions import json as J
from thermoflow.rules import DEFAULT_RULES, AlertRules
from thermoflow.sources.tables import distinct_records

# Wire keys of a reading payload.
READING_KEYS = ("timestamp", "sensor_id", "temperature")
READING_TYPES = "timestamp BIGINT, sensor_id STRING, temperature DOUBLE"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range
# a TIMESTAMP can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

READING_COLUMNS = (
    "msg_partition",
    "msg_offset",
    "ingest_time",
    "event_timestamp",
    "sensor_id",
    "temperature",
    "event_time",
)


def epoch_seconds_to_time(seconds: Column) -> Column:
    """Epoch seconds as a TIMESTAMP, NULL outside years 1 to 9999."""
    ok = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(ok, F.timestamp_seconds(seconds))


def with_reading_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``decodable, event_timestamp, sensor_id, temperature, event_time``
    decoded from the binary JSON payload column ``value``.

    A payload that is not exactly one JSON object decodes to nulls.
    ``timestamp`` must be a JSON integer (kept as sent, even in
    milliseconds), ``sensor_id`` a JSON string (kept exactly) or integer,
    and ``temperature`` a JSON number (NaN included, quoted numbers not).
    """
    text = J.payload_text(F.col(value))
    # Most payloads have the usual kinds and are read straight into their types;
    # only the others are parsed again into variants, which tell every kind.
    df = df.withColumn("_typed", J.parse_typed(text, READING_TYPES))
    t = F.col("_typed")
    usual = (J.is_json_object(F.col(value), text, t) & J.surely_string(t["sensor_id"])
             & J.surely_number(t["temperature"]))
    df = df.withColumn("_usual", usual)
    df = df.withColumn("_parsed", F.when(~F.col("_usual"), J.parse_object(text, READING_KEYS)))
    p = F.col("_parsed")
    ok = J.is_json_object(F.col(value), text, p)

    def either(typed: str, told: Column) -> Column:
        return F.when(F.col("_usual"), t[typed]).when(ok, told)

    df = df.withColumns(
        {
            "decodable": F.when(F.col("_usual"), True).otherwise(ok),
            "event_timestamp": either("timestamp", J.json_integer(p["timestamp"])),
            "sensor_id": either("sensor_id", J.json_string_or_integer(p["sensor_id"], text, "sensor_id")),
            "temperature": either("temperature", J.json_number(p["temperature"])),
        }
    )
    return df.withColumn(
        "event_time", epoch_seconds_to_time(F.col("event_timestamp"))
    ).drop("_typed", "_usual", "_parsed")


def decode_readings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed reading per distinct topic record.

    ``keep`` names extra columns (such as ``value`` or ``decodable``) to
    carry along.  Landing copies are removed after decoding, so the shuffle
    moves typed columns rather than multi-kilobyte payloads.
    """
    cols = list(READING_COLUMNS) + [c for c in keep if c not in READING_COLUMNS]
    decoded = with_reading_fields(messages).select(*cols)
    return distinct_records(decoded)


def severity(temperature: Column, rules: AlertRules = DEFAULT_RULES) -> Column:
    """First match wins, every threshold strict.  NULL is NORMAL; NaN
    compares above every number in Spark, so it is CRITICAL."""
    return (
        F.when(temperature > F.lit(rules.critical_above), "CRITICAL")
        .when(temperature > F.lit(rules.high_above), "HIGH")
        .when(temperature > F.lit(rules.medium_above), "MEDIUM")
        .otherwise("NORMAL")
    )


def classify_severity(readings: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Label every reading CRITICAL, HIGH, MEDIUM or NORMAL."""
    return readings.withColumn("severity", severity(F.col("temperature"), rules))


def is_alerting(sev: Column, rules: AlertRules = DEFAULT_RULES) -> Column:
    return sev.isin(*rules.alert_levels)


INSTANT_COLUMNS = (
    "msg_partition",
    "msg_offset",
    "event_timestamp",
    "sensor_id",
    "temperature",
    "severity",
    "alert_type",
    "alert_timestamp",
)


def instant_alerts(classified: DataFrame, rules: AlertRules = DEFAULT_RULES,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One alert per HIGH or CRITICAL reading; nothing is debounced or
    validated, so a repeated payload alerts again.  ``keep`` names extra
    columns to carry along."""
    return (
        classified.where(is_alerting(F.col("severity"), rules))
        .withColumns(
            {
                "alert_type": F.lit("instant_alert"),
                "alert_timestamp": F.col("event_timestamp"),
            }
        )
        .select(*INSTANT_COLUMNS, *keep)
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings as wire messages (``value``: compact JSON with timestamp,
    sensor_id and temperature in that order; null fields left out, NaN
    written bare), for replaying or backfilling the reading topic."""
    s = F.struct(
        F.col("event_timestamp").alias("timestamp"), F.col("sensor_id"), F.col("temperature")
    )
    value = F.regexp_replace(
        F.to_json(s), r'"temperature":"(NaN|Infinity|-Infinity)"', '"temperature":$1'
    )
    return readings.withColumn("value", value)


def retain_recent(readings: DataFrame, as_of: Column, horizon_seconds: int = 3600) -> DataFrame:
    """Rows the topic's retention still holds at ``as_of``: broker append
    time within ``[as_of - horizon, as_of]``, whatever the payload."""
    lower = as_of - F.make_dt_interval(secs=F.lit(horizon_seconds))
    return readings.where((F.col("ingest_time") >= lower) & (F.col("ingest_time") <= as_of))


def reading_reject_reason(df: DataFrame) -> Column:
    """First reason a decoded record cannot serve as a complete reading."""
    return (
        F.when(~F.col("decodable"), "undecodable")
        .when(F.col("event_timestamp").isNull(), "missing_timestamp")
        .when(F.col("event_time").isNull(), "bad_timestamp")
        .when(F.col("sensor_id").isNull(), "missing_sensor")
        .when(F.col("temperature").isNull(), "missing_temperature")
    )


def reading_rejects(messages: DataFrame) -> DataFrame:
    """Quarantine: records that are not complete readings, with a reason.
    NaN, fault codes and odd ids are complete readings, not rejects."""
    decoded = decode_readings(messages, keep=("value", "decodable"))
    return (
        decoded.withColumn("reason", reading_reject_reason(decoded))
        .where(F.col("reason").isNotNull())
        .select(
            "msg_partition",
            "msg_offset",
            "ingest_time",
            J.utf8_text(F.col("value")).alias("value"),
            "reason",
        )
    )
