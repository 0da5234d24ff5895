"""One clean history of readings from the topic and the archive, and statistics over it.

Producers write times in seconds, milliseconds or as text, ids in several spellings and
values as text or fault codes.  ``repaired_readings`` brings them into one form and gives
a reason to what cannot be used; ``current_readings`` keeps one reading for each sensor
and second; statistics are sums that hours hand on to days and months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions import json as J
from thermoflow.operators.readings import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS
from thermoflow.operators.analytics import canonical_sensor_id

#: Numbers from here on are milliseconds.
MILLISECONDS_FROM = 100_000_000_000
#: Seconds by which a probe's clock may be ahead.
AHEAD = 600
#: Values that probes send when they fail.
FAULTS = (85.0, -127.0)
#: Readings above this count as hot.
HOT = 80.0
DIGITS = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
ASCII_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
KEYS = ("timestamp", "sensor_id", "temperature", "humidity")


def _number(v: Column) -> Column:
    """A JSON number, or a string of digits, as a double."""
    text = J.json_string(v)
    return F.coalesce(J.json_number(v), F.when(text.rlike(DIGITS), text.try_cast("double")))


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)


def canonical_id(sensor: Column) -> Column:
    """Unicode NFC, without white space around it, lower-cased.  Only ids beyond ASCII need Python."""
    plain = sensor.rlike(r"^[\x00-\x7F]*$")
    return F.when(plain, F.lower(F.btrim(sensor, F.lit(ASCII_SPACE)))).otherwise(canonical_sensor_id(F.when(~plain, sensor)))


def repaired_readings(payloads: DataFrame) -> DataFrame:
    """``payloads(value, arrived, ...)`` with ``sensor_id, event_second, temperature, humidity, reason``.

    ``reason`` is null for a usable reading, else the first that applies:
    undecodable, no_sensor, no_time, future, no_temperature or probe_fault.
    """
    text = J.payload_text(F.col("value"))
    rows = payloads.withColumn("_parsed", J.parse_object(text, KEYS))
    rows = rows.withColumn("_ok", J.is_json_object(F.col("value"), text, F.col("_parsed")))
    field = lambda name: F.when(F.col("_ok"), F.col("_parsed")[name])
    sent = _finite(_number(field("timestamp")))
    second = F.floor(F.when(sent >= MILLISECONDS_FROM, sent / 1000).otherwise(sent))
    rows = rows.withColumns({
        "sensor_id": canonical_id(J.json_string_or_integer(field("sensor_id"), text, "sensor_id")),
        "event_second": F.when(second.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), second),
        "temperature": _finite(_number(field("temperature"))),
        "humidity": _finite(J.json_number(field("humidity"))),
    })
    ahead = F.col("event_second") * 1_000_000 > F.unix_micros("arrived") + AHEAD * 1_000_000
    reason = (
        F.when(~F.col("_ok"), "undecodable")
        .when(F.coalesce(F.col("sensor_id"), F.lit("")) == "", "no_sensor")
        .when(F.col("event_second").isNull(), "no_time")
        .when(ahead, "future")
        .when(F.col("temperature").isNull(), "no_temperature")
        .when(F.col("temperature").isin(*FAULTS), "probe_fault")
    )
    return rows.withColumn("reason", reason).drop("_parsed", "_ok", "value")


def current_readings(readings: DataFrame) -> DataFrame:
    """The usable reading that arrived last for each sensor and second.

    Of several at one time the warmest counts, then the most humid."""
    last = F.max(F.struct("arrived", "temperature", "humidity")).alias("last")
    found = readings.where("reason IS NULL").groupBy("sensor_id", "event_second").agg(last)
    return found.select("sensor_id", "event_second", "last.temperature", "last.humidity", "last.arrived")


def period_start(grain: str, time: Column) -> Column:
    """Start of the UTC hour, day or month, in epoch seconds."""
    if grain == "month":
        days = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(time / 86400).cast("int"))
        return F.unix_date(F.trunc(days, "month")).cast("long") * 86400
    size = {"hour": 3600, "day": 86400}[grain]
    return time - F.pmod(time, F.lit(size))


SUMS = ("n", "n_hot", "n_humid", "sum_temp", "sum_humidity")


def hourly_sums(current: DataFrame) -> DataFrame:
    """What statistics need of every sensor and hour, in a form that can be added up."""
    return current.groupBy("sensor_id", period_start("hour", F.col("event_second")).alias("period")).agg(
        F.count("*").alias("n"), F.count_if(F.col("temperature") > HOT).alias("n_hot"), F.count("humidity").alias("n_humid"),
        F.sum("temperature").alias("sum_temp"), F.sum("humidity").alias("sum_humidity"),
        F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))


def coarser_sums(sums: DataFrame, grain: str) -> DataFrame:
    """The sums of shorter periods as those of days or months."""
    return sums.groupBy("sensor_id", period_start(grain, F.col("period")).alias("period")).agg(
        *(F.sum(c).alias(c) for c in SUMS), F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"))


def statistics(sums: DataFrame) -> DataFrame:
    """Readable statistics of ``sums(grain, sensor_id, period, ...)``."""
    return sums.select(
        "grain", "sensor_id", F.timestamp_seconds("period").alias("period_start"), F.col("n").alias("n_readings"), "min_temp",
        "max_temp", (F.col("sum_temp") / F.col("n")).alias("avg_temp"), (F.col("n_hot") / F.col("n")).alias("hot_share"),
        F.expr("sum_humidity / nullif(n_humid, 0)").alias("avg_humidity"))
