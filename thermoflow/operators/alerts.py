"""Alert messages: encoding, decoding, normalisation for the dashboard and
routing to the alert archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions import json as J
from thermoflow.functions.timefmt import parse_iso_utc_millis, utc_iso_millis
from thermoflow.sources.tables import distinct_records

# Keys of the two alert shapes, in wire order.
INSTANT_KEYS = (
    "event_timestamp",
    "sensor_id",
    "temperature",
    "severity",
    "alert_type",
    "alert_timestamp",
)
WINDOWED_KEYS = ("window", "sensor_id", "avg_temp", "alert_ratio", "alert_type")
ALERT_KEYS = (
    "event_timestamp",
    "sensor_id",
    "temperature",
    "severity",
    "alert_type",
    "alert_timestamp",
    "window",
    "avg_temp",
    "alert_ratio",
)

DECODED_ALERT_COLUMNS = (
    "msg_partition",
    "msg_offset",
    "ingest_time",
    "decodable",
    "has_window",
    "event_timestamp",
    "sensor_id",
    "temperature",
    "severity",
    "alert_type",
    "alert_timestamp",
    "window_start",
    "window_end",
    "avg_temp",
    "alert_ratio",
)

_NON_FINITE_FIELDS = r'"(temperature|avg_temp|alert_ratio)":"(NaN|Infinity|-Infinity)"'


def _json_text(struct: Column) -> Column:
    """Compact JSON without null fields.  Spark quotes non-finite doubles;
    the topic carries them as bare NaN / Infinity tokens."""
    return F.regexp_replace(F.to_json(struct), _NON_FINITE_FIELDS, '"$1":$2')


def instant_value() -> Column:
    """Topic message of an instant alert, fields in wire order."""
    return _json_text(F.struct(*[F.col(k) for k in INSTANT_KEYS]))


def windowed_value() -> Column:
    """Topic message of a windowed alert; window bounds as
    'yyyy-MM-ddTHH:mm:ss.SSSZ' in UTC."""
    window = F.struct(
        utc_iso_millis(F.col("window_start")).alias("start"),
        utc_iso_millis(F.col("window_end")).alias("end"),
    )
    return _json_text(
        F.struct(
            window.alias("window"),
            F.col("sensor_id"),
            F.col("avg_temp"),
            F.col("alert_ratio"),
            F.col("alert_type"),
        )
    )


def alert_value() -> Column:
    """The topic message of a feed row: a compact JSON object holding only
    its own shape's fields in wire order, null fields left out."""
    return F.when(F.col("alert_type") == "windowed_alert", windowed_value()).otherwise(
        instant_value()
    )


def encode_alerts(feed: DataFrame) -> DataFrame:
    """One JSON message per alert of the feed with the alert's identity."""
    return feed.select(
        "alert_type", "msg_partition", "msg_offset", "window_start", "sensor_id",
        alert_value().alias("value"),
    )


def with_alert_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Decode a binary alert payload of either shape into typed columns."""
    text = J.payload_text(F.col(value))
    df = df.withColumn("_parsed", J.parse_object(text, ALERT_KEYS))
    p = F.col("_parsed")
    ok = J.is_json_object(F.col(value), text, p)
    w = p["window"]
    return df.withColumns(
        {
            "decodable": ok,
            "has_window": ok & J.has_key(w),
            "event_timestamp": F.when(ok, J.json_integer(p["event_timestamp"])),
            "sensor_id": F.when(ok, J.json_string_or_integer(p["sensor_id"], text, "sensor_id")),
            "temperature": F.when(ok, J.json_number_or_decimal_string(p["temperature"])),
            "severity": F.when(ok, J.json_string(p["severity"])),
            "alert_type": F.when(ok, J.json_string(p["alert_type"])),
            "alert_timestamp": F.when(ok, J.json_integer(p["alert_timestamp"])),
            "window_start": F.when(ok, J.json_string(J.field(w, "$.start"))),
            "window_end": F.when(ok, J.json_string(J.field(w, "$.end"))),
            "avg_temp": F.when(ok, J.json_number_or_decimal_string(p["avg_temp"])),
            "alert_ratio": F.when(ok, J.json_number_or_decimal_string(p["alert_ratio"])),
        }
    ).drop("_parsed")


def decode_alerts(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per distinct alert record, superset of both shapes."""
    cols = list(DECODED_ALERT_COLUMNS) + [c for c in keep if c not in DECODED_ALERT_COLUMNS]
    return distinct_records(with_alert_fields(messages).select(*cols))


def normalized_type(alert_type: Column) -> Column:
    """The alert type with every '_alert' removed, case kept."""
    return F.replace(alert_type, F.lit("_alert"), F.lit(""))


def _normalized_fields(df: DataFrame) -> dict[str, Column]:
    t = normalized_type(F.col("alert_type"))
    window_ms = parse_iso_utc_millis(F.col("window_start"))
    instant = t == "instant"
    windowed = t == "windowed"
    return {
        "_type": t,
        "_window_ms": window_ms,
        "timestamp": F.when(instant, F.try_multiply(F.col("event_timestamp"), F.lit(1000)))
        .when(windowed, window_ms),
        "temperature_n": F.when(instant, F.col("temperature")).when(windowed, F.col("avg_temp")),
        "severity_n": F.when(instant, F.coalesce(F.col("severity"), F.lit("UNKNOWN")))
        .when(windowed, F.lit("WINDOWED_ALERT")),
    }


def alert_reject_reason() -> Column:
    """First reason the dashboard cannot use an alert record, or NULL."""
    t = F.col("_type")
    instant = t == "instant"
    return (
        F.when(~F.col("decodable"), "undecodable")
        .when(t.isNull() | ~t.isin("instant", "windowed"), "unknown_type")
        .when(F.col("sensor_id").isNull(), "missing_sensor")
        .when(instant & F.col("event_timestamp").isNull(), "missing_time")
        .when(~instant & F.col("_window_ms").isNull(), "missing_time")
        .when(instant & F.col("temperature").isNull(), "missing_value")
        .when(~instant & F.col("avg_temp").isNull(), "missing_value")
    )


NORMALIZED_COLUMNS = (
    "msg_partition",
    "msg_offset",
    "ingest_time",
    "timestamp",
    "sensor_id",
    "alert_type",
    "temperature",
    "severity",
)


def with_normalization(decoded: DataFrame) -> DataFrame:
    """Add the normalised fields and the reject reason to decoded alerts."""
    return decoded.withColumns(_normalized_fields(decoded)).withColumn(
        "reason", alert_reject_reason()
    )


def normalize_alerts(decoded: DataFrame) -> DataFrame:
    """Fold both alert shapes into (timestamp ms, sensor_id, alert_type,
    temperature, severity); unknown types and incomplete records drop out.

    Instant: event_timestamp x 1000, own temperature, severity or UNKNOWN.
    Windowed: window start in ms (it must carry a fraction and a 'Z'),
    avg_temp, severity WINDOWED_ALERT.  Type alone decides the shape.
    """
    n = with_normalization(decoded)
    return n.where(F.col("reason").isNull() & F.col("timestamp").isNotNull()).select(
        "msg_partition",
        "msg_offset",
        "ingest_time",
        "timestamp",
        "sensor_id",
        F.col("_type").alias("alert_type"),
        F.col("temperature_n").alias("temperature"),
        F.col("severity_n").alias("severity"),
    )


def alert_rejects(messages: DataFrame) -> DataFrame:
    """Quarantine of alert records normalisation drops, with the first
    reason that applies and the payload as text."""
    decoded = decode_alerts(messages, keep=("value",))
    n = with_normalization(decoded)
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("timestamp").isNull(), F.lit("missing_time")),
    )
    return n.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "msg_partition",
        "msg_offset",
        "ingest_time",
        J.utf8_text(F.col("value")).alias("value"),
        "reason",
    )


def with_route(decoded: DataFrame) -> DataFrame:
    """Add ``kind`` and ``archive_key`` to decoded alert records.

    A record with a ``window`` key goes to the avg_temp archive under its
    window start, any other to the instant archive under its event time,
    whatever ``alert_type`` says.  A key with a missing part is 'rejected'.
    """
    windowed = F.col("has_window")
    key = F.when(
        windowed,
        F.concat(F.lit("/alerts/avg_temp/"), F.col("sensor_id"), F.lit("/"),
                 F.col("window_start"), F.lit(".json")),
    ).otherwise(
        F.concat(F.lit("/alerts/instant/"), F.col("sensor_id"), F.lit("/"),
                 F.col("event_timestamp").cast("string"), F.lit(".json"))
    )
    kind = F.when(key.isNull(), "rejected").when(windowed, "avg_temp").otherwise("instant")
    return decoded.withColumns({"kind": kind, "archive_key": key})


def route_alerts(decoded: DataFrame) -> DataFrame:
    """Archive kind and key of each decodable alert record."""
    return with_route(decoded.where(F.col("decodable"))).select(
        "msg_partition", "msg_offset", "kind", "archive_key"
    )
