"""Alert normalisation, routing and rejects."""

import json

from pyspark.sql import functions as F

from thermoflow.operators.alerts import alert_rejects, decode_alerts, normalize_alerts, route_alerts
from thermoflow.sources.tables import MESSAGE_SCHEMA

T = 1704067200
# Sample alerts made up for the test.
INSTANT = {"event_timestamp": T, "sensor_id": "sensor1", "temperature": 85.5, "severity": "HIGH",
           "alert_type": "instant_alert", "alert_timestamp": T}
WINDOWED = {"window": {"start": "2024-01-01T00:00:00.000Z", "end": "2024-01-01T00:05:00.000Z"},
            "sensor_id": "sensor1", "avg_temp": 85.5, "alert_ratio": 1.0, "alert_type": "windowed_alert"}


def edit(base, **changes):
    d = json.loads(json.dumps(base))
    for k, v in changes.items():
        if v is ...:
            d.pop(k, None)
        else:
            d[k] = v
    return json.dumps(d).encode()


CASES = [
    (edit(INSTANT), (T * 1000, "instant", 85.5, "HIGH"), "instant", None),
    (edit(WINDOWED), (T * 1000, "windowed", 85.5, "WINDOWED_ALERT"), "avg_temp", None),
    (edit(INSTANT, severity=...), (T * 1000, "instant", 85.5, "UNKNOWN"), "instant", None),
    (edit(INSTANT, alert_type="instant"), (T * 1000, "instant", 85.5, "HIGH"), "instant", None),
    (edit(INSTANT, alert_type="other_alert"), None, "instant", "unknown_type"),
    (edit(INSTANT, alert_type=...), None, "instant", "unknown_type"),
    (edit(INSTANT, alert_type="INSTANT_ALERT"), None, "instant", "unknown_type"),
    (edit(INSTANT, temperature=...), None, "instant", "missing_value"),
    (edit(INSTANT, event_timestamp=...), None, "rejected", "missing_time"),
    (edit(INSTANT, sensor_id=...), None, "rejected", "missing_sensor"),
    (edit(WINDOWED, sensor_id=...), None, "rejected", "missing_sensor"),
    (edit(INSTANT, window=WINDOWED["window"]), (T * 1000, "instant", 85.5, "HIGH"), "avg_temp", None),
    (edit(WINDOWED, window={"start": "2024-01-01T00:00:00.5Z", "end": "x"}),
     (T * 1000 + 500, "windowed", 85.5, "WINDOWED_ALERT"), "avg_temp", None),
    (edit(WINDOWED, window={"start": "2024-01-01T00:00:00.123456Z", "end": "x"}),
     (T * 1000 + 123, "windowed", 85.5, "WINDOWED_ALERT"), "avg_temp", None),
    (edit(WINDOWED, window={"start": "2024-01-01T00:00:00Z", "end": "x"}), None, "avg_temp", "missing_time"),
    (edit(WINDOWED, window={"start": "2024-01-01T01:00:00.000+01:00", "end": "x"}), None, "avg_temp",
     "missing_time"),
    (edit(WINDOWED, avg_temp="77.50"), (T * 1000, "windowed", 77.5, "WINDOWED_ALERT"), "avg_temp", None),
    (b"junk", None, None, "undecodable"),
]


def _decoded(spark):
    rows = [(1, i, None, p) for i, (p, *_r) in enumerate(CASES)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn(
        "ingest_time", F.timestamp_seconds(F.lit(T) + F.col("msg_offset")))
    return df


def test_normalisation(spark):
    got = {r.msg_offset: (r.timestamp, r.alert_type, r.temperature, r.severity)
           for r in normalize_alerts(decode_alerts(_decoded(spark))).collect()}
    for i, (_, expected, _, _) in enumerate(CASES):
        assert got.get(i) == expected, (i, CASES[i][0])


def test_routing(spark):
    got = {r.msg_offset: (r.kind, r.archive_key) for r in route_alerts(decode_alerts(_decoded(spark))).collect()}
    for i, (_, _, kind, _) in enumerate(CASES):
        if kind is None:
            assert i not in got
            continue
        assert got[i][0] == kind, i
        if kind == "instant":
            assert got[i][1] == f"/alerts/instant/sensor1/{T}.json"
        if kind == "rejected":
            assert got[i][1] is None


def test_rejects_are_the_dropped_records(spark):
    got = {r.msg_offset: r.reason for r in alert_rejects(_decoded(spark)).collect()}
    expected = {i: reason for i, (_, _, _, reason) in enumerate(CASES) if reason}
    assert got == expected
