"""Payload decoding against a plain-Python statement of the rules."""

import duckdb
from pyspark.sql import functions as F

from tests.pyref import decode_reading, json_int, json_num, json_str_or_int, as_object, same
from thermoflow.operators.alerts import decode_alerts
from thermoflow.operators.readings import decode_readings, reading_rejects
from thermoflow.sources.tables import MESSAGE_SCHEMA, reading_messages, alert_messages

T = 1704067200

# Payloads made up for the test, one per decoding rule.
PAYLOADS = [
    (b'{"timestamp":1704067200,"sensor_id":"a","temperature":85,"unit":"C"}', (T, "a", 85.0)),
    (b'{"timestamp":1704067200,"sensor_id":"a"}', (T, "a", None)),
    (b'{"sensor_id":"a","temperature":95.0}', (None, "a", 95.0)),
    (b'{"timestamp":1704067200,"temperature":95.0}', (T, None, 95.0)),
    (b'{"timestamp":1704067200,"sensor_id":"a","temperature":"95.0"}', (T, "a", None)),
    (b'{"timestamp":1704067200,"sensor_id":"a","temperature":"NaN"}', (T, "a", None)),
    (b'{"timestamp":1704067200.5,"sensor_id":"a","temperature":95.0}', (None, "a", 95.0)),
    (b'{"timestamp":"1704067200","sensor_id":"a","temperature":95.0}', (None, "a", 95.0)),
    (b'{"timestamp":1704067200,"sensor_id":7,"temperature":95.0}', (T, "7", 95.0)),
    (b'{"timestamp":1704067200,"sensor_id":7.5,"temperature":95.0}', (T, None, 95.0)),
    (b'{"timestamp":1704067200,"sensor_id":null,"temperature":null}', (T, None, None)),
    (b'{"timestamp":1704067200,"sensor_id":"\\u00e9tuve ","temperature":1}', (T, "étuve ", 1.0)),
    (b'{"timestamp":1704067200123,"sensor_id":"ms","temperature":1}', (1704067200123, "ms", 1.0)),
    (b'not json', (None, None, None)),
    (b'[{"timestamp":1}]', (None, None, None)),
    (b'', (None, None, None)),
    (None, (None, None, None)),
    (b'\xef\xbb\xbf{"timestamp":1,"sensor_id":"bom","temperature":1}', (None, None, None)),
    (b'{"timestamp":1,"sensor_id":"\xff","temperature":1}', (None, None, None)),
    (b'{"timestamp":1,"sensor_id":"x","temperature":1} trailing', (None, None, None)),
    (b"{'timestamp':1}", (None, None, None)),
    (b' {"timestamp":5} ', (5, None, None)),
]


def _messages(spark, payloads):
    rows = [(0, i, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn(
        "ingest_time", F.timestamp_seconds(F.lit(T) + F.col("msg_offset"))
    )


def test_payload_rules(spark):
    got = {
        r.msg_offset: (r.event_timestamp, r.sensor_id, r.temperature)
        for r in decode_readings(_messages(spark, [p for p, _ in PAYLOADS])).collect()
    }
    for i, (payload, expected) in enumerate(PAYLOADS):
        assert got[i] == expected, (payload, got[i])


def test_nan_temperature_is_a_number(spark):
    df = decode_readings(_messages(spark, [b'{"timestamp":1,"sensor_id":"a","temperature":NaN}']))
    t = df.collect()[0].temperature
    assert t != t


def test_event_time_range(spark):
    df = decode_readings(_messages(spark, [
        b'{"timestamp":253402300799,"sensor_id":"a","temperature":1}',
        b'{"timestamp":253402300800,"sensor_id":"a","temperature":1}',
        b'{"timestamp":-62135596801,"sensor_id":"a","temperature":1}',
    ])).orderBy("msg_offset").collect()
    assert df[0].event_time is not None
    assert df[1].event_time is None and df[1].event_timestamp == 253402300800
    assert df[2].event_time is None


def _raw(path):
    return duckdb.connect().execute(
        f"select distinct msg_partition, msg_offset, value from '{path}'"
    ).fetchall()


def test_readings_match_plain_python_on_odd_rows(spark, odd):
    got = {
        (r.msg_partition, r.msg_offset): (r.event_timestamp, r.sensor_id, r.temperature)
        for r in decode_readings(reading_messages(spark, odd)).collect()
    }
    raw = _raw(f"{odd}/reading_messages.parquet")
    assert len(got) == len({(p, o) for p, o, _ in raw})
    for p, o, v in raw:
        exp = decode_reading(v)
        assert all(same(a, b) for a, b in zip(got[(p, o)], exp)), (p, o, v, got[(p, o)])


def test_alerts_match_plain_python_on_odd_rows(spark, odd):
    rows = {(r.msg_partition, r.msg_offset): r for r in decode_alerts(alert_messages(spark, odd)).collect()}
    for p, o, v in _raw(f"{odd}/alert_messages.parquet"):
        d = as_object(v)
        r = rows[(p, o)]
        assert r.decodable == (d is not None)
        if d is None:
            assert r.sensor_id is None and r.has_window is False
            continue
        assert r.has_window == ("window" in d)
        assert r.event_timestamp == json_int(d.get("event_timestamp"))
        assert r.sensor_id == json_str_or_int(d.get("sensor_id"))
        for k in ("severity", "alert_type"):
            v2 = d.get(k)
            assert getattr(r, k) == (v2 if type(v2) is str else None)
        for k in ("temperature", "avg_temp", "alert_ratio"):
            v2 = d.get(k)
            exp = json_num(v2)
            if type(v2) is str:
                try:
                    exp = float(v2)
                except ValueError:
                    exp = None
            assert same(getattr(r, k), exp), (k, v2)
        w = d.get("window")
        start = w.get("start") if isinstance(w, dict) else None
        assert r.window_start == (start if type(start) is str else None)


def test_reading_rejects_reasons(spark):
    df = reading_rejects(_messages(spark, [
        b'not json',
        b'{"sensor_id":"a","temperature":1}',
        b'{"timestamp":999999999999999,"sensor_id":"a","temperature":1}',
        b'{"timestamp":1,"temperature":1}',
        b'{"timestamp":1,"sensor_id":"a"}',
        b'{"timestamp":1,"sensor_id":"a","temperature":NaN}',
        b'{"timestamp":1,"sensor_id":" A ","temperature":-127.0}',
    ]))
    got = {r.msg_offset: r.reason for r in df.collect()}
    assert got == {0: "undecodable", 1: "missing_timestamp", 2: "bad_timestamp",
                   3: "missing_sensor", 4: "missing_temperature"}


def test_landing_copies_count_once(spark):
    payload = b'{"timestamp":1,"sensor_id":"a","temperature":1}'
    msgs = _messages(spark, [payload, payload])
    copies = msgs.unionByName(msgs.where(F.col("msg_offset") == 0))
    assert decode_readings(copies).count() == 2
