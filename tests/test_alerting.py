"""Severity, window statistics, windowed alerts, the feed and its messages."""

import json
import math
from collections import defaultdict
from fractions import Fraction

import duckdb
from pyspark.sql import functions as F

from tests.pyref import decode_reading, same, severity
from thermoflow.operators.alerts import encode_alerts
from thermoflow.operators.readings import classify_severity, decode_readings, instant_alerts
from thermoflow.operators.windows import (
    closed_window_alerts, readings_alert_feed, sliding_stats, window_stats, windowed_alerts,
)
from thermoflow.sources.tables import reading_messages

T = 1704067200
READING = "msg_partition int, msg_offset bigint, ingest_time timestamp, event_timestamp bigint, sensor_id string, temperature double"


def _readings(spark, rows):
    """rows: (offset, seconds after T, sensor, temperature)."""
    data = [(0, o, None, T + s if s is not None else None, sid, t) for o, s, sid, t in rows]
    df = spark.createDataFrame(data, READING)
    return df.withColumn("event_time", F.timestamp_seconds("event_timestamp")).withColumn(
        "ingest_time", F.timestamp_seconds(F.lit(T) + F.col("msg_offset"))
    )


def test_severity_boundaries(spark):
    temps = [70.0, 70.01, 80.0, 80.01, 90.0, 90.01, None, float("nan")]
    expected = ["NORMAL", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL", "NORMAL", "CRITICAL"]
    df = classify_severity(_readings(spark, [(i, 0, "a", t) for i, t in enumerate(temps)]))
    got = [r.severity for r in df.orderBy("msg_offset").collect()]
    assert got == expected
    alerting = {r.msg_offset for r in instant_alerts(df).collect()}
    assert alerting == {3, 4, 5, 7}


WINDOW_CASES = {
    "mean_boundary": ([74, 76], 75.0, 0.0, False),
    "mean_only": ([76, 78], 77.0, 0.0, True),
    "ratio_only": ([86, 20, 20], 42.0, 1 / 3, True),
    "ratio_boundary": ([90, 90, 90, 20, 20, 20, 20, 20, 20, 20], 41.0, 0.3, False),
    "nulls_dilute": ([86, 20, None, None], 53.0, 0.25, False),
    "nulls_skip_mean": ([78, None], 78.0, 0.0, True),
    "all_null": ([None, None], None, 0.0, False),
    "nan": ([float("nan"), 20, 20, 20], float("nan"), 0.25, True),
}


def test_window_rules(spark):
    rows, off = [], 0
    for name, (temps, *_rest) in WINDOW_CASES.items():
        for i, t in enumerate(temps):
            rows.append((off, i, name, float(t) if t is not None else None))
            off += 1
    rows.append((off, 299, "edge", 1.0))
    rows.append((off + 1, 300, "edge", 1.0))
    stats = window_stats(classify_severity(_readings(spark, rows)))
    got = {r.sensor_id: r for r in stats.collect() if r.sensor_id != "edge"}
    alerts = {r.sensor_id for r in windowed_alerts(stats).collect()}
    for name, (temps, mean, ratio, fires) in WINDOW_CASES.items():
        r = got[name]
        assert r.n_rows == len(temps)
        assert same(r.avg_temp, mean), name
        assert same(r.alert_ratio, ratio), name
        assert (name in alerts) == fires, name
    edge = sorted(r.window_start for r in stats.collect() if r.sensor_id == "edge")
    assert len(edge) == 2


def _plain_python_windows(path):
    """Window statistics of the distinct records, in plain Python."""
    raw = duckdb.connect().execute(
        f"select distinct msg_partition, msg_offset, value from '{path}'"
    ).fetchall()
    groups = defaultdict(list)
    for _, _, v in raw:
        ts, sid, t = decode_reading(v)
        if ts is None or not (-62135596800 <= ts <= 253402300799):
            continue
        groups[(ts - ts % 300, sid)].append(t)
    out = {}
    for key, temps in groups.items():
        vals = [t for t in temps if t is not None]
        if any(math.isnan(t) for t in vals):
            mean = float("nan")
        elif vals:
            mean = float(sum(Fraction(t) for t in vals) / len(vals))
        else:
            mean = None
        ratio = sum(severity(t) in ("HIGH", "CRITICAL") for t in temps) / len(temps)
        out[key] = (len(temps), mean, ratio)
    return out


def test_window_stats_match_plain_python(spark, sf01):
    expected = _plain_python_windows(f"{sf01}/reading_messages.parquet")
    got = window_stats(classify_severity(decode_readings(reading_messages(spark, sf01)))).collect()
    assert len(got) == len(expected)
    for r in got:
        n, mean, ratio = expected[(int(r.window_start.timestamp()), r.sensor_id)]
        assert r.n_rows == n
        assert same(r.avg_temp, mean, 1e-12)
        assert same(r.alert_ratio, ratio)


def test_sliding_windows_hold_each_row_five_times(spark):
    stats = sliding_stats(classify_severity(_readings(spark, [(0, 130, "a", 80.5)])))
    starts = sorted(int(r.window_start.timestamp()) - T for r in stats.collect())
    assert starts == [-120, -60, 0, 60, 120]


def test_feed_and_messages_round_trip(spark, sf001):
    classified = classify_severity(decode_readings(reading_messages(spark, sf001)))
    feed = readings_alert_feed(classified)
    n_instant = instant_alerts(classified).count()
    n_windowed = windowed_alerts(window_stats(classified)).count()
    rows = feed.collect()
    assert len(rows) == n_instant + n_windowed
    encoded = {
        (r.alert_type, r.msg_partition, r.msg_offset, r.window_start, r.sensor_id): r.value
        for r in encode_alerts(feed).collect()
    }
    for r in rows:
        value = json.loads(encoded[(r.alert_type, r.msg_partition, r.msg_offset, r.window_start, r.sensor_id)])
        if r.alert_type == "instant_alert":
            keys = ["event_timestamp", "sensor_id", "temperature", "severity", "alert_type", "alert_timestamp"]
            assert list(value) == [k for k in keys if getattr(r, k) is not None]
            assert same(value.get("temperature"), r.temperature)
        else:
            assert list(value)[0] == "window"
            start = value["window"]["start"]
            assert start.endswith(".000Z") and start[:19] == r.window_start.strftime("%Y-%m-%dT%H:%M:%S")
            assert same(value["avg_temp"], r.avg_temp)


def test_nan_written_bare(spark):
    feed = readings_alert_feed(classify_severity(_readings(spark, [(0, 0, "a", float("nan"))])))
    values = [r.value for r in encode_alerts(feed).collect()]
    assert any('"temperature":NaN' in v for v in values)
    assert all(math.isnan(json.loads(v).get("temperature", json.loads(v).get("avg_temp"))) for v in values)


def test_closed_windows_need_the_watermark(spark):
    rows = [(0, 0, "a", 95.0), (1, 899, "b", 20.0)]
    classified = classify_severity(_readings(spark, rows))
    assert closed_window_alerts(classified).count() == 0
    classified = classify_severity(_readings(spark, rows + [(2, 900, "b", 20.0)]))
    assert [r.sensor_id for r in closed_window_alerts(classified).collect()] == ["a"]


def test_sliding_stats_match_plain_python(spark, sf001):
    raw = duckdb.connect().execute(
        f"select distinct msg_partition, msg_offset, value from '{sf001}/reading_messages.parquet'"
    ).fetchall()
    groups = defaultdict(list)
    for _, _, v in raw:
        ts, sid, t = decode_reading(v)
        if ts is None or not (-62135596800 <= ts <= 253402300799):
            continue
        last = ts - ts % 60
        for k in range(5):
            groups[(last - 60 * k, sid)].append(t)
    got = sliding_stats(classify_severity(decode_readings(reading_messages(spark, sf001)))).collect()
    assert len(got) == len(groups)
    for r in got:
        temps = groups[(int(r.window_start.timestamp()), r.sensor_id)]
        assert r.n_rows == len(temps)
        assert same(r.alert_ratio, sum(severity(t) in ("HIGH", "CRITICAL") for t in temps) / len(temps))
