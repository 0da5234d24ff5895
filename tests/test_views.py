"""Dashboard views: arrival order, eviction, rounding and labels."""

from pyspark.sql import functions as F

from thermoflow.functions.numeric import round1_half_away
from thermoflow.operators.readings import decode_readings
from thermoflow.plans import batch
from thermoflow.sources.tables import reading_messages

T = 1704067200
READING = "msg_partition int, msg_offset bigint, ingest_time timestamp, event_timestamp bigint, sensor_id string, temperature double"
ALERT = "msg_partition int, msg_offset bigint, ingest_time timestamp, timestamp bigint, sensor_id string, alert_type string, temperature double, severity string"


def _readings(spark):
    rows = [(0, s, None, T - s, "a", 20.0 + s) for s in range(1, 13)]
    df = spark.createDataFrame(rows, READING)
    return df.withColumns({
        "ingest_time": F.timestamp_seconds(F.lit(T) + F.col("msg_offset")),
        "event_time": F.timestamp_seconds("event_timestamp"),
    })


def _alerts(spark, times):
    rows = [(0, i, None, t * 1000, "a", "instant", 85.0, "HIGH") for i, t in times]
    return spark.createDataFrame(rows, ALERT).withColumn(
        "ingest_time", F.timestamp_seconds(F.lit(T) + F.col("msg_offset")))


def test_rounding_halves_on_binary_value(spark):
    values = [85.25, 85.35, -85.25, 0.05, 0.15, 2.675, 1e16, float("nan"), None, -0.04]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(round1_half_away(F.col("x")).alias("r")).collect()]
    assert got[:7] == [85.3, 85.3, -85.3, 0.1, 0.1, 2.7, 1e16]
    assert got[7] != got[7] and got[8] is None and got[9] == 0.0


def test_recent_readings_match_brute_force(spark, sf01):
    decoded = decode_readings(reading_messages(spark, sf01))
    rows = decoded.where(F.col("event_timestamp").isNotNull()).collect()
    rows.sort(key=lambda r: (r.ingest_time, r.msg_partition, r.msg_offset))
    expected = [(r.msg_partition, r.msg_offset) for r in rows[-10:]]
    got = [(r.msg_partition, r.msg_offset) for r in batch.recent_readings(spark, sf01).orderBy("position").collect()]
    assert got == expected
    per = batch.recent_readings_per_sensor(spark, sf01).collect()
    by_sensor = {}
    for r in rows:
        if r.sensor_id is not None:
            by_sensor.setdefault(r.sensor_id, []).append((r.msg_partition, r.msg_offset))
    assert len(per) == sum(min(10, len(v)) for v in by_sensor.values())
    for r in per:
        assert by_sensor[r.sensor_id][-10:][r.position - 1] == (r.msg_partition, r.msg_offset)


def test_snapshot_arrays_are_ordered(spark, sf001):
    snap = batch.dashboard_snapshot(spark, sf001).collect()[0]
    recent = batch.recent_readings(spark, sf001).orderBy("position").collect()
    assert [x.timestamp for x in snap.temperature] == [r.timestamp for r in recent]
    assert len(snap.alerts) == batch.recent_alerts(spark, sf001).count()
