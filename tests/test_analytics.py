"""Fleet analytics against brute-force statements of their definitions."""

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.pyref import same
from thermoflow.functions.numeric import reproducible_mean
from thermoflow.operators import analytics as AN
from thermoflow.operators.rules import custom_threshold_alerts
from thermoflow.plans import batch

T = 1704067200
READING = "msg_partition int, msg_offset bigint, ingest_time timestamp, event_timestamp bigint, sensor_id string, temperature double"


def _readings(spark, rows):
    data = [(0, i, None, T + s, sid, t) for i, (s, sid, t) in enumerate(rows)]
    return spark.createDataFrame(data, READING).withColumns({
        "event_time": F.timestamp_seconds("event_timestamp"),
        "ingest_time": F.timestamp_seconds(F.lit(T) + F.col("msg_offset")),
    })


def test_lag_percentiles_nearest_rank(spark, sf01):
    decoded = batch.decoded_readings(spark, sf01).where(F.col("event_time").isNotNull()).collect()
    groups = defaultdict(list)
    for r in decoded:
        hour = r.ingest_time.replace(minute=0, second=0, microsecond=0)
        lag = (r.ingest_time - r.event_time).total_seconds()
        groups[hour].append(lag)
    got = {r.hour_start: r for r in batch.ingest_lag_stats(spark, sf01).collect()}
    assert len(got) == len(groups)
    for hour, lags in groups.items():
        lags.sort()
        r = got[hour]
        assert r.n_rows == len(lags)
        assert math.isclose(r.p50_lag, lags[math.ceil(0.5 * len(lags)) - 1], abs_tol=1e-6)
        assert math.isclose(r.p95_lag, lags[math.ceil(0.95 * len(lags)) - 1], abs_tol=1e-6)
        assert math.isclose(r.max_lag, lags[-1], abs_tol=1e-6)
        assert r.n_late == sum(x > 600 for x in lags) and r.n_ahead == sum(x < 0 for x in lags)


def test_duplicate_readings(spark, sf01):
    decoded = batch.decoded_readings(spark, sf01).collect()
    keyed = defaultdict(list)
    for r in decoded:
        if r.sensor_id is not None and r.event_timestamp is not None:
            keyed[(r.sensor_id, r.event_timestamp)].append(r.temperature)
    expected = {}
    for k, temps in keyed.items():
        if len(temps) > 1:
            values = {("nan" if t != t else t) for t in temps}
            expected[k] = (len(temps), len(values))
    got = {(r.sensor_id, r.event_timestamp): (r.n_records, r.n_values) for r in batch.duplicate_reading_report(spark, sf01).collect()}
    assert got == expected


def test_approximations_within_bounds(spark, sf01):
    decoded = batch.decoded_readings(spark, sf01).where(F.col("sensor_id").isNotNull()).collect()
    n = len(decoded)
    counts = Counter(r.sensor_id for r in decoded)
    heavy = {r.sensor_id: r.approx_count for r in batch.approx_heavy_sensors(spark, sf01).collect()}
    for sid, c in counts.items():
        if c >= 0.01 * n:
            assert sid in heavy
        if c < 0.005 * n:
            assert sid not in heavy
    for sid, c in heavy.items():
        assert abs(c - counts[sid]) <= 0.001 * n
    per_hour = defaultdict(set)
    for r in decoded:
        if r.event_time is not None:
            per_hour[r.event_time.replace(minute=0, second=0, microsecond=0)].add(r.sensor_id)
    for r in batch.approx_distinct_sensors(spark, sf01).collect():
        exact = len(per_hour[r.hour_start])
        assert abs(r.approx_sensors - exact) <= max(1, 0.05 * exact)
    temps = defaultdict(list)
    for r in decoded:
        t = r.temperature
        if r.event_time is not None and t is not None and t == t:
            temps[(r.sensor_id, r.event_time.date())].append(t)
    for r in batch.approx_sensor_percentiles(spark, sf01).collect():
        vals = sorted(temps[(r.sensor_id, r.event_date)])
        assert r.n_temps == len(vals)
        for p, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals)


def test_episodes_merge_back_to_back_windows(spark):
    rows = [(s, "a", 90.0) for s in (0, 300, 600, 1500)] + [(0, "b", 95.0)]
    windowed = batch.W.windowed_alerts(batch.W.window_stats(batch.R.classify_severity(_readings(spark, rows))))
    got = sorted((r.sensor_id, int(r.episode_start.timestamp()) - T, int(r.episode_end.timestamp()) - T, r.n_windows)
                 for r in AN.alert_episodes(windowed).collect())
    assert got == [("a", 0, 900, 3), ("a", 1500, 1800, 1), ("b", 0, 300, 1)]


def test_sensor_id_variants(spark):
    # Sensor ids made up for the test: NFC and NFD forms, padding and case.
    ids = ["étuve-1", "étuve-1", " Probe-1", "probe-1", "solo"]
    rows = [(i, sid, 20.0) for i, sid in enumerate(ids)]
    got = {r.sensor_id: r.canonical for r in AN.sensor_id_variants(_readings(spark, rows)).collect()}
    assert got == {"étuve-1": "étuve-1", "étuve-1": "étuve-1", " Probe-1": "probe-1", "probe-1": "probe-1"}


RULES = "rule_id bigint, sensor_id string, effective_from timestamp, critical_above double, high_above double, medium_above double, mean_above double, ratio_above double, window_minutes int, enabled boolean, note string"


def test_custom_thresholds(spark):
    rules = spark.createDataFrame([
        (1, None, None, 90.0, 80.0, 70.0, 75.0, 0.3, 5, True, "default"),
        (2, "a", None, None, 50.0, 40.0, None, None, 10, True, "a is sensitive"),
        (3, "a", None, None, 10.0, 5.0, None, None, 10, False, "disabled"),
        (4, "b", None, 99.0, 98.0, 97.0, 96.0, 0.9, 5, True, "b from later"),
    ], RULES).withColumn("effective_from", F.timestamp_seconds(
        F.when(F.col("rule_id") == 4, F.lit(T + 600)).otherwise(F.lit(T - 3600))))
    readings = _readings(spark, [(0, "a", 55.0), (0, "b", 85.0), (700, "b", 95.0), (0, "c", 95.0)])
    out = custom_threshold_alerts(readings, rules).collect()
    instant = sorted((r.sensor_id, r.rule_id, r.severity) for r in out if r.alert_type == "instant_alert")
    assert instant == [("a", 2, "HIGH"), ("b", 1, "HIGH"), ("c", 1, "CRITICAL")]
    windowed = sorted((r.sensor_id, r.rule_id, int(r.window_end.timestamp() - r.window_start.timestamp()))
                      for r in out if r.alert_type == "windowed_alert")
    assert windowed == [("a", 2, 600), ("b", 1, 300), ("c", 1, 300)]


def test_top_alerting_order(spark, sf01):
    top = batch.top_alerting_sensors(spark, sf01).orderBy("rank").collect()
    keys = [(-r.n_windowed, -r.n_instant, r.sensor_id.encode()) for r in top]
    assert keys == sorted(keys) and [r.rank for r in top] == list(range(1, len(top) + 1))


def test_reconciliation_statuses(spark, sf01):
    rec = batch.alert_reconciliation(spark, sf01).collect()
    statuses = Counter(r.status for r in rec)
    assert set(statuses) <= {"both", "published_only", "computed_only"}
    for r in rec:
        assert (r.published_avg is None) == (r.status == "computed_only") or r.status == "both"
    n_computed = batch.windowed_alerts(spark, sf01).where(F.col("sensor_id").isNotNull()).count()
    assert statuses["both"] + statuses["computed_only"] == n_computed


def test_latency_percentiles_nearest_rank(spark, sf01):
    groups = defaultdict(list)
    for r in batch.normalize_alerts(spark, sf01).collect():
        due = r.timestamp + (300_000 if r.alert_type == "windowed" else 0)
        ingest_ms = int(r.ingest_time.timestamp() * 1_000_000) // 1000
        hour = r.ingest_time.replace(minute=0, second=0, microsecond=0)
        groups[(r.alert_type, hour)].append((ingest_ms - due) / 1000)
    got = {(r.alert_type, r.hour_start): r for r in batch.alert_latency_stats(spark, sf01).collect()}
    assert len(got) == len(groups)
    for key, lat in groups.items():
        lat.sort()
        r = got[key]
        assert r.n_alerts == len(lat)
        assert math.isclose(r.p50_latency, lat[math.ceil(0.5 * len(lat)) - 1], abs_tol=1e-6)
        assert math.isclose(r.p95_latency, lat[math.ceil(0.95 * len(lat)) - 1], abs_tol=1e-6)
        assert math.isclose(r.max_latency, lat[-1], abs_tol=1e-6)


def test_retention_and_last_seen(spark, sf01):
    decoded = batch.decoded_readings(spark, sf01).collect()
    as_of = max(r.ingest_time for r in decoded)
    from datetime import timedelta

    kept = {(r.msg_partition, r.msg_offset) for r in decoded
            if as_of - timedelta(hours=1) <= r.ingest_time <= as_of}
    got = {(r.msg_partition, r.msg_offset) for r in batch.retain_recent(spark, sf01).collect()}
    assert got == kept
    seen = defaultdict(list)
    for r in decoded:
        if r.sensor_id is not None:
            seen[r.sensor_id].append(r)
    got = {r.sensor_id: r for r in batch.sensor_last_seen(spark, sf01).collect()}
    assert set(got) == set(seen)
    for sid, rows in seen.items():
        g = got[sid]
        last = max(x.ingest_time for x in rows)
        events = [x.event_time for x in rows if x.event_time is not None]
        assert g.n_records == len(rows) and g.last_ingest == last
        assert g.first_ingest == min(x.ingest_time for x in rows)
        assert g.last_event_time == (max(events) if events else None)
        assert g.silent_seconds == int((as_of - last).total_seconds() // 1)


def _nan_max(vals):
    return float("nan") if any(v != v for v in vals) else max(vals)


def _nan_min(vals):
    finite = [v for v in vals if v == v]
    return min(finite) if finite else float("nan")


def test_daily_summary_and_hourly_alert_counts(spark, sf01):
    groups = defaultdict(list)
    for r in batch.classified_readings(spark, sf01).collect():
        if r.sensor_id is not None and r.event_time is not None:
            groups[(r.sensor_id, r.event_time.date())].append(r)
    got = {(r.sensor_id, r.event_date): r for r in batch.sensor_daily_summary(spark, sf01).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        g = got[key]
        temps = [x.temperature for x in rows if x.temperature is not None]
        assert g.n_readings == len(rows) and g.n_null_temp == len(rows) - len(temps)
        assert same(g.max_temp, _nan_max(temps) if temps else None)
        assert same(g.min_temp, _nan_min(temps) if temps else None)
        assert (g.n_medium, g.n_high, g.n_critical) == tuple(
            sum(x.severity == s for x in rows) for s in ("MEDIUM", "HIGH", "CRITICAL"))
    hours = defaultdict(list)
    for r in batch.normalize_alerts(spark, sf01).collect():
        hours[(r.timestamp - r.timestamp % 3_600_000, r.alert_type)].append(r.sensor_id)
    got = {(int(r.hour_start.timestamp()) * 1000, r.alert_type): (r.n_alerts, r.n_sensors)
           for r in batch.hourly_alert_counts(spark, sf01).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in hours.items()}


def test_means_keep_more_than_ten_decimals(spark):
    readings = _readings(spark, [(0, "a", 75.00000000001), (1, "a", 75.00000000001), (0, "b", 75.1), (1, "b", 75.2)])
    got = {r.sensor_id: r.m for r in readings.groupBy("sensor_id").agg(reproducible_mean(F.col("temperature")).alias("m")).collect()}
    assert got["a"] > 75 and got["b"] == 75.15


def test_percentiles_of_groups_match_sorted_lists(spark):
    rng = random.Random(11)
    groups = {"hot": 3000, "small": 7, "one": 1, "nulls": 40}
    rows = [(g, None if g == "nulls" and i % 2 else rng.choice([-1.5, 0.25, rng.randrange(-50, 50) / 8, rng.random()]))
            for g, n in groups.items() for i in range(n)]
    ps = {"low": 0.01, "half": 0.5, "high": 0.95, "all": 1.0}
    found = AN.exact_percentiles(spark.createDataFrame(rows, "g string, v double").repartition(5), ["g"], "v", ps)
    for r in found.collect():
        values = sorted((v for g, v in rows if g == r["g"]), key=lambda v: (v is not None, v))
        assert r["n_rows"] == len(values) and r["max"] == values[-1]
        assert [r[name] for name in ps] == [values[math.ceil(p * len(values)) - 1] for p in ps.values()]


def test_percentiles_gather_no_group_in_one_task(spark):
    rows = spark.range(10).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = AN.exact_percentiles(rows, ["g"], "v", {"half": 0.5})._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "rangepartitioning" not in plan
    # Rows are added up before every shuffle by group alone.
    exchanged = re.findall(r"Exchange hashpartitioning\(g#\d+L?, \d+\).*\n[ :|+-]*(?:\*\(\d+\) )?(\w+)", plan)
    assert exchanged and set(exchanged) == {"HashAggregate"}
