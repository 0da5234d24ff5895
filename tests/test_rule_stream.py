"""Alerts of the stream that follows the rules table, against a plain run of its rules."""

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.test_streaming import T, Topic, _drain
from thermoflow.operators import readings as R
from thermoflow.operators.rules import custom_threshold_alerts
from thermoflow.session import work_folder
from thermoflow.streaming import rule_alerts, sinks
from thermoflow.streaming.sources import MessageSource, read_messages

RULE = ("rule_id bigint, sensor_id string, effective_from timestamp, critical_above double, high_above double, "
        "medium_above double, mean_above double, ratio_above double, window_minutes int, enabled boolean")
START = datetime(2020, 1, 1, tzinfo=timezone.utc)

# Made up for the test: a default, a sensor with windows of its own length, one that inherits its mean.
RULES = [
    (1, None, START, 90.0, 80.0, 70.0, 75.0, 0.3, 5, True),
    (2, "a", START, 60.0, 50.0, 40.0, 45.0, 0.9, 20, True),
    (3, "b", START, None, None, None, None, 2.0, 7, True),
]


def _batches(seed, hours=8):
    """Readings of each hour of arrival; some are late, and one sensor's clock runs days ahead."""
    rng = random.Random(seed)
    found = []
    for hour in range(hours):
        rows = []
        for _ in range(40):
            sensor = rng.choice(["a", "b", "c", None])
            second = 3600 * hour - rng.choice([0, 0, 0, 600, 1500, 5000]) + rng.randrange(600)
            rows.append((second, sensor, rng.choice([None, 20.0, 48.25, 76.5, 85.0, 95.0])))
        rows.append((3600 * hour + 3 * 86400, "ahead", 99.0))
        found.append(rows)
    return found


def _expected(batches):
    """Windowed alerts as (sensor, rule, start, length): (mean, share)."""
    by_sensor = {"a": RULES[1], "b": RULES[2]}
    default, mark, latest, windows, closed = RULES[0], None, None, {}, {}
    for hour, rows in enumerate(batches):
        rows = [r for r in rows if r[0] - 3600 * hour <= 600]
        for second, sensor, temp in rows:
            rule = by_sensor.get(sensor, default)
            size = rule[8] * 60
            start = (T + second) - (T + second) % size
            if mark is None or start + size > mark:
                high = rule[4] if rule[4] is not None else default[4]
                windows.setdefault((sensor, rule[0], start, size), []).append((temp, temp is not None and temp > high))
        latest = max([latest or 0, *(T + r[0] for r in rows)])
        mark = latest - 600
        for key in [k for k in windows if k[2] + k[3] <= mark]:
            rows_in = windows.pop(key)
            temps = [t for t, _ in rows_in if t is not None]
            mean = sum(temps) / len(temps) if temps else None
            share = sum(hot for _, hot in rows_in) / len(rows_in)
            rule = by_sensor.get(key[0], default)
            limit = rule[6] if rule[6] is not None else default[6]
            if (mean is not None and mean > limit) or share > rule[7]:
                closed[key] = (mean, share)
    return closed


def _windowed(alerts):
    return {(r["sensor_id"], r["rule_id"], int(r["window_start"].timestamp()),
             int((r["window_end"] - r["window_start"]).total_seconds())): (r["avg_temp"], r["alert_ratio"])
            for r in alerts if r["alert_type"] == "windowed_alert"}


def test_alerts_match_a_plain_run_whatever_the_batches(spark):
    batches = _batches(5)
    expected = _expected(batches)
    assert expected
    rules = spark.createDataFrame(RULES, RULE)
    for name, files in (("hourly", 1), ("backlog", 3)):
        topic = Topic(spark, f"rules-{name}")
        sink = sinks.AlertSink("parquet", f"{topic.root}/published")
        for half in (batches[:5], batches[5:]):  # the second half follows a restart
            for rows in half:
                topic.add(rows, copies=3)
            stream = read_messages(spark, MessageSource("parquet", topic.dir, max_files_per_trigger=files))
            _drain(rule_alerts.start_rule_alerts(stream, lambda: rules, f"{topic.root}/out", f"{topic.root}/c",
                                                 available_now=True, publish=sink))
        alerts = rule_alerts.read_rule_alerts(spark, f"{topic.root}/out").collect()
        assert _windowed(alerts) == expected
        messages = spark.read.parquet(topic.dir)
        batch = custom_threshold_alerts(R.decode_readings(messages), rules).where("alert_type = 'instant_alert'")
        key = ["msg_partition", "msg_offset", "rule_id", "severity"]
        found = sorted(tuple(r[c] for c in key) for r in alerts if r["alert_type"] == "instant_alert")
        assert found == sorted(tuple(r) for r in batch.select(*key).collect())
        assert sinks.read_published(spark, sink).count() == len(alerts)


def test_changed_rules_take_effect_with_the_next_batch(spark):
    topic = Topic(spark, "rules-changed")
    for second in (0, 3600, 7200):
        topic.add([(second, "c", 65.0)])
    asked = []

    def rules():
        asked.append(1)
        high = 80.0 if len(asked) == 1 else 60.0
        return spark.createDataFrame([(1, None, START, 90.0, high, 50.0, 99.0, 9.0, 5, True)], RULE)

    out = f"{topic.root}/out"
    _drain(rule_alerts.start_rule_alerts(topic.stream(), rules, out, f"{topic.root}/c", available_now=True))
    alerts = rule_alerts.read_rule_alerts(spark, out).collect()
    assert sorted(r["event_timestamp"] - T for r in alerts) == [3600, 7200]


def test_a_batch_that_runs_again_keeps_its_rules(spark):
    path = work_folder(spark, "rules-of-a-batch")
    first, other = spark.range(1).select(F.lit(1).alias("rule_id")), spark.range(1).select(F.lit(2).alias("rule_id"))
    for table in (first, other):
        assert [r["rule_id"] for r in rule_alerts._rules_of_batch(spark, lambda: table, path, 0).collect()] == [1]
    assert [r["rule_id"] for r in rule_alerts._rules_of_batch(spark, lambda: other, path, 1).collect()] == [2]
