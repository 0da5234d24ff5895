"""Audits of lost records, silent sensors, rules and late windows, compared
with plain-Python versions over whole tables."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import duckdb
import pytest

from tests.pyref import MAX_EPOCH, MIN_EPOCH, as_object, decode_reading, json_num, same, severity
from thermoflow.operators import audits
from thermoflow.plans import batch

MICROS = 1_000_000


def _fetch(sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall()


def _micros(t):
    return None if t is None else round(t.timestamp() * MICROS)


@pytest.fixture(scope="module")
def readings(sf01):
    """(ingest_time in microseconds, event seconds or None, sensor, temperature) of every record."""
    rows = _fetch(f"select distinct msg_partition, msg_offset, epoch_us(ingest_time), value from '{sf01}/reading_messages.parquet'")
    out = []
    for _, _, at, raw in rows:
        ts, sensor, temp = decode_reading(raw)
        out.append((at, ts if ts is not None and MIN_EPOCH <= ts <= MAX_EPOCH else None, sensor, temp))
    return out


@pytest.mark.parametrize("block", [7, 100_000])
def test_topic_losses(spark, sf01, monkeypatch, block):
    monkeypatch.setattr(audits, "OFFSET_BLOCK", block)
    messages = spark.read.parquet(f"{sf01}/reading_messages.parquet").where("msg_offset % 11 > 1 AND msg_offset NOT BETWEEN 30 AND 60")
    landed = defaultdict(list)
    for r in messages.select("msg_partition", "msg_offset").collect():
        landed[r.msg_partition].append(r.msg_offset)
    got = {r.msg_partition: r for r in audits.topic_losses(messages, "t").collect()}
    assert set(got) == set(landed)
    for partition, offsets in landed.items():
        known = sorted(set(offsets))
        gaps = [(a + 1, b - 1) for a, b in zip(known, known[1:]) if b > a + 1]
        r = got[partition]
        assert (r.first_offset, r.last_offset, r.n_records, r.n_copies) == (known[0], known[-1], len(known), len(offsets) - len(known))
        assert [tuple(g) for g in r.missing] == gaps and r.n_missing == sum(b - a + 1 for a, b in gaps)


def test_nothing_lost_is_an_empty_list(spark):
    messages = spark.sql("SELECT 0 AS msg_partition, id AS msg_offset FROM range(5)")
    assert audits.topic_losses(messages, "t").first().missing == []
    assert audits.topic_losses(messages.where("false"), "t").count() == 0


def test_sensor_outages(spark, sf01, readings):
    gap, arrivals = 600 * MICROS, defaultdict(list)
    for at, _, sensor, _ in readings:
        if sensor is not None:
            arrivals[sensor].append(at)
    as_of = max(r[0] for r in readings)
    expected = set()
    for sensor, times in arrivals.items():
        times.sort()
        for a, b in zip(times, times[1:] + [None]):
            if (b or as_of) - a > gap:
                expected.add((sensor, a, b, b is None, ((b or as_of) - a) // MICROS))
    got = [(r.sensor_id, _micros(r.outage_start), _micros(r.outage_end), r.ongoing, r.outage_seconds)
           for r in batch.sensor_outages(spark, sf01).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_rule_coverage(spark, sf01, readings):
    rules = _fetch(f"select rule_id, sensor_id, epoch_us(effective_from), enabled from '{sf01}/alert_rules.parquet'")
    sensors = {r[2] for r in readings} - {None}
    live = [r for r in rules if r[3]]

    def in_force(sensor, t):
        for scope, own in (("sensor", sensor), ("default", None)):
            begun = [r for r in live if r[1] == own and r[2] <= t]
            if begun:
                return scope, max(begun, key=lambda r: (r[2], r[0]))[0]
        return "none", None

    got, unmatched = defaultdict(list), set()
    for r in batch.rule_coverage(spark, sf01).collect():
        if r.scope == "unmatched":
            unmatched.add((r.sensor_id, r.rule_id, _micros(r.valid_from)))
            assert r.valid_to is None
        else:
            got[r.sensor_id].append((_micros(r.valid_from), _micros(r.valid_to), r.scope, r.rule_id))
    assert unmatched == {(s, i, t) for i, s, t, _ in rules if s is not None and s not in sensors}
    assert set(got) == sensors
    for sensor, rows in got.items():
        rows.sort(key=lambda r: -math.inf if r[0] is None else r[0])
        assert rows[0][0] is None and rows[-1][1] is None
        assert all(a[1] == b[0] and a[3] != b[3] for a, b in zip(rows, rows[1:]))
        for begin, end, scope, rule in rows:
            inside = [t for _, _, t, _ in rules if (begin is None or t >= begin) and (end is None or t < end)]
            for t in inside + ([begin] if begin is not None else [end - 1] if end is not None else []):
                assert in_force(sensor, t) == (scope, rule)


def test_threshold_impact(spark, sf01):
    stock = [r for r in batch.alert_feed(spark, sf01).collect()
             if r.alert_type == "windowed_alert" or (r.event_timestamp is not None and MIN_EPOCH <= r.event_timestamp <= MAX_EPOCH)]
    ruled = batch.custom_threshold_alerts(spark, sf01).collect()
    own, new = ({(r.sensor_id, r.msg_partition, r.msg_offset) for r in rows if r.alert_type == "instant_alert"} for rows in (stock, ruled))
    windows = [Counter(r.sensor_id for r in rows if r.alert_type == "windowed_alert") for rows in (stock, ruled)]
    count = [Counter(k[0] for k in keys) for keys in (own, new, new - own, own - new)] + windows
    got = {r[0]: tuple(r[1:]) for r in batch.threshold_impact(spark, sf01).collect()}
    assert got == {s: tuple(c[s] for c in count) for s in set().union(*count)}


def test_late_window_corrections(spark, sf01, readings):
    hours, mark = defaultdict(list), -math.inf
    for r in readings:
        hours[r[0] // (3600 * MICROS)].append(r)
    windows = defaultdict(lambda: ([], []))
    for hour in sorted(hours):
        for _, ts, sensor, temp in hours[hour]:
            if ts is not None:
                start = ts - ts % 300
                everything, emitted = windows[sensor, start]
                everything.append(temp)
                if start + 300 > mark:
                    emitted.append(temp)
        mark = max([mark, *(r[1] - 600 for r in hours[hour] if r[1] is not None)])

    def stats(temps):
        known = [t for t in temps if t is not None]
        mean = math.fsum(known) / len(known) if known else None
        ratio = sum(severity(t) in ("HIGH", "CRITICAL") for t in temps) / len(temps) if temps else None
        return mean, ratio, bool(temps) and ((mean is not None and not mean <= 75) or ratio > 0.3)

    expected = {}
    for (sensor, start), (everything, emitted) in windows.items():
        late = len(everything) - len(emitted)
        (mean, ratio, now), (_, _, then) = stats(everything), stats(emitted)
        if late and start + 300 <= mark and (now or then):
            expected[sensor, start] = ("revised" if now and then else "missed" if now else "withdrawn", late, mean, ratio)
    got = {(r.sensor_id, int(r.window_start.timestamp())): r for r in batch.late_window_corrections(spark, sf01).collect()}
    assert set(got) == set(expected) and expected
    for key, (change, late, mean, ratio) in expected.items():
        r = got[key]
        assert (r.change, r.n_late) == (change, late) and same(r.avg_temp, mean) and same(r.alert_ratio, ratio)


@pytest.mark.parametrize("batch_s, delay_s", [(3600, 600), (1800, 120)])
def test_stream_alert_latency(spark, sf01, readings, batch_s, delay_s):
    batches, mark = defaultdict(list), -math.inf
    for r in readings:
        batches[r[0] // (batch_s * MICROS)].append(r)
    waiting, hours = defaultdict(list), defaultdict(lambda: (set(), []))
    for k in sorted(batches):
        for at, ts, sensor, temp in batches[k]:
            if ts is not None and ts - ts % 300 + 300 > mark:
                waiting[sensor, ts - ts % 300].append((at, temp))
        mark = max([mark, *(r[1] - delay_s for r in batches[k] if r[1] is not None)])
        for key in [w for w in waiting if w[1] + 300 <= mark]:
            rows = waiting.pop(key)
            known = [t for _, t in rows if t is not None]
            hot = sum(severity(t) in ("HIGH", "CRITICAL") for _, t in rows) / len(rows) > 0.3
            if hot or (known and not math.fsum(known) / len(known) <= 75):
                names, waits = hours[k * batch_s // 3600 * 3600]
                names.add(key)
                waits += [((k + 1) * batch_s * MICROS - at) / MICROS for at, _ in rows]
    got = {int(r.hour_start.timestamp()): tuple(r[1:]) for r in
           batch.stream_alert_latency(spark, sf01, f"{batch_s} seconds", f"{delay_s} seconds").collect()}
    rank = lambda waits, percent: sorted(waits)[-(-percent * len(waits) // 100) - 1]
    assert got == {h: (len(names), len(w), rank(w, 50), rank(w, 95), max(w)) for h, (names, w) in hours.items()}


def test_alert_archive_backfill(spark, sf01):
    files = {p: (n, bytes(c)) for p, n, c in _fetch(f"select path, length, content from '{sf01}/archive_files.parquet'")}
    instant, windows = {}, defaultdict(list)
    for path, (length, content) in files.items():
        parts = path.split("/")
        reading = as_object(content) if length and path.startswith("/temperature_data/") else None
        if reading is None or len(parts) != 4 or not re.fullmatch(r"(0|-?[1-9][0-9]*)\.json", parts[3]):
            continue
        sensor, ts, temp = parts[2], int(parts[3][:-5]), json_num(reading.get("temperature"))
        level = severity(temp)
        if level in ("HIGH", "CRITICAL"):
            instant[f"/alerts/instant/{sensor}/{ts}.json"] = (sensor, ts, level)
        if MIN_EPOCH <= ts <= MAX_EPOCH:
            windows[sensor, ts - ts % 300].append(temp)
    windowed = {}
    for (sensor, start), temps in windows.items():
        known = [t for t in temps if t is not None]
        share = sum(severity(t) in ("HIGH", "CRITICAL") for t in temps) / len(temps)
        if share > 0.3 or (known and not math.fsum(known) / len(known) <= 75):
            name = datetime.fromtimestamp(start, timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.000Z")
            windowed[f"/alerts/avg_temp/{sensor}/{name}.json"] = (sensor, share)
    got = {r.archive_key: r for r in batch.alert_archive_backfill(spark, sf01).collect()}
    assert set(got) == (set(instant) | set(windowed)) - set(files)
    for key, r in got.items():
        said = json.loads(r.payload)
        if r.kind == "instant":
            assert (said["sensor_id"], said["event_timestamp"], said["severity"]) == instant[key]
        else:
            assert r.kind == "avg_temp" and said["sensor_id"] == windowed[key][0] and same(said["alert_ratio"], windowed[key][1])


def test_quarantine_and_compaction_share_the_files(spark, odd):
    files = _fetch(f"select path, length, content from '{odd}/archive_files.parquet' where starts_with(path, '/temperature_data/')")
    got = {r.path: r for r in batch.archive_quarantine(spark, odd).collect()}
    assert len(got) + batch.archive_compaction(spark, odd).count() == len(files)
    for path, length, content in files:
        if length == 0:
            assert got[path].reason == "empty"
        elif path in got:
            assert got[path].reason == "bad_name" or as_object(content) is None
            assert got[path].content == bytes(content).decode("utf-8", "replace")
