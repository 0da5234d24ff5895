"""Brute-force statements of rule-driven and archive queries, compared on
the real tables."""

import math
import re
from collections import defaultdict
from fractions import Fraction

import duckdb

from tests.pyref import as_object, decode_reading, json_int, json_num, json_str_or_int, same
from thermoflow.plans import batch


def _fetch(sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(sql)
    return cur.fetchall()


def _gt(x, t):
    """Strict test with NaN above every number; a null threshold never fires."""
    if x is None or t is None:
        return False
    return True if math.isnan(x) else x > t


def test_custom_threshold_alerts(spark, sf01):
    rules = [r for r in _fetch(f"select rule_id, sensor_id, epoch(effective_from), critical_above, high_above, medium_above, mean_above, ratio_above, window_minutes, enabled from '{sf01}/alert_rules.parquet'") if r[9]]

    def pick(cands, t):
        live = [r for r in cands if r[2] <= t]
        return max(live, key=lambda r: (r[2], r[0])) if live else None

    defaults = [r for r in rules if r[1] is None]
    raw = _fetch(f"select distinct msg_partition, msg_offset, value from '{sf01}/reading_messages.parquet'")
    instant, windows = set(), defaultdict(list)
    for p, o, v in raw:
        ts, sid, temp = decode_reading(v)
        if ts is None or not (-62135596800 <= ts <= 253402300799):
            continue
        rule = pick([r for r in rules if r[1] is not None and r[1] == sid], ts) or pick(defaults, ts)
        if rule is None:
            continue
        d = pick(defaults, ts)
        th = [rule[i] if rule[i] is not None else (d[i] if d else None) for i in (3, 4, 5)]
        sev = "CRITICAL" if _gt(temp, th[0]) else "HIGH" if _gt(temp, th[1]) else "MEDIUM" if _gt(temp, th[2]) else "NORMAL"
        if sev in ("CRITICAL", "HIGH"):
            instant.add((p, o, rule[0], sev))
        size = rule[8] * 60
        windows[(sid, rule[0], ts - ts % size, size)].append((temp, sev))
    expected_w = {}
    for (sid, rid, ws, size), rows in windows.items():
        rule = [r for r in rules if r[0] == rid][0]
        d = pick(defaults, ws)
        m = rule[6] if rule[6] is not None else (d[6] if d else None)
        q = rule[7] if rule[7] is not None else (d[7] if d else None)
        vals = [t for t, _ in rows if t is not None]
        mean = float("nan") if any(math.isnan(t) for t in vals) else (float(sum(Fraction(t) for t in vals) / len(vals)) if vals else None)
        ratio = sum(s in ("CRITICAL", "HIGH") for _, s in rows) / len(rows)
        if _gt(mean, m) or (ratio > q if q is not None else False):
            expected_w[(sid, rid, ws)] = (mean, ratio, size)
    got = batch.custom_threshold_alerts(spark, sf01).collect()
    got_i = {(r.msg_partition, r.msg_offset, r.rule_id, r.severity) for r in got if r.alert_type == "instant_alert"}
    assert got_i == instant
    got_w = {(r.sensor_id, r.rule_id, int(r.window_start.timestamp())): r for r in got if r.alert_type == "windowed_alert"}
    assert set(got_w) == set(expected_w)
    for k, (mean, ratio, size) in expected_w.items():
        r = got_w[k]
        assert same(r.avg_temp, mean, 1e-12) and same(r.alert_ratio, ratio)
        assert int(r.window_end.timestamp()) - k[2] == size


def _archive(folder):
    return _fetch(f"select path, modification_time, length, content from '{folder}/archive_files.parquet'")


def _stem(path):
    name = path.rsplit("/", 1)[-1]
    if not name.endswith(".json"):
        return None
    stem = name[:-5]
    return int(stem) if re.fullmatch(r"-?[0-9]+", stem) and -(2**63) <= int(stem) < 2**63 else None


def test_inventory_compaction_and_history(spark, odd):
    files = _archive(odd)
    inv = {r.path: r for r in batch.archive_inventory(spark, odd).collect()}
    compacted = {(r.sensor_id, r.event_timestamp): r for r in batch.archive_compaction(spark, odd).collect()}
    expected_compacted = {}
    for path, mtime, length, content in files:
        content = bytes(content)
        kind = "reading" if path.startswith("/temperature_data/") else "instant" if path.startswith("/alerts/instant/") else "other"
        prefix = {"reading": "/temperature_data/", "instant": "/alerts/instant/"}.get(kind)
        rest = path[len(prefix):] if prefix else None
        folder = rest.split("/", 1)[0] if rest is not None else None
        stamp = _stem(path) if kind != "other" else None
        d = as_object(content)
        r = inv[path]
        assert (r.kind, r.sensor_id, r.stamp, r.decodable) == (kind, folder, stamp, d is not None), path
        assert r.length_ok == (length == len(content))
        if d is not None and kind != "other":
            sid = d.get("sensor_id")
            sensor_ok = (sid is None and "sensor_id" in d and folder == "None") or json_str_or_int(sid) == folder
            key = json_int(d.get("timestamp" if kind == "reading" else "event_timestamp"))
            assert r.key_matches == bool(sensor_ok and key is not None and key == stamp), path
        else:
            assert r.key_matches is False
        if kind == "reading" and length != 0 and stamp is not None and d is not None:
            expected_compacted[(folder, stamp)] = json_num(d.get("temperature"))
    assert set(compacted) == set(expected_compacted)
    for k, t in expected_compacted.items():
        assert same(compacted[k].temperature, t)
    hist = batch.history_read(spark, odd).collect()
    lo, hi = 1738713600, 1738886400
    want = {k for k in expected_compacted if k[0] in ("sensor-000001", "probe1") and lo <= k[1] < hi}
    assert {(r.sensor_id, r.event_timestamp) for r in hist} == want


def test_alert_history(spark, odd):
    lo, hi = 1738713600, 1738886400
    want = {}
    for path, mtime, length, content in _archive(odd):
        if not path.startswith("/alerts/instant/"):
            continue
        stamp = _stem(path)
        d = as_object(bytes(content))
        if stamp is None or d is None or not (lo <= stamp < hi):
            continue
        sev = d.get("severity")
        want[(path.split("/")[3], stamp)] = (json_num(d.get("temperature")), sev if type(sev) is str else None)
    got = {(r.sensor_id, r.event_timestamp): (r.temperature, r.severity) for r in batch.alert_history_read(spark, odd).collect()}
    assert got == want


def test_schema_drift_keys(spark, odd):
    counts = defaultdict(set)
    for p, o, v in _fetch(f"select distinct msg_partition, msg_offset, value from '{odd}/reading_messages.parquet'"):
        d = as_object(v)
        if d is not None:
            for k in d:
                counts[k].add((p, o))
    got = {r.key_name: r.n_records for r in batch.schema_drift_report(spark, odd).collect()}
    assert got == {k: len(v) for k, v in counts.items()}
