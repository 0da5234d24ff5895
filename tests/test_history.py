"""The clean history and its statistics against a plain-Python version.

All readings are made up for the tests; some are broken on purpose."""

import json
import math
import random
import re
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from thermoflow.plans import history as P
from thermoflow.session import work_folder

START = datetime(2025, 2, 6, tzinfo=timezone.utc)
MESSAGES = "msg_partition int, msg_offset long, ingest_time timestamp, value binary"
FILES = "path string, modification_time timestamp, length long, content binary"
IDS = ["a", " A ", "b", "Öl", "öl", " c", 7, None, "", 1.5]
TEMPS = [20.0, 81.5, 95, "77.50", "-3", "+5", "x", None, 85.0, -127, math.nan, 1e3]
TIMES = [lambda s: s, lambda s: s * 1000 + 999, lambda s: str(s), lambda s: s + 0.75, lambda s: None, lambda s: s + 7200, lambda s: 10**18]


def payload(rng, second):
    if rng.random() < 0.05:
        return rng.choice([b"", b"[1]", b"{", b"{} {}", b"\xff{}"])
    own = {"timestamp": rng.choice(TIMES[:1] * 8 + TIMES)(second), "sensor_id": rng.choice(IDS), "temperature": rng.choice(TEMPS[:3] * 4 + TEMPS)}
    if rng.random() < 0.5:
        own["humidity"] = rng.choice([40, 55.5, "60", None, math.inf])
    return json.dumps(own, ensure_ascii=rng.random() < 0.5).encode()


def number(x):
    if isinstance(x, str):
        x = float(x) if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", x) else None
    return None if x is None or not math.isfinite(x) else float(x)


def plain(rows):
    """The reason of every payload, and the current reading of each sensor and second."""
    reasons, kept = defaultdict(int), {}
    for arrived, value in rows:
        try:
            own = json.loads(value.decode())
        except ValueError:
            own = None
        if not isinstance(own, dict):
            reasons["undecodable"] += 1
            continue
        sensor = own["sensor_id"]
        sensor = unicodedata.normalize("NFC", str(sensor)).strip().lower() if isinstance(sensor, (str, int)) else ""
        time, temp = number(own["timestamp"]), number(own["temperature"])
        humid = own.get("humidity")
        humid = number(humid) if not isinstance(humid, str) else None
        if time is not None:
            time = math.floor(time / 1000 if time >= 1e11 else time)
            time = time if time <= 253402300799 else None
        reason = ("no_sensor" if not sensor else "no_time" if time is None else "future" if time > arrived.timestamp() + 600
                  else "no_temperature" if temp is None else "probe_fault" if temp in (85.0, -127.0) else None)
        reasons[reason] += 1
        if reason is None:
            new = (arrived, temp, -math.inf if humid is None else humid)
            kept[sensor, time] = max(kept.get((sensor, time), new), new)
    return dict(reasons), kept


def statistics(kept):
    groups = defaultdict(list)
    for (sensor, second), (_, temp, humid) in kept.items():
        at = datetime.fromtimestamp(second, timezone.utc)
        hour = at.replace(minute=0, second=0)
        for grain, start in (("hour", hour), ("day", hour.replace(hour=0)), ("month", hour.replace(hour=0, day=1))):
            groups[grain, sensor, start].append((temp, humid))
    out = {}
    for key, rows in groups.items():
        temps, humid = [t for t, _ in rows], [h for _, h in rows if h > -math.inf]
        out[key] = (len(rows), min(temps), max(temps), round(sum(temps) / len(rows), 9), round(sum(t > 80 for t in temps) / len(rows), 9),
                    round(sum(humid) / len(humid), 9) if humid else None)
    return out


def test_history_and_statistics_do_not_depend_on_the_runs(spark):
    rng = random.Random(11)
    store = work_folder(spark, "history")
    topic, files, rows = [], [], []
    for run in range(3):
        new = []
        for i in range(150):
            at = START + timedelta(minutes=rng.randrange(4000))
            second = int((at - timedelta(seconds=rng.choice([0, 30, 86400]))).timestamp()) // 600 * 600
            if rng.random() < 0.6:
                new.append((i % 2, 1000 * run + i, at, payload(rng, second)))
            else:
                files.append((f"/temperature_data/x/{run}-{i}.json", at, 0, payload(rng, second)))
        # Some records land again, in this run and the next.
        topic = topic[-20:] + new + new[:10]
        files.append((f"/alerts/instant/x/{run}.json", START, 0, b"{}"))
        rows += [(r[2], r[3]) for r in new]
        P.refresh_statistics(spark, store, P.extend_store(store, spark.createDataFrame(topic, MESSAGES), spark.createDataFrame(files, FILES)))
    rows += [(f[1], f[3]) for f in files if f[0].startswith("/temperature")]
    reasons, kept = plain(rows)
    stored = P.stored_readings(spark, store)
    assert {r["reason"]: r["count"] for r in stored.groupBy("reason").count().collect()} == reasons
    found = {(r["sensor_id"], int(r["event_time"].timestamp())): (r["temperature"], r["humidity"]) for r in P.publish_history(spark, store).collect()}
    assert found == {k: (t, None if h == -math.inf else h) for k, (_, t, h) in kept.items()}
    own = {(r["grain"], r["sensor_id"], r["period_start"].astimezone(timezone.utc)): (
        r["n_readings"], r["min_temp"], r["max_temp"], round(r["avg_temp"], 9), round(r["hot_share"], 9),
        None if r["avg_humidity"] is None else round(r["avg_humidity"], 9)) for r in P.read_statistics(spark, store).collect()}
    assert own == statistics(kept)


def test_a_further_run_decodes_new_records_only(spark):
    store = work_folder(spark, "history")
    value = lambda t: json.dumps({"timestamp": int(START.timestamp()), "sensor_id": "a", "temperature": t}).encode()
    files = spark.createDataFrame([("/temperature_data/a/1.json", START, 0, value(1.0))], FILES)
    first = [(0, i, START, value(20.0 + i)) for i in range(5)]
    assert P.stored_run(spark, store, P.extend_store(store, spark.createDataFrame(first, MESSAGES), files)).count() == 6
    more = spark.createDataFrame(first + [(0, 5, START, value(30.0))], MESSAGES)
    assert [r["msg_offset"] for r in P.stored_run(spark, store, P.extend_store(store, more, files)).collect()] == [5]
    before = P.publish_history(spark, store)
    assert [r["temperature"] for r in before.collect()] == [30.0]
