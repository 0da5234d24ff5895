"""Streaming jobs over a file source fed one file per micro-batch, each run
to completion and restarted from its checkpoint."""

import json
import os
import random

from pyspark.sql import functions as F
from thermoflow.session import work_folder
from thermoflow.streaming import jobs, offsets, sinks
from thermoflow.streaming.sources import MessageSource, follow_alerts, read_messages

T = 1704067200

# Watermark steps made up for the test: rows (seconds after T, sensor,
# temperature) per batch.
STEPS = [
    [(0, "a", 85.0), (60, "a", 75.0)],
    [(899, "b", 20.0)],
    [(120, "a", 95.0)],
    [(900, "b", 20.0)],
    [(130, "a", 99.0)],
    [(140, "a", 98.0)],
    [(1000, "b", 20.0)],
]


class Topic:
    """A file-source topic the test appends batches to."""

    def __init__(self, spark, name):
        self.spark = spark
        self.root = work_folder(spark, name)
        self.dir = f"{self.root}/topic"
        os.makedirs(self.dir)
        self.offset = 0
        self.n = 0

    def add(self, rows, copies=0, late=0):
        data = []
        for s, sid, t in rows:
            payload = json.dumps({"timestamp": s if isinstance(s, str) else T + s, "sensor_id": sid, "temperature": t}).encode()
            data.append((int(late > 0), self.offset, T + 3600 * self.n - late, payload))
            self.offset += 1
        data += data[copies:] if copies < 0 else data[:copies]
        df = self.spark.createDataFrame(data, "msg_partition int, msg_offset bigint, ts bigint, value binary")
        df = df.select("msg_partition", "msg_offset", F.timestamp_seconds("ts").alias("ingest_time"), "value")
        stage = f"{self.root}/stage-{self.n}"
        df.coalesce(1).write.parquet(stage)
        part = [f for f in os.listdir(stage) if f.endswith(".parquet")][0]
        dst = f"{self.dir}/{self.n:04d}.parquet"
        os.link(f"{stage}/{part}", dst)
        os.utime(dst, (1_700_000_000 + self.n, 1_700_000_000 + self.n))
        self.n += 1

    def stream(self, files=1):
        return read_messages(self.spark, MessageSource("parquet", self.dir, max_files_per_trigger=files))


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_watermark_steps_and_restarts(spark):
    topic = Topic(spark, "stream-steps")
    out = work_folder(spark, "stream-steps-out")
    emitted_by_step = []
    for k, rows in enumerate(STEPS):
        topic.add(rows, copies=1 if k == 0 else 0)
        _drain(jobs.start_window_job(topic.stream(), f"{out}/window", f"{out}/cw", available_now=True))
        _drain(jobs.start_instant_job(topic.stream(), f"{out}/instant", f"{out}/ci", available_now=True))
        emitted_by_step.append(jobs.read_window_stats(spark, f"{out}/window").count())
    stats = jobs.read_window_stats(spark, f"{out}/window").collect()
    assert emitted_by_step == [0, 0, 0, 1, 1, 1, 1]
    assert len(stats) == 1
    w = stats[0]
    assert (w.sensor_id, int(w.window_start.timestamp()), w.n_rows, w.avg_temp) == ("a", T, 3, 85.0)
    assert abs(w.alert_ratio - 2 / 3) < 1e-12
    alerts = jobs.read_alerts(spark, f"{out}/window", f"{out}/instant").collect()
    instant = sorted(r.temperature for r in alerts if r.alert_type == "instant_alert")
    assert instant == [85.0, 95.0, 98.0, 99.0]
    windowed = [json.loads(r.value) for r in alerts if r.alert_type == "windowed_alert"]
    assert windowed == [{"window": {"start": "2024-01-01T00:00:00.000Z", "end": "2024-01-01T00:05:00.000Z"},
                         "sensor_id": "a", "avg_temp": 85.0, "alert_ratio": 2 / 3, "alert_type": "windowed_alert"}]


def test_archive_job_is_idempotent(spark):
    topic = Topic(spark, "stream-archive")
    out = work_folder(spark, "stream-archive-out")
    topic.add([(0, "a", 95.0), (0, "a", 20.0), (0, None, 30.0)], copies=1)
    _drain(jobs.start_reading_archive(topic.stream(), out, f"{out}-cp", available_now=True))
    first = sorted(tuple(r) for r in jobs.read_reading_archive(spark, out).collect())
    topic.add([(5, "b", 1.0)])
    _drain(jobs.start_reading_archive(topic.stream(), out, f"{out}-cp", available_now=True))
    archive = {(r.sensor_id, r.event_timestamp): r for r in jobs.read_reading_archive(spark, out).collect()}
    assert archive[("a", T)].temperature == 20.0
    assert len(archive) == 2 and len(first) == 1
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert [r.reason for r in quarantine] == ["missing_sensor"]


def test_severity_counts_count_records_once(spark):
    topic = Topic(spark, "stream-counts")
    out = work_folder(spark, "stream-counts-out")
    topic.add([(0, "a", 95.0), (1, "a", 20.0)], copies=2)
    _drain(jobs.start_severity_counts(topic.stream(), f"{out}/c", f"{out}/cp", available_now=True))
    topic.add([(2, "a", 96.0)])
    _drain(jobs.start_severity_counts(topic.stream(), f"{out}/c", f"{out}/cp", available_now=True))
    got = {(r.sensor_id, r.severity): r.n_readings for r in jobs.read_severity_counts(spark, f"{out}/c").collect()}
    assert got == {("a", "CRITICAL"): 2, ("a", "NORMAL"): 1}


def test_backlog_drained_in_one_run_judges_late_rows_like_a_live_stream(spark):
    topic = Topic(spark, "stream-backlog")
    out = work_folder(spark, "stream-backlog-out")
    for rows in STEPS:
        topic.add(rows)
    sink = sinks.AlertSink("text", f"{out}/topic")
    _drain(jobs.start_window_job(topic.stream(), f"{out}/window", f"{out}/cw", available_now=True,
                                 publish=sink))
    stats = jobs.read_window_stats(spark, f"{out}/window").collect()
    assert [(r.sensor_id, r.n_rows, r.avg_temp) for r in stats] == [("a", 3, 85.0)]
    published = [json.loads(r.value) for r in spark.read.text(f"{out}/topic").collect()]
    assert [m["sensor_id"] for m in published] == ["a"] and published[0]["avg_temp"] == 85.0


def test_hours_read_in_one_batch_close_windows_one_by_one(spark):
    topic = Topic(spark, "stream-hours")
    for rows in STEPS:
        topic.add(rows)
    for files in (3, len(STEPS)):
        out = f"{topic.root}/by-{files}"
        _drain(jobs.start_window_job(topic.stream(files), out, f"{out}-checkpoint", available_now=True))
        stats = jobs.read_window_stats(spark, out).collect()
        assert [(r.sensor_id, r.n_rows, r.avg_temp) for r in stats] == [("a", 3, 85.0)]
        assert int(stats[0].closed_in.timestamp()) == T + 3 * 3600


def test_a_replayed_batch_publishes_nothing_twice(spark):
    sink = sinks.AlertSink("text", f"{work_folder(spark, 'published')}/topic")
    alerts = spark.createDataFrame([("one",), (None,), ("two",)], "value string")
    for job, batch_id in (("window", 0), ("window", 0), ("instant", 0), ("window", 1)):
        sinks.publish_alerts(alerts, sink, job, batch_id)
    assert sorted(r.value for r in spark.read.text(sink.location).collect()) == ["one"] * 3 + ["two"] * 3


def test_a_partition_that_lags_for_days_loses_nothing(spark):
    topic = Topic(spark, "lagging")
    topic.add([(0, "a", 20.0)])
    topic.add([(60, "b", 95.0), (70, "b", 96.0)], copies=1, late=3 * 86400)
    alerts, counts = f"{topic.root}/alerts", f"{topic.root}/counts"
    jobs.start_instant_job(topic.stream(), alerts, f"{topic.root}/c1", available_now=True).awaitTermination()
    jobs.start_severity_counts(topic.stream(), counts, f"{topic.root}/c2", available_now=True).awaitTermination()
    raised = sinks.first_emission(sinks.read_output(spark, f"{alerts}/alerts"), jobs.ALERT_KEY)
    assert sorted(r["temperature"] for r in raised.collect()) == [95.0, 96.0]
    found = {(r["sensor_id"], r["severity"]): r["n_readings"] for r in jobs.read_severity_counts(spark, counts).collect()}
    assert sum(found.values()) == 3 and found["b", "CRITICAL"] == 2


def test_the_recent_list_decodes_the_newest_records_first(spark):
    topic = Topic(spark, "newest-first")
    topic.add([(i, "a", 20.0) for i in range(300)])
    topic.add([(i, "b", 20.0) for i in range(5)] + [("no time", "b", 20.0)] * 300)  # made up: most have no time
    decoded = []

    def shown(rows):
        decoded.append(rows.count())
        return jobs.reading_candidates(rows)

    out = f"{topic.root}/recent"
    _drain(jobs.start_recent_job(topic.stream(), out, f"{topic.root}/c", n=2, available_now=True, shown=shown))
    assert decoded == [200, 200, 305]
    rows = sinks.latest_version(spark, out).orderBy("msg_offset").collect()
    assert [(r["sensor_id"], r["msg_offset"]) for r in rows] == [("b", 303), ("b", 304)]


def test_copies_are_removed_without_a_sort(spark):
    topic = Topic(spark, "no-sort")
    topic.add([(i, "a", 20.0) for i in range(20)], copies=-5)
    rows = jobs.new_records(jobs.classified_stream(spark.read.parquet(topic.dir)), f"{topic.root}/none", 0)
    assert rows.count() == 20
    assert "SortAggregate" not in rows._jdf.queryExecution().executedPlan().toString()


def test_ranges_of_offsets_match_a_set(spark):
    rng = random.Random(7)
    batches = [{(rng.randrange(2), rng.randrange(260_000, 260_060) if rng.random() < 0.5 else 99_990 + rng.randrange(20))
                for _ in range(30)} for _ in range(3)]
    frame = lambda rows: spark.createDataFrame(sorted(rows), "msg_partition int, msg_offset long")
    seen, met = None, set()
    for batch in batches:
        if seen is not None:
            assert {tuple(r) for r in offsets.unseen(frame(batch), seen).collect()} == batch - met
        own = offsets.ranges(frame(batch))
        seen = own if seen is None else offsets.joined(own.unionByName(seen))
        met |= batch
        found = seen.collect()
        assert {(r["msg_partition"], i) for r in found for i in range(r["first"], r["last"] + 1)} == met
        assert len(found) == sum((p, i - 1) not in met for p, i in met)


def test_a_record_that_lands_in_two_batches_is_published_once(spark):
    topic = Topic(spark, "landed-twice")
    topic.add([(0, "a", 95.0), (1, "a", 96.0), (2, "a", 20.0)])
    topic.offset = 0
    topic.add([(0, "a", 95.0), (1, "a", 96.0), (2, "a", 20.0), (3, "a", 97.0)])
    sink = sinks.AlertSink("parquet", f"{topic.root}/published")
    _drain(jobs.start_instant_job(topic.stream(), f"{topic.root}/instant", f"{topic.root}/c", available_now=True, publish=sink))
    assert sorted(r["msg_offset"] for r in sinks.read_published(spark, sink).collect()) == [0, 1, 3]
    seen = sinks.latest_version(spark, f"{topic.root}/instant/seen").collect()
    assert [(r["msg_partition"], r["first"], r["last"]) for r in seen] == [(0, 0, 3)]


def test_one_job_raises_the_alerts_of_both(spark):
    topic = Topic(spark, "one-job")
    root = topic.root
    both, one = (sinks.AlertSink("parquet", f"{root}/published-by-{k}") for k in ("both", "one"))
    for k, rows in enumerate(STEPS):
        topic.add(rows, copies=1 if k == 0 else 0)
        if k in (3, len(STEPS) - 1):  # the second time, the jobs restart
            _drain(jobs.start_window_job(topic.stream(), f"{root}/w", f"{root}/cw", available_now=True, publish=both))
            _drain(jobs.start_instant_job(topic.stream(), f"{root}/i", f"{root}/ci", available_now=True, publish=both))
            _drain(jobs.start_alert_job(topic.stream(), f"{root}/w1", f"{root}/i1", f"{root}/c1", available_now=True, publish=one))
    found = sorted(map(repr, sinks.read_published(spark, one).collect()))
    assert len(found) == 5
    assert found == sorted(map(repr, sinks.read_published(spark, both).collect()))


def test_published_alerts_are_archived_once(spark):
    topic = Topic(spark, "chain")
    sink = sinks.AlertSink("parquet", f"{topic.root}/published")
    archive = f"{topic.root}/archive"

    def run():
        _drain(jobs.start_window_job(topic.stream(), f"{topic.root}/window", f"{topic.root}/cw", available_now=True, publish=sink))
        _drain(jobs.start_instant_job(topic.stream(), f"{topic.root}/instant", f"{topic.root}/ci", available_now=True, publish=sink))
        _drain(jobs.start_alert_archive(follow_alerts(spark, sink), archive, f"{topic.root}/ca", available_now=True))
        return {r["archive_key"]: r for r in jobs.read_archived_alerts(spark, archive).collect()}

    topic.add([(0, "a", 85.0), (60, "a", 95.0), (60, None, 99.0)])
    topic.add([(60, "a", 96.0), (900, "b", 20.0)])
    first = run()
    assert run() == first
    topic.add([(1500, "b", 91.0)])
    found = run()
    instant = {k: (r["n_alerts"], json.loads(r["payload"])["temperature"]) for k, r in found.items() if r["kind"] == "instant"}
    assert instant == {f"/alerts/instant/a/{T}.json": (1, 85.0), f"/alerts/instant/a/{T + 60}.json": (2, 96.0),
                       f"/alerts/instant/b/{T + 1500}.json": (1, 91.0)}
    windows = [k for k, r in found.items() if r["kind"] == "avg_temp"]
    assert windows == ["/alerts/avg_temp/a/2024-01-01T00:00:00.000Z.json"]
    assert {r["reason"] for r in spark.read.parquet(f"{archive}/quarantine").collect()} == {"missing_key"}
    # The archive of a stream that published a batch again, under another name, stays the same.
    again = sinks.read_published(spark, sink)
    sinks.publish_alerts(again, sink, "again", 0)
    assert run() == found
