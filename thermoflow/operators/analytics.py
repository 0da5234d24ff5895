"""Fleet analytics over readings and alerts: summaries, rankings, episodes,
data-quality reports, lag and latency statistics and approximate
aggregates."""

from __future__ import annotations

import unicodedata
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow.functions import json as J
from thermoflow.functions import timefmt
from thermoflow.functions.numeric import reproducible_mean
from thermoflow.operators.readings import READING_KEYS
from thermoflow.sources.tables import RECORD_KEY


def sensor_daily_summary(classified: DataFrame) -> DataFrame:
    """Per sensor and UTC event date: counts, extremes (NaN above every
    number), mean and severity mix."""
    t = F.col("temperature")
    sev = F.col("severity")
    return (
        classified.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("sensor_id", timefmt.utc_date(F.col("event_time")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_if(t.isNull()).alias("n_null_temp"),
            # Spark orders NaN above every number, as the summary requires.
            F.min(t).alias("min_temp"),
            F.max(t).alias("max_temp"),
            reproducible_mean(t).alias("avg_temp"),
            F.count_if(sev == "MEDIUM").alias("n_medium"),
            F.count_if(sev == "HIGH").alias("n_high"),
            F.count_if(sev == "CRITICAL").alias("n_critical"),
        )
    )


def top_alerting_sensors(instant: DataFrame, windowed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sensors with most windowed alerts, then instant alerts,
    then by id (code-point order)."""
    counts = (
        windowed.where(F.col("sensor_id").isNotNull())
        .select("sensor_id", F.lit(1).alias("w"), F.lit(0).alias("i"))
        .unionByName(
            instant.where(F.col("sensor_id").isNotNull()).select(
                "sensor_id", F.lit(0).alias("w"), F.lit(1).alias("i")
            )
        )
        .groupBy("sensor_id")
        .agg(F.sum("w").cast("bigint").alias("n_windowed"), F.sum("i").cast("bigint").alias("n_instant"))
    )
    order = [F.col("n_windowed").desc(), F.col("n_instant").desc(), F.col("sensor_id").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "sensor_id",
        "n_windowed",
        "n_instant",
    )


def alert_episodes(windowed: DataFrame) -> DataFrame:
    """Back-to-back alerting windows of a sensor merged into episodes.

    A window starting where the previous alerting window ended continues
    the episode; any gap starts a new one (gaps and islands with a running
    sum over a per-sensor ordering).
    """
    w = Window.partitionBy("sensor_id").orderBy("window_start")
    marked = windowed.where(F.col("sensor_id").isNotNull()).withColumn(
        "_new",
        F.when(F.lag("window_end").over(w) == F.col("window_start"), 0).otherwise(1),
    )
    grouped = marked.withColumn(
        "_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return grouped.groupBy("sensor_id", "_episode").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("n_windows"),
        F.max("avg_temp").alias("max_avg_temp"),
    ).drop("_episode")


def sensor_last_seen(readings: DataFrame, as_of: Column) -> DataFrame:
    """When each sensor was last heard from and how long it has been
    silent at ``as_of``."""
    agg = (
        readings.where(F.col("sensor_id").isNotNull() & (F.col("ingest_time") <= as_of))
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min("ingest_time").alias("first_ingest"),
            F.max("ingest_time").alias("last_ingest"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    silent = F.floor(
        (F.unix_micros(as_of) - F.unix_micros(F.col("last_ingest"))) / 1_000_000
    ).cast("bigint")
    return agg.withColumn("silent_seconds", silent)


def duplicate_reading_report(readings: DataFrame) -> DataFrame:
    """(sensor, second) keys held by two or more records, with the number
    of distinct temperatures (null is one value, NaN equals NaN)."""
    keyed = readings.where(F.col("sensor_id").isNotNull() & F.col("event_timestamp").isNotNull())
    # Spark's grouping treats NaN as equal to NaN and null as one group.
    values = keyed.groupBy("sensor_id", "event_timestamp", "temperature").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ingest_time").alias("_first"),
        F.max("ingest_time").alias("_last"),
    )
    return (
        values.groupBy("sensor_id", "event_timestamp")
        .agg(
            F.sum("_n").cast("bigint").alias("n_records"),
            F.count(F.lit(1)).alias("n_values"),
            F.min("_first").alias("first_ingest"),
            F.max("_last").alias("last_ingest"),
        )
        .where(F.col("n_records") >= 2)
        .withColumn("conflicting", F.col("n_values") > 1)
        .select("sensor_id", "event_timestamp", "n_records", "n_values", "conflicting",
                "first_ingest", "last_ingest")
    )


def duplicate_alert_report(records: DataFrame) -> DataFrame:
    """Alert payloads (exact bytes) published by two or more records."""
    return (
        records.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min("ingest_time").alias("first_ingest"),
            F.max("ingest_time").alias("last_ingest"),
        )
        .where(F.col("n_records") >= 2)
        .select(J.utf8_text(F.col("value")).alias("value"), "n_records", "first_ingest",
                "last_ingest")
    )


def _holds(rank: Column) -> Column:
    """Whether a rank lies among the ``_c`` rows that end at place ``_end``."""
    return (rank > F.col("_end") - F.col("_c")) & (rank <= F.col("_end"))


def exact_percentiles(df: DataFrame, group: list[str], value: str,
                      ps: dict[str, float], extra: tuple[Column, ...] = ()) -> DataFrame:
    """Nearest-rank percentiles (the k-th smallest value, k = ceil(p n))
    per group, plus the group's row count, maximum and ``extra`` aggregates.

    Equal values are counted first, then the values of each whole number.  Running
    sums over these counts tell which whole number holds a rank, and only its
    values are put in order.  So no task gets a group's rows: one orders whole
    numbers, or the values between two of them (a million for times in
    microseconds).  Null values come first.
    """
    stats = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(value).alias("max"), *extra
    )
    counts = df.groupBy(*group, F.floor(value).alias("_whole"), value).agg(F.count(F.lit(1)).alias("_c"))
    wholes = counts.groupBy(*group, "_whole").agg(F.sum("_c").alias("_c"))
    of_group, upto = Window.partitionBy(*group), Window.unboundedPreceding
    wholes = wholes.withColumns({
        "_n": F.sum("_c").over(of_group),
        "_end": F.sum("_c").over(of_group.orderBy("_whole").rowsBetween(upto, 0)),
    })
    rank = {name: F.ceil(F.lit(p) * F.col("_n")) for name, p in ps.items()}
    holding = wholes.where(reduce(or_, [_holds(r) for r in rank.values()])).select(
        *group, "_whole", "_n", (F.col("_end") - F.col("_c")).alias("_before"))
    in_order = Window.partitionBy(*group, "_whole").orderBy(value).rowsBetween(upto, 0)
    values = counts.join(holding, [*group, "_whole"]).withColumn("_end", F.col("_before") + F.sum("_c").over(in_order))
    picks = values.groupBy(*group).agg(
        *[F.max(F.when(_holds(r), F.col(value))).alias(name) for name, r in rank.items()])
    return stats.join(picks, group, "left")


def ingest_lag_stats(readings: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: how far event time trails arrival."""
    lag = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / 1_000_000
    base = readings.where(F.col("event_time").isNotNull()).select(
        timefmt.hour_start(F.col("ingest_time")).alias("hour_start"), lag.alias("lag")
    )
    pct = exact_percentiles(
        base, ["hour_start"], "lag", {"p50_lag": 0.5, "p95_lag": 0.95},
        extra=(F.count_if(F.col("lag") > 600).alias("n_late"),
               F.count_if(F.col("lag") < 0).alias("n_ahead")),
    )
    return pct.select(
        "hour_start", "n_rows", "p50_lag", "p95_lag", F.col("max").alias("max_lag"),
        "n_late", "n_ahead",
    )


def alert_latency_stats(normalized: DataFrame) -> DataFrame:
    """Per alert type and UTC hour of landing: latency from the event (or
    window end) to the topic, nearest-rank percentiles and maximum."""
    due_ms = F.when(
        F.col("alert_type") == "windowed", F.try_add(F.col("timestamp"), F.lit(300_000))
    ).otherwise(F.col("timestamp"))
    ingest_ms = F.floor(F.unix_micros("ingest_time") / 1000)
    latency = F.try_subtract(ingest_ms, due_ms) / 1000
    base = normalized.select(
        "alert_type",
        timefmt.hour_start(F.col("ingest_time")).alias("hour_start"),
        latency.alias("latency"),
    )
    pct = exact_percentiles(
        base, ["alert_type", "hour_start"], "latency",
        {"p50_latency": 0.5, "p95_latency": 0.95},
    )
    return pct.select(
        "alert_type", "hour_start", F.col("n_rows").alias("n_alerts"), "p50_latency",
        "p95_latency", F.col("max").alias("max_latency"),
    )


def ingest_rate(records: DataFrame) -> DataFrame:
    """Records, bytes and active partitions per UTC minute of arrival.
    ``records`` holds one row per record with its payload size in
    ``value_bytes`` (null for a tombstone)."""
    return records.groupBy(timefmt.minute_start(F.col("ingest_time")).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum("value_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.count_distinct("msg_partition").alias("n_partitions"),
    )


def schema_drift_report(decoded: DataFrame) -> DataFrame:
    """Top-level payload keys producers send, with how many records and
    sensors use them; keys outside the reading schema are flagged."""
    text = J.payload_text(F.col("value"))
    # json_object_keys rejects bare NaN / Infinity tokens, which producers
    # send; only the key structure is read, so they are replaced by null.
    finite = F.regexp_replace(text, r"([:\[,]\s*)(-?Infinity|NaN)(?=\s*[,}\]])", "$1null")
    keys = F.array_distinct(F.json_object_keys(finite))
    exploded = decoded.where(F.col("decodable")).select(
        F.explode(keys).alias("key_name"), "sensor_id", "ingest_time"
    )
    return exploded.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.min("ingest_time").alias("first_seen"),
        F.max("ingest_time").alias("last_seen"),
    ).withColumn("expected", F.col("key_name").isin(*READING_KEYS))


def approx_sensor_percentiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Daily per-sensor p50/p95/p99 with a bounded-memory quantile summary;
    rank error at most ``1 / accuracy`` of the group size."""
    t = F.col("temperature")
    q = F.percentile_approx(t, [0.5, 0.95, 0.99], accuracy)
    return (
        readings.where(
            F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
            & t.isNotNull() & ~F.isnan(t)
        )
        .groupBy("sensor_id", timefmt.utc_date(F.col("event_time")).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n_temps"), q.alias("_q"))
        .select("sensor_id", "event_date", "n_temps", F.col("_q")[0].alias("p50"),
                F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


def approx_distinct_sensors(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct reporting sensors per UTC hour of event time, estimated with
    HyperLogLog++ (mergeable, fixed memory per hour)."""
    return (
        readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy(timefmt.hour_start(F.col("event_time")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("sensor_id", rsd).alias("approx_sensors"),
        )
    )


def approx_heavy_sensors(readings: DataFrame, share: float = 0.0075) -> DataFrame:
    """Sensors sending at least ``share`` of all readings with an id.

    Counts come from one hash aggregate with map-side combining (memory per
    task bounded by the distinct ids it sees, spilling beyond that); the
    total is summed from those counts, so the data is read once.
    """
    counts = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("approx_count"))
    )
    total = counts.select(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= F.lit(share) * total)


@F.pandas_udf(T.StringType())
def canonical_sensor_id(ids: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower-cased."""
    return ids.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower()
    )


def sensor_id_variants(readings: DataFrame) -> DataFrame:
    """Raw sensor ids whose canonical form (NFC, trimmed, lower-case) is
    shared with another raw id.  Ids are reduced to distinct values first,
    so the Python normaliser sees one row per id, not per reading."""
    ids = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .withColumn("canonical", canonical_sensor_id(F.col("sensor_id")))
    )
    w = Window.partitionBy("canonical")
    return (
        ids.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") > 1)
        .select("canonical", "sensor_id", "n_records")
    )


def hourly_alert_counts(normalized: DataFrame) -> DataFrame:
    """Alerts and distinct alerting sensors per UTC hour and type."""
    # Times beyond the TIMESTAMP range (years 1 to 9999) have no hour.
    ms = F.col("timestamp")
    in_range = ms.between(-62135596800000, 253402300799999)
    hour = F.when(
        in_range, F.timestamp_micros((ms - F.pmod(ms, F.lit(3_600_000))) * 1000)
    )
    return normalized.groupBy(hour.alias("hour_start"), "alert_type").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.count_distinct("sensor_id").alias("n_sensors"),
    )


def alert_reconciliation(normalized: DataFrame, windowed: DataFrame) -> DataFrame:
    """Published windowed alerts against those the readings produce now,
    per (sensor, window start in ms).  One union and one aggregate instead
    of a full outer join."""
    published = normalized.where(F.col("alert_type") == "windowed").select(
        "sensor_id",
        "timestamp",
        F.struct("ingest_time", "msg_partition", "msg_offset").alias("_arr"),
        F.col("temperature").alias("_pub"),
        F.lit(None).cast("double").alias("_comp"),
        F.lit(1).alias("_is_pub"),
        F.lit(0).alias("_is_comp"),
    )
    computed = windowed.where(F.col("sensor_id").isNotNull()).select(
        "sensor_id",
        F.unix_millis("window_start").alias("timestamp"),
        F.lit(None).cast("struct<ingest_time:timestamp,msg_partition:int,msg_offset:bigint>").alias("_arr"),
        F.lit(None).cast("double").alias("_pub"),
        F.col("avg_temp").alias("_comp"),
        F.lit(0).alias("_is_pub"),
        F.lit(1).alias("_is_comp"),
    )
    agg = published.unionByName(computed).groupBy("sensor_id", "timestamp").agg(
        F.max("_is_pub").alias("_p"),
        F.max("_is_comp").alias("_c"),
        F.max_by("_pub", "_arr").alias("published_avg"),
        F.first("_comp", ignorenulls=True).alias("computed_avg"),
    )
    status = F.when((F.col("_p") == 1) & (F.col("_c") == 1), "both").when(
        F.col("_p") == 1, "published_only"
    ).otherwise("computed_only")
    return agg.select("sensor_id", "timestamp", status.alias("status"), "published_avg",
                      "computed_avg")


def anomaly_detection(readings: DataFrame, z_threshold: float = 4.0,
                      min_readings: int = 30) -> DataFrame:
    """Readings far from their own sensor's normal range.

    Each sensor's baseline (mean and standard deviation of its finite
    temperatures) comes from one algebraic aggregate; every reading is then
    scored with ``z = (t - mean) / stddev`` and flagged when ``|z|`` exceeds
    ``z_threshold``.  Sensors with fewer than ``min_readings`` readings or
    no spread are judged by the whole fleet's baseline.  Readings that are
    not finite are always flagged.  The baseline table has one row per
    sensor; the join back is planned by Spark (broadcast when it is small,
    else a shuffle).
    """
    t = F.col("temperature")
    finite = readings.where(
        F.col("sensor_id").isNotNull() & t.isNotNull() & ~F.isnan(t)
        & (F.abs(t) < float("inf"))
    )
    base = finite.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(t).alias("_mean"),
        F.stddev_samp(t).alias("_stddev"),
    ).where((F.col("_n") >= min_readings) & (F.col("_stddev") > 0)).drop("_n")
    # One row, whatever the number of readings.
    fleet = finite.agg(F.avg(t).alias("_fleet_mean"), F.stddev_samp(t).alias("_fleet_stddev"))
    scored = readings.where(F.col("sensor_id").isNotNull() & t.isNotNull()).join(
        base, "sensor_id", "left"
    ).crossJoin(F.broadcast(fleet)).withColumns({
        "sensor_mean": F.coalesce("_mean", "_fleet_mean"),
        "sensor_stddev": F.coalesce("_stddev", "_fleet_stddev"),
    })
    z = (t - F.col("sensor_mean")) / F.col("sensor_stddev")
    reason = F.when(F.isnan(t) | (F.abs(t) == float("inf")), "non_finite").when(
        F.abs(z) > z_threshold, "outlier"
    )
    return scored.withColumns({"z_score": F.when(~F.isnan(t), z), "reason": reason}).where(
        F.col("reason").isNotNull()
    ).select(
        *RECORD_KEY, "ingest_time", "sensor_id", "event_time", "temperature", "sensor_mean",
        "sensor_stddev", "z_score", "reason",
    )
