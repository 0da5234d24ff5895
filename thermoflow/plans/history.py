"""A store of decoded readings that grows run by run, and what is kept current over it.

A run decodes only topic records and archive files that the store does not hold yet: it
remembers topic records as ranges of offsets, and archive files by path and time of
writing.  Every run writes folders of its own, numbered in order; nothing is changed or
removed, and readers take complete runs only.

* ``readings``: every record once, usable or with the reason why not
* ``history``: the clean history, one whole version for each run that asks for it
* ``statistics``: sums by hour, day and month; a run adds the periods that it changed
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.operators import history as H
from thermoflow.streaming import offsets, sinks

READINGS_PREFIX = "/temperature_data/"
STORED = ("msg_partition", "msg_offset", "path", "arrived", "sensor_id", "event_second", "temperature", "humidity", "reason")


def _new_payloads(store: str, messages: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``(msg_partition, msg_offset, path, arrived, value)`` not in the store yet, and the offsets that are."""
    spark = messages.sparkSession
    records = messages.select("msg_partition", "msg_offset", "ingest_time", "value")
    kept = files.where(F.col("path").startswith(READINGS_PREFIX)).select("path", "modification_time", "content")
    seen = sinks.complete_version(spark, f"{store}/offsets")
    if seen is not None:
        records = offsets.unseen(records, seen)
        known = stored_readings(spark, store).where("path IS NOT NULL").select("path", F.col("arrived").alias("modification_time"))
        kept = kept.join(known, ["path", "modification_time"], "left_anti")
    topic = records.select("msg_partition", "msg_offset", F.lit(None).cast("string").alias("path"),
                           F.col("ingest_time").alias("arrived"), "value")
    archive = kept.select(F.lit(None).cast("int").alias("msg_partition"), F.lit(None).cast("long").alias("msg_offset"), "path",
                          F.col("modification_time").alias("arrived"), F.col("content").alias("value"))
    return topic.unionByName(archive), seen


def extend_store(store: str, messages: DataFrame, files: DataFrame) -> int:
    """Decode what is new of a topic and an archive listing into the store; returns the run's number.

    ``files`` are only read.  A run that failed is left aside and its records
    are read again by the next.
    """
    spark = messages.sparkSession
    run = max([-1, *sinks.batch_ids(spark, f"{store}/readings")]) + 1
    payloads, seen = _new_payloads(store, messages, files)
    # Copies of a record go when it is decoded, and its payload need not be moved.
    rows = H.repaired_readings(payloads).select(*STORED).dropDuplicates(["msg_partition", "msg_offset", "path", "arrived"])
    rows = rows.withColumn("day", F.floor(F.col("event_second") / 86400))
    sinks.append_batch(rows, f"{store}/readings", run, partition_by=("day",))
    met = offsets.ranges(stored_run(spark, store, run).where("msg_offset IS NOT NULL"))
    if seen is not None:
        met = offsets.joined(met.unionByName(seen.drop("batch_id")))
    # Written last: from here on the run counts.
    sinks.append_batch(met, f"{store}/offsets", run)
    return run


SCHEMA = ("msg_partition int, msg_offset long, path string, arrived timestamp, sensor_id string, event_second long, "
          "temperature double, humidity double, reason string, day long, batch_id long")


def stored_run(spark: SparkSession, store: str, run: int) -> DataFrame:
    """The readings that one run decoded."""
    return spark.read.schema(SCHEMA).option("basePath", f"{store}/readings").parquet(f"{store}/readings/batch_id={run}")


def stored_readings(spark: SparkSession, store: str) -> DataFrame:
    """All decoded readings of the store's complete runs."""
    runs = sinks.complete_batches(spark, f"{store}/offsets")
    rows = spark.read.schema(SCHEMA).option("basePath", f"{store}/readings").parquet(f"{store}/readings")
    return rows.where(F.col("batch_id").isin(runs))


def publish_history(spark: SparkSession, store: str) -> DataFrame:
    """Write the clean history anew, as a whole; the former one stays readable."""
    found = H.current_readings(stored_readings(spark, store)).select(
        "sensor_id", F.timestamp_seconds("event_second").alias("event_time"), "temperature", "humidity", "arrived")
    number = max([-1, *sinks.batch_ids(spark, f"{store}/history")]) + 1
    sinks.append_batch(found, f"{store}/history", number)
    return read_history(spark, store)


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """The last history that was published whole."""
    return sinks.complete_version(spark, f"{store}/history").drop("batch_id")


def refresh_statistics(spark: SparkSession, store: str, run: int) -> None:
    """Bring statistics up to date with the readings that ``run`` added.

    Only hours with new readings are computed from readings, in which a later
    arrival replaces an earlier one; their days and months are added up from
    the sums of hours and days.
    """
    new = stored_run(spark, store, run).where("reason IS NULL")
    hour = H.period_start("hour", F.col("event_second"))
    touched = new.select("sensor_id", "day", hour.alias("period")).distinct()
    # Folders of other days are skipped.
    rows = stored_readings(spark, store).where("reason IS NULL").withColumn("period", hour)
    rows = rows.join(touched, ["day", "sensor_id", "period"], "left_semi")
    sinks.append_batch(H.hourly_sums(H.current_readings(rows)), f"{store}/statistics/grain=hour", run)
    for grain, finer in (("day", "hour"), ("month", "day")):
        periods = touched.select("sensor_id", H.period_start(grain, F.col("period")).alias("whole")).distinct()
        sums = current_sums(spark, store, finer).withColumn("whole", H.period_start(grain, F.col("period")))
        sums = sums.join(periods, ["sensor_id", "whole"], "left_semi")
        sinks.append_batch(H.coarser_sums(sums, grain), f"{store}/statistics/grain={grain}", run)


def current_sums(spark: SparkSession, store: str, grain: str) -> DataFrame:
    """The last sums written for every sensor and period."""
    rows = sinks.read_output(spark, f"{store}/statistics/grain={grain}")
    values = [c for c in rows.columns if c not in ("sensor_id", "period", "batch_id")]
    last = F.max_by(F.struct(*values), "batch_id").alias("last")
    return rows.groupBy("sensor_id", "period").agg(last).select("sensor_id", "period", "last.*")


def read_statistics(spark: SparkSession, store: str) -> DataFrame:
    """Statistics of every sensor by hour, day and month."""
    hours, days, months = (H.statistics(current_sums(spark, store, g).withColumn("grain", F.lit(g))) for g in ("hour", "day", "month"))
    return hours.unionByName(days).unionByName(months)
