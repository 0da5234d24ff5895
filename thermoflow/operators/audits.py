"""Audits of what arrived: records a topic lost and times a sensor was silent.

Both look for gaps in an order.  A partition or a sensor can hold a third of
all rows, so neither is sorted whole: rows are first reduced within short
stretches of offsets or time, and only the stretches of one partition or
sensor are compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets of one partition that are compared in one task.
OFFSET_BLOCK = 100_000


def _gap(before: Column, after: Column) -> Column:
    """The offsets strictly between two that landed; NULL if there are none."""
    return F.when(after > before + 1, F.struct((before + 1).alias("from_offset"), (after - 1).alias("to_offset")))


def topic_losses(messages: DataFrame, topic: str) -> DataFrame:
    """Per partition of a topic: its records, landing copies and the ranges
    of offsets between its first and last record that never landed."""
    offset = F.col("msg_offset")
    records = (
        messages.select("msg_partition", "msg_offset", (offset - F.pmod(offset, F.lit(OFFSET_BLOCK))).alias("_block"))
        .repartition("msg_partition", "_block")
        .groupBy("msg_partition", "_block", "msg_offset")
        .agg((F.count(F.lit(1)) - 1).alias("_copies"))
    )
    in_block = Window.partitionBy("msg_partition", "_block").orderBy("msg_offset")
    blocks = (
        records.withColumn("_gap", _gap(F.lag("msg_offset").over(in_block), offset))
        .groupBy("msg_partition", "_block")
        .agg(
            F.min("msg_offset").alias("_first"),
            F.max("msg_offset").alias("_last"),
            F.count(F.lit(1)).alias("_records"),
            F.sum("_copies").alias("_copies"),
            F.collect_list("_gap").alias("_gaps"),
        )
    )
    in_partition = Window.partitionBy("msg_partition").orderBy("_block")
    between = _gap(F.lag("_last").over(in_partition), F.col("_first"))
    return (
        blocks.withColumn("_gaps", F.array_compact(F.array_append("_gaps", between)))
        .groupBy("msg_partition")
        .agg(
            F.min("_first").alias("first_offset"),
            F.max("_last").alias("last_offset"),
            F.sum("_records").alias("n_records"),
            F.sum("_copies").alias("n_copies"),
            F.sort_array(F.flatten(F.collect_list("_gaps"))).alias("missing"),
        )
        .select(
            F.lit(topic).alias("topic"),
            "msg_partition",
            "first_offset",
            "last_offset",
            "n_records",
            "n_copies",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_records")).alias("n_missing"),
            "missing",
        )
    )


def sensor_outages(readings: DataFrame, as_of: Column, min_gap_seconds: int = 600) -> DataFrame:
    """Times of more than ``min_gap_seconds`` in which a sensor sent nothing,
    up to ``as_of``; an outage without an end is still going on.

    Arrivals in one slot of that length are never an outage apart, so each
    slot needs only its first and last arrival.
    """
    gap = min_gap_seconds * 1_000_000
    arrival = F.unix_micros("ingest_time")
    slots = (
        readings.where(F.col("sensor_id").isNotNull() & (F.col("ingest_time") <= as_of))
        .groupBy("sensor_id", (arrival - F.pmod(arrival, F.lit(gap))).alias("_slot"))
        .agg(F.min("ingest_time").alias("_first"), F.max("ingest_time").alias("outage_start"))
    )
    following = F.lead("_first").over(Window.partitionBy("sensor_id").orderBy("_slot"))
    silent = F.unix_micros(F.coalesce("outage_end", as_of)) - F.unix_micros("outage_start")
    return (
        slots.withColumn("outage_end", following)
        .withColumn("_silent", silent)
        .where(F.col("_silent") > gap)
        .select(
            "sensor_id",
            "outage_start",
            "outage_end",
            F.col("outage_end").isNull().alias("ongoing"),
            F.expr("_silent div 1000000").alias("outage_seconds"),
        )
    )
