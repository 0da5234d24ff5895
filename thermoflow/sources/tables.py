"""Landed topic tables and the archive listing.

Topic records are landed at least once, so the same record (named by
``msg_partition, msg_offset``) can appear twice, identical in every column.
``distinct_records`` removes those landing copies; a producer retry, which
sends the same payload at a *new* offset, is a separate record and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow.functions.json import utf8_text

READING_TOPIC = "reading_messages"
ALERT_TOPIC = "alert_messages"
ARCHIVE_FILES = "archive_files"
ALERT_RULES = "alert_rules"

RECORD_KEY = ("msg_partition", "msg_offset")
# Arrival order of records on a topic.
ARRIVAL_ORDER = ("ingest_time", "msg_partition", "msg_offset")

MESSAGE_SCHEMA = (
    "msg_partition INT, msg_offset BIGINT, ingest_time TIMESTAMP, value BINARY"
)
ARCHIVE_SCHEMA = (
    "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY"
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has task slots.

    A table stored as a few large row groups is read by a few tasks, and
    JSON decoding would then run on a few cores.  Such a scan is
    hash-partitioned on ``keys`` (the record key, so the deduplication that
    follows reuses the partitioning instead of shuffling again).  A scan
    that already has enough splits, as any large table has, is left alone.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *keys)


def reading_messages(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, READING_TOPIC), RECORD_KEY)


def alert_messages(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, ALERT_TOPIC), RECORD_KEY)


def archive_files(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, ARCHIVE_FILES), ("path",))


def alert_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ALERT_RULES)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per topic record (named by ``msg_partition, msg_offset``).

    Landing copies are identical, so any copy may stand for the record.
    Keeping one row per record key makes the other columns aggregate
    results, so filters on decoded fields stay above this step instead of
    being pushed below it (which would decode every payload twice).  A scan
    already hash-partitioned on the record key needs no further shuffle.
    Call it after projecting to the columns that are needed (typically the
    decoded fields), so the shuffle on the record key moves small typed
    rows.
    """
    return df.dropDuplicates(list(RECORD_KEY))


def value_text(df: DataFrame, name: str = "value") -> DataFrame:
    """Replace a binary payload by its UTF-8 text (U+FFFD for bad bytes)."""
    return df.withColumn(name, utf8_text(df[name]))
