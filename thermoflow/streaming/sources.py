"""Streaming sources: a message topic read as a stream.

Two transports give the same four columns, ``msg_partition, msg_offset,
ingest_time, value``:

* Kafka (``format="kafka"``): subscribes from the earliest retained offset
  and tolerates offsets that expired before they were read.
* A folder of landed Parquet files (``format="parquet"``), read in file
  modification order, for replays and for environments without a broker.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.sources.tables import MESSAGE_SCHEMA
from thermoflow.streaming.sinks import PUBLISHED_SCHEMA, AlertSink


@dataclass(frozen=True)
class MessageSource:
    """Where a topic's records come from.

    ``location`` is a Kafka topic (with ``options`` holding at least
    ``kafka.bootstrap.servers``) or a folder of landed Parquet files.
    ``max_files_per_trigger`` bounds a file-source micro-batch.
    """

    format: str
    location: str
    starting: str = "earliest"
    max_files_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)


def read_messages(spark: SparkSession, source: MessageSource) -> DataFrame:
    """Subscribe to a topic and return its records as a streaming DataFrame."""
    if source.format == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .options(**source.options)
            .option("subscribe", source.location)
            .option("startingOffsets", source.starting)
            .option("failOnDataLoss", "false")
            .load()
        )
        return raw.select(
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("ingest_time"),
            F.col("value"),
        )
    reader = spark.readStream.format(source.format).schema(MESSAGE_SCHEMA).options(**source.options)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    return reader.load(source.location).select(
        "msg_partition", "msg_offset", "ingest_time", "value"
    )


def follow_alerts(spark: SparkSession, sink: AlertSink, max_files_per_trigger: int | None = None) -> DataFrame:
    """A ``parquet`` folder of published alerts read as a stream of topic records.

    An instant alert carries the partition, offset and arrival of its reading,
    so alerts for the same second can be put in order; a windowed alert has none.
    """
    reader = spark.readStream.schema(PUBLISHED_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(sink.location).select(
        "msg_partition", "msg_offset", "ingest_time", F.col("value").cast("binary").alias("value"))
