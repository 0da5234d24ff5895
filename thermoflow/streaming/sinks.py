"""Batch-stamped, append-only outputs for ``foreachBatch`` writers.

Every micro-batch appends its rows under ``<path>/batch_id=<id>/``.
Nothing is ever overwritten or deleted.  If a batch runs again after a
failure, Spark hands the writer the same rows for the same ``batch_id``, so
readers resolve replays by keeping one copy per (batch_id, key); that turns
at-least-once writes into exactly-once results.  Because ``batch_id`` is a
partition folder, reading one version prunes every other one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def append_batch(df: DataFrame, path: str, batch_id: int,
                 partition_by: tuple[str, ...] = ()) -> None:
    """Append one micro-batch's rows under its ``batch_id`` folder."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """The batch ids written under ``path`` (a directory listing only)."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_output(spark: SparkSession, path: str) -> DataFrame | None:
    """Everything appended so far, with ``batch_id``; None before the first
    batch."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return None
    df = spark.read.option("basePath", path).parquet(path)
    return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def read_version(spark: SparkSession, path: str, batch_id: int, schema: StructType | None = None) -> DataFrame:
    """The rows one batch wrote; replayed copies collapse.  A known ``schema``
    spares a look into the files."""
    reader = spark.read.schema(StructType([*schema, StructField("batch_id", LongType())])) if schema else spark.read
    return (
        reader.option("basePath", path)
        .parquet(f"{path}/batch_id={batch_id}")
        .withColumn("batch_id", F.col("batch_id").cast("bigint"))
        .dropDuplicates()
    )


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest snapshot version (optionally older than ``before``).

    Jobs that write one in every batch find the last by its number, without
    listing all of them."""
    if before:
        fs, done = _file_system(spark, f"{path}/batch_id={before - 1}/_SUCCESS")
        if fs.exists(done):
            return read_version(spark, path, before - 1)
    ids = [i for i in batch_ids(spark, path) if before is None or i < before]
    if not ids:
        return None
    return read_version(spark, path, ids[-1])


def complete_batches(spark: SparkSession, path: str) -> list[int]:
    """The batches under ``path`` that were written to their end."""
    fs, found = _file_system(spark, f"{path}/batch_id=*/_SUCCESS")
    return sorted(int(s.getPath().getParent().getName().split("=", 1)[1]) for s in fs.globStatus(found) or [])


def complete_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version that was written to its end; None if there is none."""
    ids = complete_batches(spark, path)
    return read_version(spark, path, ids[-1]) if ids else None


def first_emission(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key from the earliest batch that wrote it; replays of a
    batch wrote identical rows, which collapse here."""
    rest = [c for c in df.columns if c not in key]
    return (
        df.groupBy(*key)
        .agg(F.min_by(F.struct(*rest), "batch_id").alias("_r"))
        .select(*key, *[F.col("_r")[c].alias(c) for c in rest])
    )


#: What a folder of published alerts holds beside each message: the alert's
#: identity and, for an instant alert, when its reading arrived.
PUBLISHED_SCHEMA = ("alert_type string, msg_partition int, msg_offset bigint, ingest_time timestamp, "
                    "window_start timestamp, sensor_id string, value string")


@dataclass(frozen=True)
class AlertSink:
    """Where published alert messages go: a Kafka topic (``options`` with
    ``kafka.bootstrap.servers``) or a folder.  A ``parquet`` folder also keeps
    each alert's identity; other formats hold the messages alone."""

    format: str
    location: str
    options: dict[str, str] = field(default_factory=dict)


def publish_alerts(alerts: DataFrame, sink: AlertSink, job: str, batch_id: int) -> None:
    """Publish one micro-batch of alert messages (column ``value``).

    Kafka gets unkeyed messages (at least once; consumers key them on
    content).  A folder gets one subfolder for each job and batch; a batch
    that runs again after it was published adds nothing.
    """
    spark = alerts.sparkSession
    messages = alerts.where(F.col("value").isNotNull())
    if sink.format == "kafka":
        messages.select("value").write.format("kafka").options(**sink.options).option("topic", sink.location).save()
        return
    folder = f"{sink.location}/job={job}/batch_id={batch_id}"
    fs, done = _file_system(spark, f"{folder}/_SUCCESS")
    if fs.exists(done):
        return
    columns = ["value"]
    if sink.format == "parquet":
        columns = [(F.col(f.name) if f.name in alerts.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                   for f in StructType.fromDDL(PUBLISHED_SCHEMA)]
    messages.select(*columns).write.mode("append").format(sink.format).options(**sink.options).save(folder)


def read_published(spark: SparkSession, sink: AlertSink) -> DataFrame:
    """All messages of a ``parquet`` folder of published alerts, with each alert's identity."""
    return spark.read.schema(PUBLISHED_SCHEMA).option("recursiveFileLookup", "true").parquet(sink.location)
