"""Which records of a topic a stream has met, kept as ranges of offsets.

Offsets of a partition follow each other, so the records met make up a few ranges,
however many they are.  A stream that keeps them can tell a record that lands again
in a later batch from a new one, without the key of every record in its state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.sources.tables import RECORD_KEY

#: Offsets of one partition that are put in order, or compared with ranges, in one task.
BLOCK = 100_000

# Ranges that are sent to every task, at most.
MAX_BROADCAST_RANGES = 100_000


def joined(ranges: DataFrame) -> DataFrame:
    """``ranges(msg_partition, first, last)`` with those that touch or overlap made one."""
    order = Window.partitionBy("msg_partition").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.withColumn("_apart", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    runs = apart.withColumn("_run", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("msg_partition", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def ranges(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as ``(msg_partition, first, last)``, both ends included."""
    rows = records.select(*RECORD_KEY, _block("msg_offset").alias("_block")).distinct()
    place = F.row_number().over(Window.partitionBy("msg_partition", "_block").orderBy("msg_offset"))
    runs = rows.withColumn("_run", F.col("msg_offset") - place).groupBy("msg_partition", "_block", "_run")
    return joined(runs.agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")).drop("_block", "_run"))


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The records whose offsets lie in none of the ranges ``seen``.

    Ranges are cut into blocks, so a record meets only those of its own block."""
    span = records.groupBy("msg_partition").agg(F.min("msg_offset").alias("_low"), F.max("msg_offset").alias("_high"))
    near = seen.join(span, "msg_partition").where("last >= _low AND first <= _high").select(
        F.col("msg_partition").alias("_partition"), F.greatest("first", "_low").alias("first"), F.least("last", "_high").alias("last"))
    near = near.withColumn("_block", F.explode(F.sequence(_block("first"), _block("last"))))
    if seen.count() <= MAX_BROADCAST_RANGES:
        near = F.broadcast(near)
    met = ((F.col("msg_partition") == F.col("_partition")) & (_block("msg_offset") == F.col("_block"))
           & F.col("msg_offset").between(F.col("first"), F.col("last")))
    return records.join(near, met, "left_anti")


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / BLOCK)
