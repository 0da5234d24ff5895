"""Windows that are still open, kept as sums from one micro-batch to the next.

A job that adds its readings up by window keeps one row of sums for each open
window and the watermark, under its output folder, so its state does not grow
with the readings.

The watermark advances at the end of each micro-batch and, within one, at the
end of each ``step`` of arrival.  A backlog read in large batches therefore
closes the windows, and drops the late readings, that the job would have closed
and dropped had it kept up.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.numeric import mean_of_parts, mean_parts
from thermoflow.operators.readings import is_alerting
from thermoflow.operators.watermark import batch_start, batch_watermarks
from thermoflow.rules import DEFAULT_RULES, AlertRules
from thermoflow.streaming import sinks

#: A window: its sensor, start and length in seconds.
WINDOW_KEY = ("sensor_id", "_ws", "_size")


@dataclass(frozen=True)
class Watermarks:
    """The watermark of one micro-batch, in microseconds: what the batch met and
    what it leaves (None before the first event time), and each step's own."""

    before: int | None
    after: int | None
    steps: DataFrame


def watermarks(spark: SparkSession, readings: DataFrame, output: str, batch_id: int, delay: str, step: str) -> Watermarks:
    """How ``readings`` move the watermark that the batch before left."""
    version = sinks.latest_version(spark, f"{output}/watermark", before=batch_id)
    before = None if version is None else version.first()["watermark"]
    steps = batch_watermarks(readings, replace(DEFAULT_RULES, watermark=delay), step)
    reached = steps.agg(F.max(F.unix_micros("watermark_after"))).first()[0]
    after = max((m for m in (before, reached) if m is not None), default=None)
    return Watermarks(before, after, steps)


def keep_watermark(spark: SparkSession, marks: Watermarks, output: str, batch_id: int) -> None:
    """Write down the watermark for the next batch."""
    mark = spark.range(1).select(F.lit(marks.after).cast("bigint").alias("watermark"))
    sinks.append_batch(mark, f"{output}/watermark", batch_id)


def window_end() -> Column:
    return F.col("_ws") + F.col("_size")


def closed_by(watermark: int | None) -> Column:
    return F.lit(False) if watermark is None else window_end() * 1_000_000 <= watermark


def add_up(graded: DataFrame, size: Column, marks: Watermarks, output: str, batch_id: int, step: str,
           key: tuple[str, ...] = WINDOW_KEY, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Add the readings that find their window open to the open windows; returns
    those that the batch closes.  ``size`` is a window's length in seconds."""
    spark = graded.sparkSession
    sums = _window_sums(graded, size, marks, step, key, rules)
    still_open = sinks.latest_version(spark, f"{output}/windows", before=batch_id)
    if still_open is not None:
        # A batch that ran twice wrote a window twice.
        kept = still_open.where(~closed_by(marks.before)).dropDuplicates(list(key))
        sums = sums.unionByName(kept.select(*sums.columns))
    sinks.append_batch(_added_up(sums, key), f"{output}/windows", batch_id)
    written = sinks.read_version(spark, f"{output}/windows", batch_id)
    return written.where(closed_by(marks.after)).dropDuplicates(list(key))


def with_closing_step(closed: DataFrame, marks: Watermarks) -> DataFrame:
    """Add ``closed_in``: the start of the step of arrival after which the
    watermark reached the window's end.  Many windows share an end, so each end
    is looked up once."""
    ends = closed.select(window_end().alias("_end")).distinct()
    reached = F.unix_micros("watermark_after") >= F.col("_end") * 1_000_000
    steps = ends.join(F.broadcast(marks.steps), reached).groupBy("_end").agg(F.min("batch_start").alias("closed_in"))
    return closed.join(steps, window_end() == F.col("_end"), "left").drop("_end")


def _window_sums(graded: DataFrame, size: Column, marks: Watermarks, step: str, key: tuple[str, ...],
                 rules: AlertRules) -> DataFrame:
    """Sums of the readings that find their window open, for each window."""
    second = F.unix_seconds("event_time")
    known = F.greatest(F.unix_micros("watermark_before"), F.lit(marks.before).cast("bigint")).alias("_mark")
    placed = graded.withColumns({"_ws": second - F.pmod(second, size), "_size": size, "batch_start": batch_start(step)})
    late = F.coalesce(window_end() * 1_000_000 <= F.col("_mark"), F.lit(False))
    # A few steps take all readings of a batch: joined by key, these would gather in as few tasks.
    steps = F.broadcast(marks.steps.select("batch_start", known))
    return placed.join(steps, "batch_start").where(~late).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_alerting(F.col("severity"), rules)).alias("_alerting"),
        *mean_parts(F.col("temperature")),
    )


def _added_up(sums: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row for each window, from its sums of this batch and of earlier ones."""
    parts = ["n_rows", "_alerting", "_n", "_n_exact", "_exact", "_sum"]
    return sums.groupBy(*key).agg(
        mean_of_parts().alias("avg_temp"),
        (F.sum("_alerting") / F.sum("n_rows")).alias("alert_ratio"),
        *[F.sum(c).alias(c) for c in parts],
    )
