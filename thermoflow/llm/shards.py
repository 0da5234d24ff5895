"""Shards of documents that take new sizes by moving as few bytes as possible.

A folder of shards holds Parquet files of documents, a block of them each, and
layouts: tables of the blocks that make up every shard.  Resharding reads the sizes
of the shards from the last layout and finds, as a flow of least cost from old
shards to new capacities, how many bytes go where.  Blocks that stay are not
touched.  The others are written anew under their new shard, and a new layout names
them.  Readers take the last complete layout, so a job that fails changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow.streaming.sinks import batch_ids

BLOCK = ["written", "shard", "block"]


def size_of(text: str) -> Column:
    """UTF-8 bytes of a text, none for a null, and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _save(rows: DataFrame, path: str, number: int) -> None:
    """Write ``rows(doc, size, row, shard, block)`` as blocks of this number."""
    rows.write.partitionBy("shard", "block").parquet(f"{path}/blocks/written={number}")


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    columns = spark.read.parquet(f"{path}/columns").schema
    return spark.read.schema(columns).option("basePath", f"{path}/blocks").parquet(f"{path}/blocks")


def _set_layout(blocks: DataFrame, path: str, number: int) -> None:
    """``blocks(written, shard, block, n, bytes)`` make up the shards from now on."""
    before = Window.partitionBy("shard").orderBy("written", "block").rowsBetween(Window.unboundedPreceding, -1)
    places = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(name) for c, name in (("n", "slot"), ("bytes", "begin"))]
    blocks.select(*BLOCK, "n", "bytes", *places).write.parquet(f"{path}/layouts/batch_id={number}")


def layout(spark: SparkSession, path: str) -> DataFrame:
    """``(written, shard, block, n, bytes, slot, begin)`` of every block in use.

    ``slot`` and ``begin`` are the documents and bytes of its shard before it.
    """
    return spark.read.parquet(f"{path}/layouts/batch_id={batch_ids(spark, f'{path}/layouts')[-1]}")


def write_shards(docs: DataFrame, path: str, shards: int, text: str = "text") -> None:
    """Deal documents out to shards in turn, without a shuffle; ``path`` is a new folder."""
    rows = docs.select(F.struct("*").alias("doc"), size_of(text).alias("size"), F.monotonically_increasing_id().alias("id"))
    task, row = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    rows = rows.select("doc", "size", F.floor(row / shards).alias("row"), ((row + task) % shards).cast("int").alias("shard"),
                       F.concat(F.lit("t"), task.cast("string")).alias("block"))
    # No rows, but the columns of all blocks, which an empty table would not leave behind.
    rows.select("*", F.lit(0).alias("written")).limit(0).write.parquet(f"{path}/columns")
    _save(rows, path, 0)
    _set_layout(_sizes(_blocks(docs.sparkSession, path)), path, 0)


def _sizes(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(*BLOCK).agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))


def cheapest_flow(supply: Sequence[int], room: Sequence[int], cost: np.ndarray) -> np.ndarray:
    """How much goes from each source to each target, at the least total cost.

    Sends as much as it can along the cheapest path left, which may take back
    what was sent before.  ``room`` must hold all of ``supply``.
    """
    left, free = np.array(supply, np.int64), np.array(room, np.int64)
    flow = np.zeros(cost.shape, np.int64)
    while left.any():
        # Shortest ways to each source and target so far, and the step before.
        far, back = np.where(left > 0, 0, np.inf), np.full(len(left), -1)
        to, via = np.full(len(free), np.inf), np.full(len(free), -1)
        while True:
            reach = far[:, None] + cost
            nearer = reach.min(0) < to
            via[nearer], to[nearer] = reach.argmin(0)[nearer], reach.min(0)[nearer]
            undo = np.where(flow > 0, to - cost, np.inf)
            shorter = undo.min(1) < far
            if not shorter.any():
                break
            back[shorter], far[shorter] = undo.argmin(1)[shorter], undo.min(1)[shorter]
        target = int(np.where(free > 0, to, np.inf).argmin())
        path, j = [], target
        while True:
            i = int(via[j])
            path.append((i, j, 1))
            if back[i] < 0:
                break
            j = int(back[i])
            path.append((i, j, -1))
        most = min([left[i], free[target], *(flow[i, j] for i, j, sign in path if sign < 0)])
        for i, j, sign in path:
            flow[i, j] += sign * most
        left[i] -= most
        free[target] -= most
    return flow


def even_capacities(sizes: Sequence[int], shards: int, largest: Sequence[int]) -> list[int]:
    """Equal sizes for all shards, but room for the largest document where it lies."""
    least = np.zeros(shards, np.int64)
    least[:len(largest)] = largest[:shards]
    total, fixed = sum(sizes), np.zeros(shards, bool)
    while True:
        level = (total - least[fixed].sum()) / max(1, (~fixed).sum())
        over = ~fixed & (least > level)
        if not over.any():
            break
        fixed |= over
    room = np.where(fixed, least, int(level))
    room[np.flatnonzero(~fixed)[:total - room.sum()]] += 1
    return room.tolist()


def reshard(spark: SparkSession, path: str, shards: int, capacities: Sequence[int] | None = None,
            cost: np.ndarray | None = None) -> np.ndarray:
    """Give the shards new sizes; returns the bytes planned from each old shard to each new one.

    ``capacities`` holds the bytes of each new shard and defaults to equal
    ones; ``cost`` what a byte costs from each old to each new shard, by default
    nothing if it stays and 1 if it moves.  A document goes where its middle
    belongs, so a shard may differ from its capacity by half a document for
    each transfer; large documents are the last to move.
    """
    blocks = layout(spark, path)
    held = _blocks(spark, path).join(blocks.select(*BLOCK), BLOCK).groupBy("shard")
    known = {r["shard"]: (r["bytes"], r["largest"]) for r in held.agg(F.sum("size").alias("bytes"), F.max("size").alias("largest")).collect()}
    old = max(known, default=-1) + 1
    sizes, largest = ([known.get(i, (0, 0))[k] for i in range(old)] for k in (0, 1))
    room = list(capacities) if capacities else even_capacities(sizes, shards, largest)
    if cost is None:
        cost = 1.0 - np.eye(old, shards)
    flow = cheapest_flow(sizes, room, cost)
    moves, number = [], batch_ids(spark, f"{path}/layouts")[-1] + 1
    for i in range(old):
        # What stays comes first.
        order = sorted(np.flatnonzero(flow[i]).tolist(), key=lambda j: (j != i, j))
        ends = np.cumsum(flow[i][order]).tolist()
        moves += [(i, j, a, b) for j, a, b in zip(order, [0, *ends], ends)]
    if not moves:
        return flow
    # A row for each pair of shards between which bytes flow.
    moves = F.broadcast(spark.createDataFrame(moves, "shard int, target int, from long, to long"))
    stays = moves.where("shard = target")
    end = F.col("begin") + F.col("bytes")
    kept = blocks.join(stays, "shard").where((F.col("begin") >= F.col("from")) & (end <= F.col("to"))).select(blocks.columns)
    affected = blocks.join(kept.select(*BLOCK), BLOCK, "left_anti").select(*BLOCK, "begin")
    if affected.isEmpty():
        return flow
    within = Window.partitionBy(*BLOCK).orderBy(F.desc("size"), "row")
    rows = _blocks(spark, path).join(affected, BLOCK).withColumn(
        "middle", F.col("begin") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.ceil(F.col("size") / 2))
    rows = rows.join(moves, "shard").where((F.col("middle") >= F.col("from")) & (F.col("middle") < F.col("to")))
    piece = Window.partitionBy(*BLOCK, "target").orderBy(F.desc("size"), "row")
    name = F.concat("block", F.lit("s"), F.col("shard").cast("string"))
    _save(rows.select("doc", "size", (F.row_number().over(piece) - 1).cast("long").alias("row"), F.col("target").alias("shard"),
                      name.alias("block")), path, number)
    new = _sizes(_blocks(spark, path).where(F.col("written") == number))
    _set_layout(kept.select(*BLOCK, "n", "bytes").unionByName(new), path, number)
    return flow


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``(doc, size, shard, slot)``: all documents, and where they stand; slots count from 0 in every shard."""
    rows = _blocks(spark, path).join(layout(spark, path).select(*BLOCK, "slot"), BLOCK)
    return rows.select("doc", "size", "shard", (F.col("slot") + F.col("row")).alias("slot"))
