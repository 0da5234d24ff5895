"""Benchmark items that stand inside training documents.

MinHash compares sets of like size, and an item is much shorter than most
documents.  So items are grouped by size, and for every group documents are cut
into windows twice as wide, half overlapping: an item's passage lies whole in
one of them.  An item is a candidate for a document when one of their minimum
hashes agrees in some window; the share of the item's shingles that the whole
document holds then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from thermoflow.llm.words import distinct, mix, shingle_hashes, slices

#: Widths of the groups, each this much above the one before.
STEP = 1.25
#: Minimum hashes compared.  A whole item in a window agrees in each with a chance
#: of 2/5 at least, so fewer than 1 in 10**7 are missed; three quarters of one with
#: a chance of 0.27, so 1 in 20,000.
HASHES = 32
#: Items searched for in one pass over the documents; bounds what tasks hold.
BLOCK = 20_000
_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


class Items:
    """A block of items, ready for the search."""

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        hashes, first = shingle_hashes(pa.array(texts, pa.large_string()))
        self.ids = ids
        self.sets = [distinct(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
        self.groups: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = np.array([len(s) for s in self.sets])
        step = np.ceil(np.log(np.maximum(size, 1)) / np.log(STEP))
        width = np.where(size > 0, np.maximum(np.ceil(STEP ** step), size).astype(int), 0)
        for w in np.unique(width[width > 0]).tolist():
            own = np.flatnonzero(width == w)
            low = np.array([_minima(self.sets[i], [0]) for i in own])[:, :, 0]
            order = low.argsort(0)
            self.groups[w] = [(low[order[:, k], k], own[order[:, k]]) for k in range(HASHES)]


def _minima(hashes: np.ndarray, starts: np.ndarray | list[int]) -> np.ndarray:
    """Each hash function's minimum from every start to the next."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.array([np.minimum.reduceat(short * seed, starts) for seed in _SEEDS])


def find_items(column: pa.Array, items: Items, threshold: float) -> Iterator[tuple[int, int, float]]:
    """``(row, item, share of the item's shingles in the text)`` at the threshold or above."""
    hashes, first = shingle_hashes(column)
    if not len(hashes):
        return
    candidates: list[np.ndarray] = []
    size = np.diff(first)
    for width, tables in items.groups.items():
        # Blocks of one width within each text; two neighbours make a window.
        blocks = -(-size // width)
        ends = blocks.cumsum()
        inside = np.arange(ends[-1]) - np.repeat(ends - blocks, blocks)
        row = np.repeat(np.arange(len(size)), blocks)
        low = _minima(hashes, first[row] + inside * width)
        paired = row[1:] == row[:-1]
        for k, (values, own) in enumerate(tables):
            window = low[k].copy()
            window[:-1][paired] = np.minimum(low[k][1:], low[k][:-1])[paired]
            start, end = np.searchsorted(values, window), np.searchsorted(values, window, "right")
            for at in np.flatnonzero(end > start).tolist():
                candidates.append(row[at] * len(items.ids) + own[start[at]:end[at]])
    for pair in np.unique(np.concatenate(candidates)).tolist() if candidates else ():
        r, i = divmod(pair, len(items.ids))
        share = np.isin(items.sets[i], hashes[first[r]:first[r + 1]]).mean()
        if share >= threshold:
            yield r, i, float(share)


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75, key: str = "doc_id",
                 text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(key, item, containment)`` for every item found in a document.

    ``containment`` is the share of the item's distinct five-word shingles
    that the document holds, ``threshold`` at least.  An item with fewer words
    is found only in a document of just these words.  Null and empty texts
    hold nothing and are found nowhere.  The benchmark is read in blocks of
    ``BLOCK`` items, with one pass over the documents for each.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = rows.schema["key"].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    schema = f"key {kinds[0]}, item {kinds[1]}, containment double"
    item_type = to_arrow_type(benchmark.schema[item].dataType)
    found = spark.createDataFrame([], schema)
    for n, block in enumerate(blocks(benchmark.select(item, item_text))):
        shared = spark.sparkContext.broadcast(Items([r[0] for r in block], [r[1] for r in block]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    hits = list(find_items(part.column("text"), shared.value, threshold))
                    yield pa.RecordBatch.from_arrays([
                        part.column("key").take(pa.array([h[0] for h in hits], pa.int64())),
                        pa.array([shared.value.ids[h[1]] for h in hits], item_type), pa.array([h[2] for h in hits], pa.float64())],
                        names=["key", "item", "containment"])

        own = rows.mapInArrow(run, schema)
        found = found.union(own) if n else own
    return found.toDF(key, item, "containment")


def blocks(benchmark: DataFrame) -> Iterator[list]:
    """The benchmark's rows, ``BLOCK`` at a time."""
    block: list = []
    for row in benchmark.toLocalIterator():
        block.append(row)
        if len(block) == BLOCK:
            yield block
            block = []
    if block:
        yield block
