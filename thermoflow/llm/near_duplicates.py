"""Groups of near-duplicate documents, found with an LSH forest.

Every tree of the forest sorts all documents by a different sequence of their
minimum hashes.  Documents with a long common prefix stand side by side, so a
document's candidates are its next neighbours in each order, as long as they
share ``DEPTH`` hashes: where documents are alike the neighbours share more, so
the depth follows the region.  Candidates become links when their full shingle
sets are similar enough, and documents joined by links form a group.

Documents that share a prefix form a region.  Each is first compared with the most
central one of all its regions, which joins an original with any number of copies.
Neighbours are then compared where they are not in one group yet.  Where a region
holds more documents than are neighbours and still several groups, its documents are
joined on their rarest shingles: two sets that are similar enough must share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.llm.components import components, saved
from thermoflow.llm.words import distinct, mix, shingle_hashes, slices

#: Hashes that neighbours must share, and trees.  Two documents with three quarters
#: of their shingles in common share them in no tree with a chance of 2 in a million.
DEPTH, TREES = 3, 24
#: Hashes by which a tree sorts, and bytes of each.
LENGTH, WIDTH = 8, 2
#: Next neighbours compared in each tree.
NEIGHBOURS = 6
#: Slots in which a region is counted, and documents of a region that go to one task.
SLOTS, PART = 16, 1000
#: Counters by which shingles are ordered from rare to common.  Shingles that share
#: one only look more common than they are.
COUNTERS = 1 << 20
_SEEDS = mix(np.arange(1, DEPTH * TREES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def signatures(docs: DataFrame) -> DataFrame:
    """``(id, n_shingles, content, signature)`` of ``docs(id, text)``.

    Texts with the same shingle set have the same ``content``.  Without
    shingles, content and signature are null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = shingle_hashes(part.column("text"))
                full = np.flatnonzero(np.diff(first))
                content: list[bytes | None] = [None] * part.num_rows
                sign: list[bytes | None] = [None] * part.num_rows
                size = np.zeros(part.num_rows, np.int64)
                if len(full):
                    short = (hashes >> np.uint64(32)).astype(np.uint32)
                    low = np.array([np.minimum.reduceat(short * seed, first[full]) for seed in _SEEDS])
                    # The minima lie near 0: their low bytes tell them apart.
                    low = np.ascontiguousarray(mix(low.T.astype(np.uint64)).astype(">u2"))
                for i, at in enumerate(full.tolist()):
                    own = distinct(hashes[first[at]:first[at + 1]])
                    size[at] = len(own)
                    total = np.array([own.sum(), mix(own).sum(), len(own)], np.uint64)
                    content[at], sign[at] = total.tobytes(), low[i].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(size), pa.array(content, pa.binary()), pa.array(sign, pa.binary())],
                    names=["id", "n_shingles", "content", "signature"])

    return docs.mapInArrow(run, "id long, n_shingles long, content binary, signature binary")


def regions(texts: DataFrame) -> DataFrame:
    """``(region, n, part, id, key)`` of ``texts(id, signature)``: the regions of two texts or more.

    ``n`` texts share the region, ``key`` is what the tree sorts by.  Large
    regions have several parts, so that no task needs a whole one.
    """
    ring = F.concat("signature", F.substring("signature", 1, LENGTH * WIDTH))
    key = F.substring("ring", F.col("tree") * F.lit(DEPTH * WIDTH) + 1, F.lit(LENGTH * WIDTH))
    trees = texts.select("id", ring.alias("ring"), F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    region = F.xxhash64("tree", F.substring(key, 1, DEPTH * WIDTH))
    trees = trees.select(region.alias("region"), F.pmod(F.xxhash64("id"), F.lit(SLOTS)).cast("byte").alias("slot"),
                         "id", F.col("tree").cast("byte").alias("tree"))
    counts = trees.groupBy("region", "slot").agg(F.count("*").alias("n"))
    counts = counts.withColumn("n", F.sum("n").over(Window.partitionBy("region"))).where("n > 1")
    full = trees.join(counts, ["region", "slot"]).join(texts.select("id", ring.alias("ring")), "id")
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("n") / PART))
    return full.select("region", "n", part.alias("part"), "id", key.alias("key"))


def to_parts(found: DataFrame) -> DataFrame:
    """Rows of ``found(region, n, ...)``, once for each part of the region."""
    last = (F.ceil(F.col("n") / PART) - 1).cast("long")
    return found.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("n")


def central(crowd: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of each text and the most central one of all its regions.

    An original agrees with most of its copies in every tree, a copy in some:
    the larger a text's regions are, the more central it is.
    """
    weight = crowd.groupBy("id").agg(F.sum("n").alias("weight"))
    centres = crowd.join(weight, "id").groupBy("region", "n").agg(F.max(F.struct("weight", "id")).alias("centre"))
    best = crowd.select("region", "part", "id").join(to_parts(centres), ["region", "part"]).groupBy("id").agg(F.max("centre")["id"].alias("b"))
    return best.select(F.col("id").alias("a"), "b").where("a != b")


def with_component(crowd: DataFrame, grouped: DataFrame) -> DataFrame:
    """``crowd`` with the smallest member of each text's group, itself if it has none yet."""
    known = crowd.join(grouped.withColumnRenamed("vertex", "id"), "id", "left")
    return known.withColumn("component", F.coalesce("component", "id"))


def neighbours(crowd: DataFrame) -> DataFrame:
    """Pairs ``(a, b)``, a > b, of texts of different groups that stand side by side in a tree."""
    before = Window.partitionBy("region", "part").orderBy("key", "id").rowsBetween(-NEIGHBOURS, -1)
    near = crowd.select("id", "component", F.collect_list(F.struct("id", "component")).over(before).alias("near"))
    apart = near.select("id", F.explode(F.filter("near", lambda x: x["component"] != F.col("component"))).alias("near"))
    return apart.select(F.greatest("id", "near.id").alias("a"), F.least("id", "near.id").alias("b")).distinct()


def unsettled(crowd: DataFrame) -> DataFrame:
    """``(id, component)`` of the texts in regions that hold several groups, and more texts than are neighbours."""
    full = crowd.where(F.col("n") > NEIGHBOURS + 1)
    mixed = full.groupBy("region", "n").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return full.join(to_parts(mixed), ["region", "part"], "left_semi").select("id", "component").distinct()


def overlapping(docs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``(a, b)``, a > b, of ``docs(id, text, component)`` that may be similar.

    Holds every pair of two components whose shingle sets have ``percent`` of
    their union in common.  With shingles in one order for all texts, the first
    that two such sets share leaves enough behind it in both.
    """
    def sets(part: pa.RecordBatch) -> Iterator[np.ndarray]:
        hashes, first = shingle_hashes(part.column("text"))
        return (distinct(hashes[a:b]) for a, b in zip(first[:-1], first[1:]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(np.concatenate(list(sets(part))) % np.uint64(COUNTERS), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["counter", "n"])

    often = docs.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    table = np.ones(COUNTERS, np.int64)
    table[often.column("counter").to_numpy()] = often.column("n").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, shingle, size, left = [], [], [], []
                for i, own in enumerate(sets(part)):
                    n = len(own)
                    times = shared.value[own % np.uint64(COUNTERS)]
                    order = np.lexsort((own, times))[:n - -(-percent * n // 100) + 1]
                    # A shingle that no other text has leads nowhere.
                    at = np.flatnonzero(times[order] > 1)
                    row.append(np.full(len(at), i))
                    shingle.append(own[order[at]])
                    size.append(np.full(len(at), n))
                    left.append(n - at)
                rows = pa.array(np.concatenate(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(shingle).view(np.int64)), part.column("id").take(rows), part.column("component").take(rows),
                     pa.array(np.concatenate(size)), pa.array(np.concatenate(left))], names=["shingle", "id", "component", "size", "rest"])

    found = saved(docs.mapInArrow(rare, "shingle long, id long, component long, size long, rest long"))
    enough = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.size") + F.col("y.size"))
    pairs = found.alias("x").join(found.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") > F.col("y.id"))
                                  & (F.col("x.component") != F.col("y.component")) & enough)
    return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def links(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have ``percent`` of their union in common."""
    @F.arrow_udf("boolean")
    def similar(one: pa.Array, two: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(one), 512):
            (x, first), (y, second) = shingle_hashes(one[i:i + 512]), shingle_hashes(two[i:i + 512])
            for a, b, c, d in zip(first[:-1], first[1:], second[:-1], second[1:]):
                own, other = distinct(x[a:b]), distinct(y[c:d])
                both = np.sort(np.concatenate([own, other]))
                common = int((both[1:] == both[:-1]).sum())
                out.append(100 * common >= percent * (len(both) - common))
        return pa.array(out, pa.bool_())

    one = pairs.join(texts.withColumnsRenamed({"id": "a", "text": "one"}), "a")
    both = one.join(texts.withColumnsRenamed({"id": "b", "text": "two"}), "b")
    return both.where(similar("one", "two")).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id, kept)``: the group of every document.

    A document's set holds its distinct five-word shingles, or the whole
    sequence if it has fewer words.  Two documents are linked when their sets
    have ``percent`` of their union in common, 75 or more.  ``component_id``
    is the smallest integer key that links lead to; that document is kept.
    Null and empty texts are linked with nothing.  Rows with a null key are
    linked with nothing and kept; rows that repeat a key share its group.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), "text" if text == "text" else F.col(text).alias("text"))
    signed = saved(signatures(rows))
    same = saved(signed.where("id IS NOT NULL AND content IS NOT NULL").groupBy("content").agg(
        F.min("id").alias("first"), F.first("signature").alias("signature")))
    crowd = saved(regions(same.select(F.col("first").alias("id"), "signature")))
    texts = saved(rows.join(crowd.select("id").distinct(), "id"))
    grouped = components(links(texts, central(crowd), percent))
    pairs = neighbours(with_component(crowd, grouped))
    grouped = components(links(texts, pairs, percent).union(grouped.toDF("a", "b")))
    rest = saved(unsettled(with_component(crowd, grouped)))
    if not rest.isEmpty():
        pairs = overlapping(texts.join(rest, "id"), percent)
        grouped = components(links(texts, pairs, percent).union(grouped.toDF("a", "b")))
    classes = same.join(grouped, F.col("first") == F.col("vertex"), "left").select(
        "content", F.coalesce("component", "first").alias("component"))
    out = signed.join(classes, "content", "left").withColumn("component_id", F.coalesce("component", "id"))
    return out.select(F.col("id").alias(key), "n_shingles", "component_id",
                      F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
