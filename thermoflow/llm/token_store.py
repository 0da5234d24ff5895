"""Token ids of documents in shards, with constant-time access by document key.

A store is a Parquet dataset with one row a shard: the raw ids of documents in
ascending key order, and an index.  The index is a minimal perfect hash of the
shard's keys: buckets of keys hold the seed that sends their keys to free
slots, as many slots as keys.  A slot holds the key's fingerprint, which tells
a key of the shard from a stranger, and the place of its ids.  Shards are
written by Spark's committer, so a lost executor leaves no half-written shard,
and stores can lie wherever Spark reads and writes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermoflow.llm.byte_bpe import Merged, PieceEncoder, ragged
from thermoflow.llm.words import mix, slices

#: Ids in a shard, unless one document has more.
SHARD_IDS = 1 << 21
#: Keys, on average, for which one seed is sought.
BUCKET = 4
#: Seeds tried at once.
TRIES = 256
SCHEMA = ("part int, before long, n_ids long, first_key long, last_key long, "
          "keys binary, ends binary, payload binary, seeds binary, slots binary")
NAMES = [field.split()[0] for field in SCHEMA.split(", ")]
TYPES = [{"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[field.split()[1]] for field in SCHEMA.split(", ")]
#: A slot: the key's fingerprint, its first row in the shard and its number of rows.
SLOT = np.dtype([("mark", "<u4"), ("row", "<u4"), ("rows", "<u4")])
#: In a seed: the rest of the number is the slot itself, for a key alone in its bucket.
ALONE = 1 << 31


def _hash(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    return mix(keys.view(np.uint64) + mix(np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)))


def _bucket(keys: np.ndarray, n: int) -> np.ndarray:
    return (_hash(keys, 0) % np.uint64(n)).astype(np.int64)


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of the buckets, and a slot for each of these distinct int64 keys."""
    n = len(keys)
    seeds = np.zeros(-(-n // BUCKET), np.uint32)
    slot, free = np.zeros(n, np.int64), np.ones(n, bool)
    if not n:
        return seeds, slot
    bucket = _bucket(keys, len(seeds))
    order = np.argsort(bucket, kind="stable")
    names, size = np.unique(bucket, return_counts=True)
    groups = sorted(zip(names.tolist(), np.split(order, size.cumsum()[:-1])), key=lambda g: -len(g[1]))
    for name, own in groups:
        if len(own) == 1:
            break
        for first in range(1, ALONE, TRIES):
            tries = np.arange(first, first + TRIES)[:, None]
            at = (_hash(keys[own][None, :], tries) % np.uint64(n)).astype(np.int64)
            apart = np.diff(np.sort(at, 1), axis=1).all(1)
            if len(good := np.flatnonzero(free[at].all(1) & apart)):
                break
        at = at[good[0]]
        seeds[name], slot[own], free[at] = first + good[0], at, False
    left = np.flatnonzero(free)
    for (name, own), at in zip([g for g in groups if len(g[1]) == 1], left.tolist()):
        seeds[name], slot[own] = ALONE | at, at
    return seeds, slot


def find(keys: np.ndarray, seeds: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and number of rows of each key: one seed and one slot are read.

    A key that the shard lacks gets 0 rows, but for one in 2**32 of them.
    """
    if not len(slots):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    seed = seeds[_bucket(keys, len(seeds))]
    hashed = (_hash(keys, seed) % np.uint64(len(slots))).astype(np.int64)
    at = np.where(seed >= ALONE, seed & np.uint32(ALONE - 1), hashed)
    own = slots[np.minimum(at, len(slots) - 1)]
    return own["row"].astype(np.int64), np.where(own["mark"] == _mark(keys), own["rows"], 0).astype(np.int64)


def _mark(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, ALONE) >> np.uint64(32)).astype(np.uint32)


def _shard(part: int, before: int, keys: list[int | None], ids: np.ndarray, counts: np.ndarray) -> tuple:
    nulls = keys.count(None)
    known = np.array(keys[nulls:], np.int64)
    names, row, rows = np.unique(known, return_index=True, return_counts=True)
    seeds, slot = build_index(names)
    slots = np.zeros(len(names), SLOT)
    slots["mark"][slot], slots["row"][slot], slots["rows"][slot] = _mark(names), row + nulls, rows
    return (part, before, len(ids), *((int(known[0]), int(known[-1])) if len(known) else (None, None)),
            known.tobytes(), counts.cumsum().astype("<i8").tobytes(), ids.tobytes(), seeds.tobytes(), slots.tobytes())


def piece_merger(tokenizer: Tokenizer) -> Callable[[list[str]], Merged]:
    """Ids of whole pieces; strings of special tokens are ordinary text.

    Pieces other than white space go to the library as the lines of one text,
    which costs far less than a call for each.
    """
    tokenizer.encode_special_tokens = True
    encode = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    (line_end,), = encode(["\n"])

    def merge(pieces: list[str]) -> Merged:
        blank = np.fromiter(map(str.isspace, pieces), bool, len(pieces))
        lines = "".join([p + "\n" for p in pieces if not p.isspace()])
        ids = np.array(encode([lines])[0] if lines else [], np.int32)
        ends = np.flatnonzero(ids == line_end)
        start, count = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        start[~blank] = np.append(0, ends + 1)[:-1]
        count[~blank] = ends - start[~blank]
        spaces = encode([pieces[i] for i in np.flatnonzero(blank)])
        count[blank] = [len(x) for x in spaces]
        start[blank] = len(ids) + count[blank].cumsum() - count[blank]
        return np.concatenate([ids, *(np.array(x, np.int32) for x in spaces)]), start, count

    return merge


@lru_cache(maxsize=1)
def _encoder(model: str) -> tuple[PieceEncoder, np.dtype]:
    """An encoder that the tasks of one worker process share, with the pieces
    it remembers, and the type that holds its ids."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    own = Tokenizer.from_str(model)
    return PieceEncoder(piece_merger(own)), np.dtype("<u2") if own.get_vocab_size() <= 1 << 16 else np.dtype("<u4")


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids by ascending key.

    ``tokenizer`` is the file of a byte-level BPE tokenizer, ``path`` a new
    folder.  A null or empty text has the end id alone.  Rows with a null key
    come first and have no index entry; rows that share a key stand side by
    side and are found together.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoder, kind), part, before = _encoder(model.value), TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            row = _shard(part, before, keys, np.concatenate(ids), np.concatenate(counts))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, TYPES)], names=NAMES)

        for batch in batches:
            for some in slices(batch, "text"):
                found, count = encoder.encode([t or "" for t in some.column("text").to_pylist()])
                ends = count.cumsum()
                keys += some.column("key").to_pylist()
                ids.append(np.insert(found, ends, end_id).astype(kind))
                counts.append(count + 1)
                if (held := sum(map(len, ids))) >= SHARD_IDS:
                    yield shard()
                    before += held
                    keys, ids, counts = [], [], []
        if keys:
            yield shard()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(run, SCHEMA).write.parquet(path)


def read_store(spark: SparkSession, path: str, keys: Sequence[int] | None = None) -> DataFrame:
    """``(key, start, ids)`` of all documents of a store, or of those with ``keys``.

    ``ids`` are little-endian unsigned 32-bit numbers side by side, ``start``
    counts the ids of all documents before.  With keys, only shards whose
    range may hold one are read; unknown keys have no row.  ``keys`` go to
    every task, so they should be a short list.
    """
    wanted = None if keys is None else np.unique(np.array(keys, np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                array = lambda name, kind: np.frombuffer(row[name], kind)
                known, ends = array("keys", "<i8"), array("ends", "<i8")
                nulls = len(ends) - len(known)
                names = np.unique(known) if wanted is None else wanted
                first, rows = find(names, array("seeds", "<u4"), array("slots", SLOT))
                at = ragged(first, rows)
                name = np.repeat(names, rows).tolist()
                if wanted is None:
                    at, name = np.append(np.arange(nulls), at), [None] * nulls + name
                ids = np.frombuffer(row["payload"], "<u2" if len(row["payload"]) == 2 * row["n_ids"] else "<u4")
                begin = np.append(0, ends)[at]
                for i in range(0, len(at), 512):
                    ranges = zip(begin[i:i + 512].tolist(), ends[at[i:i + 512]].tolist())
                    yield pa.RecordBatch.from_arrays([
                        pa.array(name[i:i + 512], pa.int64()), pa.array(begin[i:i + 512] + row["start"]),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in ranges], pa.binary())],
                        names=["key", "start", "ids"])

    shards = spark.read.schema(SCHEMA).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the writing job, however many documents there are.
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    if wanted is not None:
        low, high = (int(wanted[0]), int(wanted[-1])) if len(wanted) else (1, 0)
        shards = shards.where((F.col("first_key") <= high) & (F.col("last_key") >= low))
    rows = shards.join(F.broadcast(parts), "part").withColumn("start", F.col("base") + F.col("before"))
    return rows.select("n_ids", "start", "keys", "ends", "payload", "seeds", "slots").mapInArrow(
        run, "key long, start long, ids binary")
