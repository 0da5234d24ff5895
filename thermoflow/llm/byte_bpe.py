"""Byte-level BPE encoding and decoding of text columns.

Texts are cut into pieces by array operations (``pretokens``), every distinct
piece of a stretch of text is merged once, with a cache across stretches, and
the ids are laid out again in text order.  Each token keeps the byte at which
it begins, so decoding writes tokens to their places.
"""

from __future__ import annotations

import base64
import pickle
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.pretokens import distinct_pieces, piece_starts
from thermoflow.llm.words import slices

#: Code points encoded at once; longer texts are cut where a piece surely ends.
STRETCH = 1 << 18
#: Pieces that an encoder remembers before it forgets all but those of the last stretch.
REMEMBERED = 1_000_000
#: Ids of several pieces: all of them, and where each piece's begin and how many it has.
Merged = tuple[np.ndarray, np.ndarray, np.ndarray]
_SURE_END = re.compile(r"[0-9A-Za-z](?= )")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a .tiktoken file: base64 bytes and rank, a line each."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places start .. start + count - 1 of each run, one after another."""
    ends = counts.cumsum()
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def stretches(texts: list[str]) -> Iterator[tuple[list[str], list[int]]]:
    """Parts of texts with at most about ``STRETCH`` code points together, and
    the number of each part's text."""
    parts: list[str] = []
    owners: list[int] = []
    held = 0
    for i, text in enumerate(texts):
        start = 0
        while True:
            end = len(text)
            if end - start > STRETCH and (found := _SURE_END.search(text, start + STRETCH)):
                end = found.end()
            if held and held + end - start > STRETCH:
                yield parts, owners
                parts, owners, held = [], [], 0
            parts.append(text[start:end])
            owners.append(i)
            held += end - start
            start = end
            if start >= len(text):
                break
    if parts:
        yield parts, owners


class PieceEncoder:
    """Encodes texts piece by piece; ``merge`` gives the ids of each new piece."""

    def __init__(self, merge: Callable[[list[str]], Merged]) -> None:
        self.merge = merge
        self.known = np.empty(0, np.uint64)
        self.ids, self.start, self.count = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, hashes: np.ndarray, cut: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of these pieces (ascending hashes) begin, and how many each has.

        ``cut`` gives the text of the pieces that are new.
        """
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[at] != hashes
        new |= at == len(self.known)
        if new.any():
            ids, start, count = self.merge(cut(new))
            self.known = np.insert(self.known, at[new], hashes[new])
            self.start = np.insert(self.start, at[new], start + len(self.ids))
            self.count = np.insert(self.count, at[new], count)
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.known, hashes)
        if len(self.known) > REMEMBERED:
            count = self.count[at]
            self.known, self.ids = hashes, self.ids[ragged(self.start[at], count)]
            self.start, self.count = count.cumsum() - count, count
            return self.start, self.count
        return self.start[at], self.count[at]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and how many each text has."""
        total = np.zeros(len(texts), np.int64)
        out = [np.empty(0, np.int32)]
        for parts, owners in stretches(texts):
            joined = "".join(parts)
            if not joined:
                continue
            size = np.array([len(p) for p in parts])
            heads = size.cumsum() - size
            codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            starts = piece_starts(codes, heads[size > 0])
            hashes, first, which = distinct_pieces(codes, starts)
            ends = np.append(starts[1:], len(codes))
            start, count = self.learn(hashes, lambda new: [
                joined[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            each = count[which]
            out.append(self.ids[ragged(start[which], each)])
            done = np.append(0, each.cumsum())
            bounds = np.searchsorted(starts, np.append(heads, len(codes)))
            np.add.at(total, owners, np.diff(done[bounds]))
        return np.concatenate(out), total


def rank_merger(ranks: dict[bytes, int]) -> Callable[[list[str]], Merged]:
    """Merges the byte pairs of whole pieces by rank."""
    own = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def merge(pieces: list[str]) -> Merged:
        ids = [own.encode_ordinary(p) for p in pieces]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, count.sum()), count.cumsum() - count, count

    return merge


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, counts.cumsum()).astype(np.int32), pa.array(values, pa.int32()))


class Vocabulary:
    """Token bytes side by side, for decoding by array operations."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = {i: t for t, i in ranks.items()}
        self.size = np.zeros(max(tokens, default=-1) + 1, np.int64)
        self.size[list(tokens)] = [len(t) for t in tokens.values()]
        self.start = self.size.cumsum() - self.size
        self.data = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

    def offsets(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The byte of its text at which each token begins."""
        size = self.size[ids]
        begin = size.cumsum() - size
        firsts = (counts.cumsum() - counts)[counts > 0]
        return begin - np.repeat(begin[firsts], counts[counts > 0])


def _encoded(tools: tuple[PieceEncoder, Vocabulary], texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
    """Ids of every text, and the byte at which each token begins."""
    encoder, words = tools
    ids, counts = encoder.encode([t or "" for t in texts.to_pylist()])
    return lists(ids, counts), lists(words.offsets(ids, counts), counts)


def _decoded(words: Vocabulary, ids: pa.ListArray, starts: pa.ListArray) -> pa.Array:
    """The bytes of every text: each token's go to the place where it began."""
    out: list[bytes | None] = []
    for first in range(0, len(ids), 256):
        own, begin = ids[first:first + 256], starts[first:first + 256]
        each = own.flatten().to_numpy()
        place = begin.flatten().to_numpy().astype(np.int64)
        count = np.array([len(x) if x.is_valid else 0 for x in own])
        bounds = np.append(0, count.cumsum())
        size = words.size[each]
        for (a, b), valid in zip(pairwise(bounds.tolist()), own.is_valid().to_pylist()):
            if a == b:
                out.append(b"" if valid else None)
                continue
            at = place[a:b] - place[a]
            text = np.empty(at[-1] + size[b - 1], np.uint8)
            text[ragged(at, size[a:b])] = words.data[ragged(words.start[each[a:b]], size[a:b])]
            out.append(text.tobytes())
    return pa.array(out, pa.binary())


@lru_cache(maxsize=1)
def _tools(ranks: bytes) -> tuple[PieceEncoder, Vocabulary]:
    """What the tasks of one worker process share, with the pieces it remembers."""
    own = pickle.loads(ranks)
    return PieceEncoder(rank_merger(own)), Vocabulary(own)


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
           decoded: bool = False) -> DataFrame:
    """``(key, ids, starts)``: token ids of every text, and the byte of the
    text at which each token begins.

    With ``decoded``, a column of that name holds the bytes that the ids give
    back, made by the same worker, which spares a second one its tables.
    Null and empty texts have no tokens.  Rows stay as they are, repeated or
    with a null key; columns other than the two named are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tools(shared.value)
        for batch in batches:
            for part in slices(batch, "text", STRETCH):
                columns = [part.column("key"), *_encoded(tools, part.column("text"))]
                if decoded:
                    columns.append(_decoded(tools[1], *columns[1:]))
                yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "starts", "decoded"][:len(columns)])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, ids array<int>, starts array<int>" + ", decoded binary" * decoded
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens(ids, starts, ...)`` with a column ``decoded``: the bytes of the text.

    Bytes, not text: ids cut out of a longer list need not hold whole
    characters; their starts then count from the first.  No ids give no
    bytes, null ids a null.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(pickle.dumps(ranks))

    @F.arrow_udf("binary")
    def run(ids: pa.Array, starts: pa.Array) -> pa.Array:
        return _decoded(_tools(shared.value)[1], ids, starts)

    return tokens.withColumn("decoded", run("ids", "starts"))
