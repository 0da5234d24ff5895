"""Periodic runs of words in texts: stretches that say the same again and again.

A run is a stretch of words with a smallest period of at most half its length that
no neighbouring word extends.  Every run holds a Lyndon word of the length of its
period, the longest that begins at some word, under the natural order of the words
or under the reverse one.  The first phase of Baier's suffix sorter groups suffixes
by just these Lyndon words.  Each root is then extended to both sides as far as its
period holds.

Only words of six-word passages that occur twice in a text can belong to a run; all
such stretches of many texts are searched together, with a word of its own between.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.words import mix, slices

#: Words that a run has at least.
SHORTEST = 12
#: A run of ``SHORTEST`` words or more repeats a passage of so many.
PASSAGE = SHORTEST // 2
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that begins at each place.

    Places are held by groups, in ascending order of their Lyndon words so far.
    The highest group comes first.  Each of its places points to the last place
    before it that is in a lower group; that one's word takes up the words of
    all places that point to it, and it moves behind its old group.
    """
    n = len(ranks)
    order = np.argsort(ranks, kind="stable")
    heads = np.flatnonzero(np.append(True, np.diff(ranks[order]) != 0)) if n else order
    sizes = np.diff(np.append(heads, n))
    group = np.empty(n, np.int64)
    group[order] = np.repeat(heads, sizes)
    # ``at`` is where a place stands in ``order``; ``end`` is where a group ends, by its head.
    at = np.empty(n, np.int64)
    at[order] = np.arange(n)
    end = np.zeros(n, np.int64)
    end[heads] = heads + sizes
    order, group, at, end = order.tolist(), group.tolist(), at.tolist(), end.tolist()
    length, before = [1] * n, [-1] * n

    top = n
    while top:
        head = group[order[top - 1]]
        members = order[head:top] if top - head == 1 else sorted(order[head:top])
        grown = length[members[0]]
        owners = []
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= head:
                j = before[j]
            before[i] = j
            if j >= 0:
                owners.append(j)
        top = head
        if len(owners) < 2:
            moves = [(1, owners)]
        else:
            times: dict[int, list[int]] = {}
            for j, k in Counter(owners).items():
                times.setdefault(k, []).append(j)
            moves = sorted(times.items(), reverse=True)
        for k, places in moves:
            # All of one group that leave it together form one new group.
            left: dict[int, int] = {}
            for j in places:
                old = group[j]
                if old not in left:
                    left[old] = end[old]
                end[old] -= 1
                to, here = end[old], at[j]
                other = order[to]
                order[here], order[to], at[other], at[j] = other, j, here, to
                length[j] += k * grown
            for old, stop in left.items():
                new = end[old]
                end[new] = stop
                if new != old:
                    for j in order[new:stop]:
                        group[j] = new
    return np.array(length, np.int64)


class Extensions:
    """How far two places of a sequence agree, forwards and backwards.

    Passages of 1, 2, 4, ... words are numbered, equal ones alike.
    """

    def __init__(self, codes: np.ndarray, longest: int) -> None:
        self.names = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
        size = 1
        while 2 * size <= longest:
            last = self.names[-1]
            if len(last) <= size:
                break
            both = last[:-size] * (last.max() + 1) + last[size:]
            self.names.append(np.unique(both, return_inverse=True)[1].astype(np.int64))
            size *= 2
        self.n = len(codes)

    def agree(self, one: np.ndarray, two: np.ndarray, forwards: bool) -> np.ndarray:
        """Words from these places on, or before them, that are alike; one < two."""
        total = np.zeros(len(one), np.int64)
        # A long agreement takes the longest passage several times.
        active = np.arange(len(one)) if len(self.names) > 1 else np.empty(0, np.int64)
        level = len(self.names) - 1
        while len(active):
            same = self._same(level, one[active], two[active], total[active], forwards)
            active = active[same]
            total[active] += 1 << level
        for level in range(len(self.names) - 1, -1, -1):
            total[self._same(level, one, two, total, forwards)] += 1 << level
        return total

    def _same(self, level: int, one: np.ndarray, two: np.ndarray, done: np.ndarray, forwards: bool) -> np.ndarray:
        names, size = self.names[level], 1 << level
        x, y = (one + done, two + done) if forwards else (one - done - size, two - done - size)
        fits = (y < len(names)) & (x >= 0)
        return fits & (names[np.where(fits, x, 0)] == names[np.where(fits, y, 0)])


def runs(codes: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in a sequence of numbered words, by start and period."""
    ranks = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    agreement = Extensions(ranks, len(ranks))
    found = []
    for order in (ranks, -ranks):
        period = lyndon_lengths(order)
        place = np.flatnonzero(np.arange(len(ranks)) + period < len(ranks))
        period = period[place]
        after = agreement.agree(place, place + period, True)
        ahead = agreement.agree(place, place + period, False)
        length = ahead + period + after
        good = length >= np.maximum(SHORTEST, 2 * period)
        found.append(np.stack([place - ahead, length, period], 1)[good])
    rows = np.unique(np.concatenate(found), axis=0)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def repeating(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words belong to a passage that occurs twice in their text."""
    inside = np.zeros(len(codes), bool)
    if len(codes) < PASSAGE:
        return inside
    last = len(codes) - PASSAGE + 1
    passage = text[:last].astype(np.uint64)
    for k in range(PASSAGE):
        passage = mix(passage + codes[k:last + k])
    whole = np.flatnonzero(text[:last] == text[PASSAGE - 1:])
    order = whole[np.argsort(passage[whole])]
    same = passage[order[1:]] == passage[order[:-1]]
    first = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(PASSAGE):
        inside[first + k] = True
    return inside


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    size = np.array([len(words) for words in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), size)
    codes = np.fromiter((hash(w) for words in texts for w in words), np.int64, len(text)).view(np.uint64)
    place = np.flatnonzero(repeating(codes, text))
    out = [np.empty((0, 3), np.int64)] * len(texts)
    if not len(place):
        return out
    # A word that occurs nowhere else stands before every stretch and at the end.
    cut = np.append(True, (np.diff(place) > 1) | (np.diff(text[place]) > 0))
    names = np.unique(codes[place], return_inverse=True)[1].astype(np.int64)
    heads = np.append(np.flatnonzero(cut), len(place))
    joined = np.insert(names, heads, len(names) + np.arange(len(heads)))
    origin = np.insert(place, heads, -1)
    found = runs(joined)
    found[:, 0] = origin[found[:, 0]]
    owner = text[found[:, 0]]
    found[:, 0] -= (size.cumsum() - size)[owner]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i in np.unique(owner).tolist():
        out[i] = found[bounds[i]:bounds[i + 1]]
    return out


def collapsed(words: list[bytes], found: np.ndarray) -> bytes:
    """The text with the first period of every run only, its words joined by one space."""
    if len(found):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, found[:, 0] + found[:, 2], 1)
        np.add.at(edge, found[:, 0] + found[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(edge[:-1].cumsum() == 0).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, runs, collapsed)``: the periodic runs of every text, and the text without repetition.

    Words are separated by ASCII white space and compared as they are.  ``runs``
    holds ``start`` (a word number from 0), ``length`` and ``period`` in words,
    by start and period.  ``collapsed`` has the first period of each run only.
    Null and empty texts have no runs and collapse to an empty text.  Rows stay
    as they are, repeated or with a null key; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [(t or "").encode().split() for t in part.column("text").to_pylist()]
                found = runs_of_texts(texts)
                rows = np.concatenate(found)
                ends = np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32)
                items = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], fields=list(RUN))
                short = pa.array([collapsed(*x) for x in zip(texts, found)], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.ListArray.from_arrays(ends, items), short], ["key", "runs", "collapsed"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
