"""Languages of mixed-language text, as spans of words.

A word's script leaves the languages that use it; the runs of three letters in
it, with its edges, say how likely each of them is.  The Viterbi algorithm then
labels all words of a text at once, with a penalty for each change of language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.words import mix, slices

#: Labelled texts from which a model is learned, at most.
SAMPLE = 20_000
#: Slots for runs of letters.
SLOTS = 1 << 16
#: What a change of language costs, as a difference of log likelihoods.
SWITCH = 12.0
#: Words labelled in a row; longer texts are labelled in parts that fit together.
PART = 256
#: First code points of ranges of scripts, in ascending order; 0 is Latin.
SCRIPTS = {0: 0, 0x370: 1, 0x400: 2, 0x530: 3, 0x590: 4, 0x600: 5, 0x900: 6, 0x0E00: 7, 0x1100: 8, 0x1E00: 0, 0x1F00: 1,
           0x2000: 0, 0x3040: 9, 0x3400: 10, 0xA000: 11, 0xAC00: 8, 0xD7B0: 11, 0xF900: 10, 0xFB00: 0, 0xFB1D: 4, 0xFB50: 5,
           0xFF00: 0, 0x10000: 11, 0x20000: 10}
#: A language uses a script if so much of its letters do.
USES = 0.02


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Lower-case form of every letter or mark, 0 for other code points; and which are letters."""
    out, letter = np.zeros(0x110000, np.uint32), np.zeros(0x110000, bool)
    for code in range(0x110000):
        if (kind := unicodedata.category(char := chr(code))[0]) in "LM":
            low = char.lower()
            out[code] = ord(low) if len(low) == 1 else code
            letter[code] = kind == "L"
    return out, letter


def read_words(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Slot of every letter's run; start, end and script of every word; each text's first word and place."""
    joined = "\n".join(texts) + "\n"
    size = np.array([len(t) + 1 for t in texts])
    heads = size.cumsum() - size
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lower, letter = _letters()
    low = lower[codes]
    padded = np.concatenate([[0], low, [0]]).astype(np.uint64)
    runs = mix(padded[:-2] | padded[1:-1] << np.uint64(21) | padded[2:] << np.uint64(42)) % np.uint64(SLOTS)
    inside = low > 0
    edge = np.diff(np.concatenate([[False], inside]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if len(starts):
        # Marks alone are no word.
        word = np.logical_or.reduceat(letter[codes], starts)
        starts, ends = starts[word], ends[word]
    script = np.array(list(SCRIPTS.values()))[np.searchsorted(list(SCRIPTS), low[starts], "right") - 1]
    return runs, starts, ends, script, np.searchsorted(starts, np.append(heads, len(codes))), heads


@dataclass(frozen=True)
class Model:
    """Log likelihood of each run of letters, and whether each script is used, by language."""

    names: list[str]
    runs: np.ndarray
    scripts: np.ndarray


def learn(texts: DataFrame) -> Model:
    """A model from ``texts(text, label)``, at most ``SAMPLE`` rows, label being the language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                labels = np.array(part.column("label").to_pylist(), object)
                own = part.column("text").to_pylist()
                for name in set(labels):
                    runs, starts, ends, script, _, _ = read_words([own[i] for i in np.flatnonzero(labels == name)])
                    size = ends - starts
                    counts = np.concatenate([np.bincount(script, size, 12), np.bincount(runs[_inside(starts, ends)].astype(int), minlength=SLOTS)])
                    at = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                                                     names=["label", "slot", "n"])

    rows = texts.mapInArrow(run, "label string, slot long, n double").groupBy("label", "slot").agg(F.sum("n")).collect()
    names = sorted({r[0] for r in rows})
    counts = np.zeros((len(names), 12 + SLOTS))
    for name, slot, n in rows:
        counts[names.index(name), slot] = n
    scripts, runs = counts[:, :12], counts[:, 12:]
    share = (runs + 0.1) / (runs.sum(1, keepdims=True) + 0.1 * SLOTS)
    return Model(names, np.log(share).astype(np.float32).T.copy(), (scripts >= USES * scripts.sum(1, keepdims=True)).T.copy())


def _inside(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    size = ends - starts
    return np.repeat(starts - size.cumsum() + size, size) + np.arange(size.sum())


def label_words(score: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best language of every word, given ``score[word, language]``.

    ``first`` has each text's first word, and the number of words at the end.
    Parts of ``PART`` words run side by side, for every language that may
    stand before them; joining them text by text gives the exact best path.
    """
    kinds = score.shape[1]
    count = np.diff(first)
    parts = -(-count // PART)
    text = np.repeat(np.arange(len(count)), parts)
    nth = np.arange(parts.sum()) - np.repeat(parts.cumsum() - parts, parts)
    start = first[text] + nth * PART
    size = np.minimum(first[text + 1] - start, PART)
    order = np.argsort(-size, kind="stable")
    begin, size = start[order], size[order]
    if not len(begin):
        return np.empty(0, np.uint8)
    back = np.zeros((size[0], len(begin), kinds, kinds), np.uint8)
    best = -SWITCH * (1 - np.eye(kinds, dtype=np.float32)) * np.ones((len(begin), 1, 1), np.float32)
    own = np.arange(kinds, dtype=np.uint8)
    for step in range(size[0]):
        live = int(np.searchsorted(-size, -step, "left"))
        now = best[:live]
        if step:
            top = now.argmax(-1)[..., None]
            high = np.take_along_axis(now, top, -1) - SWITCH
            back[step, :live] = np.where(now >= high, own, top)
            now = np.maximum(now, high)
        best[:live] = now + score[begin[:live] + step][:, None, :]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    best, source = best[place], np.empty((len(order), kinds), np.int64)
    total, totals = np.zeros(kinds), np.empty((len(order), kinds))
    for i in range(len(order)):
        paths = best[i] + (total[:, None] if nth[i] else 0)
        source[i], total = paths.argmax(0), paths.max(0)
        totals[i] = total
    entry, leave = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    for i in range(len(order) - 1, -1, -1):
        final = i + 1 == len(order) or nth[i + 1] == 0
        leave[i] = totals[i].argmax() if final else entry[i + 1]
        entry[i] = source[i, leave[i]]
    labels = np.empty(len(score), np.uint8)
    here, before = leave[order], entry[order]
    for step in range(size[0] - 1, -1, -1):
        live = int(np.searchsorted(-size, -step, "left"))
        labels[begin[:live] + step] = here[:live]
        here[:live] = back[step, np.arange(live), before[:live], here[:live]]
    return labels


def find_spans(texts: list[str], model: Model) -> Iterator[list[tuple[str, int, int, int]]]:
    """For each text its spans: language, start, end (code points, end exclusive) and letters."""
    runs, starts, ends, script, first, heads = read_words(texts)
    if not len(starts) or not model.names:
        yield from ([] for _ in texts)
        return
    size = ends - starts
    inside = _inside(starts, ends)
    score = np.add.reduceat(model.runs[runs[inside].astype(np.int64)], size.cumsum() - size)
    allowed = model.scripts[script]
    score[~allowed & allowed.any(1, keepdims=True)] -= 1000
    labels = label_words(score, first)
    turns = np.ones(len(labels), bool)
    turns[1:] = labels[1:] != labels[:-1]
    turns[first[:-1][np.diff(first) > 0]] = True
    at = np.flatnonzero(turns)
    last = np.append(at[1:], len(labels)) - 1
    letters = np.add.reduceat(size, at)
    bounds = np.searchsorted(at, first)
    rows = list(zip([model.names[k] for k in labels[at]], starts[at].tolist(), ends[last].tolist(), letters.tolist()))
    for i, head in enumerate(heads.tolist()):
        yield [(name, a - head, b - head, n) for name, a, b, n in rows[bounds[i]:bounds[i + 1]]]


def language_spans(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, spans)``: the text's languages in order, as spans of words.

    A span has its language, start and end in code points, end exclusive, and
    its number of letters.  Null texts and texts without letters have no
    spans.  Scripts that no learned language uses leave all of them possible.
    """
    kind = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("letters", pa.int32())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                spans = list(find_spans([t or "" for t in part.column("text").to_pylist()], shared.value))
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(spans, kind)], names=["key", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, spans array<struct<lang: string, start: int, end: int, letters: int>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def main_language(spans: Column | str) -> Column:
    """``struct<lang, share>``: the language with most letters (the first by name in a tie), and its share; ``und`` and 0 without spans."""
    own = F.col(spans) if isinstance(spans, str) else spans
    letters = F.aggregate(own, F.lit(0), lambda n, s: n + s["letters"])
    each = F.transform(F.array_sort(F.array_distinct(F.transform(own, lambda s: s["lang"]))), lambda name: F.struct(
        F.aggregate(F.filter(own, lambda s: s["lang"] == name), F.lit(0), lambda n, s: n + s["letters"]).alias("n"), name.alias("lang")))
    most = F.aggregate(each, F.struct(F.lit(0).alias("n"), F.lit("und").alias("lang")), lambda a, b: F.when(b["n"] > a["n"], b).otherwise(a))
    return F.struct(most["lang"].alias("lang"), F.coalesce(most["n"] / F.nullif(letters, F.lit(0)), F.lit(0.0)).alias("share"))
