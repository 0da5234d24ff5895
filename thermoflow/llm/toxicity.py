"""Toxicity of whole texts, by a weighted grammar over clauses.

Small transducers read a clause word by word: two mark insults and threats,
three follow whether someone is addressed, whether the words are negated and
whether they are reported speech.  Composed, they give every insult or threat
the circumstances in which it stands.  Labelled texts teach which words insult
and how much each circumstance counts; a text's score is the chance that its
matched clauses make it toxic.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts from which a grammar is learned, at most.
SAMPLE = 20_000
#: An insult is a word whose surroundings are toxic so many standard deviations
#: more often than usual, in so many different surroundings at least.
SURPRISE, PLACES = 8.0, 5
#: Learned insults, at most: the most surprising ones.
INSULTS = 5_000

#: What speaks for a threat, an addressee, a negation and reported speech, in
#: English, German, French and Spanish.
THREATS = "kill murder stab strangle hang töten umbringen erschießen tuer égorger matar degollar".split()
TARGETS = "you your yourself he she they them these those du dich ihr euch sie tu toi vous ils tú vosotros ustedes ellos".split()
NEGATIONS = "not no never isn't aren't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says called calls wrote quoted sagte nannte schrieb dit disait appelé dijo llamó escribió".split()

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
#: What ends a clause.  What follows a colon belongs to what introduces it, such as reported speech.
ENDS = ".!?;\n"
CLAUSE_END = re.compile(f"[{ENDS}]")

#: A transducer: the states after a word of some class, and what a state adds to a match.
Transducer = tuple[Callable[[int, str], int], Callable[[int], int]]


def within(kind: str, words: int) -> Transducer:
    """Marks matches that follow a word of this class within so many words."""
    return (lambda state, seen: words if seen == kind else max(0, state - 1)), (lambda state: int(state > 0))


def after(kind: str) -> Transducer:
    """Marks matches anywhere after a word of this class."""
    return (lambda state, seen: int(state or seen == kind)), (lambda state: state)


#: Addressed, negated, reported.
CIRCUMSTANCES = (within("target", 4), within("negation", 3), after("report"))
#: Insults and threats in general, then each with each circumstance.
FEATURES = 2 * (1 + len(CIRCUMSTANCES))


class Grammar:
    """The composed transducers; its states and moves are worked out as they occur."""

    def __init__(self, parts: tuple[Transducer, ...] = CIRCUMSTANCES) -> None:
        self.parts = parts
        self.moves: dict[tuple[tuple[int, ...], str], tuple[int, ...]] = {}

    def matches(self, kinds: list[str]) -> Iterator[tuple[int, list[int]]]:
        """Place of every insult and threat of a clause, and the features it counts for."""
        state = (0,) * len(self.parts)
        for at, kind in enumerate(kinds):
            if kind in ("insult", "threat"):
                own = len(self.parts) + 1 if kind == "threat" else 0
                yield at, [own, *(own + 1 + i for i, (s, p) in enumerate(zip(state, self.parts)) if p[1](s))]
            if (state, kind) not in self.moves:
                self.moves[state, kind] = tuple(p[0](s, kind) for s, p in zip(state, self.parts))
            state = self.moves[state, kind]


@dataclass(frozen=True)
class Model:
    """Insults with their strength (0 to 1), and the weight of each feature after the base."""

    insults: dict[str, float]
    weights: tuple[float, ...]

    @cached_property
    def kinds(self) -> dict[str, str]:
        lists = (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS), ("threat", THREATS), ("insult", self.insults))
        return {word: kind for kind, words in lists for word in words}

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        own = ahocorasick.Automaton()
        for word, kind in self.kinds.items():
            if kind in ("insult", "threat"):
                own.add_word(word, len(word))
        own.make_automaton()
        return own

    @cached_property
    def grammar(self) -> Grammar:
        return Grammar()

    def features(self, text: str) -> np.ndarray:
        """How strongly each feature occurs; further matches count less and less."""
        total = np.zeros(FEATURES)
        text = text.lower()
        done = 0
        for end, size in self.finder.iter(text) if len(self.finder) else ():
            start = end + 1 - size
            if start < done or text[start - 1:start].isalpha() or text[end + 1:end + 2].isalpha():
                continue
            begin = max(text.rfind(mark, done, start) for mark in ENDS) + 1
            stop = CLAUSE_END.search(text, end)
            begin, done = max(begin, done), stop.start() if stop else len(text)
            words = WORD.findall(text, begin, done)
            for at, found in self.grammar.matches([self.kinds.get(w, "") for w in words]):
                total[found] += self.insults.get(words[at], 1.0)
        return np.log1p(total)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.weights[0] - self.features(text or "") @ self.weights[1:])))


def _surroundings(texts: DataFrame) -> DataFrame:
    """Each word's different neighbours ``(word, beside, label)``: copies of a text count once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = WORD.findall(text.lower())
                beside = map(" ".join, zip([""] + words[:-1], words[1:] + [""]))
                pairs = list(set(zip(words, beside)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs], pa.string()),
                     pa.array([label] * len(pairs), pa.int32())], names=["word", "beside", "label"])

    return texts.mapInArrow(run, "word string, beside string, label int").groupBy("word", "beside").agg(F.avg("label").alias("label"))


def learn(texts: DataFrame) -> Model:
    """A model from ``texts(text, label)``, at most ``SAMPLE`` rows; label 1 is toxic.

    Without any toxic text no word insults and every score is low.
    """
    texts = texts.select("text", F.col("label").cast("int").alias("label"))
    words = _surroundings(texts).groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("bad")).persist()
    total, bad = words.agg(F.sum("n"), F.sum("bad")).first()
    rate = min(max((bad or 0) / (total or 1), 1e-6), 1 - 1e-6)
    surprise = (F.col("bad") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    found = words.where((F.col("bad") >= PLACES) & (F.col("bad") > F.col("n") / 2) & (surprise >= SURPRISE))
    found = found.orderBy(surprise.desc(), "word").limit(INSULTS).collect()
    words.unpersist()
    blank = Model({r["word"]: r["bad"] / r["n"] for r in found}, (0.0,) * (FEATURES + 1))

    @F.arrow_udf("array<double>")
    def features(own: pa.Array) -> pa.Array:
        return pa.array([blank.features(t.as_py()).tolist() for t in own], pa.list_(pa.float64()))

    rows = texts.select(features("text").alias("x"), "label").collect()  # a few numbers for each of the sample's rows
    x = np.array([[1.0, *r["x"]] for r in rows]).reshape(-1, FEATURES + 1)
    return Model(blank.insults, tuple(fit(x, np.array([r["label"] for r in rows], float)).tolist()))


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, drawn slightly towards a low
    base and a weight of 2 for insults and threats."""
    prior = np.zeros(x.shape[1])
    prior[[0, 1, 1 + FEATURES // 2]] = -3.0, 2.0, 2.0
    weights = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - (weights - prior)
        weights += np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.eye(len(weights)), slope)
    return weights


def toxicity(text: Column | str, model: Model) -> Column:
    """The chance that a text is toxic, 0 to 1; null and empty texts get the base rate."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text)
