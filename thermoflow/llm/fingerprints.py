"""Document fingerprints that can be merged and compared across very unequal lengths.

A fingerprint keeps every shingle hash below a fixed fraction of the range, so
its size follows the text and a short document can be sought in a long one.
Short texts would keep too few hashes to compare: their ``LEAST`` smallest stay
too.  ``limit`` says up to which hash a fingerprint is complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One hash in so many is kept.
FRACTION = 16
LEAST = 32
#: Runs without white space that are longer than this are read character by character.
LONGEST_WORD = 40
_RANGE = 1 << 63
BELOW = -_RANGE + 2 * _RANGE // FRACTION


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column | str) -> Column:
    """``struct<limit, hashes>`` of the text's three-word shingles.

    Words are what single white space of any kind divides; shorter runs at the
    end of a text count as well, so every text has a shingle, the empty one
    too.  In scripts that put no space between words, and in other runs of over
    ``LONGEST_WORD`` characters, each character is a word.  Null counts as
    empty.  Equal texts have equal fingerprints.
    """
    words = _once(F.split(F.coalesce(text, F.lit("")), r"\s"), _by_character)
    shingles = _once(words, lambda own: F.transform(own, lambda w, i: F.xxhash64(w, F.get(own, i + 1), F.get(own, i + 2))))
    return _cut(F.array_distinct(shingles), F.lit(_RANGE - 1))


def _by_character(words: Column) -> Column:
    """The words, with very long ones taken apart."""
    long = lambda w: F.char_length(w) > LONGEST_WORD
    return F.when(F.exists(words, long), F.flatten(F.transform(words, lambda w: F.when(long(w), F.split(w, "")).otherwise(F.array(w))))).otherwise(words)


def _cut(hashes: Column, limit: Column) -> Column:
    """The fingerprint of distinct hashes that are complete up to ``limit``."""
    def choose(every: Column) -> Column:
        low = F.filter(every, lambda h: h < F.lit(BELOW))
        least = F.slice(F.sort_array(every), 1, LEAST)
        pair = lambda top, kept: F.struct(top.alias("limit"), kept.alias("hashes"))
        return F.when(F.size(low) >= LEAST, pair(F.least(limit, F.lit(BELOW - 1)), F.sort_array(low))) \
            .when(F.size(every) > LEAST, pair(F.element_at(least, -1), least)) \
            .otherwise(pair(limit, F.sort_array(every)))

    return _once(hashes, choose)


def merge(one: Column | str, two: Column | str) -> Column:
    """The fingerprint of two texts together, but for shingles across the seam."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (one, two))
    limit = F.least(a["limit"], b["limit"])
    return _cut(F.filter(F.array_union(a["hashes"], b["hashes"]), lambda h: h <= limit), limit)


def containment(one: Column | str, two: Column | str) -> Column:
    """How much of the smaller text the other holds, 0 to 1, estimated from fingerprints."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (one, two))
    limit = F.least(a["limit"], b["limit"])
    sizes = [F.size(F.filter(x["hashes"], lambda h: h <= limit)) for x in (a, b)]
    common = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    return F.coalesce(F.least(F.lit(1.0), common / F.nullif(F.least(*sizes), F.lit(0))), F.lit(0.0))


def as_text(print_: Column | str) -> Column:
    """A fingerprint as text: its limit, a colon and its hashes."""
    own = F.col(print_) if isinstance(print_, str) else print_
    return F.concat(own["limit"].cast("string"), F.lit(":"), F.array_join(own["hashes"].cast("array<string>"), ","))
