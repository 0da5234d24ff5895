"""Licence notices in text, by diagonal voting.

Every pair of neighbouring words of a text is joined by its hash to the places
where licence templates have that pair.  A match votes for a diagonal: its
place in the text less its place in the template.  A phrase that stands in the
text word for word collects all its votes on one diagonal; words added or left
out move the votes to a neighbouring one, and such diagonals are merged.  Where
they have votes enough, the matches are put in order: each place of the template
counts once, and the pairs that tell one licence from another must be there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that count wherever they stand word for word, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices that may be worded a little differently, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "under the terms of the gnu affero general public license as published by the free software foundation": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution": "cc-by",
    "all rights reserved": "reserved",
}
#: Pairs that must stand word for word where a notice has them: its other words are the same for several licences.
TELLING = {("gnu", "general"), ("gnu", "lesser"), ("gnu", "affero")}
#: Share of a notice's pairs that must be found, and how far its diagonals may lie apart.
SHARE, APART = 0.85, 3
#: Matches put in order at once; spares a text full of notices from carrying them all along.
STRETCH = 256


def _pairs(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:]))


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``(pair, template, place, pairs, label, exact)`` for every word pair of the templates."""
    rows = [(a, b, t, place, len(words) - 1, label, exact)
            for t, (text, label, exact) in enumerate([(*x, True) for x in phrases.items()] + [(*x, False) for x in notices.items()])
            for words in [text.split()] for place, (a, b) in enumerate(_pairs(words))]
    table = spark.createDataFrame(rows, "a string, b string, template int, place int, pairs int, label string, exact boolean")
    return table.select(F.xxhash64("a", "b").alias("pair"), "template", "place", "pairs", "label", "exact")


def _in_order(hits: Column, pairs: Column, telling: Column) -> Column:
    """``array<struct<start, share>>`` of the notices among ``hits``, structs of ``at`` and ``place`` in text order.

    A chain of hits goes forward in text and template and stays within
    ``APART`` diagonals from one hit to the next.
    """
    link = "struct<n: int, at: int, start: int, place: int, places: array<int>>"
    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))

    def extend(state: Column, hit: Column) -> Column:
        start = hit["at"] - hit["place"]
        before = F.array_max(F.filter(state["open"], lambda o: (o["at"] < hit["at"]) & (o["place"] < hit["place"])
                                      & (F.abs(start - o["at"] + o["place"]) <= APART)))
        new = once(before, lambda b: F.struct(
            (F.coalesce(b["n"], F.lit(0)) + 1).alias("n"), hit["at"].alias("at"), F.coalesce(b["start"], start).alias("start"),
            hit["place"].alias("place"), F.concat(F.coalesce(b["places"], F.array().cast("array<int>")), F.array(hit["place"])).alias("places")))
        return once(new, lambda own: F.struct(
            F.concat(F.filter(state["open"], lambda o: o["at"] >= hit["at"] - pairs - APART), F.array(own)).alias("open"),
            found(state["found"], own).alias("found")))

    def found(spans: Column, own: Column) -> Column:
        """The spans with a chain that is whole enough; of two that overlap the longer stays."""
        last = F.get(spans, F.size(spans) - 1)
        whole = (own["n"] >= SHARE * pairs) & (F.size(F.array_except(telling, own["places"])) == 0)
        apart = F.coalesce(own["start"] > last["at"], F.lit(True))
        return F.when(whole & apart, F.concat(spans, F.array(own))).when(
            whole & (own["n"] > last["n"]), F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(own))).otherwise(spans)

    def stretch(state: Column, at: Column) -> Column:
        """The next matches; of the spans found before, only the last can still change."""
        begun = F.struct(state["open"].alias("open"), state["found"].alias("found"))
        return once(F.aggregate(F.slice(hits, at, STRETCH), begun, extend), lambda own: F.struct(
            own["open"].alias("open"), F.slice(own["found"], -1, 1).alias("found"),
            F.when(F.size(own["found"]) > 1, F.concat(state["done"], F.slice(own["found"], F.lit(1), F.size(own["found"]) - 1)))
            .otherwise(state["done"]).alias("done")))

    none = F.array().cast(f"array<{link}>")
    starts = F.when(F.size(hits) > 0, F.sequence(F.lit(1), F.size(hits), F.lit(STRETCH))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(starts, F.struct(none.alias("open"), none.alias("found"), none.alias("done")), stretch, lambda state: F.transform(
        F.concat(state["done"], state["found"]), lambda s: F.struct(s["start"].alias("start"), (s["n"] / pairs).alias("share"))))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """``(key, n_words, phrases, notices)`` for every row.

    Words are runs of ASCII letters, digits and all characters beyond ASCII,
    with A-Z lower-cased.  ``phrases`` and ``notices`` are arrays of
    ``struct<start, label, share>`` in text order, ``start`` being a word's
    place from 0; the phrases' share is 1.  Templates have two words or more.
    Null and empty texts have no words.  Rows that repeat or lack a key stay apart.
    """
    # The Kelvin sign is the one letter beyond ASCII whose lower case is an ASCII letter.
    low = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("é")))
    words = F.filter(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), words.alias("words"))
    # The last word has no pair; its entry stays, with the null pair, to carry the number of words.
    pairs = F.transform("words", lambda w, i: F.when(i + 1 < F.size("words"), F.xxhash64(w, F.get("words", i + 1))))
    pairs = rows.select("row", "key", F.posexplode_outer(pairs).alias("at", "pair"))
    known = templates(docs.sparkSession, phrases, notices)
    # As many rows as the templates have words, whatever the size of the documents.
    hits = pairs.join(F.broadcast(known), "pair", "left").where("pair IS NULL OR template IS NOT NULL")
    votes = hits.groupBy("row", "key", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("template").alias("votes"), F.first("pairs").alias("pairs"), F.first("label").alias("label"),
        F.first("exact").alias("exact"), F.max("at").alias("at"), F.collect_list(F.when(~F.col("exact"), F.struct("at", "place"))).alias("hits"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > APART, F.lit(True))
    merged = votes.withColumn("region", F.sum(apart.cast("int")).over(order)).groupBy("row", "key", "template", "region").agg(
        F.sum("votes").alias("votes"), F.min("diagonal").alias("start"), F.first("pairs").alias("pairs"),
        F.first("label").alias("label"), F.first("exact").alias("exact"), F.max("at").alias("at"), F.collect_list("hits").alias("hits"))
    share = F.least(F.lit(1.0), F.col("votes") / F.col("pairs"))
    span = lambda start, share: F.struct(F.greatest(start, F.lit(0)).cast("long").alias("start"), "label", share.alias("share"))
    telling = [F.when(F.col("template") == t, F.array(*[F.lit(p) for p in places])) for t, text in enumerate(notices, len(phrases))
               if (places := [p for p, pair in enumerate(_pairs(text.split())) if pair in TELLING])]
    hits = F.array_sort(F.flatten("hits"))
    whole = _in_order(hits, F.col("pairs"), F.coalesce(*telling, F.array().cast("array<int>")))
    merged = merged.withColumn("spans", F.when(~F.col("exact") & (share >= SHARE), F.transform(whole, lambda s: span(s["start"], s["share"]))))
    found = merged.groupBy("row", "key").agg(
        F.max(F.when(F.col("template").isNull(), F.coalesce(F.col("at") + 1, F.lit(0)))).cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(F.col("exact") & (share == 1), span(F.col("start"), share)))).alias("phrases"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("notices"))
    return found.drop("row").withColumnRenamed("key", key)
