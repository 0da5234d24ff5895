"""How differently the sources of a language use its words.

Texts are lower-cased, split and counted as columns in Arrow, so a task hands on one
count for each source and word.  The merged counts are laid out as blocks of words by
sources; every block gives its part of the distance between any two sources.

Shares are whole billionths of a source's words, smoothed and rounded down, so results
do not depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.llm.components import saved
from thermoflow.llm.words import slices

#: Whatever stands between terms: all ASCII characters but letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that must have a term.
DOCUMENTS = 30
#: Added to every count.
SMOOTH = 5
#: Terms reported for each source.
TOP = 50
#: Terms in a block, and bytes of text counted at once.
BLOCK, TEXT = 2000, 8 << 20
#: Counts that a task holds before it hands them on.
HELD = 1_000_000
COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences of each term and documents that have it, by language and source.

    Every language and source has a row with a null term, too.
    """
    texts = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
    words = pc.split_pattern_regex(texts, BETWEEN)
    terms = pc.list_flatten(words).dictionary_encode()
    rows = pa.table({"doc": pc.list_parent_indices(words), "term": terms.indices})
    rows = rows.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    groups = pa.table({"lang": batch.column("lang"), "source": batch.column("source")})
    rows = pa.table({"lang": groups["lang"].take(rows["doc"]), "source": groups["source"].take(rows["doc"]),
                     "term": terms.dictionary.take(rows["term"]), "n": rows["count_all"]})
    rows = rows.filter(pc.not_equal(rows["term"], ""))
    rows = rows.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    rows = rows.select(["lang", "source", "term", "n_sum", "n_count"]).cast(
        pa.schema([(n, f.type) for n, f in zip(["lang", "source", "term", "n_sum", "n_count"], COUNTS)])).rename_columns(COUNTS.names)
    seen = groups.group_by(["lang", "source"], use_threads=False).aggregate([])
    none = pa.array(np.zeros(len(seen), np.int64))
    seen = pa.table({"lang": seen["lang"], "source": seen["source"], "term": pa.nulls(len(seen), pa.string()), "n": none, "docs": none})
    return pa.concat_tables([rows, seen]).cast(COUNTS)


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)`` of ``docs(lang, source, text)``; see ``count_terms``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        rows = 0

        def merged() -> list[pa.RecordBatch]:
            whole = pa.concat_tables(held).group_by(["lang", "source", "term"], use_threads=False)
            sums = whole.aggregate([("n", "sum"), ("docs", "sum")]).select(["lang", "source", "term", "n_sum", "docs_sum"])
            return sums.rename_columns(COUNTS.names).cast(COUNTS).to_batches(max_chunksize=1 << 16)

        for batch in batches:
            for part in slices(batch, "text", TEXT):
                held.append(count_terms(part))
                rows += len(held[-1])
                if rows > HELD:
                    yield from merged()
                    held, rows = [], 0
        if held:
            yield from merged()

    schema = "lang string, source string, term string, n long, docs long"
    return docs.mapInArrow(run, schema).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str, terms: str) -> Column:
    """1 + the smoothed share in billionths, rounded down; in two steps, which keeps large counts exact."""
    whole = f"({total} + {SMOOTH} * {terms})"
    first = f"(({count} + {SMOOTH}) * 100000)"
    return F.expr(f"1 + ({first} div {whole}) * 10000 + (({first} % {whole}) * 10000) div {whole}")


def distances(left: pa.Table, right: pa.Table) -> pa.Table:
    """Sums over one block's terms of how far the shares of any two sources are apart.

    ``left`` has ``(source, term, p)`` where a source has the term, ``right``
    every source with the share ``p0`` of terms that it lacks.
    """
    sources = right.column("source").combine_chunks()
    shares = right.column("p0").to_numpy()
    n = len(sources)
    terms = left.column("term").combine_chunks().dictionary_encode()
    table = np.repeat(shares[:, None], len(terms.dictionary), 1)
    row = pc.index_in(left.column("source").combine_chunks(), sources).to_numpy()
    table[row, terms.indices.to_numpy()] = left.column("p").to_numpy()
    apart = np.concatenate([np.abs(table - own).sum(1) for own in table])
    one, two = np.divmod(np.arange(n * n), n)
    keep = one != two
    lang = pa.repeat(right.column("lang")[0], int(keep.sum()))
    return pa.table({"lang": lang, "source": sources.take(pa.array(one[keep])), "item": sources.take(pa.array(two[keep])),
                     "value": pa.array(apart[keep])})


def source_divergence(docs: DataFrame, documents: int = DOCUMENTS, top: int = TOP, lang: str = "lang",
                      source: str = "source", text: str = "text") -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    Terms are runs of letters and non-ASCII characters, without regard to the
    case of A-Z; a language keeps those that ``documents`` of its documents
    have.  Part ``pair`` gives, for each other source of the language, the sum
    of the differences between their shares of all kept terms; part ``term``
    the ``top`` terms whose share in the source is furthest above that in the
    language.  Ranks are by value, then by item.  Null texts, languages and
    sources count as empty strings; an empty table gives no rows.
    """
    rows = docs.select(*(F.coalesce(F.col(old).cast("string"), F.lit("")).alias(new)
                         for new, old in (("lang", lang), ("source", source), ("text", text))))
    counts = saved(term_counts(rows))
    vocabulary = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("n").alias("n_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= documents).drop("docs")
    vocabulary = saved(vocabulary)
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"))
    kept = counts.join(vocabulary, ["lang", "term"])
    groups = counts.where("term IS NULL").select("lang", "source").join(
        kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
    groups = saved(groups.na.fill(0))
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "terms", share("n", "total", "terms").alias("p"), share("n_lang", "total_lang", "terms").alias("q"))

    blocks = F.ceil(F.greatest(F.col("terms"), F.lit(1)) / BLOCK)
    every = groups.select("lang", "source", F.when(F.col("terms") > 0, share("cast(0 as long)", "total", "terms")).otherwise(0).alias("p0"),
                          F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block")).toDF("lang", "source", "p0", "block")
    cells = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), blocks).alias("block"))
    pairs = cells.groupBy("lang", "block").cogroup(every.groupBy("lang", "block")).applyInArrow(
        distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    terms = terms.withColumn("rank", rank).where(F.col("rank") <= top)
    found = pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
    return found.select("lang", "source", "part", "item", "value", "rank")
