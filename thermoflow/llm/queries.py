"""The text operators over a folder of tables, as functions of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm import (
    byte_bpe, decontamination, languages, licenses, near_duplicates, personal_data, shards, source_divergence, token_store, toxicity,
    url_reputation,
)
from thermoflow.llm.samples import labelled_sample
from thermoflow.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Documents that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a grammar learned from four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    known = labels.where(~_held_out(5, 0)).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.learn(labelled_sample(docs, known, toxicity.SAMPLE))
    scored = docs.select("doc_id", _held_out(5, 0).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    both = F.concat("phrases", "notices")
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.get("phrases", F.lit(0))["start"].alias("first_word"),
        F.get("phrases", F.size("phrases") - 1)["start"].alias("last_word"), labels("phrases").alias("base_labels"),
        labels(both).alias("labels"), F.coalesce(F.array_max(F.transform(both, lambda s: s["share"])), F.lit(0.0)).alias("score"))


#: Which part of the web to keep, host and path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep every page, by rules and else by its host's reputation.

    A page's outcome is that of the labelled documents that begin with its
    heading: bad if their quality is 0 or they are toxic.
    """
    pages, heading = _table(spark, folder, "pages"), F.regexp_extract("html", "<h1>([^<]{20,})</h1>", 1)
    labels = _table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    docs = _table(spark, folder, "documents").select("doc_id", F.trim(F.substring("text", 1, 60)).alias("heading"))
    known = docs.join(labels.where("bad IS NOT NULL"), "doc_id").groupBy("heading").agg(F.avg("bad").alias("bad"))
    shown = pages.select(url_reputation.host("url").alias("host"), F.trim(heading).alias("heading")).where("heading != ''")
    outcomes = shown.groupBy("host", "heading").agg(F.count("*").alias("n")).join(known, "heading").select(
        "host", (F.col("bad") * F.col("n")).alias("bad"), "n")
    return url_reputation.judge_urls(pages, outcomes, URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, by a model learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    known = docs.where(~_held_out(4, 2)).select("doc_id", F.col("lang").alias("label"))
    model = languages.learn(labelled_sample(docs, known, languages.SAMPLE))
    found = languages.language_spans(docs, model).withColumn("main", languages.main_language("spans"))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), F.col("main.lang").alias("lang_pred"), F.col("main.share").alias("score"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data, and of which kind."""
    found = _table(spark, folder, "documents").select("doc_id", personal_data.personal_spans("text").alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    certain = F.filter("found", lambda s: s["kind"].isin(*personal_data.CERTAIN))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in personal_data.CERTAIN]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents say nearly the same, and which one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.encode(_table(spark, folder, "documents"), ranks, decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_store_digest(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to a token store, read it, and give each one's place, size and checksum."""
    path = work_folder(spark, "tokens")
    token_store.write_store(_table(spark, folder, "documents"), path,
                            f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return token_store.read_store(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items whose text stands in a document, with the share of it that does."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


#: Shards that documents are dealt out to at first, and after they have grown.
FEW_SHARDS, SHARDS = 12, 16


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document stands after a store of 12 shards has grown to 16 of equal size."""
    path = work_folder(spark, "shards")
    shards.write_shards(_table(spark, folder, "documents"), path, FEW_SHARDS)
    shards.reshard(spark, path, SHARDS)
    checksum = F.crc32(F.coalesce("doc.text", F.lit("")).cast("binary"))
    return shards.read_shards(spark, path).select(
        "doc.doc_id", "size", checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one apart."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))
