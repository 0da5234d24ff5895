"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(text, label)`` of at most ``rows`` documents that ``labels(key, label)`` covers.

    Rows are taken in the order of a hash of their key, so the same tables
    give the same sample.  Null texts and labels are left out.
    """
    known = labels.select(key, "label").where(F.col(key).isNotNull() & F.col("label").isNotNull())
    # At most ``rows`` keys and labels, whatever the size of the tables.
    chosen = F.broadcast(known.orderBy(F.xxhash64(key), "label").limit(rows))
    return docs.select(key, F.col(text).alias("text")).where(F.col(text).isNotNull()).join(chosen, key).select("text", "label")
