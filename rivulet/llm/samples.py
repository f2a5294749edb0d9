"""Splits of documents by id, and bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(key: Column, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``; a null id counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(text, y) of at most ``per_class`` documents of each label 0 and 1.

    The sample is chosen among the ids of ``labels`` by hash, so it is the same in every run, and
    only then joined with the documents; its size bound makes the broadcast safe.  Ids labelled both
    ways are left out.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("y"), F.max(label).alias("__max"))
        .where("y = __max")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "y")
    )
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.where("y = 0").orderBy(*order).limit(per_class).unionAll(
        known.where("y = 1").orderBy(*order).limit(per_class)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "y")
