"""Turn raw documents into packed training sequences.

The stages run in order, each on what the one before kept: low-quality documents go, toxic documents go, one
document of each group of near duplicates stays, and the rest is tokenized and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.near_duplicates import one_of_each_group
from rivulet.llm.packing import pack_documents
from rivulet.llm.quality import without_low_quality
from rivulet.llm.toxicity import without_toxic
from rivulet.session import read_table, work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that resemble labelled good ones; examples come from the tables ``documents`` and ``labels``."""
    return without_low_quality(docs, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; examples come from the tables ``documents`` and ``labels``."""
    return without_toxic(docs, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of the documents' token pieces in sequences; the tokenizer is found by ``TOKENIZER_DIR``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every result is written and read again before the next stage."""
    docs, path = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}-{name}")
        docs = spark.read.parquet(f"{path}/{number}-{name}")
    return docs
