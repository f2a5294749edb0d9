"""Toxicity of documents by sparse logistic regression over hashed word n-grams and skip-grams.

Features of a text are its distinct words, pairs of neighbouring words and pairs with one word
between them, each hashed into one of ``2**bits`` buckets.  The model is trained with the FTRL-proximal
method: every coordinate has its own learning rate, and an L1 penalty keeps most weights at exactly
zero.  The weights are at most ``2**bits`` floats whatever the size of the corpus, so they are
broadcast, and scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.batches import release_memory
from rivulet.llm.samples import id_remainder, labelled_sample
from rivulet.llm.words import distinct, in_blocks, mix, word_hashes
from rivulet.session import read_table


@dataclass(frozen=True)
class Ftrl:
    """Parameters of the training; ``per_class`` bounds the labelled documents learnt from."""

    bits: int = 20
    per_class: int = 6000
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0


def gram_buckets(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every word, word pair and skip pair of the texts, with repeats."""
    words, counts = word_hashes(texts)
    text = np.repeat(np.arange(len(counts)), counts)
    rows, grams = [text], [words]
    for gap in (1, 2):
        same = text[:-gap] == text[gap:]
        rows.append(text[:-gap][same])
        grams.append(mix(words[:-gap][same] * np.uint64(3) + words[gap:][same] + np.uint64(gap)))
    return np.concatenate(rows), (np.concatenate(grams) >> np.uint64(64 - bits)).astype(np.int64)


def _fit(batches: Iterator[pa.RecordBatch], p: Ftrl) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        labels = batch.column("y").to_numpy(zero_copy_only=False)
        done = 0
        for part in in_blocks(batch.column("text")):
            rows, buckets = gram_buckets(part, p.bits)
            keys = distinct(rows << p.bits | buckets)
            bounds = np.searchsorted(keys, np.arange(len(part) + 1) << p.bits)
            keys &= (1 << p.bits) - 1
            for i in range(len(part)):
                examples.append((keys[bounds[i] : bounds[i + 1]].astype(np.int32), int(labels[done + i])))
            done += len(part)
    # A fixed order, whatever order the rows came in; the last coordinate is the bias.
    examples.sort(key=lambda e: (e[1], len(e[0]), e[0].tobytes()))
    order = np.random.default_rng(7)
    # Both classes weigh the same in total, however rare one of them is.
    share = np.bincount([y for _, y in examples], minlength=2)
    weigh = len(examples) / 2 / np.maximum(share, 1)
    z, n = np.zeros((1 << p.bits) + 1), np.zeros((1 << p.bits) + 1)
    l1 = np.full(len(z), p.l1)
    l1[-1] = 0.0

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0.0)
        return -shrunk / ((p.beta + np.sqrt(n[at])) / p.alpha)

    for _ in range(p.epochs if share.all() else 0):
        for i in order.permutation(len(examples)):
            at, y = np.append(examples[i][0], len(z) - 1), examples[i][1]
            w = weights(at)
            error = weigh[y] * (1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - y)
            seen = n[at]
            z[at] += error - (np.sqrt(seen + error * error) - np.sqrt(seen)) / p.alpha * w
            n[at] = seen + error * error
    w = weights(np.arange(len(z)))
    kept = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(w[kept])], names=["bucket", "weight"])
    del examples, z, n, l1, w
    release_memory()


def train_toxicity(docs: DataFrame, labels: DataFrame, params: Ftrl = Ftrl()) -> np.ndarray:
    """Weights learnt from the labelled documents: one for each bucket, and the bias last.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  FTRL is
    a sequential method, so one task works through the sample, whose size ``params`` bounds.
    Without labelled documents of both classes all weights are zero and every score is one half.
    """
    sample = labelled_sample(docs, labels, "toxic", params.per_class).repartition(1)
    fitted = sample.mapInArrow(lambda rows: _fit(rows, params), "bucket long, weight double").toArrow()
    weights = np.zeros((1 << params.bits) + 1, np.float32)
    weights[fitted["bucket"].to_numpy()] = fitted["weight"].to_numpy()
    return weights


def toxicity_score(spark: SparkSession, text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is toxic; a null text counts as empty and scores by the bias."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        w = shared.value
        bits = (len(w) - 1).bit_length() - 1
        out = []
        for part in in_blocks(texts):
            rows, buckets = gram_buckets(part, bits)
            used = np.flatnonzero(w[buckets])
            keys = distinct(rows[used] << bits | buckets[used])
            sums = np.bincount(keys >> bits, w[keys & ((1 << bits) - 1)], minlength=len(part))
            out.append(1.0 / (1.0 + np.exp(-np.clip(sums + w[-1], -35, 35))))
        release_memory()
        return pa.array(np.concatenate(out) if out else np.empty(0))

    return score(text)


def without_toxic(
    docs: DataFrame, examples: DataFrame, labels: DataFrame, threshold: float = 0.7, params: Ftrl = Ftrl()
) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns.

    The model learns from the labelled ones of ``examples``.  Where these are not of both classes, nothing
    tells toxic documents from others, and all are kept.
    """
    weights = train_toxicity(examples, labels, params)
    if not weights.any():
        return docs
    return docs.where(toxicity_score(docs.sparkSession, F.col("text"), weights) < threshold)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without the labels of a third that is held out.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on), one row
    for each row of ``documents``.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    weights = train_toxicity(docs.where(~held_out), labels.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity_score(spark, F.col("text"), weights).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
