"""Quality of documents by the votes of their nearest labelled neighbours.

A text becomes the frequencies of its byte pairs and of words repeated within a few words, hashed
into a fixed number of buckets.  A singular value decomposition of the labelled sample gives the
latent axes; every text is projected onto them and compared by cosine with *all* labelled vectors, in
dense blocks.  The nearest of them vote with their labels, weighted by similarity.  Axes and labelled
vectors have a fixed size bound, so they are broadcast and scoring needs no shuffle.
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
from rivulet.llm.words import in_blocks, mix, utf8_buffer, word_hashes
from rivulet.session import read_table

BUCKETS = 2048
# Buckets kept for words that equal the word 1, 2, ... places before.
REPEATS = 4
# Bytes and texts that are turned into term frequencies at once.
PIECE_BYTES, TOGETHER = 1 << 20, 1024

_PAIR = (mix(np.arange(1 << 16, dtype=np.uint64) + np.uint64(1)) % np.uint64(BUCKETS - REPEATS)).astype(np.int64)


@dataclass(frozen=True)
class Neighbours:
    """Parameters: labelled documents of each class, latent axes, and voters for each text."""

    per_class: int = 2000
    axes: int = 48
    voters: int = 15


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    voters: int


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Square roots of the relative term frequencies of each text; rows of empty texts are zero."""
    data, at = utf8_buffer(texts)
    counts = np.zeros((len(at) - 1, BUCKETS), np.float32)
    for i in range(0, max(len(data) - 1, 0), PIECE_BYTES):
        piece = data[i : i + PIECE_BYTES + 1].astype(np.int64)
        text = np.searchsorted(at, np.arange(i, i + len(piece)), "right") - 1 if len(at) > 2 else np.zeros(len(piece), int)
        same = text[:-1] == text[1:]
        code = _PAIR[piece[:-1] << 8 | piece[1:]][same]
        counts += np.bincount(text[:-1][same] * BUCKETS + code, minlength=counts.size).reshape(counts.shape)
    counts /= np.maximum(counts.sum(1, keepdims=True), 1)
    words, n = word_hashes(texts)
    text = np.repeat(np.arange(len(n)), n)
    for gap in range(1, REPEATS + 1):
        again = text[:-gap][(words[:-gap] == words[gap:]) & (text[:-gap] == text[gap:])]
        counts[:, BUCKETS - gap] = np.bincount(again, minlength=len(n)) / np.maximum(n, 1)
    return np.sqrt(counts)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for part in in_blocks(batch.column("text"), PIECE_BYTES, TOGETHER):
            rows = [x.tobytes() for x in term_vectors(part)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("y").slice(done, len(part))], names=["terms", "y"])
            done += len(part)
    release_memory()


def train_quality(docs: DataFrame, labels: DataFrame, params: Neighbours = Neighbours()) -> QualityModel:
    """Latent axes and labelled vectors from at most ``2 * per_class`` labelled documents.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (0 or 1).
    """
    sample = labelled_sample(docs, labels, "quality", params.per_class)
    found = sample.mapInArrow(_terms, "terms binary, y int").toArrow()
    order = sorted(range(len(found)), key=lambda i: (found["y"][i].as_py(), found["terms"][i].as_py()))
    terms = np.frombuffer(b"".join(found["terms"][i].as_py() for i in order), np.float32).reshape(-1, BUCKETS)
    y = found["y"].to_numpy()[order].astype(np.float32)
    centre = terms.mean(0) if len(terms) else np.zeros(BUCKETS, np.float32)
    moved = terms - centre
    _, vectors = np.linalg.eigh((moved.T @ moved).astype(np.float64))
    axes = np.ascontiguousarray(vectors[:, : -params.axes - 1 : -1], np.float32)
    return QualityModel(centre, axes, _unit(moved @ axes), y, params.voters)


def vote(terms: np.ndarray, model: QualityModel, rows: int = 256) -> np.ndarray:
    """Share of label 1 among the most similar labelled vectors, weighted by similarity."""
    out = np.full(len(terms), 0.5)
    if not len(model.vectors):
        return out
    latent = _unit((terms - model.centre) @ model.axes)
    k = min(model.voters, len(model.vectors))
    for i in range(0, len(terms), rows):
        cosine = latent[i : i + rows] @ model.vectors.T
        near = np.argpartition(cosine, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6).astype(np.float64) ** 4
        out[i : i + rows] = (weight * model.labels[near]).sum(1) / weight.sum(1)
    return np.clip(out, 0.0, 1.0)


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """Likelihood that a text has label 1; a null text counts as empty and is compared like any other."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [vote(term_vectors(part), shared.value) for part in in_blocks(texts, PIECE_BYTES, TOGETHER)]
        release_memory()
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return score(text)


def without_low_quality(
    docs: DataFrame, examples: DataFrame, labels: DataFrame, threshold: float = 0.7, params: Neighbours = Neighbours()
) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns.

    The model learns from the labelled ones of ``examples``.  Where these are not of both classes, nothing
    tells good documents from others, and all are kept.
    """
    model = train_quality(examples, labels, params)
    if len(np.unique(model.labels)) < 2:
        return docs
    return docs.where(quality_score(docs.sparkSession, F.col("text"), model) >= threshold)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt without the labels of a quarter that is held out.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on), one row
    for each row of ``documents``.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = train_quality(docs.where(~held_out), labels.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(spark, F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
