"""Scoring embeddings against one reference vector sent to every worker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.lookup import dot_with
from rivulet.session import read_table

BROADCAST_VECTOR_SCORES_SQL = """
WITH r AS (SELECT embedding AS ref FROM embeddings ORDER BY vec_id LIMIT 1)
SELECT vec_id,
       CASE WHEN embedding IS NULL OR ref IS NULL THEN NULL
            WHEN least(len(embedding), len(ref)) = 0 THEN 0.0
            ELSE list_sum(list_transform(range(1, least(len(embedding), len(ref)) + 1),
                 lambda i: embedding[i]::DOUBLE * ref[i]::DOUBLE)) END AS score
FROM embeddings, r
"""


def score_against(vectors: DataFrame, reference: DataFrame, column: str = "embedding") -> DataFrame:
    """Dot product of every vector with the single reference vector.

    ``reference`` holds exactly one row, so broadcasting it is bounded by construction:
    every executor receives the vector once and every task scores its rows locally.
    """
    ref = F.broadcast(reference.select(F.lit(1).alias("__one"), F.col(column).alias("__ref")).limit(1))
    keyed = vectors.withColumn("__one", F.lit(1))
    return keyed.join(ref, "__one").select("vec_id", dot_with(F.col(column), F.col("__ref")).alias("score"))


def broadcast_vector_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each embedding against the embedding with the smallest vec_id."""
    emb = read_table(spark, tables_dir, "embeddings")
    reference = emb.orderBy("vec_id").limit(1)
    return score_against(emb.select("vec_id", "embedding"), reference)
