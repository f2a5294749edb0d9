"""Reusing computed results: cache, reliable checkpoints, and exact side totals.

``persist`` keeps a result in executor memory (spilling to disk) from its first action on;
``checkpoint`` writes it to the cluster's reliable checkpoint folder and cuts the lineage,
so the result survives lost executors and is never recomputed -- which matters when it holds
values that would differ on recomputation, such as processing-time stamps.  Caching first
means the checkpoint write reads the cached blocks instead of computing the plan again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root


def processing_time_ms() -> Column:
    """Wall-clock time of the running query in epoch milliseconds (one value per query)."""
    return F.unix_millis(F.current_timestamp())


def cache_then_checkpoint(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Cache ``df``, checkpoint it to reliable storage, release the cache, return the checkpoint.

    The returned frame reads the checkpoint files; its plan no longer contains the source.
    """
    checkpoint_root(df.sparkSession)  # sets the folder
    cached = df.persist(level)
    stored = cached.checkpoint(eager=True)
    cached.unpersist(blocking=True)
    return stored
