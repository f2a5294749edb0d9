"""Batch jobs over queued number datasets (row_id, batch_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import read_table, work_dir
from rivulet.sources.landing import land_in_order
from rivulet.streaming.runner import await_done, read_batches, run_foreach_batch, stream_files, write_batch

QUEUE = "queue_numbers"


def queue_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, QUEUE)


# -- queue_value_successor -------------------------------------------------------------

QUEUE_VALUE_SUCCESSOR_SQL = "SELECT row_id, value, value::BIGINT + 1 AS next_value FROM queue_numbers"


def queue_value_successor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each number paired with its successor, computed in 64 bits so the largest int does not wrap."""
    q = queue_numbers(spark, tables_dir)
    return q.select("row_id", "value", (F.col("value").cast("bigint") + 1).alias("next_value"))


# -- queue_batch_arrays ----------------------------------------------------------------

QUEUE_BATCH_ARRAYS_SQL = """
SELECT batch_no,
       coalesce(list_sort(list(value) FILTER (WHERE value IS NOT NULL)), []::INTEGER[]) AS batch_values,
       min(value) AS first_value,
       coalesce(sum(value), 0)::BIGINT AS total
FROM queue_numbers GROUP BY batch_no
"""


def sorted_values_per_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, sorted array of the group's non-null values with repeats).

    Values are first counted per (group, value), so what is shuffled and gathered is one
    row per distinct value, not one per input row; the array is then expanded from the
    sorted (value, count) pairs.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    pairs = counted.groupBy(group).agg(F.array_sort(F.collect_list(F.struct(value, "n"))).alias("pairs"))
    expanded = F.flatten(F.transform("pairs", lambda p: F.array_repeat(p[value], p["n"].cast("int"))))
    return pairs.select(group, expanded.alias("values"))


def queue_batch_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: its numbers as a sorted array, the first element and the sum of the array."""
    q = queue_numbers(spark, tables_dir)
    batches = q.select("batch_no").distinct()
    arrays = sorted_values_per_group(q, "batch_no", "value")
    joined = batches.join(arrays, "batch_no", "left").withColumn(
        "values", F.coalesce("values", F.array().cast("array<int>"))
    )
    return joined.select(
        "batch_no",
        F.col("values").alias("batch_values"),
        F.get("values", 0).alias("first_value"),
        F.aggregate("values", F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint")).alias("total"),
    )


# -- queue_value_count_per_batch -------------------------------------------------------

QUEUE_VALUE_COUNT_PER_BATCH_SQL = """
SELECT batch_no, value, count(*)::BIGINT AS cnt FROM queue_numbers GROUP BY batch_no, value
"""

QUEUE_SCHEMA = "row_id bigint, batch_no int, value int"


def queue_value_count_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the queued datasets as a stream, one dataset per micro-batch in batch order,
    and count each value within its batch only."""
    root = work_dir(spark, "queue-replay")
    queue = land_in_order(queue_numbers(spark, tables_dir), "batch_no", f"{root}/queue")
    out = f"{root}/out"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("batch_no", "value").agg(F.count(F.lit(1)).alias("cnt")), out, batch_id)

    stream = stream_files(spark, queue.path, QUEUE_SCHEMA, queue.files_per_batch)
    await_done(run_foreach_batch(stream, handle, f"{root}/checkpoint"))
    return read_batches(spark, out, "batch_no int, value int, cnt bigint")
