"""Landing tables as stream input files.

A stream source reads files as they land.  Landing writes a table as a sequence of Parquet
files, equally many for each span of time (:data:`TRIGGER_SECONDS` by default).  A span is a whole
number of batch intervals, so an interval never straddles two spans.  Read with ``maxFilesPerTrigger``,
every micro-batch then sees complete intervals and per-interval results need no later merge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import interval_start
from rivulet.operators.lookup import checked_broadcast
from rivulet.session import work_dir
from rivulet.sources.fs import copy_file, data_files, exists, list_dirs, stamp_in_order, version
from rivulet.streaming.runner import stream_files

# Time span of the rows that one trigger takes when a stream works through stored rows: a day.
TRIGGER_SECONDS = 24 * 3600
SPAN = "trigger_span"
READER = "reader"
# Groups that rows are dealt in when a dataset is written; small ones end up in one task.
SLICES = 1000


@dataclass(frozen=True)
class Landing:
    """Where a table was landed, how many files one trigger takes, and whether a file is a time span."""

    path: str
    files_per_batch: int = 1
    by_span: bool = True


# Landings made in this session, keyed by what was landed and how (see ``reuse_landing``).
_LANDED: dict[tuple, Landing] = {}


def reuse_landing(spark, source: str, how: tuple, make) -> Landing:
    """Land ``source`` once per session and configuration; later callers read the same files.

    A landing is reused only while the source's files are unchanged and the landed folder
    still exists, so several streaming jobs over one input share a single copy of it.
    """
    key = (spark.sparkContext.applicationId, source, version(source), how)
    landed = _LANDED.get(key)
    if landed is None or not exists(landed.path):
        landed = make()
        _LANDED[key] = landed
    return landed


def land_by_span(df: DataFrame, time: str, target: str, seconds: int = TRIGGER_SECONDS, deal: bool = True) -> Landing:
    """Land ``df`` in order of the spans of ``seconds`` of its ``time`` column, oldest first.

    One trigger takes one span, so the times of the rows alone decide what a micro-batch holds, not
    their number or the cores of the cluster.  Rows without a time come last.
    """
    span = F.unix_seconds(interval_start(time, seconds))
    return land_in_order(df.withColumn(SPAN, span), SPAN, target, deal)


def stream_landed(spark: SparkSession, landing: Landing, schema: T.StructType) -> DataFrame:
    """A landed table as a stream that takes one span (or one capped file) per trigger."""
    if not landing.by_span:
        return stream_files(spark, landing.path, schema, landing.files_per_batch)
    with_span = T.StructType([*schema.fields, T.StructField(SPAN, T.LongType())])
    return stream_files(spark, landing.path, with_span, landing.files_per_batch).drop(SPAN)


def land_by_interval(
    df: DataFrame,
    interval: Column,
    target: str,
    files: int,
    max_records_per_file: int,
    readers: int,
) -> str:
    """Write ``df`` to ``target`` in interval order, in files of at most ``max_records_per_file`` rows.

    The files are dealt to up to ``readers`` folders, each for a stream of its own, and stamped in
    interval order, so every stream takes its files oldest first.
    """
    (
        df.withColumn("__interval", interval)
        .repartitionByRange(files, "__interval")
        .withColumn(READER, F.spark_partition_id() % readers)
        .sortWithinPartitions(READER, "__interval")
        .drop("__interval")
        .write.mode("overwrite")
        .partitionBy(READER)
        .option("maxRecordsPerFile", str(int(max_records_per_file)))
        .parquet(target)
    )
    stamp_in_order(df.sparkSession, sorted(data_files(target, recursive=True), key=_task_index))
    return target


def _task_index(path: str) -> tuple[int, str]:
    """Order of a written file: its task (range partition) index, then its name."""
    name = path.rsplit("/", 1)[-1]
    parts = name.split("-")
    index = int(parts[1]) if len(parts) > 1 and parts[1].isdigit() else 0
    return index, name


def land_in_order(df: DataFrame, key: str, target: str, deal: bool = True) -> Landing:
    """Write the rows of each distinct ``key`` to a ``key=value`` folder, stamped in key order.

    Used when a stream must receive each keyed dataset as its own batch, in order.  Rows are dealt to tasks by
    their content, so a dataset with most of the rows is written and read by many tasks.  Without ``deal`` they are
    written by the tasks that read them, which spares a large table of many files a shuffle.  Folders with fewer files
    than others are filled up with empty ones: a trigger that takes that many files takes exactly one dataset.
    """
    dealt = df.repartition(F.pmod(F.xxhash64(*df.columns), F.lit(SLICES))) if deal else df
    dealt.write.mode("overwrite").partitionBy(key).parquet(target)
    folders = sorted(
        (_key_value(name), path) for name, path in list_dirs(target) if name.startswith(f"{key}=")
    )
    files = {folder: sorted(data_files(folder)) for _, folder in folders}
    most = max(map(len, files.values()), default=1)
    if any(len(own) < most for own in files.values()):
        df.drop(key).limit(0).coalesce(1).write.parquet(f"{target}/_empty")
        empty = next(file for file in data_files(f"{target}/_empty"))
        for folder, own in files.items():
            for i in range(len(own), most):
                own.append(f"{folder}/part-empty-{i}.parquet")
                copy_file(empty, own[-1])
    stamp_in_order(df.sparkSession, [file for own in files.values() for file in own])
    return Landing(target, most)


def offset_shares(df: DataFrame, shares: int) -> DataFrame:
    """Log messages with a ``share`` from 0 to ``shares - 1``: equal parts of the offsets of every topic partition."""
    path = work_dir(df.sparkSession, "offset-bounds") + "/rows"
    # As a table, the bounds have a known size and are sent to the messages, which need no shuffle then.
    df.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).write.parquet(path)
    bounds = df.sparkSession.read.parquet(path)
    share = F.floor((F.col("offset") - F.col("lo")) * shares / (F.col("hi") - F.col("lo") + 1))
    return df.join(checked_broadcast(bounds), ["topic", "partition"]).withColumn("share", share).drop("lo", "hi")


def land_by_offset(df: DataFrame, target: str, triggers: int, deal: bool = True) -> Landing:
    """Land log messages so that each of ``triggers`` micro-batches continues every topic partition by an equal
    share of its offsets."""
    return land_in_order(offset_shares(df, triggers).withColumnRenamed("share", SPAN), SPAN, target, deal)


def _key_value(folder_name: str):
    value = folder_name.split("=", 1)[1]
    try:
        return (0, int(value), value)
    except ValueError:
        return (1, 0, value)
