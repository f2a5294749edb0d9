"""The message log: records as a message-log consumer receives them.

A log record has a producer ``key`` and ``value`` (bytes), the ``topic``, ``partition`` and
``offset`` that locate it in the log, and the producer ``timestamp``.  A delivery may hand the
same record over more than once (a *replay*: same topic, partition and offset); jobs count a
log position once.  A producer *retry* writes the same key and value again under a new offset
and is a new record.

The log arrives here as Parquet files with the fixed schema below.  Batch jobs read it with
:func:`read_log`; streaming jobs subscribe with :func:`read_log_stream`, which is the built-in
file stream source, so offsets of processed files live in the query checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import decode_utf8
from rivulet.operators.lookup import checked_broadcast

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

POSITION = ["topic", "partition", "offset"]
# Partitions whose start offsets are written into the filter of a scan; those of more are joined.
MOST_BOUNDS = 200


def _subscribe(df: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    if topics is None:
        return df
    names = sorted(set(topics))
    # An IN list on a plain column is pushed into the Parquet scan as a row-group filter.
    return df.where(F.col("topic").isin(names))


def read_log(spark: SparkSession, path: str, topics: Iterable[str] | None = None) -> DataFrame:
    """The log as a table, optionally restricted to a set of subscribed topics."""
    return _subscribe(spark.read.schema(LOG_SCHEMA).parquet(path), topics)


def read_log_stream(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The log as a stream with its fixed schema; each trigger takes the newly landed files."""
    reader = spark.readStream.schema(LOG_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return _subscribe(reader.load(path), topics)


def not_read(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages from the start offset of their partition on; partitions without one are read whole.

    One bound for each partition goes into the scan, where it skips row groups of messages that were read before.
    """
    bounds = starts.collect()  # one row for each partition, as a consumer of the log holds them
    if len(bounds) > MOST_BOUNDS:
        joined = log.join(checked_broadcast(starts), ["topic", "partition"], "left")
        return joined.where(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).drop("start")
    read = [(F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"]) & (F.col("offset") < r["start"]) for r in bounds]
    return log.where(~reduce(or_, read, F.lit(False)))


def distinct_positions(log: DataFrame, columns: Iterable[Column | str] = ()) -> DataFrame:
    """One row per log position (topic, partition, offset) with the requested columns.

    Replays are identical rows, so de-duplicating the position together with any of its
    columns is the same as de-duplicating the position alone.  Written as ``distinct`` it
    plans as a hash aggregate that drops local copies before the shuffle, instead of the
    sort-based aggregate that keeping the "first" binary value would need.
    """
    wanted = [c for c in columns if not isinstance(c, str) or c not in POSITION]
    return log.select(*POSITION, *wanted).distinct()


def decoded(log: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text next to the log position and time."""
    return log.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )
