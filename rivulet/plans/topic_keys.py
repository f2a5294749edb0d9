"""Batch reports over the message log by producer key, and by word and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8
from rivulet.plans.topic_log import LOG, log_messages, words_counted_once
from rivulet.session import table_path, work_dir
from rivulet.sources.fs import exists, list_dirs
from rivulet.sources.message_log import read_log

# -- topic_key_sessions ----------------------------------------------------------------

TOPIC_KEY_SESSIONS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, decode(key) AS key, "timestamp" AS t
           FROM topic_messages WHERE key IS NOT NULL),
s AS (SELECT *, t - lag(t) OVER (PARTITION BY key ORDER BY t) > INTERVAL 30 MINUTE AS opens FROM m),
n AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY key ORDER BY t) AS session FROM s)
SELECT key, min(t)::TIMESTAMP AS session_start, max(t)::TIMESTAMP AS session_end, count(*)::BIGINT AS messages,
       count(DISTINCT topic)::BIGINT AS topics
FROM n GROUP BY key, session
"""


def key_sessions(messages: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of activity of each ``key``: messages with at most ``gap_seconds`` between neighbours.

    Messages in one span as long as the gap always share a session, so each key is first reduced to one row for each
    span, where the messages are read.  A busy key thus costs as many rows as there are spans, and sessions are
    joined across the borders of spans.
    """
    gap = gap_seconds * 1_000_000
    us = F.unix_micros("timestamp")
    spans = messages.where(F.col("key").isNotNull()).groupBy("key", F.floor(us / gap).alias("span")).agg(
        F.min(us).alias("first"), F.max(us).alias("last"), F.count(F.lit(1)).alias("n"), F.collect_set("topic").alias("topics")
    )
    order = Window.partitionBy("key").orderBy("span")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True)).cast("int")
    numbered = spans.withColumn("opens", opens).withColumn("session", F.sum("opens").over(order))
    return numbered.groupBy("key", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"),
        F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("n").alias("messages"),
        F.size(F.array_distinct(F.flatten(F.collect_list("topics")))).cast("bigint").alias("topics"),
    ).drop("session")


def topic_key_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each producer key over all topics, parted by silence of more than ``gap_seconds``."""
    return key_sessions(log_messages(spark, tables_dir, [decode_utf8("key").alias("key"), "timestamp"]), gap_seconds)


# -- topic_log_compaction --------------------------------------------------------------

TOPIC_LOG_COMPACTION_SQL = """
SELECT topic, "partition", key, "offset", "timestamp"::TIMESTAMP AS "timestamp", value
FROM (SELECT DISTINCT ON (topic, "partition", key) * FROM topic_messages WHERE key IS NOT NULL
      ORDER BY topic, "partition", key, "offset" DESC)
WHERE value IS NOT NULL
"""

COMPACTED = ["topic", "partition", "key", "offset", "timestamp", "value"]


def latest_per_key(log: DataFrame) -> DataFrame:
    """The message with the greatest offset for each key of a topic partition, tombstones included."""
    # A partial aggregate: a busy key leaves one row per task before the shuffle.
    newest = F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("m")
    return log.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key").agg(newest).select("topic", "partition", "key", "m.*")


def merge_compacted(spark: SparkSession, table: str, log: DataFrame) -> None:
    """Merge messages into the compacted table in the folder ``table``, as a new version of it.

    Tombstones stay in the table, hidden from readers: without them, an old message that is delivered again would
    bring a deleted key back.  A version counts from the moment it is complete.
    """
    version = _last_version(table)
    if version:
        log = spark.read.schema(log.select(COMPACTED).schema).parquet(f"{table}/version={version}").unionByName(log.select(COMPACTED))
    latest_per_key(log).write.mode("overwrite").parquet(f"{table}/version={version + 1}")


def _last_version(table: str) -> int:
    return max((int(name.removeprefix("version=")) for name, path in list_dirs(table) if exists(f"{path}/_SUCCESS")), default=0)


def read_compacted(spark: SparkSession, table: str) -> DataFrame:
    """The latest value of every key that is not deleted."""
    return spark.read.parquet(f"{table}/version={_last_version(table)}").where(F.col("value").isNotNull())


def topic_log_compaction(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Write the log reduced to the latest value of each key in its topic partition, and read it back.

    With ``table``, the folder of an earlier run, the log is merged into what it holds.
    """
    table = table or work_dir(spark, "compacted-log")
    merge_compacted(spark, table, read_log(spark, table_path(tables_dir, LOG)))
    return read_compacted(spark, table)


# -- topic_trending_words --------------------------------------------------------------

TOPIC_TRENDING_WORDS_SQL = r"""
WITH w AS (SELECT topic, date_trunc('hour', "timestamp") AS h,
                  unnest(regexp_split_to_array(decode(value), '[ \t\n\x0B\f\r]+')) AS word
           FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages) WHERE value IS NOT NULL),
c AS (SELECT topic, h, word, count(*)::BIGINT AS cnt FROM w WHERE word <> '' GROUP BY ALL),
r AS (SELECT c.*, coalesce(p.cnt, 0)::BIGINT AS previous
      FROM c LEFT JOIN c p ON p.topic = c.topic AND p.word = c.word AND p.h = c.h - INTERVAL 1 HOUR)
SELECT topic, h::TIMESTAMP AS hour_start, place::INTEGER AS place, word, cnt, previous
FROM (SELECT *, row_number() OVER (PARTITION BY topic, h ORDER BY cnt - previous DESC, word) AS place FROM r WHERE cnt > previous)
WHERE place <= 10
"""


def trending(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each ``topic`` and ``hour`` (a number) whose ``cnt`` rose most over the hour before."""
    earlier = Window.partitionBy("topic", "word").orderBy("hour")
    # The row before may lie several hours back, and then the word had no occurrence one hour before.
    follows = F.lag("hour").over(earlier) == F.col("hour") - 1
    risen = counts.withColumn("previous", F.when(follows, F.lag("cnt").over(earlier)).otherwise(0)).where(F.col("cnt") > F.col("previous"))
    # Spark keeps only the first k of each task before it shuffles, so a busy topic sends few rows.
    order = Window.partitionBy("topic", "hour").orderBy(F.desc(F.col("cnt") - F.col("previous")), "word")
    return risen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def topic_trending_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each topic and hour whose count rose most over the hour before."""
    hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")
    counts = words_counted_once(spark, read_log(spark, table_path(tables_dir, LOG)), ["topic", hour])
    return trending(counts, k).select("topic", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "place", "word", "cnt", "previous")


# -- topic_active_producers ------------------------------------------------------------

# Exact numbers; the job estimates them.
TOPIC_ACTIVE_PRODUCERS_EXACT_SQL = """
WITH m AS (SELECT topic, key, date_trunc('hour', "timestamp") AS h FROM topic_messages WHERE key IS NOT NULL),
s AS (SELECT topic, 'hour' AS span, h AS starts_at, key FROM m UNION ALL
      SELECT topic, 'day', date_trunc('day', h), key FROM m UNION ALL
      SELECT topic, 'all', min(h) OVER (PARTITION BY topic), key FROM m)
SELECT topic, span, starts_at::TIMESTAMP AS starts_at, count(DISTINCT key)::BIGINT AS producers FROM s GROUP BY ALL
"""

# Base-2 logarithm of the registers of a summary: at most about 16 KB, and a standard error of 0.8 %.
SUMMARY_SIZE = 14


def producer_summaries(log: DataFrame) -> DataFrame:
    """One mergeable summary of the different keys of each topic and ``hour`` (hours since the epoch)."""
    # Summaries leave out empty values, but an empty key is a key like any other.
    key = F.concat(F.lit(b"k"), F.col("key"))
    hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")
    return log.where(F.col("key").isNotNull()).groupBy("topic", hour).agg(F.hll_sketch_agg(key, F.lit(SUMMARY_SIZE)).alias("keys"))


def add_to_summaries(spark: SparkSession, table: str, log: DataFrame) -> None:
    """Merge the producers of ``log`` into the summaries in the folder ``table``, as a new version of it.

    Messages that the summaries already know change nothing.
    """
    version, found = _last_version(table), producer_summaries(log)
    if version:
        earlier = spark.read.schema(found.schema).parquet(f"{table}/version={version}")
        found = earlier.unionByName(found).groupBy("topic", "hour").agg(F.hll_union_agg("keys").alias("keys"))
    found.write.mode("overwrite").parquet(f"{table}/version={version + 1}")


def topic_active_producers(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Estimated number of different producers of each topic per hour, per UTC day and in the whole log.

    Only the summaries of hours are computed from messages; longer spans merge these.  With ``table``, the folder of
    an earlier run, the messages are added to what it holds.
    """
    table = table or work_dir(spark, "active-producers")
    add_to_summaries(spark, table, read_log(spark, table_path(tables_dir, LOG)))
    hours = spark.read.parquet(f"{table}/version={_last_version(table)}")
    spans = {"hour": F.col("hour"), "day": F.floor(F.col("hour") / 24) * 24, "all": F.lit(0)}
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("span"), start.cast("long").alias("start")) for name, start in spans.items())))
    merged = hours.select("topic", "hour", "keys", each.alias("s")).groupBy("topic", "s.span", "s.start").agg(
        F.min("hour").alias("first"), F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("producers")
    )
    start = F.when(F.col("span") == "all", F.col("first")).otherwise(F.col("start"))
    return merged.select("topic", "span", F.timestamp_seconds(start * 3600).alias("starts_at"), "producers")
