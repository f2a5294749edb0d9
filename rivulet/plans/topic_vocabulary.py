"""Watching the vocabulary of the message log: what is new since the last run, and all words known so far.

Every run is a stream that takes the files that have arrived since the run before, and ends.  The known words are
the state of its aggregation, kept in the checkpoint and read back from there as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8, words
from rivulet.plans.topic_log import LOG, dedup_replays
from rivulet.session import table_path, work_dir
from rivulet.sources.landing import offset_shares
from rivulet.sources.message_log import read_log
from rivulet.streaming.runner import await_done, stream_files, write_batch

TOPIC_VOCABULARY_SQL = r"""
WITH w AS (SELECT "timestamp" AS t, unnest(regexp_split_to_array(decode(value), '[ \t\n\x0B\f\r]+')) AS word
           FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages) WHERE value IS NOT NULL)
SELECT word, min(t)::TIMESTAMP AS first_seen, max(t)::TIMESTAMP AS last_seen, count(*)::BIGINT AS total
FROM w WHERE word <> '' GROUP BY word
"""

MESSAGES = "timestamp timestamp, value binary"
# What the state holds for each word, in the order of the aggregates.
KNOWN = "struct<first_seen: timestamp, last_seen: timestamp, total: bigint, first_run: int, last_run: int>"


def watch_vocabulary(spark: SparkSession, incoming: str, checkpoint: str, reports: str, run: int) -> None:
    """Take the messages that arrived in the folder ``incoming`` since the last run, and report their new words.

    Runs are numbered upwards.  A run that failed is repeated with any later number: its messages count once, and its
    report is replaced.  The report of a run has ``word`` and ``total``, below ``reports``.
    """
    lines = stream_files(spark, incoming, MESSAGES, None).select("timestamp", F.explode(words(decode_utf8("value"))).alias("word"))
    number = F.lit(run)
    known = lines.groupBy("word").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("total"),
        F.min(number).alias("first_run"), F.max(number).alias("last_run"),
    )

    def report(changed: DataFrame, batch_id: int) -> None:
        # Each changed word was seen in this run; it is new if no earlier run saw it.
        write_batch(changed.where("first_run = last_run").select("word", "total"), reports, batch_id)

    writer = known.writeStream.outputMode("update").foreachBatch(report).option("checkpointLocation", checkpoint)
    await_done(writer.trigger(availableNow=True).start())


def known_words(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The words that all runs so far have seen, from the saved state."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.word", F.col("value").cast(KNOWN).alias("k")).select("word", "k.first_seen", "k.last_seen", "k.total")


def topic_vocabulary_watch(spark: SparkSession, tables_dir: str, runs: int = 3, root: str | None = None) -> DataFrame:
    """Watch the log's vocabulary in several runs, each after a further part of every partition has arrived."""
    root = root or work_dir(spark, "vocabulary")
    clean = dedup_replays(read_log(spark, table_path(tables_dir, LOG)))
    offset_shares(clean, runs).select("share", "timestamp", "value").write.partitionBy("share").parquet(f"{root}/parts")
    parts = spark.read.schema(f"{MESSAGES}, share long").parquet(f"{root}/parts")
    for run in range(runs):
        parts.where(F.col("share") == run).drop("share").write.mode("append").parquet(f"{root}/incoming")
        watch_vocabulary(spark, f"{root}/incoming", f"{root}/checkpoint", f"{root}/reports", run)
    return known_words(spark, f"{root}/checkpoint")
