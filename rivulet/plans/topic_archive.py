"""Archiving what a consumer group has not read yet, from offset to offset.

A run plans where each topic partition starts, saves the messages from there on, and then publishes one ledger
entry with the new offsets.  The entry also names the run's folder in the archive, so data and offsets become
visible together: a run that fails before it leaves nothing that readers see, and the next run starts where the
last published one ended.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.topic_log import LOG, dedup_replays
from rivulet.plans.topic_stream import stored_offsets
from rivulet.session import read_table, table_path, work_dir
from rivulet.sources.message_log import not_read, read_log
from rivulet.streaming.runner import read_batches

TOPIC_ARCHIVE_BACKLOG_SQL = """
WITH s AS (SELECT topic, "partition", arg_max(next_offset, commit_id) AS start
           FROM offset_commits WHERE group_id = 'wc-app' GROUP BY ALL)
SELECT DISTINCT ON (m.topic, m."partition", m."offset") m.topic, m."timestamp"::DATE AS day, m."partition", m."offset",
       m."timestamp"::TIMESTAMP AS "timestamp", m.key, m.value
FROM topic_messages m LEFT JOIN s ON s.topic = m.topic AND s."partition" = m."partition"
WHERE m."offset" >= coalesce(s.start, m."offset")
"""

LEDGER = "topic string, partition int, next_offset bigint, run bigint, folder string"
ARCHIVED = "partition int, offset bigint, timestamp timestamp, key binary, value binary, topic string, day date"


@dataclass(frozen=True)
class Broker:
    """A live message broker: its address and the topics to read."""

    servers: str
    topics: tuple[str, ...]

    def options(self, starts: list[tuple[str, int, int]]) -> dict[str, str]:
        """Options of Spark's reader for a bounded read from the given (topic, partition, offset) to the end.

        Partitions that are not given start at their smallest offset.
        """
        offsets: dict[str, dict[str, int]] = {}
        for topic, partition, offset in starts:
            if topic in self.topics:
                offsets.setdefault(topic, {})[str(partition)] = offset
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": json.dumps(offsets) if offsets else "earliest",
            "endingOffsets": "latest",
        }


def next_offsets(spark: SparkSession, archive: str, commits: DataFrame, group: str) -> DataFrame:
    """(topic, partition, start): where each partition goes on, one row for each partition with a stored offset.

    The offsets that the archive published last count; before its first run, those that the group committed.
    """
    own = read_batches(spark, f"{archive}/ledger", LEDGER).groupBy("topic", "partition").agg(F.max_by("next_offset", "run").alias("own"))
    both = stored_offsets(commits, group).join(own, ["topic", "partition"], "full_outer")
    return both.select("topic", "partition", F.coalesce("own", "stored").alias("start"))


def archive_backlog(spark: SparkSession, archive: str, messages: DataFrame, starts: DataFrame) -> None:
    """Save messages by topic and day below ``archive``, then publish them with the new offsets.

    A start past the end of its partition stays as it is.
    """
    folder = uuid.uuid4().hex
    saved = dedup_replays(messages).drop("copies").withColumn("day", _utc_day("timestamp"))
    # Balances the files: small topics and days are written by one task, large ones by several.
    saved.hint("rebalance", "topic", "day").write.partitionBy("topic", "day").parquet(f"{archive}/messages/folder={folder}")
    back = read_batches(spark, f"{archive}/messages/folder={folder}", ARCHIVED)
    ends = back.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    last = read_batches(spark, f"{archive}/ledger", LEDGER).agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
    entry = starts.join(ends, ["topic", "partition"], "full_outer").select(
        "topic", "partition", F.coalesce("end", "start").alias("next_offset"),
        F.lit(last + 1).cast("bigint").alias("run"), F.lit(folder).alias("folder"),
    )
    # One file, which appears whole: from here on the run counts.
    entry.coalesce(1).write.parquet(f"{archive}/ledger/entry={folder}")


def _utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All published messages; other folders belong to runs that failed or still go on."""
    published = read_batches(spark, f"{archive}/ledger", LEDGER).select("folder").distinct().collect()  # one row a run
    saved = read_batches(spark, f"{archive}/messages", f"{ARCHIVED}, folder string")
    columns = ["topic", "day", "partition", "offset", "timestamp", "key", "value"]
    # A filter on the folder, so that the files of other runs are never opened.
    return saved.where(F.col("folder").isin([row["folder"] for row in published])).select(columns)


def topic_archive_backlog(
    spark: SparkSession, tables_dir: str, group: str = "wc-app", archive: str | None = None, broker: Broker | None = None
) -> DataFrame:
    """Archive every message that ``group`` has not read, store the new offsets, and read the archive back.

    ``archive`` is the folder of archive and ledger; a later run on it adds only what came since.  With a
    ``broker``, messages come from there (this needs Spark's connector for it), else from the table of the log.
    """
    archive = archive or work_dir(spark, "message-archive")
    planned = work_dir(spark, "archive-plan") + "/starts"
    # Written first: reading and publishing use the same starts, even if someone commits meanwhile.
    next_offsets(spark, archive, read_table(spark, tables_dir, "offset_commits"), group).write.parquet(planned)
    starts = spark.read.parquet(planned)
    if broker:
        given = [tuple(row) for row in starts.collect()]  # one row for each partition
        log = spark.read.format("kafka").options(**broker.options(given)).load()
    else:
        log = not_read(read_log(spark, table_path(tables_dir, LOG)), starts)
    archive_backlog(spark, archive, log, starts)
    return read_archive(spark, archive)
