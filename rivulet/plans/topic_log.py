"""Batch reports over the whole message log and the consumer offset commits.

Every report first reduces the log to one row per log position, because a delivery may
repeat a record (same topic, partition and offset).  Producer retries carry a new offset and
are genuine records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8, word_count, words
from rivulet.operators.lookup import attach_descriptions, lookup_last_wins
from rivulet.operators.scan import previous_max
from rivulet.session import read_table, table_path, work_dir
from rivulet.sources.message_log import POSITION, distinct_positions, read_log

LOG = "topic_messages"


def log_messages(spark: SparkSession, tables_dir: str, columns=(), topics=None) -> DataFrame:
    """Distinct log positions of the message log (replays collapsed) with the given columns."""
    return distinct_positions(read_log(spark, table_path(tables_dir, LOG), topics), columns)


def count_words(lines: DataFrame, text: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each word in ``text``, optionally per extra key columns.

    ``explode`` runs inside the scan stage and the count is partially aggregated before the
    shuffle, so a very frequent word costs one row per task, not one row per occurrence.
    """
    exploded = lines.select(*keys, F.explode(words(text)).alias("word"))
    return exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("cnt"))


def replayed_positions(spark: SparkSession, log: DataFrame) -> tuple[DataFrame, list[Column]]:
    """(replays, same): the positions that ``log`` holds more than once with their ``copies``, and how to join them to it.

    They are written as a table, whose size tells Spark whether to broadcast it.
    """
    path = f"{work_dir(spark, 'replays')}/positions"
    log.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").write.parquet(path)
    replays = spark.read.parquet(path).select(*(F.col(c).alias(f"r_{c}") for c in POSITION), "copies")
    return replays, [F.col(c).eqNullSafe(F.col(f"r_{c}")) for c in POSITION]


def words_counted_once(spark: SparkSession, log: DataFrame, keys: list[Column | str] = ()) -> DataFrame:
    """(keys, word, cnt) over every message of the log, each log position once.

    Replayed positions are found from the narrow columns.  So messages are counted where they are read, without a
    shuffle of their text: all copies of a position count, and the counts are divided by the number of copies.
    """
    replays, same = replayed_positions(spark, log)
    lines = log.join(replays, same, "left").select(*keys, "copies", decode_utf8("value").alias("line"))
    names = tuple(c for c in lines.columns if c not in ("copies", "line"))
    counts = count_words(lines, "line", (*names, "copies"))
    once = F.expr("cnt div coalesce(copies, 1)")
    return counts.groupBy(*names, "word").agg(F.sum(once).alias("cnt"))


# -- topic_word_count_total ------------------------------------------------------------

TOPIC_WORD_COUNT_TOTAL_SQL = r"""
SELECT word, count(*)::BIGINT AS cnt
FROM (
  SELECT unnest(regexp_split_to_array(decode(value), '[ \t\n\x0B\f\r]+')) AS word
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") value FROM topic_messages)
  WHERE value IS NOT NULL
)
WHERE word <> ''
GROUP BY word
"""


def topic_word_count_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over every message of the log (each log position once)."""
    return words_counted_once(spark, read_log(spark, table_path(tables_dir, LOG)))


# -- topic_words_per_message -----------------------------------------------------------

TOPIC_WORDS_PER_MESSAGE_SQL = r"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, value FROM topic_messages),
w AS (
  SELECT topic,
         coalesce(len(list_filter(regexp_split_to_array(decode(value), '[ \t\n\x0B\f\r]+'),
                                  lambda x: x <> '')), 0) AS n
  FROM m
)
SELECT topic, count(*)::BIGINT AS messages, sum(n)::BIGINT AS words,
       sum(n)::DOUBLE / count(*) AS words_per_message
FROM w GROUP BY topic
"""


def topic_words_per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, words and mean words per message for each topic."""
    log = read_log(spark, table_path(tables_dir, LOG))
    # Counted before replays are removed: copies have equal counts, and no text is shuffled.
    per_message = log.select(*POSITION, word_count(decode_utf8("value")).alias("n")).distinct()
    return per_message.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("n").cast("bigint")).alias("words"),
        (F.sum("n") / F.count(F.lit(1))).cast("double").alias("words_per_message"),
    )


# -- topic_dedup_replays ---------------------------------------------------------------

TOPIC_DEDUP_REPLAYS_SQL = r"""
SELECT topic, "partition", "offset", any_value("timestamp")::TIMESTAMP AS "timestamp",
       any_value(key) AS key, any_value(value) AS value, count(*)::BIGINT AS copies
FROM topic_messages GROUP BY topic, "partition", "offset"
"""


def dedup_replays(log: DataFrame) -> DataFrame:
    """One row per log position with its columns as stored and the number of copies.

    Copies of a position are identical rows, so grouping by every column groups by the
    position; the count is a hash aggregate, partially computed before the shuffle.
    """
    return log.groupBy("topic", "partition", "offset", "timestamp", "key", "value").agg(
        F.count(F.lit(1)).alias("copies")
    )


def clean_log(spark: SparkSession, log: DataFrame) -> DataFrame:
    """The rows of :func:`dedup_replays` for a stored log, which can be read more than once.

    Only messages whose position occurs more than once are shuffled; all others stay where they are read.
    """
    replays, same = replayed_positions(spark, log)
    repeated = dedup_replays(log.join(replays, same, "left_semi"))
    single = log.join(replays, same, "left_anti").withColumn("copies", F.lit(1).cast("long"))
    return single.select(*repeated.columns).unionByName(repeated)


def topic_dedup_replays(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a clean copy of the log without replays, then read it back as later jobs would.

    The copy is written partitioned by topic so readers of one topic prune the rest.
    """
    target = out_dir or work_dir(spark, "clean-log")
    clean = clean_log(spark, read_log(spark, table_path(tables_dir, LOG)))
    clean.write.mode("overwrite").partitionBy("topic").parquet(target)
    # With the schema given, a topic such as 007 is not read back as a number.
    back = spark.read.schema(clean.schema).parquet(target)
    return back.select("topic", "partition", "offset", "timestamp", "key", "value", "copies")


# -- late_message_report ---------------------------------------------------------------

LATE_MESSAGE_REPORT_SQL = r"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
           FROM topic_messages),
p AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM m
)
SELECT topic, "partition", count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE prev_max > "timestamp")::BIGINT AS late,
       coalesce(max(CASE WHEN prev_max > "timestamp"
                         THEN (epoch_us(prev_max) - epoch_us("timestamp")) // 1000 END), 0)::BIGINT
         AS max_lateness_ms
FROM p GROUP BY topic, "partition"
"""


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, late messages and the greatest lateness in ms."""
    log = read_log(spark, table_path(tables_dir, LOG)).select("topic", "partition", "offset", "timestamp")
    # Replayed copies are dropped inside the scan, on the same shuffle as the running maximum.
    scanned = previous_max(
        log.withColumn("ts_us", F.unix_micros("timestamp")),
        ["topic", "partition"],
        "offset",
        "ts_us",
        "prev_us",
        drop_repeats=True,
    )
    lateness = F.when(F.col("prev_us") > F.col("ts_us"), F.col("prev_us") - F.col("ts_us"))
    return scanned.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(lateness).alias("late"),
        F.coalesce(F.max(F.floor(lateness / 1000)), F.lit(0)).cast("bigint").alias("max_lateness_ms"),
    )


# -- commit_lag_report -----------------------------------------------------------------

COMMIT_LAG_REPORT_SQL = r"""
WITH c AS (SELECT DISTINCT * FROM offset_commits),
o AS (
  SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_id) AS prev
  FROM c
),
g AS (
  SELECT group_id, topic, "partition", arg_max(next_offset, commit_id) AS committed,
         count(*) FILTER (WHERE next_offset < prev)::BIGINT AS resets, count(*)::BIGINT AS commits
  FROM o GROUP BY group_id, topic, "partition"
),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_messages GROUP BY ALL)
SELECT g.group_id, g.topic, g."partition", g.committed, e.end_offset,
       CASE WHEN g.committed <= e.end_offset THEN e.end_offset - g.committed
            WHEN e.end_offset IS NULL THEN NULL ELSE 0 END::BIGINT AS lag,
       coalesce(g.committed > e.end_offset, false) AS ahead, g.resets, g.commits
FROM g LEFT JOIN e ON g.topic = e.topic AND g."partition" = e."partition"
"""


def commit_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition: last stored offset against the end of the log."""
    commits = read_table(spark, tables_dir, "offset_commits").dropDuplicates(["commit_id"])
    key = ["group_id", "topic", "partition"]
    # Commits of one group and partition are few (one per processing round), so ordering them
    # in a window per group and partition is cheap.
    ordered = commits.withColumn(
        "prev", F.lag("next_offset").over(Window.partitionBy(*key).orderBy("commit_id"))
    )
    per_group = ordered.groupBy(*key).agg(
        F.max_by("next_offset", "commit_id").alias("committed"),
        F.count(F.when(F.col("next_offset") < F.col("prev"), 1)).alias("resets"),
        F.count(F.lit(1)).alias("commits"),
    )
    ends = (
        read_log(spark, table_path(tables_dir, LOG))
        .groupBy("topic", "partition")
        .agg((F.max("offset") + 1).alias("end_offset"))
    )
    report = per_group.join(ends, ["topic", "partition"], "left")
    return report.select(
        "group_id",
        "topic",
        "partition",
        "committed",
        "end_offset",
        F.when(F.col("committed") <= F.col("end_offset"), F.col("end_offset") - F.col("committed"))
        .when(F.col("end_offset").isNotNull(), F.lit(0))
        .cast("bigint")
        .alias("lag"),
        F.coalesce(F.col("committed") > F.col("end_offset"), F.lit(False)).alias("ahead"),
        "resets",
        "commits",
    )


# -- sql_on_file -----------------------------------------------------------------------

SQL_ON_FILE_SQL = r"""
SELECT topic, count(*)::BIGINT AS row_count,
       count(DISTINCT ("partition", "offset"))::BIGINT AS distinct_offsets
FROM topic_messages GROUP BY topic
"""


def topic_counts_by_path(spark: SparkSession, path: str) -> DataFrame:
    """Group a Parquet file of the log by topic with SQL that names the file by its path."""
    quoted = path.replace("`", "``")
    return spark.sql(
        "SELECT topic, count(*) AS row_count, "
        "count(DISTINCT `partition`, `offset`) AS distinct_offsets "
        f"FROM parquet.`{quoted}` GROUP BY topic"
    )


def sql_on_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct positions per topic, queried straight from the log file."""
    return topic_counts_by_path(spark, table_path(tables_dir, LOG))


# -- topic_descriptions_join -----------------------------------------------------------

# Descriptions a caller keeps locally; one topic of the log is deliberately not listed and
# one listed topic does not occur in the log.
TOPIC_DESCRIPTIONS = [
    ("tp-text", "free text lines from devices and users"),
    ("tp-chat", "chat messages"),
    ("tp-audit", "audit trail"),
]

TOPIC_DESCRIPTIONS_JOIN_SQL = r"""
WITH m AS (SELECT topic, count(DISTINCT ("partition", "offset"))::BIGINT AS messages
           FROM topic_messages GROUP BY topic),
d(topic, description) AS (VALUES ('tp-text', 'free text lines from devices and users'),
                                 ('tp-chat', 'chat messages'), ('tp-audit', 'audit trail'))
SELECT m.topic, m.messages, d.description FROM m LEFT JOIN d ON m.topic = d.topic
"""


def topic_descriptions_join(
    spark: SparkSession, tables_dir: str, descriptions: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Messages per topic with the caller's description of the topic attached."""
    pairs = TOPIC_DESCRIPTIONS if descriptions is None else descriptions
    per_topic = log_messages(spark, tables_dir).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages")
    )
    return attach_descriptions(per_topic, "topic", pairs, "description").select(
        "topic", "messages", "description"
    )


# -- broadcast_code_lookup -------------------------------------------------------------

BROADCAST_CODE_LOOKUP_SQL = r"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") decode(key) AS key FROM topic_messages),
l AS (SELECT key, count(*)::BIGINT AS messages FROM m GROUP BY key),
c AS (SELECT code, arg_max(code_value, entry_no) AS code_value FROM code_lookup GROUP BY code)
SELECT l.key, l.messages, coalesce(c.code_value, 0)::INTEGER AS found
FROM l LEFT JOIN c ON l.key IS NOT DISTINCT FROM c.code
"""


def broadcast_code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per producer key, looked up in the code list (latest entry wins, miss is 0)."""
    per_key = (
        log_messages(spark, tables_dir, ["key"])
        .select(decode_utf8("key").alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    codes = read_table(spark, tables_dir, "code_lookup")
    return lookup_last_wins(per_key, "key", codes, "code", "code_value", "entry_no").select(
        "key", "messages", F.col("found").cast("int").alias("found")
    )


# -- topic_key_topic_counts ------------------------------------------------------------

TOPIC_KEY_TOPIC_COUNTS_SQL = r"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") decode(key) AS key, topic
           FROM topic_messages WHERE key IS NOT NULL),
k AS (SELECT key, topic, count(*)::BIGINT AS n FROM m GROUP BY key, topic)
SELECT key, map_from_entries(list({'k': topic, 'v': n} ORDER BY topic)) AS topic_counts,
       sum(n)::BIGINT AS messages
FROM k GROUP BY key
"""


def key_topic_counts(messages: DataFrame) -> DataFrame:
    """Per key, a map from topic to the number of the key's messages.

    Counted per (key, topic) first.  Each key's map has at most one entry per topic, so no group grows
    with the data.
    """
    counts = messages.groupBy("key", "topic").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("key").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("topic", "n")))).alias(
            "topic_counts"
        ),
        F.sum("n").alias("messages"),
    )


def topic_key_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer key (null keys ignored), messages per topic as a map, and their sum."""
    messages = log_messages(spark, tables_dir, ["key"]).where(F.col("key").isNotNull())
    messages = messages.select("topic", decode_utf8("key").alias("key"))
    return key_topic_counts(messages)
