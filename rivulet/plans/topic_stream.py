"""Streaming jobs over the message log.

The stream reads the *clean* log: the log reduced to one row per position by the same
replay removal as ``topic_dedup_replays`` (producer retries kept), landed in order of spans of
the message timestamp.  Copies are collapsed before landing, so no streaming state is
needed to drop them later; and because a span is a whole number of 3-second batches, each
micro-batch holds complete batches, so per-batch results are final when their micro-batch ends.

A message's batch is its producer timestamp floored to 3 seconds since the epoch; late
messages count in the batch of their own timestamp.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.functions.text import decode_utf8, interval_start, word_count, words
from rivulet.operators.lookup import lookup_last_wins
from rivulet.plans.topic_log import LOG, TOPIC_KEY_TOPIC_COUNTS_SQL, clean_log
from rivulet.session import read_table, table_path, work_dir
from rivulet.sources.fs import list_dirs
from rivulet.sources.landing import (
    TRIGGER_SECONDS,
    Landing,
    land_by_interval,
    land_by_offset,
    land_by_span,
    reuse_landing,
    stream_landed,
)
from rivulet.sources.message_log import not_read, read_log
from rivulet.streaming.control import run_in_steps
from rivulet.streaming.runner import (
    BatchSizes,
    await_done,
    read_batches,
    run_foreach_batch,
    write_batch,
)

BATCH_SECONDS = 3
# Streams that share a log whose micro-batches are capped; most of the time of a small micro-batch is spent waiting.
CAPPED_READERS = 8
CLEAN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("copies", T.LongType()),
    ]
)
WORD_COUNT_SCHEMA = "batch_start timestamp, word string, cnt bigint"


def read_by_few(log: DataFrame) -> bool:
    """Whether much fewer tasks read the log than there are cores: it is small, and its rows are worth dealing anew."""
    return 2 * log.rdd.getNumPartitions() < log.sparkSession.sparkContext.defaultParallelism


def land_clean_log(
    spark: SparkSession, tables_dir: str, trigger_seconds: int = TRIGGER_SECONDS, max_records_per_file: int | None = None
) -> Landing:
    """The log without replays as stream input, ``trigger_seconds`` of messages per trigger.

    The span is a multiple of 3 seconds, so every trigger takes whole batches.  With
    ``max_records_per_file`` a trigger takes one file of at most that many records instead.  The clean
    log is landed once per session and shape, and shared by every stream that reads it.
    """
    source = table_path(tables_dir, LOG)

    def land() -> Landing:
        log = read_log(spark, source)
        clean, target = clean_log(spark, log), work_dir(spark, "clean-log-landed")
        if not max_records_per_file:
            return land_by_span(clean, "timestamp", target, trigger_seconds, read_by_few(log))
        # Several full files for each task, so that few files are left partly filled.
        tasks = log.count() // (8 * max_records_per_file) + 1
        land_by_interval(clean, interval_start("timestamp", BATCH_SECONDS), target, tasks, max_records_per_file, CAPPED_READERS)
        return Landing(target, 1, by_span=False)

    return reuse_landing(spark, source, ("clean-log", trigger_seconds, max_records_per_file), land)


def subscribe(
    spark: SparkSession,
    landed: Landing,
    topics: Iterable[str] | None = None,
) -> DataFrame:
    """The clean log as a stream of the subscribed topics, key and value still as bytes."""
    stream = stream_landed(spark, landed, CLEAN_LOG_SCHEMA)
    if topics is not None:
        stream = stream.where(F.col("topic").isin(sorted(set(topics))))
    return stream


def decode(stream: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text, with the log position, the time and the batch start."""
    return stream.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        interval_start("timestamp", BATCH_SECONDS).alias("batch_start"),
    )


def _run(spark, tables_dir, name, handler_factory, topics=None, transform=None, trigger_seconds=TRIGGER_SECONDS, **kwargs) -> str:
    root = work_dir(spark, name)
    out = f"{root}/out"
    stream = decode(subscribe(spark, land_clean_log(spark, tables_dir, trigger_seconds), topics))
    if transform is not None:
        stream = transform(stream)
    await_done(run_foreach_batch(stream, handler_factory(out, **kwargs), f"{root}/checkpoint"))
    return out


def batch_word_counts(batch: DataFrame) -> DataFrame:
    exploded = batch.select("batch_start", F.explode(words("value")).alias("word"))
    return exploded.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("cnt"))


# -- topic_word_count_per_batch --------------------------------------------------------

TOPIC_WORD_COUNT_PER_BATCH_SQL = r"""
SELECT to_timestamp(floor(epoch_us("timestamp") / 3000000) * 3)::TIMESTAMP AS batch_start, word,
       count(*)::BIGINT AS cnt
FROM (SELECT "timestamp", unnest(regexp_split_to_array(decode(value), '[ \t\n\x0B\f\r]+')) AS word
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
      WHERE value IS NOT NULL)
WHERE word <> '' GROUP BY ALL
"""


def word_count_handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_word_counts(batch), out, batch_id)

    return handle


def topic_word_count_per_batch(spark: SparkSession, tables_dir: str, trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """Word counts of every 3-second batch of the topic stream, each batch on its own."""
    out = _run(spark, tables_dir, "topic-wc", word_count_handler, trigger_seconds=trigger_seconds)
    return read_batches(spark, out, WORD_COUNT_SCHEMA)


# -- topic_word_count_resumable --------------------------------------------------------

TOPIC_WORD_COUNT_RESUMABLE_SQL = r"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_split_to_array(decode(value), '[ \t\n\x0B\f\r]+')) AS word
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") value FROM topic_messages)
      WHERE value IS NOT NULL)
WHERE word <> '' GROUP BY word
"""


def topic_word_count_resumable(spark: SparkSession, tables_dir: str, batches_per_run: int = 1) -> DataFrame:
    """Total word counts from a stream stopped and restarted from its checkpoint after
    every ``batches_per_run`` batches; the first start reads from the earliest offsets."""
    root = work_dir(spark, "topic-resumable")
    out = f"{root}/out"
    landed = land_clean_log(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        exploded = batch.select(F.explode(words("value")).alias("word"))
        write_batch(exploded.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")), out, batch_id)

    run_in_steps(lambda: decode(subscribe(spark, landed)), handle, f"{root}/checkpoint", batches_per_run)
    partial = read_batches(spark, out, "word string, cnt bigint")
    return partial.groupBy("word").agg(F.sum("cnt").alias("cnt"))


# -- topic_running_word_count ----------------------------------------------------------

TOPIC_RUNNING_WORD_COUNT_SQL = TOPIC_WORD_COUNT_RESUMABLE_SQL.replace("AS cnt", "AS total")


def running_word_snapshots(spark: SparkSession, tables_dir: str, trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """The full table of running totals after every micro-batch (``batch_id``), idle words included."""
    root = work_dir(spark, "topic-running")
    stream = decode(subscribe(spark, land_clean_log(spark, tables_dir, trigger_seconds)))
    totals = stream.select(F.explode(words("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("total")
    )
    write_outputs(totals, "complete", f"{root}/snapshots", f"{root}/checkpoint")
    return read_batches(spark, f"{root}/snapshots", "word string, total bigint, batch_id long")


def topic_running_word_count(spark: SparkSession, tables_dir: str, trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """Running total per word kept in streaming state; the full table of totals is written
    after every batch, and the last snapshot is returned."""
    snapshots = running_word_snapshots(spark, tables_dir, trigger_seconds)
    last = snapshots.agg(F.max("batch_id").alias("last")).first()["last"]
    return snapshots.where(F.col("batch_id") == F.lit(last)).select("word", "total")


# -- stream_keyed_state ----------------------------------------------------------------

STREAM_KEYED_STATE_SQL = """
SELECT decode(key) AS key, count(*)::BIGINT AS messages, max("timestamp")::TIMESTAMP AS last_ts
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
WHERE key IS NOT NULL GROUP BY 1
"""

KEY_STATE_SCHEMA = "messages long, last_us long"
KEY_OUTPUT_SCHEMA = "key string, messages long, last_us long"


def summarise_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(key, n, last_us): messages and latest time of each key in a chunk of rows."""
    for pdf in batches:
        yield pdf.groupby("key", as_index=False).agg(n=("us", "size"), last_us=("us", "max"))


def update_key_state(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold a key's new summaries into (messages, last timestamp) and emit the new state."""
    messages, last_us = state.get if state.exists else (0, None)
    for pdf in batches:
        messages += int(pdf["n"].sum())
        if len(pdf):
            m = int(pdf["last_us"].max())
            last_us = m if last_us is None else max(last_us, m)
    state.update((messages, last_us))
    yield pd.DataFrame({"key": [key[0]], "messages": [messages], "last_us": [last_us]})


def keyed_state_changes(stream: DataFrame) -> DataFrame:
    """The new state of every key that a micro-batch changed.

    Rows are reduced to one summary per key and chunk where they are read, so a key holding a large
    share of the messages sends few rows to the task that keeps its state.
    """
    keyed = stream.where(F.col("key").isNotNull()).select("key", F.unix_micros("timestamp").alias("us"))
    return keyed.mapInPandas(summarise_keys, "key string, n long, last_us long").groupBy("key").applyInPandasWithState(
        update_key_state, KEY_OUTPUT_SCHEMA, KEY_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def write_outputs(result: DataFrame, mode: str, out: str, checkpoint: str) -> None:
    """Run a stateful stream to its end and keep what it emits after every batch, with the batch's id."""

    def handle(emitted: DataFrame, batch_id: int) -> None:
        write_batch(emitted, out, batch_id)

    await_done(
        result.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_keyed_state(spark: SparkSession, tables_dir: str, trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """Per key, messages sent and the latest timestamp, carried in user-defined state from batch to batch."""
    emitted = key_state_log(spark, tables_dir, trigger_seconds)
    latest = emitted.groupBy("key").agg(F.max_by(F.struct("messages", "last_us"), "batch_id").alias("s"))
    return latest.select("key", F.col("s.messages").alias("messages"), F.timestamp_micros("s.last_us").alias("last_ts"))


def key_state_log(spark: SparkSession, tables_dir: str, trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """The keys changed by every micro-batch (``batch_id``) with their state after it."""
    root = work_dir(spark, "topic-keyed-state")
    stream = decode(subscribe(spark, land_clean_log(spark, tables_dir, trigger_seconds)))
    write_outputs(keyed_state_changes(stream), "update", f"{root}/changes", f"{root}/checkpoint")
    return read_batches(spark, f"{root}/changes", f"{KEY_OUTPUT_SCHEMA}, batch_id long")


# -- stream_line_sizes -----------------------------------------------------------------

STREAM_LINE_SIZES_SQL = r"""
SELECT topic, "partition", "offset", decode(key) AS key, n::INTEGER AS n_words
FROM (SELECT *, len(list_filter(regexp_split_to_array(decode(value), '[ \t\n\x0B\f\r]+'),
                                lambda x: x <> '')) AS n
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
      WHERE value IS NOT NULL)
WHERE n > 0
"""


def line_sizes(stream: DataFrame) -> DataFrame:
    """Stateless per-record transform: word count of each message, messages without words dropped."""
    sized = stream.select("topic", "partition", "offset", "key", word_count("value").alias("n_words"))
    return sized.where(F.col("n_words") > 0)


def plain_handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return handle


def stream_line_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, tables_dir, "topic-line-sizes", plain_handler, transform=line_sizes)
    return read_batches(spark, out, "topic string, partition int, offset bigint, key string, n_words int")


# -- stream_topic_join -----------------------------------------------------------------

STREAM_TOPIC_JOIN_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
                  decode(key) AS key, to_timestamp(floor(epoch_us("timestamp") / 3000000) * 3)::TIMESTAMP AS b
           FROM topic_messages WHERE key IS NOT NULL)
SELECT c.b AS batch_start, c.key, c."partition" AS chat_partition, c."offset" AS chat_offset,
       t."partition" AS text_partition, t."offset" AS text_offset
FROM m c JOIN m t ON c.key = t.key AND c.b = t.b
WHERE c.topic = 'tp-chat' AND t.topic = 'tp-text'
"""


def batch_topic_join(batch: DataFrame, left_topic: str = "tp-chat", right_topic: str = "tp-text") -> DataFrame:
    """Pairs of left and right messages with equal key in the same 3-second batch."""
    keyed = batch.where(F.col("key").isNotNull())
    left = keyed.where(F.col("topic") == left_topic).select(
        "batch_start", "key", F.col("partition").alias("chat_partition"), F.col("offset").alias("chat_offset")
    )
    right = keyed.where(F.col("topic") == right_topic).select(
        "batch_start", "key", F.col("partition").alias("text_partition"), F.col("offset").alias("text_offset")
    )
    return left.join(right, ["batch_start", "key"], "inner")


def topic_join_handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_topic_join(batch), out, batch_id)

    return handle


def stream_topic_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat messages joined with text messages of the same key, batch by batch."""
    out = _run(spark, tables_dir, "topic-join", topic_join_handler, topics=["tp-chat", "tp-text"])
    return read_batches(
        spark,
        out,
        "batch_start timestamp, key string, chat_partition int, chat_offset bigint, "
        "text_partition int, text_offset bigint",
    )


# -- stream_code_lookup ----------------------------------------------------------------

STREAM_CODE_LOOKUP_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(key) AS key
           FROM topic_messages),
c AS (SELECT code, arg_max(code_value, entry_no) AS code_value FROM code_lookup GROUP BY code)
SELECT m.topic, m."partition", m."offset", m.key, coalesce(c.code_value, 0)::INTEGER AS found
FROM m LEFT JOIN c ON m.key IS NOT DISTINCT FROM c.code
"""


def stream_code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message stream enriched from the broadcast code list (latest entry wins, miss is 0)."""
    codes = read_table(spark, tables_dir, "code_lookup")

    def enrich(stream: DataFrame) -> DataFrame:
        looked = lookup_last_wins(stream, "key", codes, "code", "code_value", "entry_no")
        return looked.select("topic", "partition", "offset", "key", F.col("found").cast("int").alias("found"))

    out = _run(spark, tables_dir, "topic-lookup", plain_handler, transform=enrich)
    return read_batches(spark, out, "topic string, partition int, offset bigint, key string, found int")


# -- stream_batch_metrics --------------------------------------------------------------

STREAM_BATCH_METRICS_SQL = r"""
SELECT to_timestamp(floor(epoch_us("timestamp") / 3000000) * 3)::TIMESTAMP AS batch_start,
       count(*)::BIGINT AS records,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS tombstones,
       count(*) FILTER (WHERE octet_length(value) = 0)::BIGINT AS empty_values,
       coalesce(sum(len(list_filter(regexp_split_to_array(decode(value), '[ \t\n\x0B\f\r]+'),
                                    lambda x: x <> ''))), 0)::BIGINT AS words
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages) GROUP BY 1
"""


def batch_metrics(batch: DataFrame) -> DataFrame:
    return batch.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty_values"),
        F.sum(word_count("value")).cast("bigint").alias("words"),
    )


def metrics_handler(out: str, messages: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one reading of the batch.  They are written per batch id, so a recomputed or
        # replayed batch replaces its own metrics instead of adding to them, unlike an accumulator.
        batch = batch.persist()
        try:
            write_batch(batch.select("topic", "partition", "offset", "batch_start", "value"), messages, batch_id)
            write_batch(batch_metrics(batch), out, batch_id)
        finally:
            batch.unpersist()

    return handle


def stream_batch_metrics(spark: SparkSession, tables_dir: str, messages: str | None = None) -> DataFrame:
    """Records, tombstones, empty values and words for every 3-second batch.

    The metrics stand beside the main output, the decoded messages, which go to the folder ``messages``.
    """
    messages = messages or work_dir(spark, "topic-messages")
    out = _run(spark, tables_dir, "topic-metrics", metrics_handler, messages=messages)
    return read_batches(
        spark, out, "batch_start timestamp, records bigint, tombstones bigint, empty_values bigint, words bigint"
    )


# -- topic_offset_ranges_per_batch -----------------------------------------------------

TOPIC_OFFSET_RANGES_PER_BATCH_SQL = """
SELECT to_timestamp(floor(epoch_us("timestamp") / 3000000) * 3)::TIMESTAMP AS batch_start, topic, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset")::BIGINT AS messages
FROM topic_messages GROUP BY 1, 2, 3
"""


def offset_ranges(batch: DataFrame) -> DataFrame:
    return batch.groupBy("batch_start", "topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def ranges_handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(offset_ranges(batch), out, batch_id)

    return handle


def topic_offset_ranges_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every batch and topic partition, the offset range consumed."""
    out = _run(spark, tables_dir, "topic-ranges", ranges_handler)
    return read_batches(
        spark,
        out,
        "batch_start timestamp, topic string, partition int, from_offset bigint, until_offset bigint, messages bigint",
    )


# -- topic_read_from_stored_offsets ----------------------------------------------------

TOPIC_READ_FROM_STORED_OFFSETS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
p AS (SELECT topic, "partition", min("offset") AS lo FROM m GROUP BY 1, 2),
s AS (SELECT topic, "partition", arg_max(next_offset, commit_id) AS stored
      FROM offset_commits WHERE group_id = 'wc-app' GROUP BY 1, 2),
st AS (SELECT p.topic, p."partition", greatest(coalesce(s.stored, p.lo), p.lo) AS start
       FROM p LEFT JOIN s ON p.topic = s.topic AND p."partition" = s."partition")
SELECT st.topic, st."partition", st.start AS from_offset,
       coalesce(max(m."offset") + 1, st.start) AS until_offset, count(m."offset")::BIGINT AS messages
FROM st LEFT JOIN m ON m.topic = st.topic AND m."partition" = st."partition" AND m."offset" >= st.start
GROUP BY 1, 2, 3
"""


def stored_offsets(commits: DataFrame, group: str) -> DataFrame:
    """(topic, partition, stored): next offset of the group's latest commit per partition."""
    return (
        commits.where(F.col("group_id") == group)
        .groupBy("topic", "partition")
        .agg(F.max_by("next_offset", "commit_id").alias("stored"))
    )


def topic_read_from_stored_offsets(spark: SparkSession, tables_dir: str, group: str = "wc-app") -> DataFrame:
    """Read every partition from the group's stored offset and report the range consumed."""
    root = work_dir(spark, "topic-stored-offsets")
    out = f"{root}/out"
    landed = land_clean_log(spark, tables_dir)
    clean = spark.read.schema(CLEAN_LOG_SCHEMA).parquet(landed.path)
    lowest = clean.groupBy("topic", "partition").agg(F.min("offset").alias("lo"))
    stored = stored_offsets(read_table(spark, tables_dir, "offset_commits"), group)
    # Start positions: one row per topic partition, so the table is as small as the partition count.
    start_table = f"{root}/starts"
    lowest.join(stored, ["topic", "partition"], "left").select(
        "topic", "partition", F.greatest(F.coalesce("stored", "lo"), F.col("lo")).alias("start")
    ).write.mode("overwrite").parquet(start_table)
    # Written once and read back: the stream and the report use the same start positions.
    starts = spark.read.parquet(start_table)
    assigned = not_read(subscribe(spark, landed), starts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            batch.groupBy("topic", "partition").agg(
                F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count(F.lit(1)).alias("n")
            ),
            out,
            batch_id,
        )

    await_done(run_foreach_batch(assigned, handle, f"{root}/checkpoint"))
    consumed = read_batches(spark, out, "topic string, partition int, lo bigint, hi bigint, n bigint")
    merged = consumed.groupBy("topic", "partition").agg(F.max("hi").alias("hi"), F.sum("n").alias("n"))
    result = starts.join(merged, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        F.col("start").alias("from_offset"),
        F.coalesce(F.col("hi") + 1, F.col("start")).alias("until_offset"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("messages"),
    )
    return result


# -- topic_exactly_once_word_count -----------------------------------------------------

TOPIC_EXACTLY_ONCE_WORD_COUNT_SQL = TOPIC_WORD_COUNT_PER_BATCH_SQL


LEDGER_SCHEMA = "topic string, partition int, next_offset bigint, attempt string"


def next_offsets(spark: SparkSession, ledger: str) -> DataFrame:
    """(topic, partition, start): the first offset of each partition that is not stored yet."""
    return read_batches(spark, ledger, LEDGER_SCHEMA).groupBy("topic", "partition").agg(F.max("next_offset").alias("start"))


def store_counts(fresh: DataFrame, out: str, attempt: str) -> None:
    """Write the word counts of new messages, which nobody sees before the ledger names the attempt."""
    batch_word_counts(fresh).write.parquet(f"{out}/attempt={attempt}")


def store_offsets(fresh: DataFrame, ledger: str, attempt: str) -> None:
    """Record where each partition goes on.  One small file, so the entry appears whole."""
    ends = fresh.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    ends.coalesce(1).write.parquet(f"{ledger}/attempt={attempt}")


def exactly_once_handler(out: str, ledger: str):
    """Store the counts of messages that are not stored yet, then the offsets up to which they reach.

    Every micro-batch continues the partitions by offset, so the ledger alone tells what is new, whatever a trigger
    takes and whether or not the checkpoint still exists.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both steps read the files of the micro-batch, which costs less than to keep its texts for the second one.
        fresh = not_read(batch, next_offsets(batch.sparkSession, ledger))
        attempt = uuid.uuid4().hex
        store_counts(fresh, out, attempt)
        store_offsets(fresh, ledger, attempt)

    return handle


def read_committed(spark: SparkSession, out: str, ledger: str, schema: str) -> DataFrame:
    """Rows of the attempts that have a ledger entry; others are invisible."""
    rows = read_batches(spark, out, f"{schema}, attempt string")
    done = read_batches(spark, ledger, LEDGER_SCHEMA).select("attempt").distinct()
    return rows.join(done, "attempt", "left_semi").drop("attempt")


def land_log_by_offset(spark: SparkSession, tables_dir: str, triggers: int) -> Landing:
    """The log without replays as stream input in offset order, to be taken in ``triggers`` micro-batches."""
    source = table_path(tables_dir, LOG)

    def land() -> Landing:
        log = read_log(spark, source)
        return land_by_offset(clean_log(spark, log), work_dir(spark, "log-by-offset"), triggers, read_by_few(log))

    return reuse_landing(spark, source, ("by-offset", triggers), land)


def topic_exactly_once_word_count(
    spark: SparkSession, tables_dir: str, max_restarts: int = 3, triggers: int = 4, store: str | None = None
) -> DataFrame:
    """Word counts of 3-second batches, stored with an offset ledger that is written after the data.

    ``store`` is the folder of counts and ledger; a later run on the same folder goes on at the offsets in the ledger,
    with a checkpoint of its own.  Messages that come late for a stored batch add to its counts.  After a failure the
    query is restarted, up to ``max_restarts`` times.
    """
    root = work_dir(spark, "topic-exactly-once")
    out, ledger = f"{store or root}/out", f"{store or root}/ledger"
    landed = land_log_by_offset(spark, tables_dir, triggers)
    for restarts_left in range(max_restarts, -1, -1):
        query = run_foreach_batch(decode(subscribe(spark, landed)), exactly_once_handler(out, ledger), f"{root}/checkpoint")
        try:
            query.awaitTermination()
            break
        except StreamingQueryException:
            if not restarts_left:
                raise
    counts = read_committed(spark, out, ledger, WORD_COUNT_SCHEMA)
    return counts.groupBy("batch_start", "word").agg(F.sum("cnt").alias("cnt"))


# -- topic_batch_preview ---------------------------------------------------------------

TOPIC_BATCH_PREVIEW_SQL = """
SELECT batch_start, rank::INTEGER AS rank, topic, "partition", "offset", key, value FROM (
  SELECT to_timestamp(floor(epoch_us("timestamp") / 3000000) * 3)::TIMESTAMP AS batch_start, topic, "partition",
         "offset", decode(key) AS key, decode(value) AS value,
         row_number() OVER (PARTITION BY floor(epoch_us("timestamp") / 3000000)
                            ORDER BY topic, "partition", "offset") AS rank
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages))
WHERE rank <= 10
"""


def first_records(batch: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` records of every batch in (topic, partition, offset) order."""
    order = Window.partitionBy("batch_start").orderBy("topic", "partition", "offset")
    ranked = batch.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("batch_start", "rank", "topic", "partition", "offset", "key", "value")


def preview_handler(out: str, n: int = 10):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_records(batch, n), out, batch_id)

    return handle


def topic_batch_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    out = _run(spark, tables_dir, "topic-preview", preview_handler, n=n)
    return read_batches(
        spark, out, "batch_start timestamp, rank int, topic string, partition int, offset bigint, key string, value string"
    )


# -- topic_decode_messages -------------------------------------------------------------

ALL_TOPICS = ("tp-text", "tp-chat", "tp-logs")

TOPIC_DECODE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp"::TIMESTAMP AS "timestamp", decode(key) AS key,
       decode(value) AS value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
WHERE topic IN ('tp-text', 'tp-chat', 'tp-logs')
"""


def topic_decode_messages(spark: SparkSession, tables_dir: str, topics: Iterable[str] = ALL_TOPICS) -> DataFrame:
    """Subscribed topics' records as text with their log position and time."""

    def project(stream: DataFrame) -> DataFrame:
        return stream.select("topic", "partition", "offset", "timestamp", "key", "value")

    out = _run(spark, tables_dir, "topic-decode", plain_handler, topics=list(topics), transform=project)
    return read_batches(
        spark, out, "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
    )


# -- topic_rate_limited_ingest ---------------------------------------------------------

TOPIC_RATE_LIMITED_INGEST_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
"""


def topic_rate_limited_ingest(spark: SparkSession, tables_dir: str, cap: int = 10_000) -> DataFrame:
    """Ingest the whole log with at most ``cap`` records per batch; no record lost or repeated.

    The log lands in files of at most ``cap`` records and each trigger takes one file, so a
    backlog drains in steps of bounded size.  Several streams share the files, like the consumers
    of one group.  The input count of every batch is recorded.
    """
    root = work_dir(spark, "topic-rate-limited")
    landed = land_clean_log(spark, tables_dir, max_records_per_file=cap)
    result, _ = ingest_capped(spark, landed, cap, root)
    return result


def ingest_capped(spark: SparkSession, landed: Landing, cap: int, root: str) -> tuple[DataFrame, dict[tuple[str, int], int]]:
    """Drain a landed log of files holding at most ``cap`` records, one file per trigger.

    Every folder of the log is drained by a stream with its own checkpoint, all at the same time.
    Returns the sink's content and the input row count of every batch, by the name of its stream's
    folder and its id (also written to ``root/batch_sizes``).  Raises when a batch took more than
    ``cap`` records.
    """
    out = f"{root}/out"
    queries, sizes = {}, {}
    listener = BatchSizes()
    spark.streams.addListener(listener)
    try:
        for reader, folder in list_dirs(landed.path):
            stream = decode(subscribe(spark, replace(landed, path=folder))).select("topic", "partition", "offset", "key", "value")
            queries[reader] = run_foreach_batch(stream, plain_handler(f"{out}/{reader}"), f"{root}/checkpoint/{reader}")
        for reader, query in queries.items():
            await_done(query)
            # Events of the last batches may still be on their way, but the query itself keeps the counts of recent ones.
            counted = listener.of(query) | {p["batchId"]: p["numInputRows"] for p in query.recentProgress if p["numInputRows"] > 0}
            sizes |= {(reader, b): n for b, n in counted.items() if n > 0}
    finally:
        for query in queries.values():
            query.stop()
        spark.streams.removeListener(listener)
    counts = [(reader, b, n) for (reader, b), n in sorted(sizes.items())]
    spark.createDataFrame(counts, "reader string, batch_id long, input_rows long").write.mode(
        "overwrite"
    ).parquet(f"{root}/batch_sizes")
    over = {b: n for b, n in sizes.items() if n > cap}
    if over:
        raise RuntimeError(f"batches above the cap of {cap}: {sorted(over.items())[:5]}")
    rows = read_batches(spark, out, "topic string, partition int, offset bigint, key string, value string")
    return rows, sizes


# -- stream_key_topic_counts -----------------------------------------------------------

STREAM_KEY_TOPIC_COUNTS_SQL = TOPIC_KEY_TOPIC_COUNTS_SQL


def merge_count_maps(left, right):
    """Merge two topic-to-count maps by adding the counts of equal topics (a missing count is 0)."""
    return F.map_zip_with(
        left, right, lambda _k, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def batch_topic_maps(batch: DataFrame) -> DataFrame:
    """(key, m): per key, a map from topic to the key's messages of that topic in this batch.

    Counted per (key, topic) first, so a busy key contributes one row per topic.
    """
    counts = batch.where(F.col("key").isNotNull()).groupBy("key", "topic").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("topic", "n"))).alias("m"))


def previous_snapshot(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The latest snapshot written by an earlier batch (found by listing, so restarts work)."""
    earlier = [
        int(name.split("=", 1)[1])
        for name, _ in list_dirs(root)
        if name.startswith("batch_id=") and int(name.split("=", 1)[1]) < batch_id
    ]
    if not earlier:
        return None
    return spark.read.parquet(f"{root}/batch_id={max(earlier)}")


def stream_key_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, topic-to-count maps merged across micro-batches by adding counts.

    The running maps are a snapshot table: each batch full-outer-joins the previous
    snapshot with its own maps and merges them, so keys idle in a batch keep their map.
    The result is the snapshot after the last batch.
    """
    root = work_dir(spark, "topic-key-maps")
    snapshots = f"{root}/snapshots"
    stream = decode(subscribe(spark, land_clean_log(spark, tables_dir)))
    empty = F.create_map().cast("map<string,bigint>")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch_topic_maps(batch)
        prev = previous_snapshot(batch.sparkSession, snapshots, batch_id)
        if prev is None:
            merged = fresh
        else:
            p, f = prev.alias("p"), fresh.alias("f")
            merged = p.join(f, F.col("p.key") == F.col("f.key"), "full_outer").select(
                F.coalesce("p.key", "f.key").alias("key"),
                merge_count_maps(F.coalesce("p.m", empty), F.coalesce("f.m", empty)).alias("m"),
            )
        write_batch(merged, snapshots, batch_id)

    await_done(run_foreach_batch(stream, handle, f"{root}/checkpoint"))
    last = [int(n.split("=", 1)[1]) for n, _ in list_dirs(snapshots) if n.startswith("batch_id=")]
    if not last:
        return spark.createDataFrame([], "key string, topic_counts map<string,bigint>, messages bigint")
    final = spark.read.parquet(f"{snapshots}/batch_id={max(last)}")
    return final.select(
        "key",
        F.col("m").alias("topic_counts"),
        F.aggregate(F.map_values("m"), F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("messages"),
    )
