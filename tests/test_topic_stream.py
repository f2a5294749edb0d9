"""Streaming jobs over the message log, run to completion and checked against DuckDB SQL."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from rivulet.plans import topic_stream as ts
from rivulet.sources.message_log import LOG_SCHEMA
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    (ts.topic_word_count_per_batch, ts.TOPIC_WORD_COUNT_PER_BATCH_SQL),
    (ts.topic_word_count_resumable, ts.TOPIC_WORD_COUNT_RESUMABLE_SQL),
    (ts.topic_running_word_count, ts.TOPIC_RUNNING_WORD_COUNT_SQL),
    (ts.stream_keyed_state, ts.STREAM_KEYED_STATE_SQL),
    (ts.stream_line_sizes, ts.STREAM_LINE_SIZES_SQL),
    (ts.stream_topic_join, ts.STREAM_TOPIC_JOIN_SQL),
    (ts.stream_code_lookup, ts.STREAM_CODE_LOOKUP_SQL),
    (ts.stream_batch_metrics, ts.STREAM_BATCH_METRICS_SQL),
    (ts.topic_offset_ranges_per_batch, ts.TOPIC_OFFSET_RANGES_PER_BATCH_SQL),
    (ts.topic_read_from_stored_offsets, ts.TOPIC_READ_FROM_STORED_OFFSETS_SQL),
    (ts.topic_exactly_once_word_count, ts.TOPIC_EXACTLY_ONCE_WORD_COUNT_SQL),
    (ts.topic_batch_preview, ts.TOPIC_BATCH_PREVIEW_SQL),
    (ts.topic_decode_messages, ts.TOPIC_DECODE_MESSAGES_SQL),
    (ts.topic_rate_limited_ingest, ts.TOPIC_RATE_LIMITED_INGEST_SQL),
    (ts.stream_key_topic_counts, ts.STREAM_KEY_TOPIC_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_mid, job, sql):
    assert_same(rows_of_spark(job(spark, tables_mid)), rows_of_duck(duck(tables_mid), sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(rows_of_spark(job(spark, odd)), rows_of_duck(duck(odd), sql))


def test_rate_cap_holds_and_backlog_spans_batches(spark, tables_mid, tmp_path):
    landed = ts.land_clean_log(spark, tables_mid, max_records_per_file=3000)
    rows, sizes = ts.ingest_capped(spark, landed, 3000, str(tmp_path))
    total = rows.count()
    assert max(sizes.values()) <= 3000
    assert len(sizes) >= -(-total // 3000)
    assert sum(sizes.values()) == total


def test_streams_share_a_capped_log(spark, tables_mid, tmp_path):
    landed = ts.land_clean_log(spark, tables_mid, max_records_per_file=500)
    rows, sizes = ts.ingest_capped(spark, landed, 500, str(tmp_path))
    assert len({reader for reader, _ in sizes}) > 1
    assert max(sizes.values()) <= 500
    assert rows.count() == rows.select("topic", "partition", "offset").distinct().count() == sum(sizes.values())


@pytest.fixture()
def failing(monkeypatch):
    """Lets the exactly-once job fail before or after the given calls of its ledger write (made up for the test)."""

    def install(before=(), after=()):
        write, calls = ts.store_offsets, iter(range(1000))

        def unreliable(*args):
            call = next(calls)
            if call in before:
                raise OSError("connection lost before the ledger write")
            write(*args)
            if call in after:
                raise OSError("connection lost after the ledger write")

        monkeypatch.setattr(ts, "store_offsets", unreliable)

    return install


@pytest.mark.parametrize("before,after", [((), ()), ((1,), ()), ((), (0, 2)), ((0, 1, 3, 5), (2, 7))])
def test_exactly_once_under_failures(spark, tables_small, failing, before, after):
    failing(before, after)
    got = ts.topic_exactly_once_word_count(spark, tables_small, max_restarts=10)
    assert_same(rows_of_spark(got), rows_of_duck(duck(tables_small), ts.TOPIC_EXACTLY_ONCE_WORD_COUNT_SQL))


@pytest.mark.parametrize("per_run", [1, 2, 3])
def test_resumable_counts_whatever_the_stops(spark, tables_small, per_run):
    got = ts.topic_word_count_resumable(spark, tables_small, batches_per_run=per_run)
    assert_same(rows_of_spark(got), rows_of_duck(duck(tables_small), ts.TOPIC_WORD_COUNT_RESUMABLE_SQL))


def test_exactly_once_goes_on_from_the_ledger_without_its_checkpoint(spark, tables_small, scratch, failing):
    # The first run stops for good after two micro-batches; the second has a new checkpoint and other triggers.
    failing(after=(1,))
    with pytest.raises(StreamingQueryException):
        ts.topic_exactly_once_word_count(spark, tables_small, max_restarts=0, store=scratch)
    got = ts.topic_exactly_once_word_count(spark, tables_small, triggers=3, store=scratch)
    assert_same(rows_of_spark(got), rows_of_duck(duck(tables_small), ts.TOPIC_EXACTLY_ONCE_WORD_COUNT_SQL))


def test_exactly_once_keeps_no_texts_between_its_steps(spark, tables_small, monkeypatch):
    write, kept = ts.store_offsets, []

    def watched(fresh, *args):
        kept.append(fresh.storageLevel.useMemory or fresh.storageLevel.useDisk)
        write(fresh, *args)

    monkeypatch.setattr(ts, "store_offsets", watched)
    ts.topic_exactly_once_word_count(spark, tables_small)
    assert kept and not any(kept)


def test_exactly_once_counts_late_messages_of_stored_batches(spark, scratch):
    def run(rows):
        log = "value binary, offset bigint, timestamp timestamp"
        rows = spark.createDataFrame(rows, log).selectExpr("binary('k') AS key", "value", "'t' AS topic", "0 AS partition", "offset", "timestamp")
        rows.write.mode("overwrite").parquet(f"{scratch}/topic_messages.parquet")
        found = ts.topic_exactly_once_word_count(spark, scratch, store=f"{scratch}/store").collect()
        return sorted((r.batch_start.timestamp() % 60, r.word, r.cnt) for r in found)

    def second(s):
        return dt.datetime(2025, 3, 3, 0, 0, s, tzinfo=dt.timezone.utc)

    first = [(b"a b", 1, second(0)), (b"a", 2, second(9))]
    assert run(first) == [(0, "a", 1), (0, "b", 1), (9, "a", 1)]
    # One message is late for the first batch, one is new.
    assert run(first + [(b"a", 3, second(1)), (b"c", 4, second(12))]) == [(0, "a", 2), (0, "b", 1), (9, "a", 1), (12, "c", 1)]


def test_a_log_of_many_files_is_landed_by_the_tasks_that_read_it(spark, scratch):
    def second(s):
        return dt.datetime(2025, 3, 3 + s % 2, 0, 0, s, tzinfo=dt.timezone.utc)

    # Made-up messages: every file has one for each of two days, and the last file repeats a message of the first.
    rows = [(b"k", b"a", "t", 0, i, second(i)) for i in range(16)]
    for i in range(0, 16, 2):
        spark.createDataFrame(rows[i : i + 2], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic_messages.parquet")
    spark.createDataFrame(rows[:1], LOG_SCHEMA).write.mode("append").parquet(f"{scratch}/topic_messages.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        landed = ts.land_clean_log(spark, scratch)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert landed.files_per_batch >= 8  # dealt anew, so few rows would end up in one file
    sizes = []
    query = ts.run_foreach_batch(ts.subscribe(spark, landed), lambda batch, i: sizes.append(batch.count()), f"{scratch}/checkpoint")
    ts.await_done(query)
    assert sizes == [8, 8]
