"""Sessions, compaction, trends, archive and event-time streams of the message log.

Each job is compared with SQL over the test tables, and with hand-computed results on rows made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.plans import topic_archive as ta
from rivulet.plans import topic_keys as tk
from rivulet.plans import topic_stream as ts
from rivulet.plans import topic_vocabulary as tv
from rivulet.sources.landing import land_by_span, stream_landed
from rivulet.streaming.runner import await_done, run_foreach_batch
from tests.oracle import duck, rows_of_duck, rows_of_spark
LOG = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
COMMITS = "commit_id bigint, group_id string, topic string, partition int, next_offset bigint, committed_at timestamp"
T0 = dt.datetime(2025, 3, 3, 12, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def minute(value: dt.datetime | None) -> float | None:
    return None if value is None else (value.timestamp() - T0.timestamp()) / 60


@pytest.fixture()
def write(spark, tmp_path):
    def write(name, rows, schema, folder="tables"):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/{folder}/{name}.parquet")
        return f"{tmp_path}/{folder}"

    return write


def test_a_late_message_joins_two_sessions(spark):
    def sessions(minutes):
        rows = [(f"t{i % 2}", "k", at(m)) for i, m in enumerate(minutes)] + [("t0", None, at(0))]
        found = tk.key_sessions(spark.createDataFrame(rows, "topic string, key string, timestamp timestamp"))
        return sorted((minute(r.session_start), minute(r.session_end), r.messages, r.topics) for r in found.collect())

    # A gap of exactly 30 minutes keeps a session; the message at 45 arrives last and fills the gap.
    assert sessions([0, 30, 70, 71]) == [(0, 30, 2, 2), (70, 71, 2, 2)]
    assert sessions([0, 30, 70, 71, 45]) == [(0, 71, 5, 2)]


def test_compaction_merges_later_messages_and_keeps_deleted_keys_deleted(spark, write, tmp_path):
    first = [(b"a", b"1", "t", 0, 1, at(0)), (b"b", b"1", "t", 0, 2, at(9)), (b"b", b"2", "t", 0, 3, at(1)), (b"", b"", "t", 0, 4, at(0)),
             (b"a", b"9", "t", 1, 1, at(0)), (None, b"x", "t", 0, 5, at(0))]
    later = [(b"a", None, "t", 0, 6, at(0)), (b"c", b"3", "t", 0, 7, at(0)), (b"c", b"3", "t", 0, 7, at(0))]
    table = str(tmp_path / "compacted")

    def run(rows):
        found = tk.topic_log_compaction(spark, write("topic_messages", rows, LOG), table)
        return sorted((r.partition, bytes(r.key), r.offset, bytes(r.value)) for r in found.collect())

    assert run(first) == [(0, b"", 4, b""), (0, b"a", 1, b"1"), (0, b"b", 3, b"2"), (1, b"a", 1, b"9")]
    merged = [(0, b"", 4, b""), (0, b"b", 3, b"2"), (0, b"c", 7, b"3"), (1, b"a", 1, b"9")]
    # Delivering the first messages again changes nothing, though the table no longer shows the deleted key.
    assert run(later) == merged and run(first) == merged and run([]) == merged


def test_trends_with_ties_and_empty_hours(spark):
    counts = [("t", 5, "b", 3), ("t", 5, "a", 3), ("t", 5, "c", 2), ("t", 6, "a", 4), ("t", 6, "b", 3), ("t", 8, "a", 1), ("u", 6, "a", 1)]
    found = tk.trending(spark.createDataFrame(counts, "topic string, hour long, word string, cnt long"), 2)
    assert sorted((r.topic, r.hour, r.place, r.word, r.cnt, r.previous) for r in found.collect()) == [
        ("t", 5, 1, "a", 3, 0), ("t", 5, 2, "b", 3, 0), ("t", 6, 1, "a", 4, 3), ("t", 8, 1, "a", 1, 0), ("u", 6, 1, "a", 1, 0),
    ]


def test_archive_takes_each_message_once_whatever_fails(spark, write, tmp_path):
    rows = [(None, b"", "007", 0, i, at(i * 600)) for i in range(10)] + [(b"k", None, "u", 3, i, at(0)) for i in range(5, 8)]
    commits = [(1, "wc-app", "007", 0, 6, at(0)), (2, "wc-app", "007", 0, 4, at(0)), (3, "other", "u", 3, 7, at(0)), (4, "wc-app", "gone", 0, 9, at(0))]
    tables, archive = write("offset_commits", commits, COMMITS), str(tmp_path / "archive")

    def run(log):
        write("topic_messages", log, LOG)
        found = ta.topic_archive_backlog(spark, tables, archive=archive)
        return sorted((r.topic, str(r.day), r.offset, r.value) for r in found.collect())

    # Fails after the data is saved and before the offsets are published.
    broken = spark.createDataFrame([("007", 0, 4)], "topic string, partition int, start long")
    broken = broken.withColumn("start", F.when(F.length("topic") > 0, F.raise_error(F.lit("lost"))).otherwise(F.col("start")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        ta.archive_backlog(spark, archive, spark.createDataFrame(rows, LOG), broken)
    assert ta.read_archive(spark, archive).count() == 0
    expected = [("007", str(at(i * 600).date()), i, b"") for i in range(4, 10)] + [("u", "2025-03-03", i, None) for i in range(5, 8)]
    assert run(rows + rows[:3]) == expected
    assert run(rows) == expected
    # The log grows, also by a message older than all others and by a partition that was not there before.
    grown = [(b"n", b"n", "007", 0, 10, at(-99999)), (b"n", b"n", "v", 1, 0, at(0))]
    assert len(run(rows + grown)) == len(expected) + 2 and len(run(rows + grown)) == len(expected) + 2


def test_broker_options_start_at_the_stored_offsets():
    options = ta.Broker("host:1", ("a", "b")).options([("a", 0, 5), ("a", 1, 7), ("c", 0, 1)])
    assert options["startingOffsets"] == '{"a": {"0": 5, "1": 7}}' and options["subscribe"] == "a,b"
    assert ta.Broker("host:1", ("a",)).options([])["startingOffsets"] == "earliest"


def test_a_span_with_most_rows_is_landed_by_several_tasks_and_taken_by_one_trigger(spark, tmp_path):
    rows = spark.range(20_000).select("id", F.when(F.col("id") < 3, F.lit(at(0))).otherwise(F.lit(at(2000))).alias("t"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        landed = land_by_span(rows, "t", str(tmp_path / "landed"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert landed.files_per_batch == 8
    seen = {}
    stream = stream_landed(spark, landed, rows.schema)
    await_done(run_foreach_batch(stream, lambda batch, i: seen.update({i: batch.count()}), str(tmp_path / "checkpoint")))
    assert seen == {0: 3, 1: 19_997}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_active_producers_are_close_to_exact_numbers(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    exact = {tuple(r[:3]): r[3] for r in rows_of_duck(duck(folder), tk.TOPIC_ACTIVE_PRODUCERS_EXACT_SQL)}
    found = {tuple(r[:3]): r[3] for r in rows_of_spark(tk.topic_active_producers(spark, folder))}
    assert found.keys() == exact.keys() and found
    assert all(abs(found[k] - n) <= max(2, n / 20) for k, n in exact.items())


def test_later_messages_join_the_summaries_of_producers(spark, write, tmp_path):
    table = str(tmp_path / "summaries")

    def run(rows):
        found = tk.topic_active_producers(spark, write("topic_messages", rows, LOG), table)
        return sorted((r.span, minute(r.starts_at), r.producers) for r in found.collect())

    first = [(b"a", None, "t", 0, 1, at(5)), (b"", None, "t", 0, 2, at(59)), (None, b"x", "t", 0, 3, at(0)), (b"a", None, "t", 0, 4, at(60))]
    assert run(first) == [("all", 0, 2), ("day", -720, 2), ("hour", 0, 2), ("hour", 60, 1)]
    later = [(b"A", None, "t", 0, 5, at(61)), (b"b", None, "t", 0, 6, at(-721))]
    merged = [("all", -780, 4), ("day", -2160, 1), ("day", -720, 3), ("hour", -780, 1), ("hour", 0, 2), ("hour", 60, 2)]
    assert run(later) == merged and run(first) == merged


def test_each_run_reports_the_words_no_earlier_run_knew(spark, tmp_path):
    root, schema = str(tmp_path), tv.MESSAGES

    def run(number, *messages):
        spark.createDataFrame([(at(m), text) for m, text in messages], schema).write.mode("append").parquet(f"{root}/incoming")
        tv.watch_vocabulary(spark, f"{root}/incoming", f"{root}/checkpoint", f"{root}/reports", number)
        return sorted(map(tuple, spark.read.parquet(f"{root}/reports").where(F.col("batch_id") == number).select("word", "total").collect()))

    assert run(0, (5, b"a b a"), (6, None), (7, b" ")) == [("a", 2), ("b", 1)]
    assert run(1, (1, b"a c")) == [("c", 1)]
    assert run(2, (9, b"c")) == []
    known = sorted((r.word, minute(r.first_seen), minute(r.last_seen), r.total) for r in tv.known_words(spark, f"{root}/checkpoint").collect())
    assert known == [("a", 1, 5, 3), ("b", 5, 5, 1), ("c", 1, 9, 2)]


def test_metrics_stand_beside_the_messages(spark, tables_small, tmp_path):
    metrics = ts.stream_batch_metrics(spark, tables_small, str(tmp_path / "messages"))
    messages = spark.read.parquet(str(tmp_path / "messages"))
    counted = messages.groupBy("batch_start").agg(F.count("*").alias("n"), F.count("value").alias("with_value"))
    expected = {(r.batch_start, r.n, r.n - r.with_value) for r in counted.collect()}
    assert {(r.batch_start, r.records, r.tombstones) for r in metrics.collect()} == expected and expected
