"""Jobs run on small tables built by the test, with hand-computed results.

All rows are made up for the test.
"""

import datetime as dt

import pytest
from rivulet.plans import people as pp
from rivulet.plans import topic_stream as ts

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 3, 0, 0, 0, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def ep(value: dt.datetime) -> float:
    """Epoch seconds; collected timestamps come back as naive local times."""
    return value.timestamp()


@pytest.fixture()
def tables(spark, tmp_path):
    """A folder of tiny tables; tests add the ones they need."""

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))

    write.dir = str(tmp_path)
    return write


def test_between_bounds_are_inclusive(spark, tables):
    tables("person_records", [(1, "a", 12), (2, "b", 13), (3, "c", 19), (4, "d", 20), (5, "e", None)],
           "person_id bigint, name string, age int")
    got = sorted(r.person_id for r in pp.global_view_teens(spark, tables.dir).collect())
    assert got == [2, 3]


SOCKET = "line_id bigint, received_at timestamp, receiver int, line string"


@pytest.fixture()
def socket_batches(tables):
    # Batch 0: "a a b"; batch 1: "b"; batch 2: an empty line; batch 3: "c" (3-second batches).
    tables("socket_lines", [(1, at(0.5), 0, "a a b"), (2, at(3.2), 1, " b\t"), (3, at(6.0), 0, ""),
                            (4, at(9.9), 1, "c")], SOCKET)
    return tables.dir


LOG = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def test_running_totals_keep_idle_words(spark, tables):
    rows = [
        (b"k1", b"a a b", "tp-text", 0, 10, at(0.1)),
        (b"k1", b"a a b", "tp-text", 0, 10, at(0.1)),  # replayed copy
        (b"k2", b"b", "tp-text", 0, 11, at(3.5)),
        (None, None, "tp-chat", 1, 10, at(6.0)),        # tombstone
        (b"k2", b"c", "tp-chat", 1, 11, at(9.0)),
    ]
    tables("topic_messages", rows, LOG)
    snapshots = {}
    for r in ts.running_word_snapshots(spark, tables.dir, trigger_seconds=3).collect():
        snapshots.setdefault(r.batch_id, {})[r.word] = r.total
    assert snapshots == {0: {"a": 2, "b": 1}, 1: {"a": 2, "b": 2}, 2: {"a": 2, "b": 2}, 3: {"a": 2, "b": 2, "c": 1}}
    assert sorted(map(tuple, ts.topic_running_word_count(spark, tables.dir).collect())) == [("a", 2), ("b", 2), ("c", 1)]
    changes = sorted((r.batch_id, r.key, r.messages) for r in ts.key_state_log(spark, tables.dir, trigger_seconds=3).collect())
    assert changes == [(0, "k1", 1), (1, "k2", 1), (3, "k2", 2)]  # k1 is idle after the first batch
    state = {r.key: (r.messages, ep(r.last_ts)) for r in ts.stream_keyed_state(spark, tables.dir, trigger_seconds=3).collect()}
    assert state == {"k1": (1, ep(at(0.1))), "k2": (2, ep(at(9.0)))}
    ranges = sorted((ep(r[0]), *r[1:]) for r in ts.topic_offset_ranges_per_batch(spark, tables.dir).collect())
    assert ranges == [
        (ep(at(0)), "tp-text", 0, 10, 11, 1),
        (ep(at(3)), "tp-text", 0, 11, 12, 1),
        (ep(at(6)), "tp-chat", 1, 10, 11, 1),
        (ep(at(9)), "tp-chat", 1, 11, 12, 1),
    ]


LINES = "line_id bigint, file_name string, line string"


def test_rerun_batch_replaces_its_text_directory(spark, tmp_path):
    from rivulet.sources.files import read_group_text_dirs, write_group_text_dirs

    root = str(tmp_path / "dirs")
    first = spark.createDataFrame([("wc-1.txt", "(a,1)"), ("wc-1.txt", "(b,2)"), ("wc-2.txt", "(c,1)")], "d string, v string")
    write_group_text_dirs(first, "d", "v", root).collect()
    again = spark.createDataFrame([("wc-1.txt", "(a,3)")], "d string, v string")
    write_group_text_dirs(again, "d", "v", root).collect()
    got = sorted(map(tuple, read_group_text_dirs(spark, root).collect()))
    assert got == [("wc-1.txt", "(a,3)"), ("wc-2.txt", "(c,1)")]


def test_text_directory_larger_than_a_batch_is_one_file(spark, tmp_path):
    from rivulet.sources.files import read_group_text_dirs, write_group_text_dirs

    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    rows = [(f"wc-{i % 3}.txt", f"(w{i},1)") for i in range(50)]
    spark.conf.set(key, "4")
    try:
        written = write_group_text_dirs(spark.createDataFrame(rows, "d string, v string"), "d", "v", str(tmp_path)).collect()
    finally:
        spark.conf.set(key, before)
    assert sorted(map(tuple, written)) == [("wc-0.txt", 17), ("wc-1.txt", 17), ("wc-2.txt", 16)]
    assert sorted(map(tuple, read_group_text_dirs(spark, str(tmp_path)).collect())) == sorted(rows)
    assert len([*tmp_path.glob("*/part-*")]) == 3


def test_queue_arrays_with_null_only_batch_and_extremes(spark, tables):
    from rivulet.plans import queue as qu

    rows = [(1, 0, 7), (2, 0, 6), (3, 0, 7), (4, 0, None), (5, 1, None), (6, 2, 2147483647), (7, 2, -2147483648)]
    tables("queue_numbers", rows, "row_id bigint, batch_no int, value int")
    got = {r.batch_no: (r.batch_values, r.first_value, r.total) for r in qu.queue_batch_arrays(spark, tables.dir).collect()}
    assert got == {0: ([6, 7, 7], 6, 20), 1: ([], None, 0), 2: ([-2147483648, 2147483647], -2147483648, -1)}
    succ = {r.row_id: r.next_value for r in qu.queue_value_successor(spark, tables.dir).collect()}
    assert succ[6] == 2147483648 and succ[4] is None
