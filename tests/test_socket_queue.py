"""Batch jobs over socket lines, queued numbers and embeddings."""

import time

import pytest
from pyspark.sql import functions as F

from rivulet.functions.text import split_on_space
from rivulet.plans import queue as qu
from rivulet.plans import socket_words as sw
from rivulet.plans import vectors as ve
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    (sw.word_counts_sorted, sw.WORD_COUNTS_SORTED_SQL),
    (sw.word_total_accumulator, sw.WORD_TOTAL_ACCUMULATOR_SQL),
    (sw.word_match_accumulator, sw.WORD_MATCH_ACCUMULATOR_SQL),
    (qu.queue_value_successor, qu.QUEUE_VALUE_SUCCESSOR_SQL),
    (qu.queue_batch_arrays, qu.QUEUE_BATCH_ARRAYS_SQL),
    (ve.broadcast_vector_scores, ve.BROADCAST_VECTOR_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_mid, job, sql):
    assert_same(rows_of_spark(job(spark, tables_mid)), rows_of_duck(duck(tables_mid), sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(rows_of_spark(job(spark, odd)), rows_of_duck(duck(odd), sql))


def test_sorted_order(spark, tables_mid):
    got = [r.word for r in sw.word_counts_sorted(spark, tables_mid).collect()]
    assert got == sorted(got, key=lambda w: w.encode("utf-8"))


def test_split_edge_cases(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), (" ",), ("x\ty z",)], "line string")
    got = [r[0] for r in df.select(split_on_space("line")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x\ty", "z"]]


def test_stamps_lie_in_the_run_and_survive_rereads(spark, tables_mid):
    start = int(time.time() * 1000)
    first = sw.word_stamp_checkpoint(spark, tables_mid)
    rows = sorted(map(tuple, first.collect()))
    end = int(time.time() * 1000)
    assert all(cnt * start <= s <= cnt * end for _, cnt, s in rows)
    time.sleep(0.05)
    assert sorted(map(tuple, first.collect())) == rows
    assert "Scan" not in first._jdf.queryExecution().optimizedPlan().toString()
    words = sw.word_counts_sorted(spark, tables_mid)
    assert sorted((w, c) for w, c, _ in rows) == sorted(map(tuple, words.collect()))


def test_processing_stamp_is_one_value_within_the_run(spark, tables_mid):
    start = int(time.time() * 1000)
    rows = sw.processing_time_stamp(spark, tables_mid).collect()
    end = int(time.time() * 1000)
    stamps = {r.stamp_ms for r in rows}
    assert len(stamps) == 1 and start <= stamps.pop() <= end


def test_split_pieces_rejoin(spark, tables_mid):
    lines = spark.read.parquet(f"{tables_mid}/socket_lines.parquet")
    got = sw.str_split_pieces(spark, tables_mid).join(lines, "line_id")
    bad = got.where(F.array_join("pieces", " ") != F.rtrim(F.col("line"), F.lit(" ")))
    assert bad.count() == 0


def test_queue_replay_counts_each_batch(spark, tables_mid):
    got = qu.queue_value_count_per_batch(spark, tables_mid)
    assert_same(rows_of_spark(got), rows_of_duck(duck(tables_mid), qu.QUEUE_VALUE_COUNT_PER_BATCH_SQL))


def test_queue_datasets_arrive_one_per_batch_in_order(spark, tables_mid, tmp_path):
    from rivulet.sources.landing import land_in_order
    from rivulet.streaming.runner import await_done, run_foreach_batch, stream_files

    queue = land_in_order(qu.queue_numbers(spark, tables_mid), "batch_no", str(tmp_path / "q"))
    seen = []

    def handle(batch, batch_id):
        seen.append(sorted({r.batch_no for r in batch.select("batch_no").distinct().collect()}))

    stream = stream_files(spark, queue.path, qu.QUEUE_SCHEMA, queue.files_per_batch)
    await_done(run_foreach_batch(stream, handle, str(tmp_path / "ck")))
    assert seen == [[b] for b in range(20)]
