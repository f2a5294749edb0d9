"""Batch reports over the message log, checked against DuckDB SQL."""

import datetime as dt

import pytest

from rivulet.plans import topic_log as q
from rivulet.sources.message_log import LOG_SCHEMA, read_log
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    (q.topic_word_count_total, q.TOPIC_WORD_COUNT_TOTAL_SQL),
    (q.topic_words_per_message, q.TOPIC_WORDS_PER_MESSAGE_SQL),
    (q.topic_dedup_replays, q.TOPIC_DEDUP_REPLAYS_SQL),
    (q.late_message_report, q.LATE_MESSAGE_REPORT_SQL),
    (q.commit_lag_report, q.COMMIT_LAG_REPORT_SQL),
    (q.sql_on_file, q.SQL_ON_FILE_SQL),
    (q.topic_descriptions_join, q.TOPIC_DESCRIPTIONS_JOIN_SQL),
    (q.broadcast_code_lookup, q.BROADCAST_CODE_LOOKUP_SQL),
    (q.topic_key_topic_counts, q.TOPIC_KEY_TOPIC_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_mid, job, sql):
    assert_same(rows_of_spark(job(spark, tables_mid)), rows_of_duck(duck(tables_mid), sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(rows_of_spark(job(spark, odd)), rows_of_duck(duck(odd), sql))


def test_clean_log_shuffles_only_replayed_messages(spark, scratch):
    def row(offset, value, key=b"k"):  # messages made up for the test
        return key, value, "t", 0, offset, dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)

    log = [row(0, b"a"), row(1, b"b"), row(1, b"b"), row(2, None, None), row(2, None, None), row(2, None, None), row(3, b"a")]
    spark.createDataFrame(log, LOG_SCHEMA).write.parquet(f"{scratch}/log")
    clean = q.clean_log(spark, read_log(spark, f"{scratch}/log"))
    assert sorted((r.offset, r.value, r.copies) for r in clean.collect()) == [(0, b"a", 1), (1, b"b", 2), (2, None, 3), (3, b"a", 1)]
    # Messages that occur once pass a join with the list of replays, which every task gets whole.
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti, BuildRight" in plan
