"""Values that are easily changed on the way: hand-written rows and results."""

import dataclasses
from rivulet.operators.aggregates import MeanOf, aggregate
from rivulet.operators.records import typed_map
from rivulet.plans import storage, topic_log


@dataclasses.dataclass
class Item:
    number: int | None


def test_records_keep_large_integers_beside_nulls(spark):
    rows = spark.createDataFrame([(2**53 + 1,), (None,)], "number long")
    assert {r.number for r in typed_map(rows, Item, Item, lambda x: x).collect()} == {2**53 + 1, None}


def test_csv_keeps_line_breaks_and_marker_like_names(spark, scratch):
    rows = [(1, "a\nb"), (2, "\\N"), (3, None), (4, ""), (5, "\x01\x02"), (6, "\x01"), (7, "\x01\x01\x02")]
    people = spark.createDataFrame(rows, "id int, name string")
    path = storage.save_as(people, "csv", f"{scratch}/people", storage.CSV_EXACT)
    back = storage.load_as(spark, "csv", path, people.schema, storage.CSV_EXACT)
    assert sorted(map(tuple, back.collect())) == rows


def test_numeric_topic_names_stay_text(spark, scratch):
    log = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    spark.createDataFrame([("007", 0, 1, None, None, None)], log).write.parquet(f"{scratch}/topic_messages.parquet")
    assert topic_log.topic_dedup_replays(spark, scratch).first().topic == "007"


def test_mean_of_integers_beyond_64_bits_in_sum(spark):
    ages = spark.createDataFrame([(2**62,), (2**62,), (2**62,), (None,)], "age long").coalesce(1)
    assert aggregate(ages, MeanOf("age"), ["age"]).first()["mean"] == 2.0**62


def test_no_message_text_is_shuffled(spark, tables_small):
    for job in (topic_log.topic_words_per_message, topic_log.topic_word_count_total):
        plan = job(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
        exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert exchanges and not any("value#" in line for line in exchanges)
        assert "SortMergeJoin" not in plan
