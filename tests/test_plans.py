"""Physical plan shapes: filters and columns reach the scan, small sides are broadcast,
Python stays out of the plans that do not need it."""

from rivulet.plans import people as pp
from rivulet.plans import socket_words as sw
from rivulet.plans import topic_log as tl


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_is_pushed_into_the_scan(spark, tables_small):
    plan = plan_of(pp.people_older_than_19(spark, tables_small))
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,19)]" in plan


def test_word_count_reads_only_the_columns_it_needs(spark, tables_small):
    plan = plan_of(tl.topic_word_count_total(spark, tables_small))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
    assert "SortAggregate" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_code_list_is_broadcast(spark, tables_small):
    df = tl.broadcast_code_lookup(spark, tables_small)
    df.collect()
    assert "BroadcastHashJoin" in plan_of(df)


def test_lateness_scan_uses_one_shuffle_for_both_windows(spark, tables_small):
    plan = plan_of(tl.late_message_report(spark, tables_small))
    assert plan.count("REPARTITION_BY_COL") == 1


def test_tokenizing_stays_in_the_jvm(spark, tables_small):
    for df in (sw.word_counts_sorted(spark, tables_small), sw.word_match_accumulator(spark, tables_small)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
