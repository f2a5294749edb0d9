"""People table and people file jobs, checked against DuckDB SQL and by hand."""

import pytest
from pyspark.sql import functions as F

from rivulet.operators.records import TypedViewRefused, as_typed
from rivulet.plans import people as pp


def test_preview_is_ordered(spark, tables_mid):
    ids = [r.person_id for r in pp.preview_people(spark, tables_mid).collect()]
    assert ids == sorted(ids) and len(ids) == 20


def test_as_typed_rejects_bigint_into_int_and_missing_column(spark):
    from pyspark.sql import types as T

    declared = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    wide = spark.createDataFrame([("a", 1)], "name string, age bigint")
    with pytest.raises(TypedViewRefused):
        as_typed(wide, declared)
    with pytest.raises(TypedViewRefused):
        as_typed(spark.createDataFrame([("a",)], "name string"), declared)
    narrow = spark.createDataFrame([("a", 1)], "name string, age smallint")
    assert as_typed(narrow, declared).schema == declared


def test_global_view_name_clash_is_an_error(spark):
    df = spark.range(1)
    pp.share_globally(df, "clash_view")
    with pytest.raises(Exception):
        pp.share_globally(df, "clash_view")
    spark.catalog.dropGlobalTempView("clash_view")


def test_udaf_mean_edge_values(spark):
    from rivulet.operators.aggregates import MeanOf, aggregate

    df = spark.createDataFrame([(10,), (None,), (20,)], "age int")
    assert aggregate(df, MeanOf("age"), ["age"]).first()[0] == 15.0
    empty = spark.createDataFrame([], "age int")
    assert aggregate(empty, MeanOf("age"), ["age"]).first()[0] is None
    big = spark.createDataFrame([(2147483647,), (2147483647,)], "age int").repartition(2)
    assert aggregate(big, MeanOf("age"), ["age"]).first()[0] == 2147483647.0


def test_typed_record_transform_against_plain_columns(spark, tables_mid):
    got = pp.typed_record_transform(spark, tables_mid)
    expected = (
        pp.people(spark, tables_mid)
        .where("age BETWEEN 18 AND 120")
        .select("person_id", F.posexplode(F.filter(F.split(F.coalesce("name", F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda x: x != "")), "age")
        .select("person_id", (F.col("pos") + 1).alias("part_no"), F.col("col").alias("part"), (F.floor(F.col("age") / 10) * 10).alias("age_band"))
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_partial_buffers_are_computed_in_parallel(spark):
    from rivulet.operators.aggregates import MeanOf, aggregate

    df = spark.range(0, 1000, numPartitions=6).selectExpr("CAST(id AS INT) AS age")
    result = aggregate(df, MeanOf("age"), ["age"])
    assert result.first()[0] == 499.5
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange SinglePartition" in plan or "SinglePartition" in plan
