"""Storage jobs: formats, save modes, default format, catalog tables and databases."""

import os

import pytest

from rivulet.plans import storage as st
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    (st.format_round_trip, st.FORMAT_ROUND_TRIP_SQL),
    (st.save_modes, st.SAVE_MODES_SQL),
    (st.default_format_switch, st.DEFAULT_FORMAT_SWITCH_SQL),
    (st.people_warehouse_table, st.PEOPLE_WAREHOUSE_TABLE_SQL),
    (st.scan_jdbc_people, st.SCAN_JDBC_PEOPLE_SQL),
    (st.people_db_append, st.PEOPLE_DB_APPEND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_mid, job, sql):
    assert_same(rows_of_spark(job(spark, tables_mid)), rows_of_duck(duck(tables_mid), sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(rows_of_spark(job(spark, odd)), rows_of_duck(duck(odd), sql))


def test_default_restored(spark, tables_small):
    before = spark.conf.get("spark.sql.sources.default")
    st.default_format_switch(spark, tables_small)
    assert spark.conf.get("spark.sql.sources.default") == before


def test_csv_keeps_awkward_strings(spark, scratch):
    # Made-up names chosen to break naive CSV handling.
    rows = [(1, None, 1), (2, "", 2), (3, '  pad, "q" ', None), (4, "Zoë 李", 4)]
    df = spark.createDataFrame(rows, st.PEOPLE_SCHEMA)
    path = st.save_as(df, "csv", os.path.join(scratch, "c"), st.CSV_EXACT)
    back = st.load_as(spark, "csv", path, st.PEOPLE_SCHEMA, st.CSV_EXACT)
    assert sorted(map(tuple, back.collect())) == rows
