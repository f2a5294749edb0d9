"""Importing people files while they arrive.  All people are made up for the test."""

from rivulet.plans import people_register as pr
from rivulet.sources.files import write_line_files
from rivulet.sources.fs import make_dirs
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

LINES = "line_id bigint, file_name string, line string"


def test_matches_sql_with_new_ids(spark, tables_small):
    added = pr.people_register_import(spark, tables_small)
    assert_same(rows_of_spark(added.select("name", "age")), rows_of_duck(duck(tables_small), pr.PEOPLE_REGISTER_IMPORT_SQL))
    ids = [r.person_id for r in added.collect()]
    known = {r.person_id for r in spark.read.parquet(f"{tables_small}/person_records.parquet").collect()}
    assert len(set(ids)) == len(ids) and not known & set(ids)


def test_each_file_is_taken_once_across_restarts(spark, scratch):
    records = spark.createDataFrame([(7, "Ann", 23), (9, "ann", None)], "person_id bigint, name string, age int")
    make_dirs(f"{scratch}/arriving")

    def run(*deliveries):
        query = pr.start_import(spark, f"{scratch}/arriving", records, scratch, "0 seconds")
        for rows in deliveries:
            write_line_files(spark.createDataFrame(rows, LINES), f"{scratch}/arriving", mode="append")
            query.processAllAvailable()
        query.stop()
        return sorted((r.name, r.age) for r in pr.added_people(spark, scratch).collect())

    first = [(1, "a+b %.txt", "Ann,23"), (2, "a+b %.txt", "ann,23"), (3, "a+b %.txt", ",5"), (4, "a+b %.txt", "x"), (5, "a+b %.txt", "ann,23")]
    second = [(6, "c.json", '{"name":"ann","age":23}'), (7, "c.json", '{"name":"Bo","age":99999999999}'), (8, "c.json", '{"name":"Bo","age":1}')]
    assert run(first, second) == [("", 5), ("Bo", 1), ("ann", 23)]
    assert run([(9, "d.txt", "Bo,1"), (10, "d.txt", "Cy,2")]) == [("", 5), ("Bo", 1), ("Cy", 2), ("ann", 23)]
    rejected = {(r.file_name, r.line) for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert rejected == {("a+b %.txt", "x"), ("c.json", '{"name":"Bo","age":99999999999}')}
