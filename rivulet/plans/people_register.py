"""Importing people files into the register while they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.lookup import checked_broadcast
from rivulet.plans.people_files import LINES, PEOPLE_LINES_VALIDATE_SQL, validate_lines
from rivulet.session import read_table, work_dir
from rivulet.sources.files import write_line_files
from rivulet.sources.fs import make_dirs
from rivulet.streaming.runner import read_batches, run_foreach_batch, write_batch

PEOPLE_REGISTER_IMPORT_SQL = f"""
SELECT DISTINCT name, age::INTEGER AS age FROM ({PEOPLE_LINES_VALIDATE_SQL}) v
WHERE ok AND age BETWEEN -2147483648 AND 2147483647
  AND NOT EXISTS (SELECT 1 FROM person_records r WHERE r.name = v.name AND r.age = v.age)
"""

ADDED = "person_id bigint, name string, age int"
REJECTED = "file_name string, line string"
_PERSON = ["name", "age"]


def arriving_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line) of the files that arrive below ``folder``, each in a folder ``file_name=<its name>``."""
    lines = spark.readStream.schema("value string").option("lineSep", "\n").text(f"{folder}/file_name=*")
    name = F.regexp_extract("_metadata.file_path", "/file_name=([^/]*)/", 1)
    for _ in range(2):  # escaped once in the name of the folder, and once in its address
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return lines.select(name.alias("file_name"), F.col("value").alias("line"))


def import_handler(records: DataFrame, store: str):
    """Add the people of new files who are not registered yet, and set other lines aside.

    The register consists of ``records`` and of those added by earlier micro-batches.  A repeated micro-batch replaces
    what it wrote, so everyone is added once.
    """

    def handle(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        checked = validate_lines(lines.withColumn("line_id", F.lit(0)), "line").withColumn("age", F.col("age").try_cast("int"))
        checked = checked.withColumn("ok", F.col("ok") & F.col("age").isNotNull()).persist()
        write_batch(checked.where("NOT ok").select("file_name", "line"), f"{store}/quarantine", batch_id)
        added = read_batches(spark, f"{store}/added", f"{ADDED}, batch_id long").where(F.col("batch_id") < batch_id)
        register = records.select("person_id", *_PERSON).unionByName(added.drop("batch_id"))
        people = checked.where("ok").select(_PERSON).distinct().persist()
        # The people of a few files are few: the register is filtered where it is read, and not shuffled.
        known = register.join(checked_broadcast(people), _PERSON, "left_semi").select(_PERSON)
        last = register.agg(F.coalesce(F.max("person_id"), F.lit(0))).first()[0]
        # Ids rise within each task and leave gaps between tasks, so no task has to number everyone.
        fresh = people.join(known, _PERSON, "left_anti").withColumn("person_id", F.monotonically_increasing_id() + (last + 1))
        write_batch(fresh.select("person_id", *_PERSON), f"{store}/added", batch_id)
        people.unpersist()
        checked.unpersist()

    return handle


def start_import(spark: SparkSession, folder: str, records: DataFrame, store: str, interval: str = "3 seconds"):
    """Watch ``folder`` and import its new files at every ``interval``, until the returned query is stopped.

    A later start with the same ``store`` goes on with the files that came meanwhile.
    """
    stream = arriving_lines(spark, folder)
    return run_foreach_batch(stream, import_handler(records, store), f"{store}/checkpoint", processing_time=interval)


def added_people(spark: SparkSession, store: str) -> DataFrame:
    return read_batches(spark, f"{store}/added", ADDED)


def people_register_import(spark: SparkSession, tables_dir: str, interval: str = "3 seconds") -> DataFrame:
    """Import the people files into the register as they arrive; returns the people who were added."""
    store = work_dir(spark, "people-register")
    folder = f"{store}/arriving"
    make_dirs(folder)
    query = start_import(spark, folder, read_table(spark, tables_dir, "person_records"), store, interval)
    try:
        write_line_files(read_table(spark, tables_dir, LINES), folder, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    return added_people(spark, store)
