"""Saving and loading tables: file formats, save modes, the default format, the catalog
and databases.

Every job writes to new folders below the shared work folder and reads back what it wrote,
so a result row exists only if it survived the storage round trip.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rivulet.plans.people import PEOPLE_SCHEMA, people
from rivulet.session import work_dir
from rivulet.sources.fs import data_files
from rivulet.sources.jdbc import (
    embedded_derby_url,
    key_bounds,
    read_query,
    read_table_partitioned,
    read_table_ranges,
    write_table,
)

# CSV settings that keep every string exactly: padding is not trimmed, quotes are doubled,
# an empty string is a quoted empty field and a null is a marker of two control characters, so the
# two stay distinct when read back.  A text that begins with the first of them is written with one more, so no
# text equals the marker.  Texts may hold line breaks, so a file is read as a whole.
MARK = "\x01"
CSV_EXACT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": MARK + "\x02",
    "multiLine": "true",
    "encoding": "UTF-8",
}

FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"encoding": "UTF-8", "ignoreNullFields": "true"},
    "csv": CSV_EXACT,
}


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    texts = {field.name for field in df.schema if isinstance(field.dataType, T.StringType)}
    return df.select(*(change(F.col(f"`{name}`")).alias(name) if name in texts else f"`{name}`" for name in df.columns))


def save_as(df: DataFrame, fmt: str, path: str, options: dict[str, str] | None = None) -> str:
    if fmt == "csv":
        df = _each_text(df, lambda text: F.when(text.startswith(MARK), F.concat(F.lit(MARK), text)).otherwise(text))
    df.write.format(fmt).options(**(options or {})).mode("errorifexists").save(path)
    return path


def load_as(spark: SparkSession, fmt: str, path: str, schema: T.StructType, options: dict[str, str] | None = None) -> DataFrame:
    """Load with the table's own schema (no inference); CSV takes column order from the header."""
    reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
    if fmt == "csv":
        back = reader.option("enforceSchema", "false").load(path)
        return _each_text(back, lambda text: F.when(text.startswith(MARK), F.substring(text, 2, 2**31 - 1)).otherwise(text))
    return reader.load(path)


# -- format_round_trip -----------------------------------------------------------------

FORMAT_ROUND_TRIP_SQL = """
SELECT f.format, p.person_id, p.name, p.age
FROM person_records p, (VALUES ('parquet'), ('json'), ('csv')) f(format)
"""


def format_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the people table as Parquet, JSON and CSV (with header) and read each back."""
    src = people(spark, tables_dir)
    root = work_dir(spark, "formats")
    parts = []
    for fmt, options in FORMAT_OPTIONS.items():
        path = save_as(src, fmt, f"{root}/{fmt}", options)
        back = load_as(spark, fmt, path, PEOPLE_SCHEMA, options)
        parts.append(back.select(F.lit(fmt).alias("format"), "person_id", "name", "age"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- save_modes ------------------------------------------------------------------------

SAVE_MODES_SQL = """
SELECT * FROM (VALUES ('error', 'error', 2::BIGINT),
                      ('append', 'ok', (SELECT count(*) FROM person_records) + 2),
                      ('overwrite', 'ok', (SELECT count(*) FROM person_records)),
                      ('ignore', 'ok', 2::BIGINT)) t(mode, outcome, target_rows)
"""

SAVE_MODES = ("error", "append", "overwrite", "ignore")


def write_with_mode(df: DataFrame, path: str, mode: str) -> str:
    """Write in a save mode; return 'ok', or 'error' when the mode refuses an existing target."""
    try:
        df.write.mode(mode).parquet(path)
        return "ok"
    except AnalysisException as exc:
        if "PATH_ALREADY_EXISTS" in str(exc) or "already exists" in str(exc):
            return "error"
        raise


def save_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and resulting row count of writing the whole table under each save mode."""
    src = people(spark, tables_dir)
    seed = src.orderBy("person_id").limit(2)
    root = work_dir(spark, "save-modes")
    report = []
    for mode in SAVE_MODES:
        target = f"{root}/{mode}"
        seed.write.parquet(target)
        outcome = write_with_mode(src, target, mode)
        report.append((mode, outcome, spark.read.parquet(target).count()))
    return spark.createDataFrame(report, "mode string, outcome string, target_rows bigint")


# -- default_format_switch -------------------------------------------------------------

DEFAULT_FORMAT_SWITCH_SQL = "SELECT person_id, name, age FROM person_records"

DEFAULT_SOURCE_KEY = "spark.sql.sources.default"


class default_format:
    """Context manager: switch the session's default data source, restore it afterwards."""

    def __init__(self, spark: SparkSession, fmt: str):
        self.spark, self.fmt, self.previous = spark, fmt, None

    def __enter__(self):
        self.previous = self.spark.conf.get(DEFAULT_SOURCE_KEY)
        self.spark.conf.set(DEFAULT_SOURCE_KEY, self.fmt)
        return self

    def __exit__(self, *exc):
        self.spark.conf.set(DEFAULT_SOURCE_KEY, self.previous)
        return False


def default_format_switch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save and load through the default source while it is JSON, then restore the default."""
    src = people(spark, tables_dir)
    target = f"{work_dir(spark, 'default-format')}/people"
    with default_format(spark, "json"):
        src.write.save(target)
        back = spark.read.schema(PEOPLE_SCHEMA).load(target)
    written = [p.rsplit("/", 1)[-1] for p in data_files(target)]
    if not written or not all(".json" in n for n in written):
        raise RuntimeError(f"expected JSON files in {target}, found {written[:3]}")
    return back.select("person_id", "name", "age")


# -- people_warehouse_table ------------------------------------------------------------

PEOPLE_WAREHOUSE_TABLE_SQL = "SELECT person_id, name, age FROM person_records"


def save_catalog_table(df: DataFrame, name: str, location: str) -> None:
    """Create (or replace) a persistent Parquet table in the session catalog at ``location``."""
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)


def people_warehouse_table(spark: SparkSession, tables_dir: str, name: str = "people_warehouse") -> DataFrame:
    """Create a catalog table of people, find it in the table listing, read it by name."""
    save_catalog_table(people(spark, tables_dir), name, work_dir(spark, "warehouse") + f"/{name}")
    listed = {r.tableName for r in spark.sql(f"SHOW TABLES LIKE '{name}'").collect()}
    if name not in listed:
        raise RuntimeError(f"table {name} is missing from the catalog listing")
    return spark.table(name).select("person_id", "name", "age")


# -- scan_jdbc_people ------------------------------------------------------------------

SCAN_JDBC_PEOPLE_SQL = "SELECT person_id, name, age FROM person_records"


def people_database(spark: SparkSession, tables_dir: str, columns: list[str]) -> tuple[str, str]:
    """A stand-in database (embedded Derby) holding the people table; returns (url, table)."""
    url = embedded_derby_url(work_dir(spark, "people-db") + "/db")
    table = "PEOPLE"
    write_table(people(spark, tables_dir).select(*columns), url, table, mode="overwrite")
    return url, table


def scan_jdbc_people(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    """Read the people database table in parallel range reads over person_id."""
    url, table = people_database(spark, tables_dir, ["person_id", "name", "age"])
    lo, hi = key_bounds(people(spark, tables_dir), "person_id")
    df = read_table_partitioned(spark, url, table, "person_id", lo, hi, partitions)
    return df.select(
        F.col("person_id").cast("bigint"), F.col("name").cast("string"), F.col("age").cast("int")
    )


# -- people_db_append ------------------------------------------------------------------

# The two records the job appends (caller-given names, ages 21 and 25).
NEW_PEOPLE = [("Nuala Brennick", 21), ("Osk Varda", 25)]

PEOPLE_DB_APPEND_SQL = """
SELECT name, age FROM person_records
UNION ALL SELECT * FROM (VALUES ('Nuala Brennick', 21), ('Osk Varda', 25)) t(name, age)
"""


def append_people(spark: SparkSession, url: str, table: str, records: list[tuple[str, int]]) -> None:
    new = spark.createDataFrame(records, "name string, age int")
    write_table(new, url, table, mode="append")


def people_db_append(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    """Append two records to the people database table and read the whole table back."""
    url, table = people_database(spark, tables_dir, ["name", "age"])
    append_people(spark, url, table, NEW_PEOPLE)
    bounds = read_query(spark, url, f'SELECT MIN("age") AS LO, MAX("age") AS HI FROM {table}').first()
    lo = int(bounds["LO"]) if bounds["LO"] is not None else 0
    hi = int(bounds["HI"]) if bounds["HI"] is not None else 0
    df = read_table_ranges(spark, url, table, "age", lo, hi, partitions)
    return df.select(F.col("name").cast("string"), F.col("age").cast("int"))
