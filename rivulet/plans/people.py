"""Jobs over the people database table (person_id, name, age).

Names are kept exactly as stored: null, empty, padded and lower-cased names are data, not
noise, and no job trims or folds them unless its purpose is to split the name.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.registered import register_greeting, register_name_parts
from rivulet.functions.text import words
from rivulet.session import read_table

PEOPLE = "person_records"
PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)


def people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PEOPLE)


# -- people_age_plus_one ---------------------------------------------------------------

PEOPLE_AGE_PLUS_ONE_SQL = """
SELECT person_id, name, age::BIGINT + 1 AS age_plus_one FROM person_records
"""


def people_age_plus_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name with a computed column: the age plus one, as a 64-bit integer."""
    p = people(spark, tables_dir)
    return p.select("person_id", "name", (F.col("age").cast("bigint") + 1).alias("age_plus_one"))


# -- people_older_than_19 --------------------------------------------------------------

PEOPLE_OLDER_THAN_19_SQL = "SELECT person_id, name, age FROM person_records WHERE age > 19"


def people_older_than(spark: SparkSession, tables_dir: str, bound: int = 19) -> DataFrame:
    """People whose age is strictly greater than ``bound`` (null ages left out).

    The comparison is pushed into the Parquet scan as a row-group filter.
    """
    return people(spark, tables_dir).where(F.col("age") > F.lit(bound))


def people_older_than_19(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_older_than(spark, tables_dir, 19)


# -- people_count_by_age ---------------------------------------------------------------

PEOPLE_COUNT_BY_AGE_SQL = "SELECT age, count(*)::BIGINT AS cnt FROM person_records GROUP BY age"


def people_count_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per age; a null age is a group of its own."""
    return people(spark, tables_dir).groupBy("age").count().withColumnRenamed("count", "cnt")


# -- people_same_name_ids --------------------------------------------------------------

PEOPLE_SAME_NAME_IDS_SQL = """
SELECT name, age, list_sort(list(person_id)) AS person_ids, count(*)::BIGINT AS n
FROM person_records GROUP BY name, age HAVING count(*) >= 2
"""


def people_same_name_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every (name, age) held by two or more records, the ids of those records.

    All groups gather their ids, and those of a single record are dropped; the id list is the result
    itself, so its size is the size of a duplicate group.
    """
    p = people(spark, tables_dir)
    return (
        p.groupBy("name", "age")
        .agg(F.array_sort(F.collect_list("person_id")).alias("person_ids"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


# -- preview_people --------------------------------------------------------------------

PREVIEW_PEOPLE_SQL = "SELECT person_id, name, age FROM person_records ORDER BY person_id LIMIT 20"


def preview_people(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest person_id, in order.

    ``orderBy().limit()`` plans as a top-k: each task keeps its ``n`` smallest rows and only
    those are merged, so nothing like a full sort happens.
    """
    return people(spark, tables_dir).orderBy("person_id").limit(n)


# -- global_view_teens -----------------------------------------------------------------

GLOBAL_VIEW_TEENS_SQL = "SELECT person_id, name, age FROM person_records WHERE age BETWEEN 13 AND 19"


def share_globally(df: DataFrame, name: str) -> str:
    """Register ``df`` as a global temporary view; an existing name is an error."""
    df.createGlobalTempView(name)
    return f"global_temp.{name}"


def global_view_teens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teenagers (13 to 19 inclusive) queried from a second session through a global view."""
    view = share_globally(people(spark, tables_dir), f"people_{uuid.uuid4().hex[:10]}")
    other = spark.newSession()
    return other.sql(f"SELECT person_id, name, age FROM {view} WHERE age BETWEEN 13 AND 19")


# -- udf_name_prefix -------------------------------------------------------------------

UDF_NAME_PREFIX_SQL = "SELECT person_id, '我是' || name AS greeting, age FROM person_records"


def udf_name_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A registered greeting function called from SQL over the people table."""
    fn = register_greeting(spark)
    view = f"people_{uuid.uuid4().hex[:10]}"
    people(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT person_id, {fn}(name) AS greeting, age FROM {view}")


# -- name_parts_expand -----------------------------------------------------------------

NAME_PARTS_EXPAND_SQL = r"""
SELECT person_id, (generate_subscripts(parts, 1))::INTEGER AS part_no, unnest(parts) AS part
FROM (SELECT person_id,
             list_filter(regexp_split_to_array(coalesce(name, ''), '[ \t\n\x0B\f\r]+'),
                         lambda x: x <> '') AS parts
      FROM person_records)
"""


def name_parts_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per part of each person's name, through a registered table function."""
    fn = register_name_parts(spark)
    view = f"people_{uuid.uuid4().hex[:10]}"
    people(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT p.person_id, t.part_no, t.part FROM {view} p, LATERAL {fn}(p.name) t"
    )


# -- nested_person_info ----------------------------------------------------------------

NESTED_PERSON_INFO_SQL = r"""
SELECT person_id, {'name': name, 'age': age} AS info,
       list_filter(regexp_split_to_array(coalesce(name, ''), '[ \t\n\x0B\f\r]+'),
                   lambda x: x <> '') AS name_parts
FROM person_records
"""


def nest_person(df: DataFrame) -> DataFrame:
    """person_id, info = struct(name, age), name_parts = array of the name's parts."""
    return df.select(
        "person_id",
        F.struct("name", "age").alias("info"),
        words("name").alias("name_parts"),
    )


def unnest_person(nested: DataFrame) -> DataFrame:
    """Read the struct back field by field."""
    return nested.select("person_id", F.col("info.name").alias("name"), F.col("info.age").alias("age"))


def nested_person_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nest_person(people(spark, tables_dir))


# -- row_object_roundtrip --------------------------------------------------------------

ROW_OBJECT_ROUNDTRIP_SQL = "SELECT person_id, name, age FROM person_records"


def rows_to_records_and_back(df: DataFrame) -> DataFrame:
    """Turn each row into a record object, read its fields by name, rebuild the table.

    The objects live only inside the tasks; the table is rebuilt from the distributed
    collection with the original schema, so names and types are kept exactly.
    """
    schema = df.schema
    fields = schema.fieldNames()
    record = Row(*fields)
    rebuilt = df.rdd.map(lambda r: record(*(r[f] for f in fields)))
    return df.sparkSession.createDataFrame(rebuilt, schema)


def row_object_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_to_records_and_back(people(spark, tables_dir))


# -- typed_record_transform ------------------------------------------------------------


@dataclass(frozen=True)
class Person:
    person_id: int
    name: str | None
    age: int | None


@dataclass(frozen=True)
class NamePart:
    person_id: int
    part_no: int
    part: str
    age_band: int | None


def plausible_adult(p: Person) -> bool:
    """Filter: ages 18 to 120."""
    return p.age is not None and 18 <= p.age <= 120


def name_parts_with_band(p: Person):
    """Flat-map: one record per name part, carrying the person's age band (decade)."""
    band = None if p.age is None else p.age // 10 * 10
    parts = [w for w in re.split(r"[ \t\n\x0b\f\r]+", p.name or "") if w]
    for i, part in enumerate(parts, start=1):
        yield NamePart(p.person_id, i, part, band)


def typed_record_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter then flat-map people records with plain Python functions over dataclasses."""
    from rivulet.operators.records import typed_flat_map, typed_filter

    adults = typed_filter(people(spark, tables_dir), Person, plausible_adult)
    return typed_flat_map(adults, Person, NamePart, name_parts_with_band)


# -- udf_hive_call ---------------------------------------------------------------------


def udf_hive_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call a function written for the warehouse's (Hive's) function interface from SQL.

    The function is Hive's generic upper-casing function, registered under a session name;
    the session must have been built with Hive support.
    """
    from rivulet.functions.registered import register_warehouse_function

    fn = register_warehouse_function(spark)
    view = f"people_{uuid.uuid4().hex[:10]}"
    people(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT person_id, {fn}(name) AS name_upper, age FROM {view}")
