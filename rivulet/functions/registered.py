"""Functions registered in the session so SQL can call them.

Scalar and table functions are defined in SQL, so Spark inlines their bodies into the
query plan: they run inside generated code, with no Python worker and no per-row callback.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# The greeting put in front of a name: "I am" in Chinese.
GREETING = "我是"

# Java regex for one run of ASCII white space (space, tab, LF, VT, FF, CR).
_WS_RUN_SQL = r"[ \\t\\n\\x0B\\f\\r]+"


def register_greeting(spark: SparkSession, name: str = "greet") -> str:
    """Register ``name(text)`` = greeting followed by the text; null stays null."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS STRING "
        f"RETURN '{GREETING}' || text"
    )
    return name


def register_name_parts(spark: SparkSession, name: str = "name_parts") -> str:
    """Register the table function ``name(text)`` returning (part_no, part) rows.

    Parts are the maximal runs of characters other than ASCII white space, numbered from 1
    in order; a null, empty or all-space text returns no rows.
    """
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING)
            RETURNS TABLE (part_no INT, part STRING)
            RETURN SELECT CAST(pos + 1 AS INT), col
                   FROM (SELECT posexplode(filter(split(coalesce(text, ''), '{_WS_RUN_SQL}', -1),
                                                  x -> x <> '')))"""
    )
    return name


def register_warehouse_function(
    spark: SparkSession,
    name: str = "wh_upper",
    class_name: str = "org.apache.hadoop.hive.ql.udf.generic.GenericUDFUpper",
) -> str:
    """Register a function written for the warehouse's (Hive's) function interface.

    Needs a session built with Hive support (``spark.sql.catalogImplementation=hive``).
    """
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "hive":
        raise RuntimeError("warehouse functions need a session with Hive support enabled")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} AS '{class_name}'")
    return name
