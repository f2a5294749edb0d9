"""Batch jobs over lines typed into socket receivers (line_id, received_at, receiver, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import split_on_space, words
from rivulet.operators.reuse import cache_then_checkpoint, processing_time_ms
from rivulet.plans.topic_log import count_words
from rivulet.session import read_table

SOCKET = "socket_lines"

_WORDS_SQL = r"""(SELECT unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS word
                  FROM socket_lines)"""


def socket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SOCKET)


# -- word_counts_sorted ----------------------------------------------------------------

WORD_COUNTS_SORTED_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt FROM {_WORDS_SQL} WHERE word <> '' GROUP BY word ORDER BY word
"""


def word_counts_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over all socket lines in ascending code-point order of the word.

    Spark compares strings by their UTF-8 bytes, which orders them by code point.  The sort
    range-partitions the (already aggregated) counts, so no single task sorts everything.
    """
    return count_words(socket_lines(spark, tables_dir).select("line"), "line").orderBy("word")


# -- word_total_accumulator ------------------------------------------------------------

WORD_TOTAL_ACCUMULATOR_SQL = f"""
SELECT count(*)::BIGINT AS total FROM {_WORDS_SQL} WHERE word <> ''
"""


def word_total_accumulator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of words over all lines, as one total.

    Counted as an aggregate, not with an accumulator updated inside a transformation: the
    aggregate's partial sums come only from successful task attempts, so retried tasks and
    recomputed stages cannot count twice.
    """
    lines = socket_lines(spark, tables_dir)
    return lines.agg(F.coalesce(F.sum(F.size(words("line")).cast("bigint")), F.lit(0)).alias("total"))


# -- word_match_accumulator ------------------------------------------------------------

# The substring a word must contain by default: the CJK character for "wood".
DEFAULT_TARGET = "木"

WORD_MATCH_ACCUMULATOR_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt FROM {_WORDS_SQL}
WHERE word <> '' AND contains(word, '{DEFAULT_TARGET}') GROUP BY word
"""


def words_containing(lines: DataFrame, text: str, target: str) -> DataFrame:
    """Occurrences of each word containing ``target`` (exact code points, no folding).

    Partial counts are merged by the shuffle, so the result does not depend on how the
    lines are split over tasks, and retried tasks contribute once.
    """
    exploded = lines.select(F.explode(words(text)).alias("word"))
    return exploded.where(F.col("word").contains(target)).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def word_match_accumulator(spark: SparkSession, tables_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    return words_containing(socket_lines(spark, tables_dir), "line", target)


# -- word_stamp_checkpoint -------------------------------------------------------------


def word_stamp_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp each word occurrence with the processing time, total per word, then cache and
    checkpoint so that later reads return the stored stamps instead of new ones."""
    exploded = socket_lines(spark, tables_dir).select(F.explode(words("line")).alias("word"))
    stamped = exploded.withColumn("stamp", processing_time_ms())
    totals = stamped.groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("stamp").cast("bigint").alias("stamp_sum")
    )
    return cache_then_checkpoint(totals)


# -- processing_time_stamp -------------------------------------------------------------


def processing_time_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with the wall-clock time of the query in epoch milliseconds."""
    return socket_lines(spark, tables_dir).select("line_id", processing_time_ms().alias("stamp_ms"))


# -- str_split_pieces ------------------------------------------------------------------


def str_split_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line split on single spaces, keeping leading and inner empty pieces."""
    return socket_lines(spark, tables_dir).select("line_id", split_on_space("line").alias("pieces"))
