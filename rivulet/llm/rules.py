"""Quality rules whose thresholds follow the data of each language and source.

Texts are measured with built-in functions.  Mergeable quantile sketches of every measure are built for
each language and source and merged into sketches of the language, so thresholds need one small row per
group, however many documents it has.  A document is kept if none of its measures lies far outside the
middle half of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import read_table, work_dir

WHITE = " \t\n\x0b\f\r"
WINDOW = 8
# A source with fewer documents than this is judged by the thresholds of its language.
LEAST_GROUP = 200
# How many times the spread of the middle half a measure may lie above it, and the least spread assumed.
REACH = 10.0
MEASURES = {"symbols_per_word": 0.02, "capitals_per_char": 0.01, "word_length": 0.5, "marks_per_word": 0.05}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def word_list(text: Column) -> Column:
    """The words of a text: runs of characters other than space and tab to carriage return."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a window of ``window`` words found twice or more in the text."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(window))))

    def covered(at: Column) -> Column:
        # Each start covers the words up to the next start, but no more than the window.
        return F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window)))),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        )

    def starts_found_again(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(pairs, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, i: (x["h"] == F.get(p, i + 1)["h"]) | (x["h"] == F.get(p, i - 1)["h"])),
            lambda x: x["i"],
        )))

    def count(found: Column) -> Column:
        again = F.size(F.array_distinct(found)) < F.size(found)
        return F.when(again, _let(starts_found_again(found), covered)).otherwise(F.lit(0).cast("long"))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    found = _let(hashed, lambda h: F.when(F.size(h) > window, windows(h)).otherwise(F.array().cast("array<bigint>")))
    return _let(found, count)


def measured(docs: DataFrame) -> DataFrame:
    """The measures of each text; null texts count as empty, and so have no words."""
    text = F.coalesce("text", F.lit(""))

    def without(chars: str) -> Column:
        return F.length(F.translate(text, chars, "")).cast("long")

    length = F.length(text).cast("long")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    counted = _let(word_list(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("again")))
    return docs.select(
        "doc_id", "lang", "source", counted.alias("w"), without(WHITE).alias("word_chars"),
        (length - without("#*$%&|<>")).alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        (length - without(capitals)).alias("capitals"), (length - without("!?;:=/\\_~^+@")).alias("marks"),
    ).select(
        "doc_id", "lang", "source", F.col("w.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("w.again").alias("n_repeat_words"),
        F.try_divide("n_symbols", "w.n").alias("symbols_per_word"),
        F.try_divide("capitals", "word_chars").alias("capitals_per_char"),
        F.try_divide("word_chars", "w.n").alias("word_length"),
        F.try_divide("marks", "w.n").alias("marks_per_word"),
    )


def thresholds(measures: DataFrame) -> DataFrame:
    """Upper bounds of every measure for each language and source, null ones included."""
    names = list(MEASURES)
    by_source = measures.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in names)
    )
    by_lang = by_source.groupBy(F.col("lang").alias("__lang")).agg(
        *(F.kll_merge_agg_double(name).alias(f"__{name}") for name in names)
    )

    def bound(name: str) -> Column:
        sketch = F.when(F.col("n") >= LEAST_GROUP, F.col(name)).otherwise(F.col(f"__{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q).cast("double")) for q in (0.25, 0.75))
        known = F.kll_sketch_get_n_double(sketch) > 0
        return F.when(known, high + REACH * F.greatest(high - low, F.lit(MEASURES[name])))

    joined = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("__lang")))
    return joined.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"), *(bound(n).alias(f"max_{n}") for n in names))


def judged(docs: DataFrame) -> DataFrame:
    """Measures of every document with the verdicts ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``.  Texts under 20 words, and those with over
    30 % of their words in repeated windows, fail whatever their group.
    """
    path = work_dir(docs.sparkSession, "measures") + "/rows"
    measured(docs).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    limits = thresholds(rows)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    within = F.lit(True)
    for name in MEASURES:
        within = within & F.coalesce(F.col(name) <= F.col(f"max_{name}"), F.lit(True))
    same = F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))
    return rows.join(limits, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & within).alias("kept"),
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdicts of all documents; one row for each row of ``documents``."""
    return judged(read_table(spark, tables_dir, "documents"))
