"""Property tests: column expressions against plain-Python definitions, and invariants of
lookups and aggregates under any data and partitioning."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.functions.text import code_points, split_on_space, words
from rivulet.operators.aggregates import MeanOf, aggregate

# Characters chosen to hit every splitting rule: ASCII white space, U+3000, a combining
# accent, CJK, punctuation and letters.
ALPHABET = [" ", "\t", "\n", "\x0b", "\x0c", "\r", "　", "e", "́", "木", "A", ",", "x"]
TEXT = st.text(alphabet=ALPHABET, max_size=12)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def python_words(text: str) -> list[str]:
    return [w for w in re.split(r"[ \t\n\x0b\x0c\r]+", text) if w]


def jvm_split_on_space(text: str) -> list[str]:
    """``String.split(" ")``: trailing empty pieces are removed; no match keeps the text."""
    if text == "":
        return [""]
    pieces = text.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_words_and_splits_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", words("t").alias("w"), split_on_space("t").alias("s"), code_points("t").alias("c")).collect()
    for r in rows:
        text = texts[r.i]
        assert r.w == python_words(text)
        assert r.s == jvm_split_on_space(text)
        assert r.c == list(text)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), max_size=40), st.integers(1, 7))
def test_two_phase_mean_ignores_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "age int").repartition(parts)
    got = aggregate(df, MeanOf("age"), ["age"]).first()[0]
    present = [v for v in values if v is not None]
    if not present:
        assert got is None
    else:
        assert abs(got - sum(present) / len(present)) <= 1e-9 * max(1.0, abs(sum(present) / len(present)))
    builtin = df.agg(F.avg("age")).first()[0]
    assert (got is None and builtin is None) or abs(got - builtin) <= 1e-6 * max(1.0, abs(builtin))
