"""Text column expressions.

All of these are built-in Spark expressions, so they run inside whole-stage code
generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as the tokenizer understands it: space, tab, LF, VT, FF, CR.
# Anything else (U+3000, no-break space, ...) is part of a word.
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Array of the maximal runs of non-ASCII-white-space characters, in order.

    Leading, trailing and repeated white space produce no empty words, an empty or
    null text gives an empty array.  Words keep case, accents and Unicode form.
    """
    return F.array_remove(F.split(F.coalesce(_col(text), F.lit("")), ASCII_WHITESPACE_RUN, -1), "")


def word_count(text: Column | str) -> Column:
    """Number of words in ``text`` as :func:`words` defines them (0 for null)."""
    return F.size(words(text))


def explode_words(text: Column | str, name: str = "word") -> Column:
    """One row per word occurrence: ``select(explode_words("line"))``."""
    return F.explode(words(text)).alias(name)


def split_on_space(text: Column | str) -> Column:
    """Split on the single U+0020 space the way the JVM's ``String.split(" ")`` does.

    Empty pieces at the start and between adjacent spaces are kept, empty pieces at the
    end are dropped; an empty text gives ``[""]`` and a text of spaces only gives ``[]``.
    Tabs, CR, LF and other white space are ordinary characters here.
    """
    t = _col(text)
    trimmed = F.rtrim(t, F.lit(" "))
    return (
        F.when(t.isNull(), F.lit(None))
        .when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def code_points(text: Column | str) -> Column:
    """Array of the text's Unicode code points, each as a one-character string.

    ``(?s).`` matches one code point (surrogate pairs stay whole) including line breaks;
    a decomposed accent yields its base letter and the combining mark separately.
    """
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit("(?s)."), 0)


def decode_utf8(raw: Column | str) -> Column:
    """Bytes to text, read as UTF-8; null stays null and empty bytes give an empty string."""
    return _col(raw).cast("string")


def interval_start(ts: Column | str, seconds: int) -> Column:
    """``ts`` floored to a multiple of ``seconds`` since the epoch (UTC), as a timestamp.

    Computed on epoch microseconds, so the result does not depend on the session time zone.
    """
    step = int(seconds) * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
