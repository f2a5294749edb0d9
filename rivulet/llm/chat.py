"""Conversations as training texts with a bounded number of tokens.

A formatted text is a row of turns, each written ``[role]text</s>``.  The characters of these marks are
escaped inside roles and texts (``&`` as ``&a``, ``<`` as ``&l``, ``[`` as ``&b``, ``]`` as ``&c``), so no text
can forge a turn, and :func:`turns_of` gets every text back.

A long conversation becomes several texts.  Prefix sums of the turns' tokens choose where one ends: always
between turns.  Each later text repeats the system turn and the last few turns before it; the loss mask
covers the assistant turns that are not repeated, so every answer is learnt once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words of a text's own turns (one turn may reach over the end), and of the turns it repeats.
BUDGET, HISTORY = 1024, 256
# Each turn costs this much besides its words, which also bounds the number of turns of a text.
TURN_COST = 4
# Turns whose sums are made together before the sums of groups are added up.
TOGETHER = 4096
END = "</s>"
_ESCAPES = (("&", "&a"), ("<", "&l"), ("[", "&b"), ("]", "&c"))


def escaped(text: Column) -> Column:
    for plain, code in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _spans(turns: DataFrame, budget: int) -> DataFrame:
    """Add ``before`` and ``upto``, prefix sums of tokens within the conversation, and ``span``."""
    group = F.floor(F.col("turn") / TOGETHER)
    turns = turns.withColumn("__group", group)
    sums = turns.groupBy("conv_id", "__group").agg(F.sum("tokens").alias("__sum"))
    earlier = Window.partitionBy("conv_id").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("conv_id").alias("__conv"), F.col("__group").alias("__g"),
        F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"),
    )
    same = F.col("conv_id").eqNullSafe(F.col("__conv")) & F.col("__group").eqNullSafe(F.col("__g"))
    inside = Window.partitionBy("conv_id", "__group").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.sum("tokens").over(inside)
    summed = turns.withColumn("__in", upto).join(sums, same)
    return summed.withColumn("upto", F.col("__in") + F.col("__start")).withColumn("before", F.col("upto") - F.col("tokens")).withColumn(
        "span", F.floor(F.col("before") / budget)
    ).drop("__group", "__conv", "__g", "__start", "__in")


def formatted(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row for each training text: ``conv_id``, ``span``, ``formatted``, ``repeated`` and ``loss``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by turn, then role
    and text.  A null role or text is empty.  ``repeated`` is the number of turns at the start that an
    earlier text has too; ``loss`` lists the (start, length) of the characters that are learnt.
    """
    texts = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    tokens = F.size(F.split(F.col("text"), r"\s+")) + TURN_COST
    turns = _spans(texts.withColumn("tokens", tokens.cast("long")), budget)
    ends = Window.partitionBy("conv_id", "span")
    turns = turns.withColumn("__end", F.max("upto").over(ends))
    own = turns.withColumn("kind", F.lit(2))
    # The last turns of a span open the text that starts where the span ends.
    following = F.floor(F.col("__end") / budget)
    recent = (F.col("__end") - F.col("before") <= history) & (following > F.col("span"))
    again = turns.where(recent).withColumn("span", following).withColumn("kind", F.lit(1))
    system = turns.where((F.col("before") == 0) & (F.col("role") == "system"))
    later = turns.where("span > 0").select(F.col("conv_id").alias("__conv"), F.col("span").alias("__to")).distinct()
    # The first turn stays in front, unless the repeated turns reach back to it.
    kept = system.join(later, F.col("conv_id").eqNullSafe(F.col("__conv"))).withColumn("span", F.col("__to")).withColumn("kind", F.lit(0)).drop("__conv", "__to")
    line = F.concat(F.lit("["), escaped(F.col("role")), F.lit("]"), escaped(F.col("text")), F.lit(END))
    rows = own.unionByName(again).unionByName(kept).select(
        "conv_id", "span", F.struct("before", "kind", "role", line.alias("line"), F.length(escaped(F.col("role"))).alias("skip")).alias("t")
    )
    # Turns without own turns behind them are left over from the end of a conversation.
    grouped = rows.groupBy("conv_id", "span").agg(F.array_sort(F.collect_set("t")).alias("t")).where(F.exists("t", lambda t: t["kind"] == 2))
    grouped = grouped.withColumn("t", F.filter("t", lambda t, i: (i == 0) | (F.get("t", i - 1)["before"] != t["before"])))

    def place(state: Column, t: Column) -> Column:
        start = state["at"] + t["skip"] + 2
        learnt = (t["kind"] == 2) & (t["role"] == "assistant")
        found = F.struct(start.alias("start"), (F.length(t["line"]) - t["skip"] - 2 - len(END)).alias("length"))
        return F.struct((state["at"] + F.length(t["line"])).alias("at"), F.when(learnt, F.concat(state["loss"], F.array(found))).otherwise(state["loss"]).alias("loss"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("loss"))
    return grouped.select(
        "conv_id", "span", F.array_join(F.transform("t", lambda t: t["line"]), "").alias("formatted"),
        F.size(F.filter("t", lambda t: t["kind"] < 2)).alias("repeated"),
        F.aggregate("t", first, place, lambda s: s["loss"]).alias("loss"),
    )


def turns_of(text: Column) -> Column:
    """The (role, text) of each turn of a formatted text."""
    lines = F.split(text, END)
    return F.transform(F.slice(lines, 1, F.size(lines) - 1), lambda line: F.struct(
        unescaped(F.substring_index(F.substr(line, F.lit(2)), "]", 1)).alias("role"),
        unescaped(F.substr(line, F.instr(line, "]") + 1)).alias("text"),
    ))


def read_back(texts: DataFrame) -> DataFrame:
    """Digests of each conversation, made from its formatted texts alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text and line feed of each turn),
    ``loss_chars`` and ``loss_sha256`` (of all learnt text), and ``formatted_chars``.
    """
    learnt = F.transform("loss", lambda s: unescaped(F.substr("formatted", s["start"] + 1, s["length"])))
    parts = texts.select("conv_id", F.struct(
        "span", F.slice(turns_of(F.col("formatted")), F.col("repeated") + 1, F.lit(2**31 - 1)).alias("turns"),
        F.array_join(learnt, "").alias("learnt"), F.length("formatted").alias("chars"),
    ).alias("p"))
    joined = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("p")).alias("p"))
    written = F.transform(F.flatten(F.transform("p", lambda p: p["turns"])), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return joined.select("conv_id", written.alias("turns"), F.array_join(F.transform("p", lambda p: p["learnt"]), "").alias("learnt"), "p").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.aggregate("p", F.lit(0).cast("long"), lambda a, p: a + p["chars"]).alias("formatted_chars"),
    )
