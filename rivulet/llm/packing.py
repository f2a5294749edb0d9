"""Packing of tokenized documents into as few fixed-size sequences as possible.

How pieces combine depends only on their lengths, and there are at most ``capacity`` different
lengths however many documents there are.  So the work splits in two: the driver plans combinations of
lengths from one count per length, and Spark hands the places of that plan out to the pieces by their
rank among pieces of equal length.  Counts, plan and ranks cover every piece; nothing else leaves the
executors.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.batches import rows_a_batch
from rivulet.llm.tokenizing import shared_tokenizer
from rivulet.llm.words import in_blocks
from rivulet.session import read_table, work_dir

CAPACITY = 2048
# Pieces of one length are ranked in groups of about this many.
RANKED_TOGETHER = 100_000
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _complement(have: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths that add up to ``gap``, longest first; else nothing.

    ``have`` holds the number of pieces left of each length.
    """
    if have[gap]:
        return (gap,)
    lengths = np.flatnonzero(have[: gap + 1])[::-1]

    def pair(total: int, taken: int = 0) -> tuple[int, ...]:
        first = lengths[(lengths < total) & (2 * lengths >= total)]
        rest = total - first
        left = have[first] - (first == taken), have[rest] - (rest == taken) - (rest == first)
        fits = np.flatnonzero((left[0] > 0) & (left[1] > 0))
        return (int(first[fits[0]]), int(rest[fits[0]])) if len(fits) else ()

    if found := pair(gap):
        return found
    for longest in lengths:
        if 3 * longest < gap:
            break
        if gap - longest > 1 and (found := pair(gap - int(longest), int(longest))):
            return int(longest), *found
    return ()


def plan_combinations(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how often each is used, together using every piece once.

    The longest piece left opens a sequence.  If one, two or three lengths left add up to exactly its
    gap, they fill it; otherwise the longest that fits goes in (best fit) and the search goes on with
    the smaller gap.  A combination is used as often as its scarcest length allows, which uses that
    length up, so the number of combinations depends on the number of lengths, not of pieces.
    """
    have = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        have[length] = n
    plan = []
    longest = capacity
    while True:
        while longest and not have[longest]:
            longest -= 1
        if not longest:
            return plan
        chosen, gap, left = [longest], capacity - longest, have.copy()
        left[longest] -= 1
        while gap:
            exact = _complement(left, gap)
            if not exact:
                fitting = np.flatnonzero(left[: gap + 1])
                exact = (int(fitting[-1]),) if len(fitting) else ()
            if not exact:
                break
            for length in exact:
                left[length] -= 1
            gap -= sum(exact)
            chosen += exact
        need = Counter(chosen)
        times = min(int(have[length]) // n for length, n in need.items())
        for length, n in need.items():
            have[length] -= n * times
        plan.append((tuple(chosen), times))


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) for each member of each combination."""
    rows, used, sequence = [], Counter(), 0
    for chosen, times in plan:
        offset = 0
        for length in chosen:
            rows.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return rows


def tokenized_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` token ids of each document, which ends with the id 0.

    Only documents over ``capacity`` are cut.  A null text is empty: its one piece is the end id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(shared.value)
        for batch in batches:
            done = 0
            for part in in_blocks(batch.column("text")):
                ids, counts = tokenizer.encode(part)
                rows, at = [], 0
                for doc, n in zip(batch.column("doc_id").slice(done, len(part)).to_pylist(), counts.tolist()):
                    own = np.append(ids[at : at + n], np.uint32(0)).astype("<u4")
                    at += n
                    for start in range(0, len(own), capacity):
                        cut = own[start : start + capacity]
                        rows.append((doc, start // capacity, start, len(cut), zlib.crc32(cut)))
                done += len(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )
        tokenizer.release()

    return docs.select("doc_id", "text").mapInArrow(pieces, _PIECES)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset``; sequences are filled without gaps.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and is read more than once,
    so it should be a stored table.  Pieces of one length are split by hash into groups of bounded size,
    ranked inside each group, and moved up by the sizes of the groups before.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(
        _places(plan_combinations(counts, capacity)) or [(0, 0, 0, 0, 0)],
        "__length int, __from long, __to long, __sequence long, offset long",
    )
    split = max(counts.values(), default=1) // RANKED_TOGETHER + 1
    grouped = pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(split)))
    sizes = grouped.groupBy("length", "__group").agg(F.count("*").alias("__n"))
    earlier = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(
        F.col("length").alias("__l"), F.col("__group").alias("__g"),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
    )
    inside = Window.partitionBy("length", "__group").orderBy("doc_id", "piece")
    ranked = grouped.withColumn("__rank", F.row_number().over(inside) - 1)
    ranked = ranked.join(before, (F.col("length") == F.col("__l")) & (F.col("__group") == F.col("__g")))
    rank = F.col("__rank") + F.col("__before")
    placed = ranked.join(
        F.broadcast(places),
        (F.col("length") == F.col("__length")) & (rank >= F.col("__from")) & (rank < F.col("__to")),
    )
    return placed.select(*pieces.columns, (F.col("__sequence") + rank - F.col("__from")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents and pack their pieces; one row for each piece."""
    path = work_dir(docs.sparkSession, "pieces")
    with rows_a_batch(docs.sparkSession, 1000):
        tokenized_pieces(docs, Path(tokenizer_file).read_text("utf-8"), capacity).write.parquet(path + "/pieces")
    return pack(docs.sparkSession.read.parquet(path + "/pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
