"""Nearest vectors by several shifted space-filling curves.

Each ordering projects the vectors onto a few random directions, replaces each coordinate by the share of the
table below it, shifts them by a random amount and takes their place along a Hilbert curve through that space,
so vectors that are close tend to get close keys.  Shares give a crowded region as much of the curve as it has
vectors: near copies of one vector are told apart like any others, and a few huge vectors change nothing.  The keys of every ordering are cut into blocks of equal size (Spark shuffles by block); a
query looks through its own block and the blocks next to it, in all orderings, and the candidates are
merged and ranked by their exact distances.  Small tables have fewer blocks, so that none gets too few
vectors; a table of one or two blocks is compared whole.

Vectors without any structure in many dimensions have neighbours barely closer than the average vector.
There, only wide windows find them: ``reach`` sets the share of the table a query looks through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.words import mix
from rivulet.session import read_table, work_dir


@dataclass(frozen=True)
class Curves:
    """Orderings, projected dimensions, bits of each, and blocks of an ordering.

    A query looks at ``reach`` blocks on each side of its own; a block has about ``least`` vectors or more.
    """

    orderings: int = 12
    dimensions: int = 6
    bits: int = 8
    blocks: int = 20
    reach: int = 1
    least: int = 200


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of cell coordinates (integers below ``2**bits``)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swapped = (x[0] ^ x[i]) & low
            x[0] ^= np.where(high, low, swapped)
            x[i] ^= np.where(high, 0, swapped)
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def projected(vectors: np.ndarray, ordering: int, p: Curves) -> np.ndarray:
    """Coordinates of the vectors along the random directions of one ordering."""
    random = np.random.default_rng(1000 + ordering)
    axes, _ = np.linalg.qr(random.standard_normal((vectors.shape[1], min(p.dimensions, vectors.shape[1]))))
    return vectors @ axes


def shares_below(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some of the sampled values, rising, and the share of the sample below each (equal values count half)."""
    ordered = np.sort(sample)
    values = np.unique(ordered[np.linspace(0, len(ordered) - 1, KNOTS).astype(int)])
    below = np.searchsorted(ordered, values, "left") + np.searchsorted(ordered, values, "right")
    return values, below / (2 * len(ordered))


def curve_keys(places: np.ndarray, ordering: int, shares: list[tuple[np.ndarray, np.ndarray]], p: Curves) -> np.ndarray:
    """Keys in one ordering of :func:`projected` vectors; ``shares`` has :func:`shares_below` of each coordinate."""
    shifts = np.random.default_rng(2000 + ordering).uniform(0, 0.4, len(shares))
    cells = [(np.interp(x, *known) + shift) / 1.4 * (1 << p.bits) for x, known, shift in zip(places.T, shares, shifts)]
    return hilbert_keys(np.clip(np.stack(cells, 1), 0, (1 << p.bits) - 1), p.bits)


# Vectors, about, whose coordinates are collected to find the shares and the bounds of blocks, and values kept of each.
SAMPLE = 20_000
KNOTS = 512
# Vectors that one task compares with its queries at a time.
ROWS_TOGETHER = 50_000
_TIES = 14


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) in double precision, without vectors that cannot be compared.

    Left out are null and empty vectors, those of zeros only, those with a null or non-finite component,
    and those whose length is not the most common one.  Rows repeated exactly count once.
    """
    typed = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = typed.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    common = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return good.where(F.size("vector") == (common[0]["n"] if common else 0)).distinct()


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _keys(ids: np.ndarray, places: np.ndarray, ordering: int, shares: list[tuple[np.ndarray, np.ndarray]], p: Curves) -> np.ndarray:
    # The lowest bits spread vectors that share a cell, so that blocks stay even.
    return curve_keys(places, ordering, shares, p) << _TIES | (mix(ids) >> np.uint64(64 - _TIES)).astype(np.int64)


def _orderings(rows: DataFrame, n: int, p: Curves) -> dict[int, tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]]:
    """Shares of the coordinates and upper bounds of the blocks of each ordering, from a sample of the ``n`` rows."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                vectors = _matrix(b.column("vector"))
                places = np.hstack([projected(vectors, ordering, p) for ordering in range(p.orderings)])
                yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(list(places))], names=["id", "places"])

    part = F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 30)) < int(min(SAMPLE / max(n, 1), 1) * (1 << 30))
    sample = rows.where(part).mapInArrow(placed, "id long, places array<double>").toArrow()
    if not len(sample):
        return {}
    ids, found = sample["id"].to_numpy(), {}
    for ordering, places in enumerate(np.split(_matrix(sample["places"]), p.orderings, axis=1)):
        shares = [shares_below(x) for x in places.T]
        keys = np.sort(_keys(ids, places, ordering, shares, p))
        found[ordering] = shares, keys[[max(len(keys) * i // p.blocks - 1, 0) for i in range(1, p.blocks)]]
    return found


def nearest(candidates: DataFrame, queries: DataFrame, k: int = 10, p: Curves = Curves()) -> DataFrame:
    """The ``k`` nearest candidates found for each query, by Euclidean distance, ties to the smaller id.

    Both sides have ``id`` and ``vector`` as :func:`usable_vectors` returns them; a query is never its own
    neighbour.  Of identical vectors only the ``k + 1`` smallest ids can be among the results of any query,
    so only those are compared.  Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``.
    """
    same = Window.partitionBy("vector").orderBy("id")
    kept = candidates.withColumn("__n", F.row_number().over(same)).where(F.col("__n") <= k + 1).drop("__n")
    path = work_dir(candidates.sparkSession, "vectors") + "/rows"
    kept.withColumn("query", F.lit(False)).unionByName(queries.select("id", "vector", F.lit(True).alias("query"))).write.parquet(path)
    rows = candidates.sparkSession.read.parquet(path)
    n = rows.where("NOT query").count()
    blocks = min(p.blocks, n // max(p.least, 2 * k))
    # Where every query sees all blocks, one ordering with one block finds the same.
    p = replace(p, blocks=blocks) if blocks > p.reach + 1 else replace(p, blocks=1, orderings=1)
    slots, orderings = n // (p.blocks * ROWS_TOGETHER) + 1, _orderings(rows.where("NOT query"), n, p)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows or not orderings:
                continue
            ids, vectors, query = b.column("id").to_numpy(), _matrix(b.column("vector")), b.column("query").to_numpy(zero_copy_only=False)
            for ordering, (shares, bounds) in orderings.items():
                block = np.searchsorted(bounds, _keys(ids, projected(vectors, ordering, p), ordering, shares, p))
                slot = (mix(ids) % np.uint64(slots)).astype(np.int64)
                own = np.flatnonzero(~query)
                parts = [(own, block[own], slot[own])]
                for near in range(-p.reach, p.reach + 1):
                    asked = np.flatnonzero(query & (block + near >= 0) & (block + near < p.blocks))
                    parts += [(asked, block[asked] + near, np.full(len(asked), s)) for s in range(slots)]
                for at, to, part in parts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((ordering * p.blocks + to) * slots + part), *(b.column(c).take(pa.array(at)) for c in ("id", "vector", "query"))],
                        names=["tile", "id", "vector", "query"],
                    )

    def compared(tile: pa.Table) -> pa.Table:
        query = tile["query"].to_numpy()
        ids, vectors = tile["id"].to_numpy(), _matrix(tile["vector"]) if len(tile) else np.empty((0, 0))
        asked, own = np.flatnonzero(query), np.flatnonzero(~query)
        out = [[], [], []]
        # Near copies lie close to the middle of their block; from there, rough distances tell them apart.
        moved = vectors - np.median(vectors[own[:1000]], axis=0) if len(own) else vectors
        lengths = (moved[own] ** 2).sum(1)
        for start in range(0, len(asked) if len(own) else 0, 256):
            part = asked[start : start + 256]
            rough = lengths - 2 * moved[part] @ moved[own].T
            rough[ids[part][:, None] == ids[own]] = np.inf
            most = min(2 * k + 2, len(own))
            near = own[np.argpartition(rough, most - 1, axis=1)[:, :most]]
            exact = np.sqrt(((vectors[near] - vectors[part][:, None]) ** 2).sum(2))
            exact[ids[near] == ids[part][:, None]] = np.inf
            best = np.lexsort((ids[near], exact), axis=1)[:, :k]
            score = np.take_along_axis(exact, best, 1)
            real = np.isfinite(score)
            for to, values in zip(out, (np.broadcast_to(ids[part][:, None], score.shape), np.take_along_axis(ids[near], best, 1), score)):
                to.append(values[real])
        return pa.table({
            name: pa.array(np.concatenate(x) if x else np.empty(0), t)
            for name, x, t in zip(("query_id", "id", "score"), out, (pa.int64(), pa.int64(), pa.float64()))
        })

    tiles = rows.mapInArrow(dealt, "tile long, id long, vector array<double>, query boolean")
    merged = tiles.groupBy("tile").applyInArrow(compared, "query_id long, id long, score double").groupBy("query_id", "id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose id is divisible by 100.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance.
    """
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    found = nearest(vectors, vectors.where(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
