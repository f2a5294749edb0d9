"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products of whole numbers.  One more coordinate gives all vectors the same length, so that a window
of scores around an anchor is a ring of distances.  A tree of hyperplanes parts the vectors: each node has several
split points, and a vector belongs to the nearest one.  Each split point knows the least and greatest distance to
the vectors of every sibling subtree; a search leaves out subtrees whose range misses the ring of its window.
What is left is compared exactly, so the tree only saves work.  It saves little for vectors without structure in many
dimensions, whose distances are all alike.

The tree is fitted on a bounded sample; ranges and leaves cover all vectors.  A leaf with very many vectors (copies
of one vector, say) is cut into parts for several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.words import mix
from rivulet.session import work_dir

# Vectors, about, that the tree is fitted on, and vectors of a leaf that one task compares with its anchors.
SAMPLE, ROWS_TOGETHER = 4_000, 50_000
# Split points of a node and levels of nodes.
FANOUT, LEVELS = 8, 2
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Node:
    """Split points with the subtree or leaf number of each; ``low[i, j]`` and ``high[i, j]`` bound the distances
    between split point ``i`` and the vectors of subtree ``j``."""

    points: np.ndarray
    children: list[Node | int]
    low: np.ndarray = field(default=None)
    high: np.ndarray = field(default=None)


def lifted(vectors: np.ndarray, squared: float) -> np.ndarray:
    """Vectors with one more coordinate, which makes all their squared lengths ``squared``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(squared - (vectors**2).sum(1), 0))])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def grown(sample: np.ndarray, leaves: list[None], level: int = 0) -> Node | int:
    """A tree over lifted vectors, whose split points lie far from each other; ``leaves`` gets one entry for each leaf."""
    points, nearest = sample[:1], distances(sample, sample[:1])[:, 0] if len(sample) else np.empty(0)
    while level < LEVELS and len(points) < FANOUT and nearest.max(initial=0) > 1e-6 * np.abs(sample).max(initial=0):
        points = np.vstack([points, sample[nearest.argmax()]])
        nearest = np.minimum(nearest, distances(sample, points[-1:])[:, 0])
    if len(points) < 2:
        leaves.append(None)
        return len(leaves) - 1
    own = distances(sample, points).argmin(1)
    return Node(points, [grown(sample[own == i], leaves, level + 1) for i in range(len(points))])


def settle(node: Node | int, vectors: np.ndarray, at: np.ndarray, leaf: np.ndarray, away: np.ndarray, level: int = 0) -> None:
    """Write the leaf of the vectors ``at`` to ``leaf``, and their distances to split points on the way to ``away``."""
    if isinstance(node, int):
        leaf[at] = node
        return
    found = distances(vectors[at], node.points)
    away[at, level * FANOUT : level * FANOUT + len(node.points)] = found
    own = found.argmin(1)
    for i, child in enumerate(node.children):
        settle(child, vectors, at[own == i], leaf, away, level + 1)


def set_ranges(node: Node | int, low: np.ndarray, high: np.ndarray, level: int = 0) -> list[int]:
    """Fill in the ranges of all nodes from those of the leaves; returns the leaves below ``node``."""
    if isinstance(node, int):
        return [node]
    below = [set_ranges(child, low, high, level + 1) for child in node.children]
    own = slice(level * FANOUT, level * FANOUT + len(node.points))
    node.low = np.stack([low[leaves, own].min(0) for leaves in below], 1)
    node.high = np.stack([high[leaves, own].max(0) for leaves in below], 1)
    return sum(below, [])


def reached(node: Node | int, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray, at: np.ndarray, hit: np.ndarray) -> None:
    """Mark in ``hit`` the leaves that can hold vectors in a ring of the anchors ``at`` (one ring a column)."""
    if isinstance(node, int):
        hit[at, node] = True
        return
    away = distances(anchors[at], node.points)[:, None]
    near, far = inner[at][..., None], outer[at][..., None]
    slack = 1e-6 * (1 + np.abs(node.points).max() + np.abs(anchors).max(initial=0))
    for i, child in enumerate(node.children):
        meets = (node.low[:, i] <= away + far + slack) & (node.high[:, i] >= np.maximum(near - away, away - far) - slack)
        reached(child, anchors, inner, outer, at[meets.all(2).any(1)], hit)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in the fastest type that holds them."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def best_in_windows(
    scores: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """(rows, window, columns, scores): up to ``k`` greatest allowed scores of each row in each of its windows.

    Of equal scores, those in earlier columns come first.
    """
    never = -np.inf if scores.dtype.kind == "f" else np.iinfo(np.int64).min
    rows = np.arange(len(scores))
    for window in range(low.shape[1]):
        inside = allowed & (scores >= low[:, window, None]) & (scores <= high[:, window, None])
        left = np.where(inside, scores, never)
        for _ in range(min(k, scores.shape[1])):
            top = left.argmax(1)
            value = left[rows, top]
            real = value != never
            if not real.any():
                break
            yield rows[real], window, top[real], value[real]
            left[rows, top] = never


class VectorIndex:
    """All vectors of a table in the leaves of a tree.  ``rows`` has ``id``, ``label``, ``vector`` (whole numbers)."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        path = work_dir(spark, "vector-tree")
        rows.write.parquet(f"{path}/rows")
        rows = spark.read.parquet(f"{path}/rows")
        squared = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
        n, self.squared = rows.agg(F.count("*"), F.coalesce(F.max(squared), F.lit(0.0))).first()
        part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(SAMPLE / max(n, 1), 1) * (1 << 30))
        sample = rows.where(part).orderBy("id").toArrow()
        self.sample = sample["id"].to_numpy(), sample["label"].to_numpy(), matrix(sample["vector"])
        leaves: list[None] = []
        tree = self.tree = grown(lifted(self.sample[2], self.squared), leaves)
        length = self.squared

        def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                if b.num_rows:
                    leaf, away = np.zeros(b.num_rows, np.int32), np.zeros((b.num_rows, LEVELS * FANOUT))
                    settle(tree, lifted(matrix(b["vector"]), length), np.arange(b.num_rows), leaf, away)
                    yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaf), pa.array(list(away))], names=[*b.schema.names, "leaf", "away"])

        rows.mapInArrow(settled, "id long, label int, vector array<double>, leaf int, away array<double>").write.parquet(f"{path}/leaves")
        self.rows = spark.read.parquet(f"{path}/leaves")
        # One row for each leaf: its size and the ranges of distances to the split points above it.
        ranges = self.rows.groupBy("leaf").agg(
            F.count("*").alias("n"), *(f(F.col("away")[i]) for f in (F.min, F.max) for i in range(LEVELS * FANOUT))
        ).collect()
        low, high = np.full((len(leaves), LEVELS * FANOUT), np.inf), np.full((len(leaves), LEVELS * FANOUT), -np.inf)
        self.parts = np.ones(len(leaves), np.int64)
        for leaf, size, *bounds in ranges:
            low[leaf], high[leaf] = np.split(np.array(bounds), 2)
            self.parts[leaf] = size // ROWS_TOGETHER + 1
        set_ranges(self.tree, low, high)

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows in each score window of each anchor, with the anchor's label or with another one.

        ``anchors`` has ``id``, ``label``, ``vector`` and the equally long arrays ``low`` and ``high`` of window bounds,
        which belong to the window.  Higher scores come first, ties by smaller id.  Returns ``anchor``, ``window``
        (from 0), ``place`` (from 1), ``id`` and ``score``.
        """
        tree, squared, parts, known = self.tree, self.squared, self.parts, self.sample
        first = np.cumsum(parts) - parts

        def allowed(anchor: np.ndarray, anchor_label: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
            return ((anchor_label[:, None] == labels) == same_label) & (anchor[:, None] != ids)

        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for start in range(0, b.num_rows, 512):
                    own = b.slice(start, 512)
                    ids, labels, vectors = own["id"].to_numpy(), own["label"].to_numpy(), matrix(own["vector"])
                    low, high = matrix(own["low"]).copy(), matrix(own["high"])
                    # The k-th best score among some rows bounds that among all rows from below.
                    last, count = np.full(low.shape, -np.inf), np.zeros(low.shape, int)
                    scores = inner_products(vectors, known[2])
                    for row, window, _, score in best_in_windows(scores, allowed(ids, labels, *known[:2]), low, high, k):
                        last[row, window] = score
                        count[row, window] += 1
                    low = np.where(count == k, np.maximum(low, last), low)
                    length = (vectors**2).sum(1)[:, None] + squared
                    hit = np.zeros((len(ids), len(parts)), bool)
                    inner, outer = (np.sqrt(np.maximum(length - 2 * bound, 0)) for bound in (high, low))
                    reached(tree, np.column_stack([vectors, np.zeros(len(ids))]), inner, outer, np.arange(len(ids)), hit)
                    anchor, leaf = np.nonzero(hit)
                    times = parts[leaf]
                    part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    sent = own.take(pa.array(np.repeat(anchor, times)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(first[leaf], times) + part), *(sent[c] for c in ("id", "label", "vector")),
                         pa.array(list(low[np.repeat(anchor, times)]), pa.list_(pa.float64())), sent["high"]],
                        names=["tile", "id", "label", "vector", "low", "high"],
                    )

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                leaf = b["leaf"].to_numpy()
                tile = first[leaf] + (mix(b["id"].to_numpy()) % parts[leaf].astype(np.uint64)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(tile), *(b[c] for c in ("id", "label", "vector"))], names=["tile", "id", "label", "vector"])

        def compared(asked: pa.Table, rows: pa.Table) -> pa.Table:
            found = [(np.empty(0, np.int64),) * 4]
            rows = rows.sort_by("id")
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"])
            for start in range(0, len(asked) if len(rows) else 0, 128):
                own = asked.slice(start, 128)
                anchor, label = own["id"].to_numpy(), own["label"].to_numpy()
                scores = inner_products(matrix(own["vector"]), vectors)
                inside = allowed(anchor, label, ids, labels)
                for row, window, at, score in best_in_windows(scores, inside, matrix(own["low"]), matrix(own["high"]), k):
                    found.append((anchor[row], np.full(len(row), window), ids[at], score.astype(np.int64)))
            return pa.table([np.concatenate(x) for x in zip(*found)], names=["anchor", "window", "id", "score"])

        asked = anchors.mapInArrow(sent, "tile long, id long, label int, vector array<double>, low array<double>, high array<double>")
        tiles = self.rows.mapInArrow(dealt, "tile long, id long, label int, vector array<double>")
        found = asked.groupBy("tile").cogroup(tiles.groupBy("tile")).applyInArrow(compared, "anchor long, window long, id long, score long")
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def whole_vectors(table: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """(id, label, vector) with every component multiplied by ``scale`` and rounded down.

    Left out are rows with a null id, label or vector, rows with a null or non-finite component, and vectors whose
    length is not the most common one.  Of several rows with one id, the one with the smallest label and vector counts.
    """
    typed = table.select(F.col(key).cast("long").alias("id"), F.col(label).cast("int").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = typed.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    common = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    same = good.where(F.size("vector") == (common[0]["n"] if common else 0))
    scaled = same.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return scaled.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Negatives for each anchor and each of its best ``positives`` rows of the same label.

    ``rows`` are :func:`whole_vectors`; ``anchors`` is a condition on their ``id``.  A negative has another label and
    a score between ``least`` and ``most`` percent of the positive's, bounds included; the best ``negatives`` of them are
    returned, or all if there are fewer.  Scores must fit 64 bits.  Ties go to the smaller id.  Without vectors, the
    result is empty.  Columns: :data:`RESULT`.
    """
    index = VectorIndex(rows)
    asked = index.rows.where(anchors).select("id", "label", "vector")
    every = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    path = work_dir(rows.sparkSession, "positives") + "/rows"
    index.best(asked.select("*", every[0].alias("low"), every[1].alias("high")), positives, True).write.parquet(path)
    found = rows.sparkSession.read.parquet(path)
    listed = found.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("p"))
    windows = asked.join(listed, F.col("id") == F.col("anchor")).select(
        "id", "label", "vector",
        *(F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.coalesce(bound(F.get("p", i - 1)["score"]), F.lit(missing))).alias(name)
          for name, bound, missing in (
              ("low", lambda s: F.ceil(s * least / 100).cast("double"), float("inf")),
              ("high", lambda s: F.floor(s * most / 100).cast("double"), float("-inf")),
          )),
    )
    hard = index.best(windows, negatives, False).alias("n")
    return hard.join(found.alias("p"), (F.col("n.anchor") == F.col("p.anchor")) & (F.col("n.window") == F.col("p.place") - 1)).select(
        F.col("n.anchor").alias("anchor_id"), F.col("p.id").alias("positive_id"), F.col("n.place").alias("rank"),
        F.col("n.id").alias("negative_id"), F.col("p.score").alias("positive_score"), F.col("n.score").alias("negative_score"),
    )
