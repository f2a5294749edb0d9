"""Groups of near-duplicate documents by the exact Jaccard similarity of their word shingles.

Two documents link when their sets of five-word shingles have a similarity of 0.8 or more; linked
documents form groups.  No link between different sets is lost:

* Equal sets are one node, so exact copies never meet each other.
* Put the shingles of every set into one common order.  Two sets that link must then share a shingle among
  the first fifth of each.  So only documents that share such a shingle meet, in a *tile*.  The order puts
  shingles known to be frequent last, so that common passages bring few documents together.
* In a tile, documents are compared by size band, then by bitmaps of their hashed shingles, whose bit counts
  bound the overlap from above, and only then by their sorted shingles.
* Tiles look for groups, not for pairs: a document is compared only with those not yet in its group.

This is done twice.  The first time only the smallest shingle of each set counts, which finds most groups
cheaply.  The second time, with all shingles that the rule needs, only tiles that hold more than one group
are left to compare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.batches import release_memory
from rivulet.llm.components import components
from rivulet.llm.words import distinct, in_blocks, mix, word_hashes
from rivulet.session import read_table, work_dir

WORDS = 5
# Link from 80 shared shingles for every 100 that either has.
SHARED, UNITED = 80, 100
# Frequent shingles that go last in the common order; they set the cost, never the result.
FREQUENT = 1 << 18
# Documents compared in one tile; larger tiles are split into pairs of parts.
TILE = 4096
# Bits of the fixed-size filter that picks the texts whose sets are needed: 512 buckets of 32,768.
_BUCKETS = 512


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words than a shingle is one."""
    words, counts = word_hashes(texts)
    grams = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        shifted = np.zeros_like(words)
        shifted[: max(len(words) - k, 0)] = words[k:]
        grams = mix(grams * np.uint64(3) + shifted)
    sets, at = [], 0
    for n in counts.tolist():
        if n >= WORDS:
            sets.append(distinct(grams[at : at + n - WORDS + 1]))
        elif n:
            short = np.array([n], np.uint64)
            for word in words[at : at + n]:
                short = mix(short * np.uint64(5) + word)
            sets.append(short)
        else:
            sets.append(np.empty(0, np.uint64))
        at += n
    return sets


def content_id(shingles: np.ndarray) -> int:
    """A 64-bit id of a set of shingles."""
    total = np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)
    return int(mix(total).view(np.int64)[0])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        done = 0
        for part in in_blocks(batch.column("text")):
            yield batch.slice(done, len(part)), shingle_sets(part)
            done += len(part)
        release_memory()


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for each shingle found in several of a block."""
    names = ["doc_id", "n_shingles", "content", "key", "found"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    for rows, sets in _texts(batches):
        content = [content_id(s) if len(s) else None for s in sets]
        key = [int(s[:1].view(np.int64)[0]) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id").cast(pa.int64()), pa.array(map(len, sets), types[1]), pa.array(content, types[2]), pa.array(key, types[3]), pa.nulls(len(sets), types[4])], names=names
        )
        once = {c: s for c, s in zip(content, sets) if len(s)}
        every = np.sort(np.concatenate([*once.values(), np.empty(0, np.uint64)]))
        first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.empty(0, np.int64)
        found = np.diff(np.append(first, len(every)))
        often = found > 1
        keys = every[first[often]].view(np.int64)
        yield pa.RecordBatch.from_arrays([*(pa.nulls(len(keys), t) for t in types[:3]), pa.array(keys), pa.array(found[often])], names=names)


def _prefix_keys(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(key, content): the shingles of each set that any set it links with may share first."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late, done = shared.value, set()
        for _, sets in _texts(batches):
            out, owner, lengths = [], [], []
            for s in sets:
                if not len(s) or (content := content_id(s)) in done:
                    continue
                done.add(content)
                most = len(s) - -(-SHARED * len(s) // UNITED) + 1
                known = late[np.minimum(np.searchsorted(late, s), len(late) - 1)] == s if len(late) else np.zeros(len(s), bool)
                first = s[~known][:most]
                out.append(first if len(first) == most else np.append(first, s[known][: most - len(first)]))
                owner.append(content)
                lengths.append(most)
            if len(done) > 1_000_000:
                done.clear()
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).view(np.int64)), pa.array(np.repeat(np.array(owner, np.int64), lengths))], names=["key", "content"])

    return docs.select("text").mapInArrow(keys, "key long, content long")


def _bucket(content: Column) -> tuple[Column, Column]:
    spread = F.pmod(content, F.lit(_BUCKETS * 32768))
    return F.floor(spread / 32768), spread % 32768


def _sets_of(docs: DataFrame, contents: DataFrame, form: Callable[[np.ndarray], np.ndarray] = lambda s: s) -> DataFrame:
    """(content, size, shingles) for the given contents, once each; ``form`` is what to store of a set.

    A bitmap of fixed size marks the wanted contents, so that texts need not be shuffled to find them.
    """
    bucket, bit = _bucket(F.col("content"))
    marks = contents.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits")).collect()
    bits = np.zeros((_BUCKETS, 4096), np.uint8)
    for row in marks:
        bits[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, done = shared.value, set()
        for _, sets in _texts(batches):
            found = {}
            for s in sets:
                content = content_id(s) if len(s) else None
                if content is None or content in done:
                    continue
                spread = content % (_BUCKETS * 32768)
                if wanted[spread >> 3] >> (spread & 7) & 1:
                    found[content] = (len(s), form(s).tobytes())
            done.update(found)
            if len(done) > 1_000_000:
                done.clear()
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int64()), *(pa.array([x[i] for x in found.values()], t) for i, t in ((0, pa.int64()), (1, pa.binary())))],
                names=["content", "size", "shingles"],
            )

    rows = docs.select("text").mapInArrow(sets_of, "content long, size long, shingles binary")
    return rows.join(contents, "content", "left_semi").dropDuplicates(["content"])


def bitmap(shingles: np.ndarray, size: int | None = None) -> np.ndarray:
    """A bit for each hashed shingle, in at least four bits for each of ``size`` shingles."""
    bits = max(64, 1 << (4 * int(size or len(shingles)) - 1).bit_length())
    marks = np.zeros(bits, bool)
    marks[(shingles & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(marks, bitorder="little").view(np.uint64)


def may_link(size: int, own: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether sets with these bitmaps could link: a shingle whose bit the other set lacks is not shared."""
    missing = np.bitwise_count(own & ~others).sum(1, dtype=np.int64)
    lacking = np.bitwise_count(~own & others).sum(1, dtype=np.int64)
    most = np.minimum(size - missing, sizes - lacking)
    return UNITED * most >= SHARED * (size + sizes - most)


def screened(labels: np.ndarray, sizes: np.ndarray, maps: list[np.ndarray]) -> np.ndarray:
    """Which documents of a tile could link with one of another label, by size band and bitmaps."""
    possible, words = np.zeros(len(sizes), bool), np.array([len(m) for m in maps])
    for width in np.unique(words):
        own = np.flatnonzero(words == width)
        wider = np.flatnonzero(words == 2 * width)
        # A bitmap twice as long is folded; sets in one size band differ by no more than that.
        folded = [maps[i][:width] | maps[i][width:] for i in wider]
        members = np.concatenate([own, wider])
        stack = np.stack([*(maps[i] for i in own), *folded])
        order = np.argsort(sizes[members], kind="stable")
        members, stack = members[order], stack[order]
        ordered = sizes[members]
        ends = np.searchsorted(ordered, UNITED * ordered // SHARED, "right")
        for i in np.flatnonzero(words[members] == width):
            for start in range(i + 1, ends[i], 1024):
                part = np.arange(start, min(start + 1024, ends[i]))
                part = part[labels[members[part]] != labels[members[i]]]
                near = members[part[may_link(ordered[i], stack[i], ordered[part], stack[part])]]
                possible[near] = True
                possible[members[i]] |= len(near) > 0
    return possible


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share at least 80 of every 100 shingles that either has."""
    both = _overlap(a, b)
    return UNITED * both >= SHARED * (len(a) + len(b) - both)


def groups_in_tile(ids: np.ndarray, labels: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Edges that join the documents of a tile into groups, given groups already known by label."""
    if len(ids) == 2:
        return [(ids[0], ids[1])] if labels[0] != labels[1] and linked(*sets) else []
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, labels, sets = ids[order], labels[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    maps = np.stack([bitmap(s, sizes[-1]) for s in sets])
    waiting, edges = np.ones(len(ids), bool), []
    for seed in range(len(ids)):
        queue = [seed] if waiting[seed] else []
        waiting[seed] = False
        while queue:
            at = queue.pop()
            known = np.flatnonzero(waiting & (labels == labels[at]))
            waiting[known] = False
            queue += known.tolist()
            # The size band: the smaller set must have 80 % of the larger one's shingles.
            low = np.searchsorted(sizes, -(-SHARED * sizes[at] // UNITED))
            high = np.searchsorted(sizes, UNITED * sizes[at] // SHARED, "right")
            near = low + np.flatnonzero(waiting[low:high])
            for start in range(0, len(near), 1024):
                part = near[start : start + 1024]
                for other in part[may_link(sizes[at], maps[at], sizes[part], maps[part])].tolist():
                    if linked(sets[at], sets[other]):
                        edges.append((ids[at], ids[other]))
                        waiting[other] = False
                        queue.append(other)
    return edges


def _by_tile(work: Callable[[list[dict]], list[dict]], schema: pa.Schema):
    """Apply ``work`` to the rows of each tile; the rows come sorted by tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, rows = None, []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if (at := (row["key"], row["i"], row["j"])) != tile:
                    out += work(rows) if len(rows) > 1 else []
                    tile, rows = at, []
                rows.append(row)
            yield pa.RecordBatch.from_pylist(out, schema)
        yield pa.RecordBatch.from_pylist(work(rows) if len(rows) > 1 else [], schema)
        rows.clear()
        release_memory()

    return run


_TILE = [("key", pa.int64()), ("i", pa.int64()), ("j", pa.int64()), ("content", pa.int64()), ("label", pa.int64())]


def _screen(rows: list[dict]) -> list[dict]:
    labels, sizes = np.array([r["label"] for r in rows]), np.array([r["size"] for r in rows])
    possible = screened(labels, sizes, [np.frombuffer(r["shingles"], np.uint64) for r in rows])
    return [{name: row[name] for name, _ in _TILE} for row, keep in zip(rows, possible) if keep]


def _compare(rows: list[dict]) -> list[dict]:
    ids, labels = np.array([r["content"] for r in rows]), np.array([r["label"] for r in rows])
    edges = groups_in_tile(ids, labels, [np.frombuffer(r["shingles"], np.uint64) for r in rows])
    return [{"a": int(a), "b": int(b)} for a, b in edges]


def _alike_once(rows: DataFrame, *tile: str) -> DataFrame:
    """Keep one of the tiles that bring the same documents together, and add ``n``, their number."""
    who = rows.groupBy(*tile).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("content")).alias("who"))
    least = who.groupBy("n", "who").agg(F.min(F.struct(*tile)).alias("t")).select("t.*", "n")
    return rows.join(least, list(tile))


def _links(docs: DataFrame, postings: DataFrame, labels: DataFrame | None, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Edges between documents that share a key of ``postings`` (key, content) and link.

    With ``labels`` of groups already found, only documents of different groups are compared, and bitmaps
    decide first which of them are worth sending their shingles.
    """
    by_key = Window.partitionBy("key")

    def mixed(rows: DataFrame, column: str) -> DataFrame:
        ends = rows.withColumn("__low", F.min(column).over(by_key)).withColumn("__high", F.max(column).over(by_key))
        return ends.where("__low <> __high").drop("__low", "__high")

    def tiled(rows: DataFrame, form: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        sets = _sets_of(docs, rows.select("content").distinct(), form)
        order = "key", "i", "j"
        return rows.join(sets, "content").select(*order, "content", "label", "size", "shingles").repartition(*order).sortWithinPartitions(*order)

    rows = store(mixed(postings, "content").distinct(), "met")
    if labels is None:
        rows = rows.withColumn("label", F.col("content"))
    else:
        joined = rows.join(labels, F.col("content") == F.col("node"), "left")
        rows = mixed(joined.select("key", "content", F.coalesce("label", "content").alias("label")), "label")
    # Large tiles are split into pairs of parts.
    parts = F.ceil(F.col("n") / TILE)
    own = F.pmod(F.xxhash64("content"), parts)
    cells = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda p: F.struct(F.least(own, p).alias("i"), F.greatest(own, p).alias("j"))))
    rows = _alike_once(rows, "key").select("key", "content", "label", cells.alias("cell")).select("key", "cell.*", "content", "label")
    rows = store(rows, "tiles")
    if labels is not None:
        possible = tiled(rows, bitmap).mapInArrow(_by_tile(_screen, pa.schema(_TILE)), "key long, i long, j long, content long, label long")
        rows = store(_alike_once(store(possible, "possible"), "key", "i", "j").drop("n"), "screened")
    edges = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    return tiled(rows, lambda s: s).mapInArrow(_by_tile(_compare, edges), "a long, b long")


def grouped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content``, ``label`` and ``component_id`` for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``.  Rows with the same set of shingles share ``content``, groups share
    ``label``, and ``component_id`` is the smallest id of the group.  A document without words is a group of
    its own, with null ``content`` and ``label``.
    """
    spark = docs.sparkSession
    path, count = work_dir(spark, "near-duplicates"), iter(range(100))

    def store(frame: DataFrame, name: str) -> DataFrame:
        place = f"{path}/{next(count)}-{name}"
        frame.write.parquet(place)
        return spark.read.parquet(place)

    docs = docs.select("doc_id", "text")
    outline = store(docs.mapInArrow(_outline, "doc_id long, n_shingles long, content long, key long, found long"), "outline")
    rows = outline.where("found IS NULL").drop("found")
    often = outline.where("found IS NOT NULL").groupBy("key").agg(F.sum("found").alias("n")).orderBy(F.desc("n"), "key").limit(FREQUENT)
    frequent = np.sort(often.select("key").toArrow()["key"].to_numpy().view(np.uint64))
    first = store(_links(docs, rows.where("content IS NOT NULL").select("key", "content"), None, store), "links")
    second = store(_links(docs, _prefix_keys(docs, frequent), components(first), store), "links")
    labels = components(first.unionByName(second))
    contents = rows.where("content IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("least"))
    contents = contents.join(labels, F.col("content") == F.col("node"), "left").select("content", "least", F.coalesce("label", "content").alias("label"))
    least = contents.groupBy("label").agg(F.min("least").alias("component_id"))
    found = contents.join(least, "label").select(F.col("content").alias("__content"), "label", "component_id")
    joined = rows.join(found, F.col("content") == F.col("__content"), "left")
    return joined.select("doc_id", "n_shingles", "content", "label", F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _content(text: Column) -> Column:
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        ids = [content_id(s) if len(s) else None for part in in_blocks(texts) for s in shingle_sets(part)]
        release_memory()
        return pa.array(ids, pa.int64())

    return of(text)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with all columns of ``docs``.

    Documents without words are in no group and all stay.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "group-members")
    grouped(docs).where("label IS NOT NULL").write.parquet(f"{path}/rows")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "content")
    least = spark.read.parquet(f"{path}/rows").groupBy("label").agg(F.min(rank).alias("r"))
    chosen = least.select(F.col("r.doc_id").alias("__id"), F.col("r.content").alias("__chosen"))
    without_words = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")) == ""
    marked = docs.where(~without_words).withColumn("__content", _content(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__content") == F.col("__chosen"))
    # A row that the table holds twice stays once.
    kept = marked.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "__content"])
    return kept.select(*docs.columns).unionByName(docs.where(without_words))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of all documents."""
    return grouped(read_table(spark, tables_dir, "documents")).drop("content", "label")
