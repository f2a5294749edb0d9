"""Scores of texts under a word-pair language model that is spread over the cluster.

The model grows with the corpus, so no machine ever holds all of it.  Texts are gathered in blocks of a few
megabytes.  Every block asks for each of its distinct words once, and then for each of its distinct word
pairs once; the questions are shuffled to *shards*, together with how often the block's training texts hold
the word or pair.  A shard adds these counts up, builds its part of the model and answers all blocks.  So a
word or pair that fills a third of the corpus is still one entry for each block.

With ``c`` for counts, ``N`` training tokens, ``V`` distinct words and ``n1`` words seen once, the model is

    P(w)     = (c(w) - D) / N  for known words,  D * V / N  for the unknown word,  D = n1 / V, at most 0.75
    P(w | v) = (c(v w) + S * P(w)) / (c(v) + S)

which adds up to one over the known words and the unknown word.  A text begins after, and ends with, an end
token.  Each shard keeps its smoothed pair probabilities, quantised, in an Elias-Fano trie.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.batches import release_memory, rows_a_batch
from rivulet.llm.elias_fano import PairTrie
from rivulet.llm.samples import id_remainder
from rivulet.llm.words import distinct, in_blocks, word_hashes
from rivulet.session import read_table, work_dir

# Bytes of text in a block, tokens for each shard, and strength S of the prior in pair probabilities.
BLOCK_BYTES, SHARD_TOKENS, STRENGTH = 32 << 20, 2_000_000, 500.0
END = np.uint64(0x9E3779B97F4A7C15)
# Steps of a quantised log10 probability.
STEPS = 4000.0
# Successors of one context are spread over this many shards.
SPREAD = 8


@dataclass(frozen=True)
class Totals:
    """Training tokens, distinct words, and words seen once."""

    tokens: int
    words: int
    once: int

    @property
    def discount(self) -> float:
        return min(0.75, max(self.once, 1) / max(self.words, 1))

    def word(self, count: np.ndarray) -> np.ndarray:
        """P(w) for words of these counts."""
        unknown = self.discount * self.words / self.tokens if self.tokens else 1.0
        return np.where(count > 0, (count - self.discount) / max(self.tokens, 1), unknown)


def _quantised(p: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(p) * STEPS), 0, 65535).astype(np.uint16)


def _packed(values: np.ndarray) -> bytes:
    """The bytes of an array, compressed more tightly than shuffles are, in the shorter of two layouts.

    The second layout has the first byte of every value, then the second byte of every value, and so on.
    """
    codec = pa.Codec("zstd", compression_level=3)
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    plain, split = (codec.compress(x, asbytes=True) for x in (values.tobytes(), planes.tobytes()))
    layout = len(split) < len(plain)
    return bytes([layout]) + values.nbytes.to_bytes(8, "little") + (split if layout else plain)


def _unpacked(content: bytes, kind: type) -> np.ndarray:
    layout, size = content[0], int.from_bytes(content[1:9], "little")
    if not size:
        return np.empty(0, kind)
    values = np.frombuffer(pa.decompress(content[9:], size, "zstd", asbytes=True), np.uint8)
    if layout:
        values = np.ascontiguousarray(values.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1)
    return values.view(kind)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: its documents, its distinct words, and its tokens as places among those."""
    held: list[tuple] = []

    def block() -> pa.RecordBatch:
        words = distinct(np.concatenate([distinct(h[0]) for h in held]))
        codes = np.concatenate([_places(words, h[0]) for h in held])
        counts = pa.array(np.concatenate([h[1] for h in held]))
        columns = [
            pa.array([uuid.uuid4().int >> 65]), _one_list(pa.concat_arrays([h[2] for h in held])), _one_list(counts),
            _one_list(pa.concat_arrays([h[3] for h in held])), pa.array([_packed(words)]), pa.array([_packed(codes)]),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["block", "ids", "tokens", "train", "words", "codes"])

    size = 0
    for batch in batches:
        done = 0
        for part in in_blocks(batch.column("text")):
            hashes, counts = word_hashes(part)
            tokens = np.insert(hashes, np.cumsum(counts), END)
            held.append((tokens, counts + 1, batch.column("doc_id").slice(done, len(part)).cast(pa.int64()), batch.column("train").slice(done, len(part))))
            done += len(part)
            size += part.nbytes
            if size >= BLOCK_BYTES:
                yield block()
                held, size = [], 0
                release_memory()
    if held:
        yield block()
    held.clear()
    release_memory()


def _places(ordered: np.ndarray, values: np.ndarray, together: int = 1 << 19) -> np.ndarray:
    """The place of each value among the ordered distinct ones, found for some values at a time to save memory."""
    out = np.empty(len(values), np.int32)
    for i in range(0, len(values), together):
        out[i : i + together] = np.searchsorted(ordered, values[i : i + together])
    return out


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


class _Block:
    """The arrays of one row of blocks."""

    def __init__(self, row: dict):
        self.words, self.codes = _unpacked(row["words"], np.uint64), _unpacked(row["codes"], np.int32)
        self.tokens = np.array(row["tokens"], np.int64)
        self.train = np.repeat(np.array(row["train"], bool), self.tokens)

    def word_shards(self, bits: int) -> np.ndarray:
        """Where the words of each shard begin; shards are ranges of hashes."""
        return np.searchsorted(self.words >> np.uint64(64 - bits), np.arange((1 << bits) + 1)) if bits else np.array([0, len(self.words)])

    def pairs(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(shard, context, successor) of the distinct pairs, by shard; and the pair of each token."""
        end = np.searchsorted(self.words, END)
        before = np.concatenate([[end], self.codes[:-1]]).astype(np.int32)
        which, found, n = np.empty(len(before), np.int32), [np.empty(0, np.int64)], 0
        # Some contexts at a time, as sorting takes several times the memory of what is sorted.
        step = len(self.words) // 16 + 1
        for low in range(0, len(self.words), step):
            own = np.flatnonzero((before >= low) & (before < low + step))
            some, place = np.unique(before[own].astype(np.int64) << 32 | self.codes[own], return_inverse=True)
            which[own] = place + n
            found.append(some)
            n += len(some)
        pairs = np.concatenate(found)
        context, successor = pairs >> 32, pairs & 0xFFFFFFFF
        ranges = self.words[context] >> np.uint64(64 - bits) if bits else np.zeros(len(pairs), np.uint64)
        shard = (ranges * np.uint64(SPREAD) + self.words[successor] % np.uint64(SPREAD)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        return shard[order], context[order], successor[order], place[which]


def _ask_words(bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                b = _Block(row)
                seen = np.bincount(b.codes[b.train], minlength=len(b.words)).astype(np.uint32)
                at = b.word_shards(bits)
                cuts = list(zip(range(len(at) - 1), at[:-1], at[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s for s, _, _ in cuts], pa.int64()), pa.array([row["block"]] * len(cuts), pa.int64()),
                     pa.array([_packed(b.words[i:j]) for _, i, j in cuts]), pa.array([_packed(seen[i:j]) for _, i, j in cuts])],
                    names=["shard", "block", "words", "seen"],
                )

    return ask


_ANSWERS = "block long, level int, shard long, answer binary, tokens long, known long, once long"


def _answers(level: int, shard: int, blocks: list, answers: list[bytes], totals: tuple[int, int, int] = (0, 0, 0)) -> pa.Table:
    n = len(blocks)
    return pa.table({
        "block": pa.array(blocks, pa.int64()), "level": pa.array([level] * n, pa.int32()), "shard": pa.array([shard] * n, pa.int64()),
        "answer": pa.array(answers, pa.binary()),
        **{name: pa.array([x] + [0] * (n - 1), pa.int64()) for name, x in zip(("tokens", "known", "once"), totals)},
    })


def _count_words(asked: pa.Table) -> pa.Table:
    words = [_unpacked(x, np.uint64) for x in asked["words"].to_pylist()]
    seen = np.concatenate([_unpacked(x, np.uint32) for x in asked["seen"].to_pylist()])
    every, which = np.unique(np.concatenate(words), return_inverse=True)
    counts = np.bincount(which, seen, minlength=len(every)).astype(np.int64)
    ends = np.cumsum([len(w) for w in words])[:-1]
    answers = [_packed(x) for x in np.split(counts[which], ends)]
    totals = int(counts.sum()), int((counts > 0).sum()), int((counts == 1).sum())
    return _answers(1, asked["shard"][0].as_py(), asked["block"].to_pylist(), answers, totals)


def _joined(answers: pa.Table, level: int, kind: type) -> np.ndarray:
    rows = sorted((r["shard"], r["answer"]) for r in answers.select(["level", "shard", "answer"]).to_pylist() if r["level"] == level)
    return np.concatenate([_unpacked(r[1], kind) for r in rows])


def _ask_pairs(bits: int, totals: Totals):
    def ask(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        for row in blocks.to_pylist():
            b, counts = _Block(row), _joined(answers, 1, np.int64)
            shard, context, successor, which = b.pairs(bits)
            seen = np.bincount(which[b.train], minlength=len(shard)).astype(np.uint32)
            prior = _quantised(totals.word(counts))
            at = np.flatnonzero(np.diff(shard, prepend=-1))
            for i, j in zip(at, np.append(at[1:], len(shard))):
                first = i + np.flatnonzero(np.diff(context[i:j], prepend=-1))
                own = context[first]
                out.append({
                    "shard": int(shard[i]), "block": row["block"], "contexts": _packed(b.words[own]),
                    "runs": _packed(np.diff(np.append(first, j)).astype(np.int32)), "totals": _packed(counts[own]),
                    "successors": _packed((b.words[successor[i:j]] >> np.uint64(32)).astype(np.uint32)),
                    "seen": _packed(seen[i:j]), "prior": _packed(prior[successor[i:j]]),
                })
            del b, shard, context, successor, which
        release_memory()
        return pa.Table.from_pylist(out, _PAIRS)

    return ask


_PAIRS = pa.schema([("shard", pa.int64()), ("block", pa.int64()), *((n, pa.binary()) for n in ("contexts", "runs", "totals", "successors", "seen", "prior"))])


def _smoothed(count: np.ndarray, total: np.ndarray, prior: np.ndarray) -> np.ndarray:
    return _quantised((count + STRENGTH * 10.0 ** (prior / -STEPS)) / (total + STRENGTH))


def _score_pairs(asked: pa.Table) -> pa.Table:
    """Build the trie of one shard and answer the quantised probability of every pair asked for."""

    def column(name: str, kind: type) -> list[np.ndarray]:
        return [_unpacked(x, kind) for x in asked[name].to_pylist()]

    contexts, runs, totals = column("contexts", np.uint64), column("runs", np.int32), column("totals", np.int64)
    successors, seen, prior = column("successors", np.uint32), column("seen", np.uint32), column("prior", np.uint16)
    parts = []
    for c, r, t, s, n, p in zip(contexts, runs, totals, successors, seen, prior):
        learnt = np.flatnonzero(n)
        parts.append((np.repeat(c, r)[learnt], s[learnt], n[learnt], np.repeat(t, r)[learnt], p[learnt]))
    context, successor, count, total, first = (np.concatenate(x) for x in zip(*parts))
    every, rank = np.unique(context, return_inverse=True)
    keys, at, which = np.unique(rank.astype(np.uint64) << np.uint64(32) | successor, return_index=True, return_inverse=True)
    values = _smoothed(np.bincount(which, count, minlength=len(keys)), total[at], first[at])
    trie = PairTrie.build(every, (keys >> np.uint64(32)).astype(np.int64), keys & np.uint64(0xFFFFFFFF), values)
    answers = []
    for c, r, t, s, p in zip(contexts, runs, totals, successors, prior):
        known, value = trie.find(c, r, s)
        answers.append(_packed(np.where(known, value, _smoothed(np.zeros(1), np.repeat(t, r), p)).astype(np.uint16)))
    release_memory()
    return _answers(2, asked["shard"][0].as_py(), asked["block"].to_pylist(), answers)


def _score_texts(bits: int, totals: Totals):
    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        for row in blocks.to_pylist():
            b, counts = _Block(row), _joined(answers, 1, np.int64)
            pairs = _joined(answers, 2, np.uint16) / -STEPS
            *_, which = b.pairs(bits)
            starts = np.cumsum(b.tokens) - b.tokens
            base = np.log10((counts + 1.0) / (totals.tokens + totals.words + 1.0))
            out.append(pa.table({
                "doc_id": pa.array(row["ids"], pa.int64()), "train": pa.array(row["train"], pa.bool_()), "n_tokens": b.tokens,
                "n_known": np.add.reduceat((counts > 0)[b.codes].astype(np.int64), starts),
                "base_score": np.add.reduceat(base[b.codes], starts), "score": np.add.reduceat(pairs[which], starts),
            }))
            del b, counts, pairs, which
        release_memory()
        return pa.concat_tables(out) if out else pa.schema(_SCORES).empty_table()

    return score


_SCORES = [("doc_id", pa.int64()), ("train", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) under a model of those where ``train`` holds.

    Returns ``doc_id``, ``train``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score``, both as log10 probabilities.
    A null text is empty: its only token is the end.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "language-model")

    def store(frame: DataFrame, name: str, rows: int) -> DataFrame:
        with rows_a_batch(spark, rows):
            frame.write.option("compression", "zstd").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    # Stored, because block ids must not change when a task is repeated.
    blocks = store(texts.mapInArrow(_gathered, "block long, ids array<long>, tokens array<long>, train array<boolean>, words binary, codes binary"), "blocks", 1000)
    size = blocks.agg(F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    bits = max(int(size / SHARD_TOKENS) - 1, 0).bit_length()
    asked = blocks.mapInArrow(_ask_words(bits), "shard long, block long, words binary, seen binary")
    counts = store(asked.groupBy("shard").applyInArrow(_count_words, _ANSWERS), "counts", 1)
    found = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "known", "once"))).first()
    totals = Totals(*map(int, found))
    pair_bits = max(bits - 2, 0)
    schema = "shard long, block long, contexts binary, runs binary, totals binary, successors binary, seen binary, prior binary"
    asked = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_ask_pairs(pair_bits, totals), schema)
    pairs = asked.groupBy("shard").applyInArrow(_score_pairs, _ANSWERS)
    scored = blocks.groupBy("block").cogroup(counts.unionByName(pairs).groupBy("block")).applyInArrow(
        _score_texts(pair_bits, totals), "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(totals.tokens).cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model learnt from six sevenths of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    """
    scored = score_texts(read_table(spark, tables_dir, "documents"), id_remainder(F.col("doc_id"), 7) != 2)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
