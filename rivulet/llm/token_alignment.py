"""Which tokens of one tokenizer correspond to which of another, over a whole corpus.

Both tokenizers write the same bytes, so their tokens are two ways to cut one text.  Where both cut, the text falls
apart into groups that can be compared alone.  The cuts are found by divide and conquer: in an interval of tokens,
the common end nearest to the middle is located by bisection, and both halves are searched in the same way; an
interval without a common end is a group.  All intervals of a block of texts are searched side by side.

Tokens that share bytes are linked.  How often two ids are linked in the corpus is counted in a table.  Its most
frequent rows, up to a fixed number, go to every task; the links of all other pairs are looked up by a join.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from rivulet.llm.batches import release_memory, rows_a_batch
from rivulet.llm.byte_bpe import SPLIT
from rivulet.llm.sentence_pieces import SPACE
from rivulet.llm.words import in_blocks
from rivulet.session import read_table, work_dir

# Characters that every version of Unicode in use counts among the same letters, digits, spaces or signs: Latin, Greek,
# Cyrillic, punctuation, kana, Chinese characters and Hangul.
USUAL = "\x00-\x7F¡-ȳΑ-ΡΣ-ώЀ-ҁ‐-‧‰-⁞、-〽ぁ-ゖァ-ヺ一-龥가-힣！-～"
_USUAL_TEXT = re.compile(f"[{USUAL}]*")
# The faster encoder of A fails at white space of about a million characters without a break.
_LONG_GAP = re.compile(r"\s{50000}")
# Texts with characters of three bytes or two spaces in a row are left to the SentencePiece library.
_FOR_LIBRARY = re.compile("[^\x00-\u07FF]|  ")
# Pairs of ids that every task gets with their counts, in 17 bytes each, and pairs that a task counts before it writes them.
COMMON_PAIRS, COUNTED_PAIRS = 500_000, 2_000_000
# Tokens of A whose links are worked out at once, in about 200 bytes each.
TOKENS_TOGETHER = 200_000


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Bytes that print in Latin-1 stand for themselves; the others are written as the letters from U+0100 on.
    """
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printed]
    return {chr(byte): byte for byte in printed} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


def piece_ranks(model: bytes) -> dict[bytes, int]:
    """Ids of a merge-type SentencePiece model by the bytes of their pieces, first merges first.

    Joining bytes in this order gives the pieces of a text, if its characters have at most two bytes and no spaces
    follow each other.  Empty for models whose texts or merges need more than an order of pieces.
    """
    proto, kind = ModelProto.FromString(model), ModelProto.SentencePiece
    trained, written = proto.trainer_spec, proto.normalizer_spec
    normal = [(-p.score, p.piece.replace(SPACE, " "), i) for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL]
    normal = sorted(x for x in normal if x[1] == " " or x[1].strip(" "))
    single = {piece: i for _, piece, i in normal if len(piece) == 1}
    if (
        trained.model_type != TrainerSpec.BPE or not trained.byte_fallback or trained.treat_whitespace_as_suffix
        or written.precompiled_charsmap or written.remove_extra_whitespaces or not written.add_dummy_prefix
        or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in proto.pieces)
        or len({cost for cost, _, _ in normal}) < len(normal)
        or any(" " in piece[1:] or not single.keys() >= set(piece) for _, piece, _ in normal)
    ):
        return {}
    ids = {bytes([int(p.piece[3:5], 16)]): i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
    ids |= {piece.encode(): i for piece, i in single.items() if piece < "\u0800"}
    return ids | {piece.encode(): i for _, piece, i in normal if max(piece) < "\u0800"}


class TokenizerPair:
    """Tokens of a byte-level tokenizer (A) and of a SentencePiece model (B) for the same texts.

    A gets each text with a space before it, which B adds by itself.
    """

    def __init__(self, definition: str, model: bytes):
        self._a = Tokenizer.from_str(definition)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        added = {int(token["id"]) for token in json.loads(definition)["added_tokens"]}
        a = {i: token.encode() if i in added else bytes(map(letters.__getitem__, token)) for token, i in self._a.get_vocab().items()}
        self.a_bytes = [a.get(i, b"") for i in range(max(a) + 1)]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.vocab_size())))
        ]
        self.a_sizes, self.b_sizes = (np.array([*map(len, x)]) for x in (self.a_bytes, self.b_bytes))
        # The ids of a byte-level vocabulary are its ranks; this encoder gives the same ids and is many times faster.
        ranks = {token: i for i, token in enumerate(self.a_bytes) if i not in added}
        self._ranked = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        pieces = piece_ranks(model)
        self._piece_ids = [*pieces.values()]
        ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self._b_ranked = tiktoken.Encoding("pieces", pat_str=" ?[^ ]+| ", mergeable_ranks=ranks, special_tokens={}) if ranks else None

    def _a_ids(self, text: str) -> list[int]:
        if _USUAL_TEXT.fullmatch(text) and not _LONG_GAP.search(text):
            return self._ranked.encode_ordinary(text)
        # The two encoders may disagree on which of the other characters are letters.
        return self._a.encode(text, add_special_tokens=False).ids

    def _b_ids(self, text: str) -> list[int]:
        """Ids of a text that begins with the space that the library would put before it."""
        if self._b_ranked is None or _FOR_LIBRARY.search(text):
            return self._b.encode(text[1:])
        return [*map(self._piece_ids.__getitem__, self._b_ranked.encode_ordinary(text))]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids of all texts, number of ids of each text) of A and of B.

        A text has no ids where one of them doesn't write the bytes of the text.
        """
        written = [(" " + text).encode() if text else b"" for text in texts]
        a = [self._a_ids(" " + text) if text else [] for text in texts]
        b = [self._b_ids(" " + text) if text else [] for text in texts]
        same = [
            b"".join(map(self.a_bytes.__getitem__, x)) == text == b"".join(map(self.b_bytes.__getitem__, y))
            for text, x, y in zip(written, a, b)
        ]
        found = []
        for side in (a, b):
            ids = [x if good else [] for x, good in zip(side, same)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            found.append((np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum()), sizes))
        return found


@functools.lru_cache(1)
def shared_pair(definition: str, model: bytes) -> TokenizerPair:
    """The tokenizers of this worker process, which later tasks find again."""
    return TokenizerPair(definition, model)


def common_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the ends that also occur in ``b``, both rising.

    ``first`` and ``last`` bound the tokens of each text in ``a``; texts end in both.
    """
    cuts, low, high = [last], first, last  # ends still to be looked at: low <= i < high
    ends_b = np.zeros(int(b[-1]) + 1 if len(b) else 0, bool)  # a table answers faster than a search in b
    ends_b[b] = True
    while len(low := low[(some := low < high)]):
        high = high[some]
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        left = np.arange(len(low))
        for step in count():  # the middle, the end after it, the one before it, and so on
            at = middle[left] + ((step + 1) // 2 if step % 2 else -(step // 2))
            inside = (at >= low[left]) & (at < high[left])
            found = inside & ends_b[a[np.where(inside, at, 0)]]
            cut[left[found]] = at[found]
            left = left[~found & (step // 2 <= (high - low)[left] // 2)]
            if not len(left):
                break
        split = cut >= 0
        low, high, cut = low[split], high[split], cut[split]
        cuts.append(cut)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
    return np.sort(np.concatenate(cuts))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values.astype(np.int32))


def aligned(docs: DataFrame, definition_file: str, model_file: str) -> DataFrame:
    """Token ids of each text by both tokenizers, and the groups in which they correspond.

    Returns ``doc_id``, ``a`` and ``b`` (ids) and ``a_group`` and ``b_group`` (numbers of tokens in each group, in
    order).  All are empty for null and empty texts and for texts that one of the tokenizers changes.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((Path(definition_file).read_text("utf-8"), Path(model_file).read_bytes()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = shared_pair(*shared.value)
        for batch in batches:
            row = 0
            for texts in in_blocks(batch["text"], 1 << 20):
                (a, a_sizes), (b, b_sizes) = pair.encode([text or "" for text in texts.to_pylist()])
                a_ends, b_ends = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
                last = np.cumsum(a_sizes)
                some = a_sizes > 0
                cuts = common_ends(a_ends, b_ends, (last - a_sizes)[some], last[some] - 1)
                groups = np.diff(np.searchsorted(cuts, last), prepend=0)
                b_cuts = np.searchsorted(b_ends, a_ends[cuts])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(texts)), _lists(a, a_sizes), _lists(b, b_sizes),
                     _lists(np.diff(cuts, prepend=-1), groups), _lists(np.diff(b_cuts, prepend=-1), groups)],
                    names=["doc_id", "a", "b", "a_group", "b_group"],
                )
                row += len(texts)
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(align, "doc_id long, a array<int>, b array<int>, a_group array<int>, b_group array<int>")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part has about ``TOKENS_TOGETHER`` tokens, or one text."""
    for batch in batches:
        upto, row = np.cumsum(np.diff(batch["a"].offsets.to_numpy())), 0
        while row < batch.num_rows:
            end = int(np.searchsorted(upto, (upto[row - 1] if row else 0) + TOKENS_TOGETHER, "right"))
            yield batch.slice(row, max(end - row, 1))
            row = max(end, row + 1)


def _column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """(all values, number of values in each row) of a list column."""
    column = batch[name]
    return column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())


def links(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pairs, ends): each pair of an A and a B token that share bytes, as ``a << 32 | b``, and where it ends."""
    a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    # Between two neighbouring ends of either side lies exactly one pair.
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    ends = ends[np.diff(ends, prepend=-1) > 0]
    return a[np.searchsorted(a_ends, ends)].astype(np.int64) << 32 | b[np.searchsorted(b_ends, ends)], ends


def _summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs, times = pairs[order], times[order]
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[starts], np.add.reduceat(times, starts) if len(starts) else times


def pair_counts(texts: DataFrame, sizes) -> DataFrame:
    """(pair, n, best): how often two ids are linked in all texts, and whether no id is linked more often with that of B."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times = np.empty(0, np.int64), np.empty(0, np.int64)
        for b in chain(_parts(batches), [None]):
            if b is not None:
                new, _ = links(_column(b, "a")[0], _column(b, "b")[0], *sizes.value)
                new = np.sort(new)
                starts = np.flatnonzero(np.diff(new, prepend=-1))
                pairs, times = _summed(np.concatenate([pairs, new[starts]]), np.concatenate([times, np.diff(starts, append=len(new))]))
            if len(pairs) > COUNTED_PAIRS or b is None:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], names=["pair", "n"])
                pairs, times = np.empty(0, np.int64), np.empty(0, np.int64)

    counts = texts.select("a", "b").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    path = work_dir(texts.sparkSession, "token-pairs") + "/counts"
    counts.write.parquet(path)
    counts = texts.sparkSession.read.parquet(path).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    # One row for each id of B, at most as many as its vocabulary has.
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_counts(docs: DataFrame, definition_file: str, model_file: str, common: int = COMMON_PAIRS) -> DataFrame:
    """How well the tokens of each text correspond, measured against the whole corpus.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    whose pair is the most frequent one of its B id, ties included), ``count_sum`` (of the corpus-wide counts of all
    links) and ``groups_sha256`` (of the groups written as ``a1,a2|b1;a3|b2,b3``; empty without tokens).
    ``common`` bounds the pairs that are sent to every task and has no effect on the result.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "aligned-tokens")
    with rows_a_batch(spark, 500):
        aligned(docs, definition_file, model_file).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    pair = TokenizerPair(Path(definition_file).read_text("utf-8"), Path(model_file).read_bytes())
    sizes = spark.sparkContext.broadcast((pair.a_sizes, pair.b_sizes))
    with rows_a_batch(spark, 500):
        pair_counts(texts, sizes).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    often = counts.orderBy(F.desc("n"), "pair").limit(common).orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast(tuple(often[c].to_numpy() for c in ("pair", "n", "best")))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = known.value
        most = max(map(len, sizes.value))
        digits = [str(i).encode() + mark for mark in (b",", b"|", b";") for i in range(most)]
        for batch in _parts(batches):
            (a, a_n), (b, b_n) = _column(batch, "a"), _column(batch, "b")
            (a_group, groups), (b_group, _) = _column(batch, "a_group"), _column(batch, "b_group")
            found, ends = links(a, b, *sizes.value)
            text_ends = np.concatenate([[0], np.cumsum(sizes.value[0][a])])[np.cumsum(a_n)]
            links_upto = np.searchsorted(ends, text_ends, "right")
            n_links = np.diff(links_upto, prepend=0)
            place = np.searchsorted(pairs, found)
            place[place == len(pairs)] = 0
            seen = pairs[place] == found if len(pairs) else np.zeros(len(found), bool)

            def total(values: np.ndarray) -> np.ndarray:
                upto = np.concatenate([[0], np.cumsum(values)])[links_upto]
                return np.diff(upto, prepend=0)

            n_best = total(seen & best[place]) if len(pairs) else n_links * 0
            count_sum = total(np.where(seen, times[place], 0)) if len(pairs) else n_links * 0
            rest = pa.ListArray.from_arrays(np.cumsum([0, *total(~seen)]).astype(np.int32), found[~seen])
            # Tokens in the order in which groups are written: those of A, then those of B.
            tokens, at = np.empty(len(a) + len(b), np.int64), np.cumsum(a_group) - 1
            group_of_a, group_of_b = np.repeat(np.arange(len(a_group)), a_group), np.repeat(np.arange(len(b_group)), b_group)
            b_at = np.cumsum(b_group) - 1
            a_marks, b_marks = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            a_marks[at], b_marks[b_at] = most, 2 * most
            tokens[np.arange(len(a)) + (b_at + 1 - b_group)[group_of_a]] = a + a_marks
            tokens[np.arange(len(b)) + (at + 1)[group_of_b]] = b + b_marks
            written, start = [], 0
            for size in (a_n + b_n).tolist():
                text = b"".join(map(digits.__getitem__, tokens[start : start + size].tolist()))[:-1]
                written.append(hashlib.sha256(text).hexdigest() if size else "")
                start += size
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], *(pa.array(x.astype(np.int64)) for x in (a_n, b_n, groups, n_links, n_best, count_sum)), pa.array(written, pa.string()), rest],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rest"],
            )

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    columns = f"row long, doc_id long, {', '.join(f'{x} long' for x in numbers)}, groups_sha256 string, rest array<long>"
    with rows_a_batch(spark, 500):
        texts.mapInArrow(measured, columns).write.parquet(f"{path}/measured")
    rows = spark.read.parquet(f"{path}/measured")
    others = rows.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
    added = others.join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_count")
    )
    total = {"n_best": "more_best", "count_sum": "more_count"}
    return rows.join(added, "row", "left").select(
        "doc_id", *((F.col(x) + F.coalesce(total[x], F.lit(0))).alias(x) if x in total else x for x in numbers), "groups_sha256"
    )


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token correspondence of all documents between a byte-level vocabulary and a SentencePiece model."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    return alignment_counts(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
