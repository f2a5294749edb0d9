"""SentencePiece encoding and decoding of whole texts with merge-type vocabularies.

A text starts as single characters.  An agenda holds every pair of neighbours whose join is a piece of the
vocabulary, best score first and leftmost first among equals; the pair on top is joined, and the new symbol
proposes pairs with its neighbours, until the agenda is empty.  Characters without a piece of their own become
bytes.  No piece of the usual vocabularies goes on after a space, so words never influence each other: each has
an agenda of its own, and a worker keeps the ids of words for later texts.

The ids of all words that are new in a batch are checked against those of the sentencepiece library, and a
difference stops the job: ids of two encoders must never be mixed in one corpus.
"""

from __future__ import annotations

import functools
import os
import re
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from rivulet.llm.words import in_blocks
from rivulet.session import read_table

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words whose ids a worker keeps, in about 300 bytes each; the store is emptied when it is full.
KEPT_WORDS = 150_000
# Up to this many characters, words are merged side by side; longer ones get an agenda of their own.
SHORT = 32
_NEVER = 1 << 30


class PieceMerger:
    """Encoder and decoder for one model file, given as its bytes."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        proto = ModelProto.FromString(model)
        kind = ModelProto.SentencePiece
        if proto.trainer_spec.model_type != TrainerSpec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("only merge-type vocabularies that write unknown characters as bytes are supported")
        if not proto.normalizer_spec.add_dummy_prefix or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that put a space before a text and keep all others are supported")
        if any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in proto.pieces):
            raise ValueError("vocabularies with user-defined or unused pieces are not supported")
        normal = [(p.piece, i, p.score) for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL]
        self._pieces = len(proto.pieces)
        self._ids = {piece: i for piece, i, _ in normal}
        self._costs = {piece: -score for piece, _, score in normal}
        self._byte_ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._spans_words = any(SPACE in piece.lstrip(SPACE) for piece in self._ids)
        self._known: dict[str, tuple[int, ...]] = {}
        self._index_pairs()

    def _index_pairs(self) -> None:
        """Sorted keys of all symbol pairs that can be joined, with the rank of their score and the joined piece."""
        symbols = dict(self._ids)
        extra = sorted(set("".join(self._ids)) - symbols.keys())
        symbols |= {char: self._pieces + i for i, char in enumerate(extra)}
        self._symbols, self._extra = self._pieces + len(extra), extra
        self._chars = -1 - np.arange(0x110000)
        for char, i in symbols.items():
            if len(char) == 1:
                self._chars[ord(char)] = i
        ranks = {cost: rank for rank, cost in enumerate(sorted(set(self._costs.values())))}
        pairs = sorted(
            (symbols[piece[:cut]] * self._symbols + symbols[piece[cut:]], ranks[self._costs[piece]], i)
            for piece, i in self._ids.items() for cut in range(1, len(piece))
            if piece[:cut] in symbols and piece[cut:] in symbols
        )
        self._keys, self._ranks, self._joined = np.array([*pairs, (1 << 62, _NEVER, 0)]).T.copy()

    def _merged_together(self, words: list[str]) -> list[tuple[int, ...]]:
        """Ids of short normalised words.  In each turn, every word joins the pair that is on top of its agenda."""
        symbols = self._chars[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))

        def looked_up(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """(rank, joined piece) of the pairs that start at ``at``."""
            left, right, same = symbols[at], symbols[(at + 1) % len(symbols)], word[at] == word[(at + 1) % len(word)]
            key = left * self._symbols + right
            place = np.searchsorted(self._keys, key)
            # The last symbol of all has no neighbour.
            known = (self._keys[place] == key) & same & (left >= 0) & (right >= 0) & (at + 1 < len(symbols))
            return np.where(known, self._ranks[place], _NEVER), self._joined[place]

        rank, joined = looked_up(np.arange(len(symbols)))
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
            going_on = best >> 32 < _NEVER
            kept = np.repeat(going_on, np.diff(starts, append=len(word)))
            done.append((word[~kept], symbols[~kept]))
            at = best[going_on] & 0xFFFFFFFF
            symbols[at] = joined[at]
            changed = np.zeros(len(symbols), bool)
            changed[at], kept[at + 1] = True, False
            symbols, word, rank, joined, changed = symbols[kept], word[kept], rank[kept], joined[kept], changed[kept]
            changed[:-1] |= changed[1:]  # the pair with the symbol before is new as well
            at = np.flatnonzero(changed)
            rank[at], joined[at] = looked_up(at)
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        ids, without_piece = symbols[order].tolist(), np.zeros(len(words), bool)
        without_piece[word[(symbols < 0) | (symbols >= self._pieces)]] = True
        found = [tuple(ids[a:b]) for a, b in zip([0, *ends], ends)]
        for i in np.flatnonzero(without_piece).tolist():
            found[i] = tuple(chain.from_iterable(map(self._written, found[i])))
        return found

    def _written(self, symbol: int) -> list[int]:
        """Ids of a symbol: its own, or those of its bytes for a character without a piece."""
        if 0 <= symbol < self._pieces:
            return [symbol]
        char = chr(-1 - symbol) if symbol < 0 else self._extra[symbol - self._pieces]
        return [self._byte_ids[byte] for byte in char.encode()]

    def _merged(self, word: str) -> tuple[int, ...]:
        """Ids of a normalised text of any length, with a heap as agenda and linked symbols."""
        symbols, costs = list(word), self._costs
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda = [
            (cost, left, left + 1, joined)
            for left, joined in enumerate(map(add, symbols, symbols[1:])) if (cost := costs.get(joined)) is not None
        ]
        heapify(agenda)
        while agenda:
            _, left, right, joined = heappop(agenda)
            # A pair is out of date when one side has since been joined with another neighbour.
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(joined):
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = right = after[right]
            if right < size:
                before[right] = left
                if (cost := costs.get(new := joined + symbols[right])) is not None:
                    heappush(agenda, (cost, left, right, new))
            if (right := before[left]) >= 0 and (cost := costs.get(new := symbols[right] + joined)) is not None:
                heappush(agenda, (cost, right, left, new))
        found: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self._ids:
                found.append(self._ids[symbol])
            else:
                found += [self._byte_ids[byte] for byte in symbol.encode()]
        return tuple(found)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, without start or end."""
        normal = map(self.library.normalize, texts)
        words = [[text] if self._spans_words and text else _WORD.findall(text) for text in normal]
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        known = self._known
        new = [word for word in dict.fromkeys(chain.from_iterable(words)) if word not in known]
        short, long = [w for w in new if len(w) <= SHORT], [w for w in new if len(w) > SHORT]
        known.update(zip(short, self._merged_together(short) if short else ()))
        known.update((word, self._merged(word)) for word in long)
        self._check(new)
        ids = [list(chain.from_iterable(map(known.__getitem__, text))) for text in words]
        for word in long:
            del known[word]
        return ids

    def _check(self, words: list[str]) -> None:
        """Compare the ids of normalised words with those of the library, which puts a space before a text."""
        words = [word for word in words if word.startswith(SPACE) and word != SPACE]
        for word, ids in zip(words, self.library.encode([word[1:].replace(SPACE, " ") for word in words])):
            if self._known[word] != tuple(ids):
                raise ValueError(f"the sentencepiece library encodes this word in another way: {word[:200]!r}")

    def decode(self, ids: list[int]) -> str:
        """The text of ids; start, end and the space put before a text are left out."""
        return self.library.decode(ids)


@functools.lru_cache(1)
def shared_merger(model: bytes) -> PieceMerger:
    """The encoder of this worker process, which later tasks find with the words of earlier ones."""
    return PieceMerger(model)


def encoded(spark: SparkSession, text: Column, model_file: str) -> Column:
    """Struct of ``ids``, ending with the end id, and ``decoded``, the text that these ids give.

    A null text counts as empty and has the end id only.  Texts of any length are encoded whole.
    """
    shared = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(texts: pa.Array) -> pa.Array:
        merger = shared_merger(shared.value)
        ids, decoded = [np.empty(0, np.int32)], []
        for block in in_blocks(texts):
            for found in merger.encode([text or "" for text in block.to_pylist()]):
                found.append(merger.library.eos_id())
                ids.append(np.array(found, np.int32))
                decoded.append(merger.decode(found))
        lists = pa.ListArray.from_arrays(np.cumsum([*map(len, ids)], dtype=np.int32), np.concatenate(ids))
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], names=["ids", "decoded"])

    return encode(text)


def document_piece_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents encoded and decoded again, as digests.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by spaces) and ``decoded_sha256``
    (of the decoded text), one row for each row of the table ``documents``.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", encoded(spark, F.col("text"), model_file).alias("e"))
    return docs.select(
        "doc_id",
        F.size("e.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("e.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("e.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
