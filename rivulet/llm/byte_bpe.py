"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

A long text is cut into chunks that overlap a little.  Each chunk is split into pre-tokens on its own.
The split of a text from some position on depends only on what follows, so once two neighbouring chunks
have a boundary in common, they agree from there on: the text can be cut at that boundary without any
effect on its ids.  The pieces between such cuts are encoded in parallel.  If an overlap has no common
boundary (a run of thousands of letters, say), the text is encoded as one piece.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import read_table, work_dir

# How texts are split before merging; merges never cross a boundary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of a chunk, and of its overlap with the next one.
CHUNK, OVERLAP = 32_768, 512


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Merge ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, content: bytes):
        ranks = parse_ranks(content)
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._digits = {rank: str(rank) for rank in self._bytes}

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))

    def digest(self, ids: list[int]) -> tuple[int, str, str]:
        """(number of ids, SHA-256 of the decimal ids joined by commas, SHA-256 of the decoded bytes)."""
        listed = ",".join(map(self._digits.__getitem__, ids)).encode()
        return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(self.decode(ids)).hexdigest()


@functools.lru_cache(1)
def _shared_bpe(content: bytes) -> ByteBpe:
    return ByteBpe(content)


def chunk_rows(text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[tuple[int, str, list[int], list[int]]]:
    """(number, chunk text, boundaries in the overlap before, boundaries in the overlap behind).

    Chunk ``k`` starts at ``k * chunk`` and reaches ``overlap`` characters into the next one; boundaries
    are positions in the whole text.
    """
    for k, start in enumerate(range(0, max(len(text), 1), chunk)):
        part = text[start : start + chunk + overlap]
        ends = [start + m.end() for m in regex.finditer(SPLIT, part) if m.end() < len(part)]
        yield k, part, [x for x in ends if x <= start + overlap], [x for x in ends if x >= start + chunk]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in zip(batch.column("row"), batch.column("text")):
            k, part, head, tail = zip(*chunk_rows(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row.as_py()] * len(k), pa.int64()), pa.array(k, pa.int32()), pa.array(part),
                 pa.array(head, pa.list_(pa.int64())), pa.array(tail, pa.list_(pa.int64()))],
                names=["row", "k", "part", "head", "tail"],
            )


def _stitched(chunks: DataFrame) -> DataFrame:
    """(row, k, piece): the pieces between boundaries that neighbouring chunks have in common."""
    order = Window.partitionBy("row").orderBy("k")
    every = Window.partitionBy("row")
    begin = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    end = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))
    start = F.col("k") * F.lit(CHUNK)
    cut = chunks.select(
        "row", "k", "part",
        F.when(F.col("k") == 0, F.lit(0)).otherwise(begin).alias("begin"),
        F.when(F.lead("k").over(order).isNull(), start + F.length("part")).otherwise(end).alias("end"),
    ).withColumn("whole", F.max(F.col("begin").isNull() | F.col("end").isNull()).over(every))
    joined = cut.where("whole").groupBy("row").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("k", F.substring("part", 1, CHUNK).alias("part")))), lambda x: x["part"]), "").alias("piece")
    )
    pieces = cut.where("NOT whole").select(
        "row", "k", F.substring("part", (F.col("begin") - start + 1).cast("int"), (F.col("end") - F.col("begin")).cast("int")).alias("piece")
    )
    return pieces.unionByName(joined.select("row", F.lit(0).alias("k"), "piece"))


def encoded_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes), one row for each row of ``docs``; a null text is empty.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Path(rank_file).read_bytes())
    digest_type = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"

    def digests(found: list[tuple[int, str, str]]) -> pa.Array:
        columns = zip(*found) if found else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.string(), pa.string()))],
            names=["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    @F.arrow_udf(digest_type)
    def of_text(texts: pa.Array) -> pa.Array:
        bpe = _shared_bpe(shared.value)
        return digests([bpe.digest(bpe.encode(text.as_py() or "")) for text in texts])

    @F.arrow_udf("binary")
    def ids_of(pieces: pa.Array) -> pa.Array:
        bpe = _shared_bpe(shared.value)
        return pa.array([np.array(bpe.encode(x.as_py()), "<u4").tobytes() for x in pieces], pa.binary())

    @F.arrow_udf(digest_type)
    def of_ids(parts: pa.Array) -> pa.Array:
        bpe = _shared_bpe(shared.value)
        return digests([bpe.digest(np.frombuffer(b"".join(x.as_py()), "<u4").tolist()) for x in parts])

    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > CHUNK
    short = docs.where(~is_long).select("doc_id", of_text("text").alias("d"))
    # Rows are numbered once and stored: a repeated task must see the same numbers.
    path = work_dir(spark, "long-texts") + "/texts"
    docs.where(is_long).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    texts = spark.read.parquet(path)
    pieces = _stitched(texts.mapInArrow(_chunks, "row long, k int, part string, head array<long>, tail array<long>"))
    ids = pieces.select("row", "k", ids_of("piece").alias("ids")).groupBy("row").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("k", "ids"))), lambda x: x["ids"]).alias("parts")
    )
    long = texts.select("row", "doc_id").join(ids, "row").select("doc_id", of_ids("parts").alias("d"))
    return short.unionByName(long).select("doc_id", "d.*")


def document_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE of all documents with a multilingual vocabulary, as digests of ids and decoded bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoded_digests(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
