"""Mergeable aggregates written in Python, run in two phases.

A mergeable aggregate has a zero buffer, a step that folds input into a buffer, a merge of
two buffers and a finish.  Run naively as a grouped pandas aggregate, a global aggregate
would pull every input row into one Python worker.  Here the first phase folds each input
partition into one buffer inside ``mapInArrow`` (so partial buffers are computed where the
data lies), and only those buffers -- one per partition -- are merged and finished.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from typing import Generic, TypeVar

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

IN = TypeVar("IN")
BUF = TypeVar("BUF")
OUT = TypeVar("OUT")


class Aggregator(Generic[IN, BUF, OUT]):
    """Typed aggregator: ``zero``, ``reduce``, ``merge``, ``finish``.

    ``reduce_batch`` folds a pandas batch of records into a buffer; the default calls
    ``reduce`` per record, and aggregators may override it with a vectorised version.
    """

    buffer_schema: T.StructType
    output_schema: T.StructType

    def zero(self) -> BUF:
        raise NotImplementedError

    def reduce(self, buf: BUF, record: IN) -> BUF:
        raise NotImplementedError

    def merge(self, a: BUF, b: BUF) -> BUF:
        raise NotImplementedError

    def finish(self, buf: BUF) -> OUT:
        raise NotImplementedError

    def reduce_batch(self, buf: BUF, pdf: pd.DataFrame) -> BUF:
        for rec in pdf.itertuples(index=False):
            buf = self.reduce(buf, rec)
        return buf


@dataclasses.dataclass
class SumCount:
    total: int = 0
    count: int = 0


class MeanOf(Aggregator[object, SumCount, float | None]):
    """Mean of one integer column: buffer is an exact sum and a count; nulls are skipped."""

    buffer_schema = T.StructType(
        [T.StructField("total", T.DecimalType(38, 0)), T.StructField("count", T.LongType())]
    )

    def __init__(self, column: str, output: str = "mean"):
        self.column = column
        self.output_schema = T.StructType([T.StructField(output, T.DoubleType())])

    def zero(self) -> SumCount:
        return SumCount()

    def reduce(self, buf: SumCount, record) -> SumCount:
        value = getattr(record, self.column)
        if value is None or value != value:
            return buf
        return SumCount(buf.total + int(value), buf.count + 1)

    def reduce_batch(self, buf: SumCount, pdf: pd.DataFrame) -> SumCount:
        values = pdf[self.column].dropna().to_numpy("int64")
        # Summed in halves, because a sum of 64-bit integers may need more than 64 bits.
        total = (int((values >> 32).sum()) << 32) + int((values & 0xFFFFFFFF).sum())
        return SumCount(buf.total + total, buf.count + int(values.size))

    def merge(self, a: SumCount, b: SumCount) -> SumCount:
        return SumCount(int(a.total) + int(b.total), a.count + b.count)

    def finish(self, buf: SumCount) -> float | None:
        return None if buf.count == 0 else buf.total / buf.count


def aggregate(df: DataFrame, agg: Aggregator, columns: list[str]) -> DataFrame:
    """One-row result of ``agg`` over ``df`` with partial buffers per partition."""
    buf_fields = agg.buffer_schema.fieldNames()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buf = agg.zero()
        for batch in batches:
            # Integers beside nulls stay integers; as floats, large ones would change.
            buf = agg.reduce_batch(buf, batch.to_pandas(integer_object_nulls=True))
        row = dict(zip(buf_fields, dataclasses.astuple(buf)))
        yield pa.RecordBatch.from_pylist([row], schema=to_arrow_schema(agg.buffer_schema))

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buf = agg.zero()
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                buf = agg.merge(buf, type(buf)(*row))
        out = agg.finish(buf)
        yield pd.DataFrame([[out]], columns=agg.output_schema.fieldNames()).astype(object)

    buffers = df.select(*columns).mapInArrow(partial, agg.buffer_schema)
    # One buffer row per input partition reaches the final task.  A shuffle (not coalesce,
    # which would pull the partial phase into that single task too) keeps phase one parallel.
    return buffers.repartition(1).mapInPandas(final, agg.output_schema)


def register_mean_merge(spark: SparkSession, name: str = "mean_merge") -> str:
    """Register ``name(total, count)``: merges (sum, count) buffers and returns their mean.

    Every input row is a buffer: a raw value ``v`` is the buffer ``(v, 1)`` and a partial
    buffer is ``(sum, count)``, so the function can be called on values or on buffers
    computed per partition, and the result does not depend on how the rows were split.
    Returns null (not NaN) when the merged count is zero.
    """

    @F.pandas_udf("double")
    def mean_merge(total: pd.Series, count: pd.Series) -> float | None:
        n = int(count.fillna(0).sum())
        if n == 0:
            return None
        return sum(map(int, total.dropna())) / n

    spark.udf.register(name, mean_merge)
    return name
