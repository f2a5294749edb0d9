"""Typed records over DataFrames.

A record class is a Python dataclass; its annotations give a Spark schema.  Viewing a table
as records checks the table's columns against that schema first and refuses a narrowing
conversion (for instance a 64-bit integer column into a 32-bit field) or a missing field,
rather than silently truncating or filling nulls.

User functions over records run inside ``mapInArrow``: rows travel to Python in Arrow
batches, the function sees one record at a time, and results travel back in batches.
"""

from __future__ import annotations

import dataclasses
import types
import typing
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

_PY_TO_SPARK = {
    int: T.LongType(),
    str: T.StringType(),
    float: T.DoubleType(),
    bool: T.BooleanType(),
    bytes: T.BinaryType(),
}

# Integral types ordered by width; a value may move to the same or a wider type only.
_INTEGRAL_ORDER = ["tinyint", "smallint", "int", "bigint"]


def _unwrap_optional(tp):
    origin = typing.get_origin(tp)
    if origin in (typing.Union, types.UnionType):
        args = [a for a in typing.get_args(tp) if a is not type(None)]
        if len(args) == 1:
            return args[0], True
    return tp, False


def schema_of(record_cls: type) -> T.StructType:
    """Spark schema of a dataclass.

    Every field is nullable, as columns read from files are; ``X | None`` documents that a
    record may really carry a missing value.
    """
    hints = typing.get_type_hints(record_cls)
    fields = []
    for f in dataclasses.fields(record_cls):
        tp, _ = _unwrap_optional(hints[f.name])
        if tp not in _PY_TO_SPARK:
            raise TypeError(f"no Spark type for field {f.name}: {tp!r}")
        fields.append(T.StructField(f.name, _PY_TO_SPARK[tp], True))
    return T.StructType(fields)


def widens_to(found: str | None, expected: str) -> bool:
    """True when a value of type ``found`` fits ``expected`` without loss."""
    if found is None:
        return False
    if found == expected:
        return True
    if found in _INTEGRAL_ORDER and expected in _INTEGRAL_ORDER:
        return _INTEGRAL_ORDER.index(found) <= _INTEGRAL_ORDER.index(expected)
    if found in ("float",) and expected == "double":
        return True
    return False


def field_report(found: dict[str, str], declared: T.StructType) -> list[tuple[str, str, str | None, bool]]:
    """(field, expected, found, ok) for each declared field, given the found type names."""
    report = []
    for f in declared.fields:
        expected = f.dataType.simpleString()
        got = found.get(f.name)
        report.append((f.name, expected, got, widens_to(got, expected)))
    return report


class TypedViewRefused(TypeError):
    """The table does not fit the declared record type."""


def as_typed(df: DataFrame, declared: T.StructType | type) -> DataFrame:
    """``df`` conformed to the declared record schema, or :class:`TypedViewRefused`."""
    schema = declared if isinstance(declared, T.StructType) else schema_of(declared)
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    bad = [r for r in field_report(found, schema) if not r[3]]
    if bad:
        detail = ", ".join(f"{name}: expected {exp}, found {got}" for name, exp, got, _ in bad)
        raise TypedViewRefused(f"cannot view the table as records: {detail}")
    return df.to(schema)


def _records(batch: pa.RecordBatch, record_cls: type) -> Iterator:
    # Arrow keeps 64-bit integers exact beside nulls; data frames would turn them into floats.
    names = [f.name for f in dataclasses.fields(record_cls)]
    for row in batch.select(names).to_pylist():
        yield record_cls(**row)


def typed_flat_map(
    df: DataFrame, in_cls: type, out_cls: type, fn: Callable[[object], Iterable[object]]
) -> DataFrame:
    """Apply ``fn`` (record -> iterable of records) to every row; schema from ``out_cls``."""
    typed = as_typed(df, in_cls)
    out_schema = schema_of(out_cls)

    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            produced = [dataclasses.asdict(y) for rec in _records(batch, in_cls) for y in fn(rec)]
            yield pa.RecordBatch.from_pylist(produced, arrow_schema)

    return typed.mapInArrow(run, out_schema)


def typed_map(df: DataFrame, in_cls: type, out_cls: type, fn: Callable[[object], object]) -> DataFrame:
    """Apply ``fn`` (record -> record) to every row."""
    return typed_flat_map(df, in_cls, out_cls, lambda r: (fn(r),))


def typed_filter(df: DataFrame, in_cls: type, predicate: Callable[[object], bool]) -> DataFrame:
    """Keep the rows whose record passes ``predicate``; the schema is the record's."""
    return typed_flat_map(df, in_cls, in_cls, lambda r: (r,) if predicate(r) else ())
