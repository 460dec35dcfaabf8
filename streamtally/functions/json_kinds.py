"""Field names and JSON kinds of schemaless record values, at the top level or at any depth.

Spark's JSON readers all ignore text after the first value, so "exactly one JSON
object and nothing else" cannot be told apart with built-in expressions.  This
Arrow-batched helper does only that per-record check and listing; the counting
around it is ordinary Spark grouping.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need no
# installed copy of the package to run the helper.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELD_KINDS_TYPE = T.ArrayType(
    T.StructType([T.StructField("field", T.StringType()), T.StructField("kind", T.StringType())])
)


def _reject_constant(name: str):
    raise ValueError(name)


def _kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _last_wins(pairs):
    # keep the pairs so a repeated name can be resolved to its last value
    return dict(pairs)


def _object(raw: bytes | None) -> dict | None:
    """The value if it is exactly one JSON object."""
    if raw is None:
        return None
    try:
        text = bytes(raw).decode("utf-8")
        obj = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_last_wins)
    except (ValueError, UnicodeDecodeError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def field_kinds_of(raw: bytes | None) -> list[tuple[str, str]] | None:
    """(name, kind) of each top-level name of a value that is exactly one JSON object."""
    found = _object(raw)
    return None if found is None else [(k, _kind(v)) for k, v in found.items()]


def path_kinds_of(raw: bytes | None) -> list[tuple[str, str]] | None:
    """Distinct (path, kind) of the fields at any depth of a value that is exactly one JSON object.

    A path has a / and a name for each step, with ~ and / in names written ~0 and ~1; the elements
    of an array share the step ~2.
    """
    found = _object(raw)
    if found is None:
        return None
    kinds, open_values = {}, [("", found)]
    while open_values:
        path, value = open_values.pop()
        if path:
            kinds[path, _kind(value)] = None
        if isinstance(value, dict):
            open_values += [(f"{path}/{k.replace('~', '~0').replace('/', '~1')}", v) for k, v in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}/~2", v) for v in value]
    return list(kinds)


def _as_rows(kinds: list[tuple[str, str]] | None) -> list[dict] | None:
    if kinds is None:
        return None
    # half of a surrogate pair, which JSON can escape, has no UTF-8 form
    return [{"field": k.encode("utf-8", "replace").decode("utf-8"), "kind": t} for k, t in kinds]


@F.pandas_udf(FIELD_KINDS_TYPE)
def _field_kinds_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda raw: _as_rows(field_kinds_of(raw)))


@F.pandas_udf(FIELD_KINDS_TYPE)
def _path_kinds_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda raw: _as_rows(path_kinds_of(raw)))


def field_kinds(value: Column) -> Column:
    """Array of (field, kind) for values that are exactly one JSON object, else null."""
    return _field_kinds_udf(value)


def path_kinds(value: Column) -> Column:
    """Like ``field_kinds`` for the paths of fields at any depth."""
    return _path_kinds_udf(value)


def daily_path_kinds(records: DataFrame) -> DataFrame:
    """``topic, day, kinds`` of ``topic, day, value``, the kinds as in ``path_kinds``.

    A row holds what is distinct among many values of its topic and day. There is none for values that are no objects.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds: dict = {}
            for topic, day, raw in zip(*(column.to_pylist() for column in batch.columns)):
                some = path_kinds_of(raw)
                if some is not None:
                    kinds.setdefault((topic, day), set()).update(some)
            rows = [{"topic": topic, "day": day, "kinds": _as_rows(list(some))} for (topic, day), some in kinds.items()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    kind = pa.struct([("field", pa.string()), ("kind", pa.string())])
    schema = pa.schema([("topic", pa.string()), ("day", pa.date32()), ("kinds", pa.list_(kind))])
    return records.select("topic", "day", "value").mapInArrow(found, "topic string, day date, kinds array<struct<field: string, kind: string>>")
