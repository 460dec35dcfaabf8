"""JSON record codec as Spark column expressions (no Python in the data path).

A record value decodes when its UTF-8 text, after JSON white space, starts with one
JSON object whose names all belong to the model (case-sensitive).  Text after the
object is ignored and a repeated name keeps its last value, as a streaming JSON
reader does.  Null bytes and the JSON literal ``null`` are null records.

Each field keeps its JSON kind while parsing: the object is read with every model
field typed VARIANT, so a string ``"12"`` and a number ``12`` stay distinguishable
and the kind rules of the model can be checked exactly.

Error reasons, first match wins:
  not_json       empty, malformed, truncated, not an object, single quotes, bad UTF-8
  unknown_field  a name outside the model (including wrong case)
  bad_type       a value of the wrong kind (an object for a string field, a word for
                 an integer field, an integer too large for bigint, ...)
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strict JSON: no single quotes, no NaN/Infinity, no comments, no leading zeros.
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "__corrupt",
}

# The JSON literal null as a whole record; text after it is ignored, like after an object.
_NULL_LITERAL = r"^[ \t\r\n]*null($|[^\p{L}\p{N}_$])"

_INTEGER_TEXT = r"^-?[0-9]+\\z"

STATUS_FIELD = "__status"
REASON_FIELD = "__reason"

STATUS_OK = "ok"
STATUS_NULL = "null"
STATUS_ERROR = "error"


def value_text(value: Column) -> Column:
    """UTF-8 text of a binary record value (bytes kept as they are)."""
    return value.cast("string")


def printable_text(value: Column) -> Column:
    """UTF-8 text of a binary value with invalid byte sequences replaced."""
    return F.make_valid_utf8(value.cast("string"))


_INTEGRAL = "({k} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') OR (startswith({k}, 'DECIMAL') AND endswith({k}, ',0)')))"
_NUMBER = "({k} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR startswith({k}, 'DECIMAL'))"


def _number_text(text: str, name: str, v: str) -> str:
    """The number ``v`` of field ``name`` as the record writes it: a VARIANT drops trailing zeros.

    The last number after the name is taken if it has the value of ``v``. It has another one only
    if it stands in text after the object; then the VARIANT's own text serves.
    """
    pattern = _sql_string(rf'(?s).*"{name}"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][-+.0-9eE]*)')
    found = f"regexp_extract({text}, {pattern}, 1)"
    same = f"try_cast({found} AS DOUBLE) = try_variant_get({v}, '$', 'double')"
    return f"CASE WHEN {same} THEN {found} ELSE try_variant_get({v}, '$', 'string') END"


def _string_value(v: str, k: str, written: str) -> str:
    """A JSON string, or a JSON number as it is ``written``."""
    return f"CASE WHEN {k} = 'STRING' THEN try_variant_get({v}, '$', 'string') WHEN {_NUMBER.format(k=k)} THEN {written} END"


def _long_value(v: str, k: str, written: str) -> str:
    """An integer, a string holding an integer, or a number truncated toward zero."""
    text = f"try_variant_get({v}, '$', 'string')"
    return (
        f"CASE WHEN {k} = 'STRING' THEN CASE WHEN {text} RLIKE '{_INTEGER_TEXT}' THEN try_cast({text} AS BIGINT) END "
        f"WHEN {_INTEGRAL.format(k=k)} THEN try_cast(try_variant_get({v}, '$', 'decimal(38,0)') AS BIGINT) "
        f"WHEN startswith({k}, 'DECIMAL') THEN try_cast(split_part({written}, '.', 1) AS BIGINT) "
        f"WHEN {k} IN ('DOUBLE', 'FLOAT') THEN try_cast(try_variant_get({v}, '$', 'double') AS BIGINT) END"
    )


def _integer_value(v: str, k: str, written: str) -> str:
    """A JSON integer fitting bigint; nothing else, not even ``1.0`` (a decimal in a VARIANT)."""
    return f"CASE WHEN {k} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN try_variant_get({v}, '$', 'bigint') END"


_FIELD_VALUES = {"string": _string_value, "long": _long_value, "integer": _integer_value}


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Values that a field takes as they are: text without escapes, and integers that fit a bigint in any case.
# Bytes that are not UTF-8 read as U+FFFD here.
_PLAIN_TEXT = r'"[^"\\\x00-\x1F\x{FFFD}]{0,1000}+"'
_PLAIN_INTEGER = r"(?:0|-?[1-9][0-9]{0,17}+)"


def _plain_record(model: dict[str, str]) -> str:
    """A pattern for records with nothing but fields of the model, each with a plain value of its kind or null."""
    fields = [f'"{re.escape(name)}":(?:{_PLAIN_TEXT if kind == "string" else _PLAIN_INTEGER}|null)' for name, kind in model.items()]
    return rf'^\{{(?:(?:{"|".join(fields)})(?:,(?=")|(?=\}}))){{0,{2 * len(model)}}}+\}}\z'


def _decode_stages(value: str, model: dict[str, str], ignore_unknown: bool = False) -> list[list[tuple[str, str]]]:
    """Decode steps as SQL expressions; each step reads only columns of earlier steps.

    1. tell plain records, by far the most, which need none of the checks that follow;
    2. parse the text once (VARIANT-typed fields, or typed ones if it is plain), flag null records,
       text that is not an object or not UTF-8, and names outside the model;
    3. take each field's VARIANT and its JSON kind;
    4. the text of numbers where a field's value depends on how they are written;
    5. convert each field by its kind rule (null when the kind is not allowed);
    6. the error reason (first failing rule) and the status;
    7. typed fields, set for ok records only.
    """
    types = {"string": "STRING", "long": "BIGINT", "integer": "BIGINT"}
    schema = ", ".join(f"`{name}` variant" for name in model) + ", `__corrupt` string"
    options = ", ".join(f"{_sql_string(k)}, {_sql_string(v)}" for k, v in _STRICT_JSON.items())
    names = ", ".join(_sql_string(n) for n in model)
    text = f"CAST({value} AS STRING)"
    typed_schema = ", ".join(f"`{name}` {types[kind]}" for name, kind in model.items())
    plain = [("__plain", f"{value} IS NOT NULL AND {text} RLIKE {_sql_string(_plain_record(model))}")]
    parse = [
        ("__typed", f"CASE WHEN __plain THEN from_json({text}, {_sql_string(typed_schema)}, map({options})) END"),
        ("__parsed", f"CASE WHEN NOT __plain THEN from_json({text}, {_sql_string(schema)}, map({options})) END"),
        ("__null_record", f"NOT __plain AND ({value} IS NULL OR {text} RLIKE {_sql_string(_NULL_LITERAL)})"),
        ("__bad_text", f"NOT __plain AND (try_validate_utf8({text}) IS NULL OR NOT startswith(ltrim(' \\t\\r\\n', {text}), '{{'))"),
        # lambda-free on purpose: plans holding lambda functions do not match when
        # compared, which would stop Spark from reusing a shared decode's shuffle
        ("__unknown", "false" if ignore_unknown else f"NOT __plain AND size(array_except(json_object_keys({text}), array({names}))) > 0"),
    ]
    kinds = [("__not_json", "NOT __plain AND (__bad_text OR __parsed IS NULL OR __parsed.__corrupt IS NOT NULL)")]
    for i, name in enumerate(model):
        kinds.append((f"__v{i}", f"__parsed.`{name}`"))
        kinds.append((f"__k{i}", f"CASE WHEN NOT __plain THEN schema_of_variant(__parsed.`{name}`) END"))
    # how numbers are written only matters for those in string fields and those with a fraction, which few records have
    written = {i: f"__k{i} <> 'STRING' AND {_NUMBER.format(k=f'__k{i}')}" if kind == "string" else f"startswith(__k{i}, 'DECIMAL')" for i, kind in enumerate(model.values()) if kind != "integer"}
    texts = [_number_text(text, name, f"__v{i}") if i in written else "NULL" for i, name in enumerate(model)]
    numbers = [("__numbers", f"CASE WHEN {' OR '.join(written.values())} THEN array({', '.join(texts)}) END" if written else "NULL")]
    checked = [_FIELD_VALUES[kind](f"__v{i}", f"__k{i}", f"__numbers[{i}]") for i, kind in enumerate(model.values())]
    values = [(f"__val{i}", f"CASE WHEN __plain THEN __typed.`{name}` ELSE {checked[i]} END") for i, name in enumerate(model)]
    field_ok = " AND ".join(f"(__v{i} IS NULL OR __k{i} = 'VOID' OR __val{i} IS NOT NULL)" for i in range(len(model)))
    reason = (
        "CASE WHEN __null_record THEN NULL WHEN __not_json THEN 'not_json' "
        f"WHEN __unknown THEN 'unknown_field' WHEN NOT ({field_ok}) THEN 'bad_type' END"
    )
    outcome = [
        (REASON_FIELD, reason),
        (
            STATUS_FIELD,
            f"CASE WHEN __null_record THEN '{STATUS_NULL}' WHEN ({reason}) IS NOT NULL THEN '{STATUS_ERROR}' ELSE '{STATUS_OK}' END",
        ),
    ]
    typed = [
        (name, f"CAST(CASE WHEN {STATUS_FIELD} = '{STATUS_OK}' THEN __val{i} END AS {types[kind]})")
        for i, (name, kind) in enumerate(model.items())
    ]
    return [plain, parse, kinds, numbers, values, outcome, typed]


def decode_frame(
    df: DataFrame,
    value: str,
    model: dict[str, str],
    keep: list[str],
    fields: list[str] | None = None,
    ignore_unknown: bool = False,
) -> DataFrame:
    """``df`` with ``keep`` columns plus ``__status``, ``__reason`` and the model fields.

    Each decode step is its own projection, so the JSON text is parsed once and
    every kind check is computed once per record.  ``fields`` limits the model
    fields returned (every field is still checked); with ``ignore_unknown`` names outside
    the model are passed over instead of being an error.  Works on batch and streaming
    DataFrames alike.
    """
    carried = [f"`{c}`" for c in keep]
    out = df.selectExpr(*carried, f"`{value}` AS __value")
    produced: list[str] = ["__value"]
    for stage in _decode_stages("__value", model, ignore_unknown):
        out = out.selectExpr(*carried, *produced, *[f"{sql} AS {name}" for name, sql in stage])
        produced += [name for name, _ in stage]
    # The decoded row leaves through a generator: predicates of later steps (status
    # filters) then stay above it instead of being inlined into a scan-side filter,
    # where the JSON would be parsed again for every reference.
    final = [*carried, STATUS_FIELD, REASON_FIELD, *[f"`{n}`" for n in (model if fields is None else fields)]]
    return out.selectExpr(f"inline(array(struct({', '.join(final)})))")


def encode_json(fields: dict[str, Column]) -> Column:
    """JSON text of an object holding every field, nulls written as ``null``."""
    return F.to_json(
        F.struct(*[c.alias(n) for n, c in fields.items()]), {"ignoreNullFields": "false"}
    )


def parse_schemaless(value: Column) -> Column:
    """A record value read without a model: its JSON as a VARIANT (null when malformed).

    Fields are reached with ``variant_get(v, '$.name', type)`` or ``v:name``.
    """
    return F.try_parse_json(value_text(value))
