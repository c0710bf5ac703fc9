"""Strict JSON decoding with Spark's built-in parsers.

These parsers stop after the first value and ignore trailing content. To detect it, each body is
parsed as the first element of an array that must have exactly two. The array's name and its second
element contain a random sentinel token, so a body cannot close the array and spoof the envelope.
"""

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from ditchbook.functions.evaluation import bind

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_SENTINEL_TOKEN = f"seal_{uuid.uuid4().hex}"


def is_valid_json(body: Column | str) -> Column:
    """Check whether ``body`` is exactly one JSON value of any type. Never returns null."""
    parsed = F.from_json(
        _wrap_in_envelope(body, _SENTINEL_TOKEN),
        f"{_SENTINEL_TOKEN} ARRAY<STRING>",
        _STRICT_JSON_OPTIONS,
    )
    return F.coalesce(
        bind(parsed, lambda envelope: _has_valid_sentinel(envelope, [])), F.lit(False)
    )


def decode_json(
    spark: SparkSession,
    body: Column | str,
    schema: str,
    is_recoverable: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Parse ``body`` with the DDL ``schema``, returning null unless it is exactly one JSON value.

    Field names are case-sensitive, extra fields are ignored, and numbers are read as strings where
    the schema declares a string, as it must for the first field of a struct. The rare body with a
    schema mismatch falls back to a slower parser that sets the mismatched part to null. That
    result is kept if it satisfies ``is_recoverable``.

    For duplicate keys, the last value is used. Spark only allows this through a session config, so
    this function enables ``spark.sql.variant.allowDuplicateKeys`` on ``spark`` as a side effect.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel, path = _build_sentinel(DataType.fromDDL(schema))
    envelope = _wrap_in_envelope(body, sentinel)
    envelope_schema = f"{_SENTINEL_TOKEN} ARRAY<{schema}>"

    def extract_payload(parsed: Column) -> Column:
        return F.when(
            _has_valid_sentinel(parsed, path), F.get(parsed[_SENTINEL_TOKEN], 0)
        )

    strict = F.from_json(
        envelope, f"{envelope_schema}, misfit STRING", _STRICT_JSON_OPTIONS
    )
    lenient = F.try_variant_get(
        F.try_parse_json(envelope), "$", f"STRUCT<{envelope_schema}>"
    )
    recovered = bind(
        bind(lenient, extract_payload),
        lambda value: F.when(is_recoverable(value), value),
    )
    return bind(
        strict,
        lambda parsed: F.when(
            parsed["misfit"].isNull(), extract_payload(parsed)
        ).otherwise(recovered),
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_names = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',"
        " 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    return F.coalesce(
        type_names[F.substring_index(F.schema_of_variant(value), "<", 1)],
        F.lit("number"),
    )


def _build_sentinel(data_type: DataType) -> tuple[object, list[int | str]]:
    """Return a value of ``data_type`` containing the sentinel token, and the path to the token."""
    if isinstance(data_type, ArrayType):
        inner, path = _build_sentinel(data_type.elementType)
        return [inner], [0, *path]
    if isinstance(data_type, StructType):
        inner, path = _build_sentinel(data_type[0].dataType)
        return {data_type[0].name: inner}, [data_type[0].name, *path]
    if isinstance(data_type, MapType):
        inner, path = _build_sentinel(data_type.valueType)
        return {_SENTINEL_TOKEN: inner}, [_SENTINEL_TOKEN, *path]
    return _SENTINEL_TOKEN, []


def _wrap_in_envelope(body: Column | str, sentinel: object) -> Column:
    return F.concat(
        F.lit(f'{{"{_SENTINEL_TOKEN}":['), body, F.lit(f",{json.dumps(sentinel)}]}}")
    )


def _has_valid_sentinel(envelope: Column, path: list[int | str]) -> Column:
    items = envelope[_SENTINEL_TOKEN]
    token = reduce(_get_child, [1, *path], items)
    return (F.array_size(items) == 2) & (token.cast("string") == _SENTINEL_TOKEN)


def _get_child(value: Column, step: int | str) -> Column:
    return F.get(value, step) if isinstance(step, int) else value[step]
