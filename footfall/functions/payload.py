"""Validate JSON payloads and extract fields using explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_footfall_end_of_payload"


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object. Never returns null."""
    expected = F.expr(
        f"array(struct(CAST(NULL AS boolean) AS {_END_SENTINEL}), struct(true AS {_END_SENTINEL}))"
    )
    return _parse_with_sentinel(text, {}).eqNullSafe(expected)


def parse_paths(json: Column, path_types: Mapping[str, DataType]) -> Column:
    """Parse only the given dotted paths of a JSON object; access them with :func:`get_nested_field`."""
    return F.from_json(json, _build_schema(path_types))


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    Predicate pushdown inlines an expression into every filter pushed past it, which would parse
    a payload once per filtered field. The generator acts as an optimization barrier.
    """
    return F.explode(F.array(value))


def get_nested_field(parsed: Column, path: str) -> Column:
    """Return the struct field at a dotted path."""
    return reduce(lambda struct, name: struct.getField(name), path.split("."), parsed)


def parse_array_elements(text: Column, path: str) -> Column:
    """Return the array elements at a dotted path as JSON strings; null unless :func:`is_json_object` is true.

    Elements are parsed individually downstream, so that a malformed one does not affect the others.
    """

    def extract_if_complete(parsed: Column) -> Column:
        return F.when(
            parsed[_END_SENTINEL] == F.expr("array(NULL, true)"),
            get_nested_field(parsed[0], path),
        )

    return F.transform(
        F.array(_parse_with_sentinel(text, {path: ArrayType(StringType())})),
        extract_if_complete,
    )[0]


def first_place_id(json: Column) -> Column:
    """Return the id of the first search result; null if there are no results or the first has no id."""
    return parse_paths(
        F.get(parse_array_elements(json, "places"), 0), {"id": StringType()}
    )["id"]


def _parse_with_sentinel(text: Column, path_types: Mapping[str, DataType]) -> Column:
    """Parse the text as the first element of a JSON array whose second element is a sentinel.

    Spark's parsers stop after the first value and ignore trailing content. They reach the sentinel
    only if the text is not truncated and has no trailing content.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    return F.from_json(
        wrapped,
        ArrayType(_build_schema({**path_types, _END_SENTINEL: BooleanType()})),
        _STRICT_JSON_OPTIONS,
    )


def _build_schema(path_types: Mapping[str, DataType]) -> StructType:
    leaf_fields: dict[str, DataType] = {}
    nested_fields: dict[str, dict[str, DataType]] = {}
    for path, data_type in path_types.items():
        name, _, subpath = path.partition(".")
        if subpath:
            nested_fields.setdefault(name, {})[subpath] = data_type
        else:
            leaf_fields[name] = data_type
    fields = {
        **leaf_fields,
        **{
            name: _build_schema(child_types)
            for name, child_types in nested_fields.items()
        },
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )
