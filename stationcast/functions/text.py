"""Strict string parsing and casting. Invalid input becomes null regardless of the session's ANSI mode."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from stationcast.schemas import DOUBLE, FLOAT, INT, TEXT, TIME

# Accepted formats. A plain cast would also accept surrounding whitespace, "NaN", "1d" or a date without a time.
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_TYPE_PATTERNS = {
    INT: r"[+-]?\d++",
    FLOAT: _DECIMAL_PATTERN,
    DOUBLE: _DECIMAL_PATTERN,
    TIME: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_CHARACTERS = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_JSON_NAME_OR_STRING = rf'("{_JSON_CHARACTERS}"\s*+:)|("){_JSON_CHARACTERS}(")'

# Use possessive quantifiers so that long fields need no backtracking stack.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is malformed or out of range."""
    if data_type == TEXT:
        return text
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    if data_type in (FLOAT, DOUBLE):
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)


def cast_fields(raw: Column, fields: Iterable[StructField]) -> list[Column]:
    """Return a typed column for each of ``fields``, cast from the same-named string field of the struct ``raw``."""
    return [
        strict_cast(raw[field.name], field.dataType).alias(field.name)
        for field in fields
    ]


def has_cast_failure(raw: Column, names: Iterable[str]) -> Column:
    """Check whether any of the named fields is non-null in ``raw`` but null in its typed column."""
    return reduce(or_, (raw[name].isNotNull() & F.col(name).isNull() for name in names))


def parse_json_object(payload: Column, fields_ddl: str) -> Column:
    """Parse ``payload`` as a struct of ``fields_ddl``; return null unless it is exactly one well-formed JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is wrapped in an array and
    followed by a random sentinel element, which shows whether the parser consumed the entire payload.
    """
    sentinel = f"end_{uuid.uuid4().hex}"
    wrapped = F.concat(F.lit("["), payload, F.lit(f',{{"{sentinel}":true}}]'))
    parsed = F.from_json(
        wrapped,
        f"array<struct<{fields_ddl}, {sentinel}: boolean>>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_payload(values: Column) -> Column:
        return F.when(F.get(values, 1)[sentinel], values[0].dropFields(sentinel))

    # Bind the parsed value to a lambda variable so the JSON is parsed once rather than once per reference.
    return F.transform(F.array(parsed), unwrap_payload)[0]


def parse_json_array(payload: Column, path: Sequence[str], fields_ddl: str) -> Column:
    """Parse the array at ``path`` in ``payload`` as structs of ``fields_ddl``. Non-object elements become null."""

    def extract_elements(document: Column, element_type: str) -> Column:
        nested_ddl = (
            ":struct<".join(path) + f":array<{element_type}>" + ">" * (len(path) - 1)
        )
        return reduce(Column.getField, path, parse_json_object(document, nested_ddl))

    def parse_if_object(text: Column, masked_text: Column) -> Column:
        return F.when(
            masked_text.startswith("{"), F.from_json(text, f"struct<{fields_ddl}>")
        )

    # A single non-object element fails the typed parse. Only then are the elements re-read as strings, where a string
    # containing JSON looks like an object. A copy of the document with its string values emptied distinguishes the two.
    masked_elements = extract_elements(
        F.regexp_replace(payload, _JSON_NAME_OR_STRING, "$1$2$3"), "string"
    )
    fallback = F.zip_with(
        extract_elements(payload, "string"), masked_elements, parse_if_object
    )
    return F.coalesce(extract_elements(payload, f"struct<{fields_ddl}>"), fallback)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Unlike ``from_csv``, this accepts any number of fields."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD}|[^,]*+),")
    )

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD}\z"), unquoted
        ).otherwise(field)

    return F.transform(fields, unquote)


def empty_as_null(text: Column) -> Column:
    """Convert an empty CSV field to null."""
    return F.when(text != "", text)
