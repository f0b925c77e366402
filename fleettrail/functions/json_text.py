"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` ignores trailing content, accepts single quotes, and coerces numbers to strings and a
quoted "Infinity" to a number. The feeds need stricter rules: the entire payload must be valid JSON, and each value
must have the expected type. A value of the wrong type becomes null without affecting the other fields.
An unquoted ``NaN``, the only non-standard token in the feeds, is also parsed as null.
"""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.schemas import to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_UNQUOTED_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'
_HUGE_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{0})(?:[0-9.]++|[^"]))*+)({0})'.format(
        r"-?[0-9.]++[eE][+-]?[0-9]{3,}+"
    )
)
# Values that would not round-trip through the parser are wrapped in this placeholder object.
_PLACEHOLDER_TEMPLATE = r'{"\u0000":"%s"}'


def parse_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse text that is exactly one JSON object into a struct. Return null for any other input."""
    parsed = _whole(
        _replace_nan(text, "null"),
        _build_variant_schema(fields),
        '{"_seal":%s}',
        lambda x: x["_seal"],
    )
    return _evaluate_once(
        parsed, lambda item: F.when(item.isNotNull(), _cast_fields(item, fields))
    )


def parse_objects(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse exactly one JSON object or array of objects into an array of structs. Return null for any other input."""
    schema = f"array<{_build_variant_schema(fields)}>"
    parsed = _whole(
        _wrap_in_array(text, nan="null"),
        schema,
        '[{"_seal":%s}]',
        lambda x: F.get(x, 0)["_seal"],
    )

    def validate_and_cast(items: Column) -> Column:
        is_single_value = (F.size(items) == 1) | ~_starts_with(text, "{")
        return F.when(
            is_single_value & ~F.exists(items, F.isnull),
            F.transform(items, lambda item: _cast_fields(item, fields)),
        )

    return _evaluate_once(parsed, validate_and_cast)


def extract_raw_objects(text: Column) -> Column:
    """Like :func:`parse_objects`, but return each object as single-line JSON with all its keys and values."""
    escaped = F.regexp_replace(
        text,
        _HUGE_NUMBER_PATTERN,
        "$1" + _PLACEHOLDER_TEMPLATE.replace("\\", "\\\\") % "$2",
    )
    safe_text = F.when(text.rlike("[eE][+-]?[0-9]{3}"), escaped).otherwise(text)
    items = F.from_json(
        _evaluate_once(
            safe_text, lambda x: _wrap_in_array(x, nan=_PLACEHOLDER_TEMPLATE % "NaN")
        ),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    restored = F.transform(
        items,
        lambda item: F.regexp_replace(
            item, re.escape(_PLACEHOLDER_TEMPLATE) % '([^"]++)', "$1"
        ),
    )
    return F.when(parse_objects(text, {"_any": "int"}).isNotNull(), restored)


def count_keys(object_text: Column) -> Column:
    """Count distinct top-level keys. The input must be a single JSON object."""
    return F.size(
        F.array_distinct(F.json_object_keys(_replace_nan(object_text, "null")))
    )


def canonicalize(object_text: Column) -> Column:
    """Serialize a JSON object in canonical form. Objects with duplicate keys are returned unchanged."""
    return F.coalesce(
        F.to_json(
            F.try_parse_json(_replace_nan(object_text, _PLACEHOLDER_TEMPLATE % "NaN"))
        ),
        object_text,
    )


def quoted(text: Column) -> Column:
    """Encode text as a JSON string literal."""
    json_array = F.to_json(F.array(text))
    return _evaluate_once(
        json_array, lambda array: F.substring(array, F.lit(2), F.length(array) - 2)
    )


def parse_string(text: Column) -> Column:
    """Decode text that is exactly one JSON string literal. Return null for any other input."""
    return F.when(_starts_with(text, '"'), _whole(text, "string", "%s", lambda x: x))


def variant_to_integer(variant: Column, integer_type: str) -> Column:
    """Cast a variant to ``integer_type`` if it is an in-range integral JSON number (1.0 counts), else return null."""
    number = F.to_json(variant).try_cast("decimal(38, 19)")
    return _evaluate_once(
        number, lambda x: F.when(x == F.floor(x), x.try_cast(integer_type))
    )


def _whole(
    text: Column,
    schema: str,
    sentinel_template: str,
    get_checksum: Callable[[Column], Column],
) -> Column:
    """Parse text as one JSON value of type ``schema``. Return null if there is trailing content.

    The text is parsed as the first element of a two-element array. The second is a sentinel holding a checksum of
    the text, which is read back correctly only if there is no other content between the two.
    """

    def parse(payload: Column) -> Column:
        checksum = F.hash(payload).cast("string")
        prefix, suffix = sentinel_template.split("%s")
        wrapped = F.concat(
            F.lit("["), payload, F.lit(f",{prefix}"), checksum, F.lit(f"{suffix}]")
        )
        pair = F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS)
        return _evaluate_once(
            pair,
            lambda items: F.when(
                get_checksum(F.get(items, 1)) == checksum, F.get(items, 0)
            ),
        )

    return _evaluate_once(text, parse)


def _build_variant_schema(fields: Mapping[str, str]) -> str:
    """Build the parsing schema, with a checksum field and strings read as variants to preserve their JSON type."""
    parse_types = {
        name: "variant" if dtype == "string" else dtype
        for name, dtype in fields.items()
    }
    return f"struct<{to_ddl(parse_types)}, _seal string>"


def _cast_fields(item: Column, fields: Mapping[str, str]) -> Column:
    def cast_field(name: str, dtype: str) -> Column:
        value = item[name]
        return (
            F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
            if dtype == "string"
            else value
        )

    return F.struct(
        *(cast_field(name, dtype).alias(name) for name, dtype in fields.items())
    )


def _starts_with(text: Column, character: str) -> Column:
    return F.btrim(text, F.lit(" \t\r\n")).startswith(character)


def _wrap_in_array(text: Column, nan: str) -> Column:
    normalized = _replace_nan(text, nan)
    return F.when(
        _starts_with(text, "{"), F.concat(F.lit("["), normalized, F.lit("]"))
    ).otherwise(normalized)


def _replace_nan(text: Column, literal: str) -> Column:
    """Replace every NaN outside a JSON string with ``literal``."""
    replacement = "$1" + literal.replace("\\", "\\\\")
    return F.when(
        text.contains("NaN"), F.regexp_replace(text, _UNQUOTED_NAN_PATTERN, replacement)
    ).otherwise(text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)
