"""Accessors for parsed JSON values (Spark variants). Fields with an unexpected type are treated as missing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, left, lit, to_json, try_variant_get, when

EMPTY_STRUCT_SCHEMA = "struct<>"
PREVIEW_CHARACTERS = 1000


def object_schema(field_names: Iterable[str]) -> str:
    """Build a struct schema that reads each named field of a JSON object as a variant."""
    return (
        "struct<"
        + ", ".join(f"`{name}`: variant" for name in dict.fromkeys(field_names))
        + ">"
    )


def is_object(value: Column | str, path: str = "$") -> Column:
    """Check whether the value at ``path`` is an object. Never returns null."""
    return try_variant_get(value, path, EMPTY_STRUCT_SCHEMA).isNotNull()


def is_array(value: Column | str, path: str = "$") -> Column:
    """Check whether the value at ``path`` is an array. Never returns null."""
    return json_elements(value, path, EMPTY_STRUCT_SCHEMA).isNotNull()


def is_true(value: Column | str) -> Column:
    """Check whether the value is the JSON literal ``true``. The string ``"true"`` and ``1`` do not match."""
    return to_json(value).eqNullSafe("true")


def is_non_empty(value: Column | str) -> Column:
    """Check whether the value is present and is not ``null``, ``""`` or ``[]``."""
    return ~coalesce(to_json(value), lit("null")).isin("null", '""', "[]")


def json_scalar(value: Column | str, path: str = "$") -> Column:
    """Extract the string, number or boolean at ``path`` as a string, or null for any other type.

    A plain cast would return the JSON text of an object or array, which could then match a join key.
    """
    return when(
        ~is_object(value, path) & ~is_array(value, path),
        try_variant_get(value, path, "string"),
    )


def json_preview(value: Column | str, max_length: int = PREVIEW_CHARACTERS) -> Column:
    """Serialize a value to compact JSON, truncated to ``max_length`` characters, for logs and audit columns."""
    return left(to_json(value), lit(max_length))


def json_elements(
    value: Column | str, path: str = "$", element: str = "variant"
) -> Column:
    """Extract the array at ``path``, or null. Elements that cannot be cast to type ``element`` become null."""
    return try_variant_get(value, path, f"array<{element}>")


def json_members(
    value: Column | str, path: str = "$", member: str = "variant"
) -> Column:
    """Extract the object at ``path`` as a map, or null. Values that cannot be cast to type ``member`` become null."""
    return try_variant_get(value, path, f"map<string, {member}>")
