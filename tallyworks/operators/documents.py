"""Parse JSON strings into columns and rows."""

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    lit,
    regexp_extract,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyworks.functions.json_values import json_scalar, object_schema

# Starts with a Unicode noncharacter, so it does not collide with document content.
END_SENTINEL = "\ufdd0end"

# Printable ASCII that needs no escaping in a JSON string. Java regexes match a character list much faster than ranges.
PLAIN_CHARACTERS = (
    string.ascii_letters
    + string.digits
    + " "
    + string.punctuation.replace('"', "").replace("\\", "")
)
PLAIN_TEXT_PATTERN = f"[{re.escape(PLAIN_CHARACTERS)}]*+"


def select_without_inlining(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns from parsed documents, evaluating each expression only once.

    Predicate pushdown would inline a column's expression into every downstream filter on it. Filters are not
    pushed through a generator, so one is added as an optimization barrier.
    """
    return df.select(*columns).select(inline(array(struct("*"))))


def with_json(
    df: DataFrame, output_col: str, json_col: Column | str, schema: str
) -> DataFrame:
    """Parse ``json_col`` with the given schema and add the result as ``output_col``.

    The result is null unless the entire string is a single valid JSON value. A field that does not match the schema
    is null without affecting other fields. Declare leaf fields as ``variant`` and read them with ``json_scalar``.

    Spark's parsers ignore trailing content after the first value, so the input is wrapped in an array with a
    sentinel and accepted only if the sentinel is parsed as the second element. As in ``select_without_inlining``,
    a generator ensures that each document is parsed only once, regardless of downstream use.
    """
    wrapped = try_parse_json(concat(lit("["), json_col, lit(f',"{END_SENTINEL}"]')))
    is_valid = try_variant_get("_framed", "$[1]", "string") == END_SENTINEL
    document = when(is_valid, try_variant_get("_framed", "$[0]", schema))
    return (
        df.withColumn("_framed", wrapped)
        .withColumn(output_col, explode(array(document)))
        .drop("_framed")
    )


def with_json_member(
    df: DataFrame, output_col: str, json_col: str, field: str
) -> DataFrame:
    """Extract the scalar ``field`` from the JSON object in ``json_col`` and add it as ``output_col``.

    Most inputs are small, flat objects of unescaped strings with the requested field first. A regex fast path
    validates and reads those in less than half the time of the JSON parser, which handles the rest.
    """
    key = re.escape(field)
    flat_object_pattern = rf'\A\{{"{key}":"({PLAIN_TEXT_PATTERN})"(?:,"(?!{key}"){PLAIN_TEXT_PATTERN}":"{PLAIN_TEXT_PATTERN}"){{0,15}}\}}\z'
    matched = df.withColumn("_plain", regexp_extract(json_col, flat_object_pattern, 1))
    is_fast_path = col("_plain") != ""
    needs_parsing = ~is_fast_path & col(json_col).contains("}")
    parsed = with_json(
        matched, "_object", when(needs_parsing, col(json_col)), object_schema([field])
    )
    value = when(is_fast_path, col("_plain")).otherwise(
        json_scalar(col("_object")[field])
    )
    return parsed.withColumn(output_col, value).drop("_plain", "_object")


def explode_json(
    df: DataFrame, json_col: Column | str, fields: Mapping[str, str]
) -> DataFrame:
    """Explode the JSON array in ``json_col`` into one row per element, dropping rows that hold anything else.

    ``fields`` maps each output column to the scalar field to extract from the element.
    """
    arrays = with_json(
        df, "_elements", json_col, f"array<{object_schema(fields.values())}>"
    )
    elements = arrays.withColumn("_element", explode("_elements"))
    values = {
        name: json_scalar(col("_element")[field]) for name, field in fields.items()
    }
    return elements.withColumns(values).drop("_elements", "_element")


def pivot_attributes(
    df: DataFrame, key: str, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot ``(key, name, value)`` rows, where ``value`` is a JSON array, into one row per key.

    ``columns`` maps each output column to an attribute name and a field of its elements. If there are several
    values, the maximum is used. A key is included if any of its attributes has an element, even one not in ``columns``.
    """
    fields = {f"_{column}": field for column, (_, field) in columns.items()}
    aggregations = [
        F.max(when(col("name") == attribute, col(f"_{column}"))).alias(column)
        for column, (attribute, _) in columns.items()
    ]
    return explode_json(df, "value", fields).groupBy(key).agg(*aggregations)
