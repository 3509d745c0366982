"""Expressions for reading page properties and building page update payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    create_map,
    get,
    lit,
    map_keys,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

from tallyworks.functions.json_values import json_scalar
from tallyworks.functions.structs import record

# The property fields we read. A property normally sets only the field for its own type, but occasionally several.
PROPERTY_SCHEMA = """struct<
    title: array<struct<plain_text: variant>>, rich_text: array<struct<plain_text: variant>>, url: variant,
    email: variant, date: struct<start: variant, end: variant>, unique_id: struct<number: variant>>"""
PROPERTY_LEAVES = (
    "title.plain_text",
    "rich_text.plain_text",
    "url",
    "email",
    "date.start",
    "date.end",
    "unique_id.number",
)
TEXT_TYPES = ("title", "rich_text")


def parse_property(raw_property: Column) -> Column:
    """Parse a property's JSON value using ``PROPERTY_SCHEMA``."""
    return try_variant_get(raw_property, "$", PROPERTY_SCHEMA)


def get_page_property(name: str, properties: Column | str = "properties") -> Column:
    """Look up a property by exact name and parse it using ``PROPERTY_SCHEMA``. Returns null if it is missing."""
    return parse_property(try_element_at(properties, lit(name)))


def get_leaf_value(parsed_property: Column, leaf_path: str) -> Column:
    """Extract one of the ``PROPERTY_LEAVES`` as a string. For multi-fragment text, use the first fragment."""
    property_type, _, field = leaf_path.partition(".")
    value = (
        get(parsed_property[property_type], 0)
        if property_type in TEXT_TYPES
        else parsed_property[property_type]
    )
    return json_scalar(value[field] if field else value)


def get_property_leaf(
    name: str, leaf_path: str, properties: Column | str = "properties"
) -> Column:
    """Apply ``get_leaf_value`` to the named property."""
    return get_leaf_value(get_page_property(name, properties), leaf_path)


def title_text(name: str, properties: Column | str = "properties") -> Column:
    """Return the first fragment of a property's title."""
    return get_property_leaf(name, "title.plain_text", properties)


def rich_text(name: str, properties: Column | str = "properties") -> Column:
    """Return the first fragment of a property's rich text."""
    return get_property_leaf(name, "rich_text.plain_text", properties)


def rich_text_or_title(name: str) -> Column:
    """Return a property's rich text, falling back to its title only if the rich text has no fragments."""
    has_fragment = array_size(get_page_property(name)["rich_text"]) > 0
    return when(has_fragment, rich_text(name)).otherwise(title_text(name))


def property_count(properties: Column | str = "properties") -> Column:
    """Count a page's properties, including empty ones."""
    return coalesce(array_size(map_keys(properties)), lit(0))


def image_type(image: Column | str) -> Column:
    """Return the type of a cover or icon: ``external``, ``file`` or ``emoji``."""
    return json_scalar(image, "$.type")


def image_url(image: Column | str) -> Column:
    """Return the URL of an external cover or icon."""
    return json_scalar(image, "$.external.url")


def build_title_payload(name: str, text: Column) -> Column:
    """Build the JSON request body that sets the title property ``name`` to ``text``."""
    title = record(title=array(record(type="text", text=record(content=text))))
    return to_json(record(properties=create_map(lit(name), title)))


def cover_payload(url: Column) -> Column:
    """Build the JSON request body that sets the page cover to the image at ``url``."""
    return to_json(record(cover=record(type="external", external=record(url=url))))
