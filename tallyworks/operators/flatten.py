"""Flatten nested pages into cells and wide tables.

A cell is named by its dotted path in the page, such as ``properties.Website.url`` or ``cover.external.url``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    transform_values,
)

from tallyworks.functions.json_values import json_scalar
from tallyworks.functions.page_values import (
    PROPERTY_LEAVES,
    get_leaf_value,
    get_property_leaf,
    parse_property,
)
from tallyworks.functions.structs import record

IMAGE_COLUMNS = ("cover.type", "cover.external.url", "icon.type", "icon.external.url")


def property_column_name(name: str, leaf: str) -> str:
    """Return the flattened column name for a leaf field of a property."""
    return f"properties.{name}.{leaf}"


def cell(column: str) -> Column:
    """Extract the named cell directly from the nested page."""
    root, _, subpath = column.partition(".")
    if column in IMAGE_COLUMNS:
        return json_scalar(root, f"$.{subpath}")
    for leaf in PROPERTY_LEAVES:
        if root == "properties" and subpath.endswith(f".{leaf}"):
            return get_property_leaf(subpath.removesuffix(f".{leaf}"), leaf)
    raise ValueError(f"{column!r} names no cell of a page")


def flatten(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the nested columns of ``pages`` with the requested cells. No other cells are evaluated."""
    cells = [cell(column).alias(column) for column in columns]
    return pages.select(
        *[
            name
            for name in pages.columns
            if name not in ("properties", "cover", "icon")
        ],
        *cells,
    )


def build_cell_map(include_cover_icon: bool = True) -> Column:
    """Build a map of all non-null cells in a page, without needing to know its property names."""

    def build_leaf_entries(name: Column, parsed_property: Column) -> Column:
        column_names = {
            leaf: concat(lit("properties."), name, lit(f".{leaf}"))
            for leaf in PROPERTY_LEAVES
        }
        return array(
            *[
                record(key=column, value=get_leaf_value(parsed_property, leaf))
                for leaf, column in column_names.items()
            ]
        )

    properties = transform_values(
        "properties", lambda _, content: parse_property(content)
    )
    entries = coalesce(
        F.flatten(map_values(transform_values(properties, build_leaf_entries))), array()
    )
    if include_cover_icon:
        entries = concat(
            entries,
            array(
                *[record(key=column, value=cell(column)) for column in IMAGE_COLUMNS]
            ),
        )
    return map_from_entries(F.filter(entries, lambda entry: entry["value"].isNotNull()))


def filter_cells(
    cells: Column, names: Sequence[str] = (), pattern: str | None = None
) -> Column:
    """Keep cells whose name is in ``names`` or matches the regex ``pattern``, or all cells if neither is given."""
    if not names and pattern is None:
        return cells
    return map_filter(
        cells,
        lambda name, _: name.isin(*names)
        | (pattern is not None and name.rlike(pattern)),
    )
