"""Helpers for building struct columns."""

from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct


def record(**fields: Any) -> Column:
    """Build a struct from the given fields, preserving their order. Non-column values become literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])
