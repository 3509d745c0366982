"""String expressions. Trimming removes only leading and trailing spaces (U+0020)."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    trim,
    try_element_at,
    when,
)


def quoted(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def has_text(value: Column | str) -> Column:
    """Check whether the value is neither null nor ``''``. Whitespace counts as text."""
    value = col(value) if isinstance(value, str) else value
    return value.isNotNull() & (value != "")


def normalize_text(value: Column | str) -> Column:
    """Normalize a name, address or domain for matching: trim, lowercase and convert empty strings to null."""
    return nullif(lower(trim(value)), lit(""))


def first_non_blank(values: Column) -> Column:
    """Return the first element of a string array that is neither null nor ``''``."""
    return get(F.filter(values, has_text), 0)


def whole_number(value: Column) -> Column:
    """Parse a string of one to nine ASCII digits as a ``bigint``. Returns null for anything else."""
    return when(value.rlike(r"\A[0-9]{1,9}\z"), value.try_cast("bigint"))


def format_id(prefix: str, number: Column) -> Column:
    """Concatenate ``prefix`` and ``number`` formatted as an integer. Returns null for non-integer values."""
    digits = regexp_extract(number.cast("string"), r"\A(-?[0-9]+)(?:\.0+)?\z", 1)
    return concat(lit(prefix), nullif(digits, lit("")))


def recode(value: Column, replacements: Mapping[str, str]) -> Column:
    """Map values using ``replacements``, leaving unmapped values unchanged."""
    mapping = create_map(*[lit(text) for pair in replacements.items() for text in pair])
    return coalesce(try_element_at(mapping, value), value)


def email_domain(address: Column) -> Column:
    """Extract the substring after the last ``@``, or null if there is no ``@``."""
    return when(address.contains("@"), substring_index(address, "@", -1))


def website_host(url: Column | str) -> Column:
    """Extract the lowercase host from a user-entered URL, stripping ``www.``. Returns null if the host is empty."""
    host = regexp_extract(lower(trim(url)), r"\A(?:https?://)?(?:www\.)?([^/:?#]*)", 1)
    return nullif(host, lit(""))


def words(value: Column | str) -> Column:
    """Tokenize a string into lowercase alphanumeric words. Null input yields an empty array."""
    return regexp_extract_all(lower(coalesce(value, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)
