"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL defines each job's expected output, favouring simplicity over scalability. Only the tests run it.
"""

NEWEST_FIRST = "updated_at DESC NULLS LAST, _fivetran_synced DESC"
LIVE = "_fivetran_deleted IS FALSE"
AS_OF = "DATE '2025-06-30'"


def parse_json(text: str) -> str:
    """Return SQL that parses text as JSON, yielding null if it is invalid."""
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def json_scalar(json_expr: str, path: str) -> str:
    """Return SQL that extracts the string, number or boolean at a JSON path as text."""
    is_scalar = f"json_type({json_expr}, '{path}') NOT IN ('OBJECT', 'ARRAY')"
    return (
        f"(CASE WHEN {is_scalar} THEN json_extract_string({json_expr}, '{path}') END)"
    )


def elements(json_expr: str, path: str = "$") -> str:
    """Return SQL that extracts the array at a JSON path as a list, yielding null if there is no array."""
    return f"(CASE WHEN json_type({json_expr}, '{path}') = 'ARRAY' THEN json_extract({json_expr}, '{path}[*]') END)"


def lookup_subquery(kind: str) -> str:
    return f"(SELECT * FROM lookups WHERE kind = '{kind}')"


def normalize_text(text: str) -> str:
    return f"nullif(lower(trim({text}, ' ')), '')"
