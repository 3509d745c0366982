"""Helpers for building small tables and comparing results."""

import importlib.util
import itertools
import json
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.schemas import TABLE_SCHEMAS
from tallyworks.streaming import results_sql

DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the source table's declared schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def write_tables(data_dir, **tables):
    """Write every source table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def get_reference_sql(job):
    """Return the job's reference SQL from its companion ``_sql`` module, or ``None`` if it has none."""
    if job.__module__.startswith("tallyworks.streaming"):
        return getattr(results_sql, job.__name__.upper())
    if importlib.util.find_spec(f"{job.__module__}_sql"):
        return getattr(
            importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
        )
    return None


def run_sql(data_dir, sql):
    """Run a DuckDB query over ``data_dir`` and return its (column name, Spark type name) pairs and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        return (
            list(
                zip(result.columns, [DUCKDB_TYPES.get(dtype, dtype) for dtype in types])
            ),
            result.fetchall(),
        )


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def _comparable(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{round(value, 9):.11g}")
    return tuple(map(_comparable, value)) if isinstance(value, (list, tuple)) else value


def assert_same_rows(actual, expected):
    """Compare rows as multisets, rounding floats to tolerate differences in summation order."""
    actual, expected = Counter(map(_comparable, actual)), Counter(
        map(_comparable, expected)
    )
    extra, missing = (
        sorted(rows.elements(), key=repr)
        for rows in (actual - expected, expected - actual)
    )
    assert (
        not extra and not missing
    ), f"{len(extra)} extra rows {extra[:3]}, {len(missing)} missing {missing[:3]}"


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.dtypes == columns
    assert_same_rows(collect_rows(df), expected)


def read_job_summary(output_dir, job_name):
    return json.loads(Path(output_dir, job_name, "summary.json").read_text())


def get_physical_plan(df):
    """Return the physical plan as text. After an action on this same DataFrame, it is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_output_row_counts(df, operator_name, metric="numOutputRows"):
    """Return ``metric`` for each plan node matching ``operator_name``. Run an action on this same DataFrame first."""
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if operator_name in name and node.metrics().contains(metric):
            counts.append(node.metrics().apply(metric).value())
        stack += [children.apply(i) for i in range(children.size())]
        stack += (
            [node.plan()]
            if "QueryStage" in name
            else [node.executedPlan()] if "Adaptive" in name else []
        )
    return counts


class Stop(Exception):
    """Raised to simulate a crash."""


def inject_failure(monkeypatch, target, method_name, call, after=False):
    """Patch a method to raise ``Stop`` on call number ``call``, before or after it runs. Other calls pass through."""
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    monkeypatch.setattr(target, method_name, wrapper)
