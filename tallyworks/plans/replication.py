"""Incremental loads and data quality checks for the replicated tables, upstream of reporting."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    when,
)

from tallyworks.functions.dates import truncate_to_month, seconds_between
from tallyworks.functions.numbers import total
from tallyworks.functions.structs import record
from tallyworks.operators.versions import SYNCED_COLUMN, VERSION_ORDER
from tallyworks.plans.subscriptions import EFFECTIVE_FROM_COLUMN
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.schemas import TABLE_SCHEMAS
from tallyworks.sources.storage import get_job_folder, materialize
from tallyworks.sources.tables import Tables

LOAD_BOUNDARIES = (date(2025, 1, 1), date(2025, 6, 1))

# Maps each table to its foreign key columns and the entity type that each one references.
FOREIGN_KEYS = {
    "time_entries": {"client_id": "client", "task_id": "task"},
    "issues": {
        "team_id": "team",
        "state_id": "workflow_state",
        "cycle_id": "cycle",
        "parent_id": "issue",
    },
    "attachments": {"issue_id": "issue"},
    "subscription_history": {"customer_id": "customer"},
    "contracts": {"customer_id": "customer"},
    "billing_objects": {"subscription_id": "subscription", "plan_id": "price"},
    "record_values": {"record_object_id": "crm_object"},
    "id_sheets": {"attio_company_id": "record"},
}
# Where several logical tables share a file, these filters select the rows that the foreign keys apply to.
FOREIGN_KEY_FILTERS = {
    "billing_objects": "kind = 'subscription_item'",
    "id_sheets": "sheet = 'company_ids'",
}

LAG_PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 2000


def merge_load(table: KeyedTable, batch_name: str, batch: DataFrame) -> None:
    """Upsert a batch into a table of current rows, skipping it if ``batch_name`` is already committed."""
    if not table.has(batch_name):
        table.replace(batch_name, table.newer_rows(batch, VERSION_ORDER))


def upsert_time_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: Sequence[date] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Upsert time entries in batches so that the ``current`` table holds the latest version of each entry.

    ``boundaries`` splits the rows into batches by sync time. Soft-deleted versions are kept with their flag,
    and a late-arriving row never overwrites a newer one, so merges are idempotent and order-independent.
    A batch stays open until a row arrives at or after its end boundary. While it is open, its name includes
    its row count, so it is merged again whenever it grows.
    """
    versions = Tables(spark, data_dir).read("time_entries")
    folder = get_job_folder(spark, output_dir, "upsert_time_entries")
    table = KeyedTable(folder / "current", ["id"], TABLE_SCHEMAS["time_entries"])
    for start, end in pairwise([None, *sorted(boundaries), None]):
        batch_name = f"{start or 'start'}_to_{end or 'now'}"
        if table.has(batch_name):
            continue
        batch = versions.where(col(SYNCED_COLUMN) >= start) if start else versions
        batch = batch.where(col(SYNCED_COLUMN) < end) if end else batch
        is_open = end is None or versions.where(col(SYNCED_COLUMN) >= end).isEmpty()
        merge_load(
            table,
            f"{batch_name}_{batch.count()}_rows" if is_open else batch_name,
            batch,
        )
    return table.read()


def _get_target_ids(tables: Tables) -> DataFrame:
    """Return the distinct ``(target, id)`` pairs that a foreign key may reference."""

    def select_ids_by_kind(table: str, *kinds: str) -> DataFrame:
        return (
            tables.read(table)
            .where(col("kind").isin(*kinds))
            .select(col("kind").alias("target"), "id")
        )

    def select_table_ids(table: str, target: str, id_column: str = "id") -> DataFrame:
        return tables.read(table).select(
            lit(target).alias("target"), col(id_column).alias("id")
        )

    id_dfs = [
        select_ids_by_kind("time_names", "client", "task"),
        select_ids_by_kind(
            "lookups", "team", "workflow_state", "cycle", "price", "crm_object"
        ),
        select_ids_by_kind("billing_objects", "customer"),
        select_table_ids("issues", "issue"),
        select_table_ids("subscription_history", "subscription"),
        select_table_ids("record_values", "record", "record_id"),
    ]
    return reduce(DataFrame.unionByName, id_dfs).distinct()


def _unpivot_foreign_keys(tables: Tables, table: str) -> DataFrame:
    """Unpivot a table's foreign key columns into ``(link, target, id)`` rows in a single scan."""
    fk_structs = [
        record(link=f"{table}.{column}", target=target, id=col(column))
        for column, target in FOREIGN_KEYS[table].items()
    ]
    return (
        tables.read(table)
        .where(FOREIGN_KEY_FILTERS.get(table, "true"))
        .select(inline(array(*fk_structs)))
    )


def reference_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit referential integrity by counting the null and dangling ids in every foreign key column.

    Soft-deleted rows and superseded versions are included. The ids that need repair are written to ``dangling``.
    """
    tables = Tables(spark, data_dir)
    references = reduce(
        DataFrame.unionByName,
        [_unpivot_foreign_keys(tables, table) for table in FOREIGN_KEYS],
    )
    id_counts = references.groupBy("link", "target", "id").agg(
        count("*").alias("row_count")
    )
    joined = id_counts.join(
        _get_target_ids(tables).withColumn("known", lit(True)), ["target", "id"], "left"
    )
    # Collapse matched ids to one row per foreign key, leaving a small table to derive both outputs from.
    summary = joined.groupBy(
        "link", "known", when(col("known").isNull(), col("id")).alias("id")
    )
    summary = materialize(summary.agg(F.sum("row_count").alias("row_count")))
    is_dangling = col("id").isNotNull()
    (get_job_folder(spark, output_dir, "reference_audit") / "dangling").store(
        summary.where(is_dangling).drop("known")
    )

    fk_names = [
        f"{table}.{column}"
        for table, columns in FOREIGN_KEYS.items()
        for column in columns
    ]
    all_fks = spark.range(1).select(explode(lit(fk_names)).alias("link"))
    grouped_by_fk = summary.unionByName(all_fks, allowMissingColumns=True).groupBy(
        "link"
    )
    return grouped_by_fk.agg(
        total("row_count").alias("row_count"),
        total("row_count", col("known").isNull() & ~is_dangling).alias("null_rows"),
        total("row_count", is_dangling).alias("dangling_rows"),
        count("id").alias("dangling_ids"),
    )


def approx_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate replication lag percentiles per source and month, showing how long reports must wait for late data."""
    tables = Tables(spark, data_dir)

    def compute_lags(source: str, changed_at_column: str) -> DataFrame:
        lag = seconds_between(col(changed_at_column), col(SYNCED_COLUMN)).cast("double")
        df = tables.read(source).where(col(changed_at_column).isNotNull())
        return df.select(
            lit(source).alias("source"),
            truncate_to_month(SYNCED_COLUMN).alias("month"),
            lag.alias("lag"),
        )

    lags = compute_lags("time_entries", "updated_at").unionByName(
        compute_lags("subscription_history", EFFECTIVE_FROM_COLUMN)
    )
    lags = lags.groupBy("source", "month").agg(
        count("*").alias("row_count"),
        F.max("lag").alias("max_seconds"),
        percentile_approx("lag", list(LAG_PERCENTILES.values()), LAG_ACCURACY).alias(
            "percentiles"
        ),
    )
    percentile_columns = {
        name: col("percentiles")[index] for index, name in enumerate(LAG_PERCENTILES)
    }
    return lags.withColumns(percentile_columns).drop("percentiles")
