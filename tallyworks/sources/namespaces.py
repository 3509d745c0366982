"""The warehouse layout of the source tables: separate catalog tables in one namespace per source system."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyworks.sources.views import quote_qualified_name

TIME, TRACKER, BILLING, CRM, SHEETS = SYSTEMS = (
    "harvest",
    "linear",
    "stripe",
    "attio",
    "google_sheets",
)

# Maps column names in the combined source tables to their warehouse names, which need no prefix.
SOURCE_COLUMN_NAMES = {
    "team_key": "key",
    "state_name": "name",
    "state_type": "type",
    "cycle_number": "number",
}


class SystemTable(NamedTuple):
    """A source system's table: either the whole ``source`` table, or the ``columns`` of its rows of one ``kind``."""

    system: str
    name: str
    source: str
    kind: str | None = None
    columns: tuple[str, ...] = ()

    @property
    def marker(self) -> str:
        return "sheet" if self.source == "id_sheets" else "kind"

    def split_off(self, source_df: DataFrame) -> DataFrame:
        """Extract this table from its source table."""
        if not self.kind:
            return source_df
        return (
            source_df.where(col(self.marker) == self.kind)
            .select(*self.columns)
            .withColumnsRenamed(SOURCE_COLUMN_NAMES)
        )

    def as_source(self, df: DataFrame) -> DataFrame:
        """Reverse ``split_off``. Tables with a ``kind`` lose any columns not listed in ``columns``."""
        if not self.kind:
            return df
        columns = [
            col(SOURCE_COLUMN_NAMES.get(name, name)).alias(name)
            for name in self.columns
        ]
        return df.select(*columns, lit(self.kind).alias(self.marker))


NAME_VERSION_COLUMNS = (
    "id",
    "name",
    "updated_at",
    "_fivetran_deleted",
    "_fivetran_synced",
)

SYSTEM_TABLES = (
    SystemTable(TIME, "time_entry", "time_entries"),
    SystemTable(TIME, "client", "time_names", "client", NAME_VERSION_COLUMNS),
    SystemTable(TIME, "task", "time_names", "task", NAME_VERSION_COLUMNS),
    SystemTable(TRACKER, "issue", "issues"),
    SystemTable(TRACKER, "attachment", "attachments"),
    SystemTable(TRACKER, "team", "lookups", "team", ("id", "team_key")),
    SystemTable(
        TRACKER,
        "workflow_state",
        "lookups",
        "workflow_state",
        ("id", "state_name", "state_type"),
    ),
    SystemTable(
        TRACKER,
        "cycle",
        "lookups",
        "cycle",
        ("id", "cycle_number", "starts_at", "ends_at"),
    ),
    SystemTable(BILLING, "subscription_history", "subscription_history"),
    SystemTable(
        BILLING,
        "subscription_item",
        "billing_objects",
        "subscription_item",
        ("id", "subscription_id", "plan_id"),
    ),
    SystemTable(BILLING, "customer", "billing_objects", "customer", ("id", "email")),
    SystemTable(BILLING, "price", "lookups", "price", ("id", "product_id")),
    SystemTable(BILLING, "product", "lookups", "product", ("id", "metadata")),
    SystemTable(CRM, "object", "lookups", "crm_object", ("id", "singular_noun")),
    SystemTable(CRM, "record_value", "record_values"),
    SystemTable(
        SHEETS,
        "company_ids",
        "id_sheets",
        "company_ids",
        ("row_id", "attio_company_id", "linear_customer_id"),
    ),
    SystemTable(
        SHEETS,
        "project_ids",
        "id_sheets",
        "project_ids",
        ("row_id", "linear_customer_id", "linear_project_id"),
    ),
)


class Namespaces:
    """The catalog namespace of each source system. Defaults to the system name; override with ``system=name``."""

    def __init__(self, spark: SparkSession, overrides: Iterable[str] = ()):
        self._spark = spark
        self.names = {system: system for system in SYSTEMS}
        for override in overrides:
            system, _, namespace = override.partition("=")
            if system not in self.names or not namespace:
                raise ValueError(
                    f"{override!r} is not SYSTEM=NAME for one of {', '.join(SYSTEMS)}"
                )
            self.names[system] = namespace

    def qualified(self, system: str, name: str) -> str:
        """Return the quoted, fully qualified name of a system's table or view."""
        return quote_qualified_name(f"{self.names[system]}.{name}")

    def _parts(self, source: str) -> dict[str, SystemTable]:
        return {
            self.qualified(table.system, table.name): table
            for table in SYSTEM_TABLES
            if table.source == source
        }

    def has(self, source: str) -> bool:
        """Return whether every table that makes up ``source`` exists in the catalog."""
        tables = self._parts(source)
        return bool(tables) and all(map(self._spark.catalog.tableExists, tables))

    def read(self, source: str) -> DataFrame:
        """Union the tables that make up ``source``. When filtering on one kind, Spark prunes the other scans."""
        dfs = [
            table.as_source(self._spark.table(name))
            for name, table in self._parts(source).items()
        ]
        if not dfs:
            raise LookupError(f"No namespace holds {source}")
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )

    def whole_table(self, source: str) -> str:
        """Return the qualified name of the single catalog table that backs ``source``."""
        table_names = list(self._parts(source))
        if len(table_names) != 1:
            raise LookupError(f"No single table of the namespaces holds {source}")
        return table_names[0]
