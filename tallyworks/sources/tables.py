"""Readers for the source tables, including the smaller tables that are stored together in one file."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from tallyworks.session import apply_runtime_settings
from tallyworks.sources.namespaces import Namespaces
from tallyworks.sources.schemas import TABLE_SCHEMAS
from tallyworks.sources.storage import Location, create_empty_df

MAX_BROADCAST_BYTES = 4 << 20

CATALOG_PREFIX = "catalog:"
NAMESPACES_PREFIX = "namespaces:"


class SchemaMismatchError(ValueError):
    """Raised when a source table or declared column is missing, or a column has the wrong type."""


class Tables:
    """The source tables in a data directory, each a Parquet file or directory named ``<name>.parquet``.

    If ``data_dir`` is ``catalog:<database>``, tables are read from that database in the Spark catalog. If it is
    ``namespaces:``, optionally followed by overrides such as ``linear=tracker,stripe=billing``, they are assembled
    from the separate tables in the ``Namespaces`` of the source systems.

    Reads do not filter soft-deleted rows or old versions, because jobs differ in how they handle them.
    The primary keys of the small tables are renamed to match the foreign keys that reference them.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_runtime_settings(spark)
        self._folder = Location(spark, data_dir)
        self._database = (
            data_dir.removeprefix(CATALOG_PREFIX)
            if str(data_dir).startswith(CATALOG_PREFIX)
            else None
        )
        self._namespaces = None
        if str(data_dir).startswith(NAMESPACES_PREFIX):
            self._namespaces = Namespaces(
                spark, filter(None, data_dir.removeprefix(NAMESPACES_PREFIX).split(","))
            )
        self._in_catalog = bool(self._database or self._namespaces)

    def location(self, name: str) -> Location:
        """Return the storage location of a table. Catalog tables must be file-based."""
        if not self._in_catalog:
            return self._folder / f"{name}.parquet"
        qualified_name = (
            self._namespaces.whole_table(name)
            if self._namespaces
            else f"{self._database}.{name}"
        )
        details_df = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [qualified_name]
        )
        return Location(
            self.spark, {row[0]: row[1] for row in details_df.collect()}["Location"]
        )

    def has(self, name: str) -> bool:
        if self._namespaces:
            return self._namespaces.has(name)
        if self._database:
            return self.spark.catalog.tableExists(f"{self._database}.{name}")
        return self.location(name).exists()

    def read(self, name: str) -> DataFrame:
        if self._in_catalog:
            return self._as_stored(name).to(StructType.fromDDL(TABLE_SCHEMAS[name]))
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self.location(name).path
        )

    def read_if_present(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it does not exist."""
        return (
            self.read(name)
            if self.has(name)
            else create_empty_df(self.spark, TABLE_SCHEMAS[name])
        )

    def _as_stored(self, name: str) -> DataFrame:
        if self._namespaces:
            return self._namespaces.read(name)
        if self._database:
            return self.spark.table(f"{self._database}.{name}")
        return self.spark.read.parquet(self.location(name).path)

    def check(self, table_names: Iterable[str]) -> None:
        """Validate schemas, raising ``SchemaMismatchError`` with all missing tables, missing columns and wrong types."""
        errors = []
        for name in table_names:
            if not self.has(name):
                errors.append(f"{name} is missing")
                continue
            actual_types = dict(self._as_stored(name).dtypes)
            for field in StructType.fromDDL(TABLE_SCHEMAS[name]):
                expected = field.dataType.simpleString()
                actual = actual_types.get(field.name, "missing")
                if actual != expected:
                    errors.append(
                        f"{name}.{field.name} is {actual}, expected {expected}"
                    )
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def _part(self, name: str, discriminator_col: str, kind: str) -> DataFrame:
        return self.read(name).where(col(discriminator_col) == kind)

    @cached_property
    def _lookups_fit_in_memory(self) -> bool:
        return (
            not self._in_catalog
            and self.location("lookups").size() <= MAX_BROADCAST_BYTES
        )

    def small(self, rows: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame derived only from ``lookups`` if that table's files are small enough."""
        return broadcast(rows) if self._lookups_fit_in_memory else rows

    def _lookup(self, kind: str, key: str, *columns: str) -> DataFrame:
        return self.small(
            self._part("lookups", "kind", kind).select(col("id").alias(key), *columns)
        )

    def teams(self) -> DataFrame:
        return self._lookup("team", "team_id", "team_key")

    def states(self) -> DataFrame:
        return self._lookup("workflow_state", "state_id", "state_name", "state_type")

    def cycles(self) -> DataFrame:
        return self._lookup("cycle", "cycle_id", "cycle_number", "starts_at", "ends_at")

    def crm_objects(self) -> DataFrame:
        return self._lookup("crm_object", "record_object_id", "singular_noun")

    def prices(self) -> DataFrame:
        return self._lookup("price", "plan_id", "product_id")

    def products(self) -> DataFrame:
        return self._lookup("product", "product_id", "metadata")

    def client_versions(self) -> DataFrame:
        versions_df = self._part("time_names", "kind", "client").drop("kind")
        return versions_df.withColumnsRenamed({"id": "client_id", "name": "client"})

    def task_versions(self) -> DataFrame:
        versions_df = self._part("time_names", "kind", "task").drop("kind")
        return versions_df.withColumnsRenamed({"id": "task_id", "name": "task"})

    def customers(self) -> DataFrame:
        customers_df = self._part("billing_objects", "kind", "customer")
        return customers_df.select(col("id").alias("customer_id"), "email")

    def subscription_items(self) -> DataFrame:
        items_df = self._part("billing_objects", "kind", "subscription_item")
        return items_df.select(col("id").alias("item_id"), "subscription_id", "plan_id")

    def company_sheet(self) -> DataFrame:
        sheet_df = self._part("id_sheets", "sheet", "company_ids")
        return sheet_df.select(
            col("attio_company_id").alias("company_id"), "linear_customer_id"
        )

    def project_sheet(self) -> DataFrame:
        sheet_df = self._part("id_sheets", "sheet", "project_ids")
        return sheet_df.select(
            "linear_customer_id", col("linear_project_id").alias("project_id")
        )
