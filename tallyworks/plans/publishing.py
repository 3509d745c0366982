"""Publish the source tables and CRM views to a catalog for reports and ad hoc SQL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_distinct, inline, lit

from tallyworks.functions.structs import record
from tallyworks.operators.documents import END_SENTINEL
from tallyworks.session import run_concurrently, apply_runtime_settings
from tallyworks.sources.namespaces import CRM, SYSTEM_TABLES, Namespaces, SystemTable
from tallyworks.sources.storage import Location, get_job_folder
from tallyworks.sources.tables import Tables
from tallyworks.sources.views import quote_qualified_name


def _element_field_sql(field_name: str) -> str:
    """Return Spark SQL that extracts a scalar field from the ``element`` variant column."""
    get_as = f"try_variant_get(element, '$.{field_name}', '{{}}')".format
    return f"CASE WHEN {get_as('struct<>')} IS NULL AND {get_as('array<variant>')} IS NULL THEN {get_as('string')} END"


def build_crm_view_queries(namespaces: Namespaces) -> dict[str, str]:
    """Return Spark SQL equivalents of the ``email_addresses`` and ``companies`` jobs, for use as catalog views."""
    exploded_values = f"""
        (SELECT record_id, record_object_id, name, try_parse_json('[' || value || ',"{END_SENTINEL}"]') AS framed
         FROM {namespaces.qualified(CRM, "record_value")})
        LATERAL VIEW explode(CASE WHEN try_variant_get(framed, '$[1]', 'string') = '{END_SENTINEL}'
                                  THEN try_variant_get(framed, '$[0]', 'array<variant>') END) AS element"""
    company_object_ids = f"SELECT id FROM {namespaces.qualified(CRM, 'object')} WHERE singular_noun = 'Company'"
    return {
        "email_addresses": f"""
            SELECT record_id, {_element_field_sql("email_address")} AS email_address, {_element_field_sql("email_domain")} AS domain
            FROM {exploded_values} WHERE name = 'email_addresses'""",
        "companies": f"""
            SELECT record_id AS company_id, max({_element_field_sql("value")}) FILTER (WHERE name = 'name') AS company_name,
                   max({_element_field_sql("domain")}) FILTER (WHERE name = 'domains') AS domain
            FROM {exploded_values} WHERE record_object_id IN ({company_object_ids}) GROUP BY record_id""",
    }


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespaces: Sequence[str] = (),
) -> DataFrame:
    """Publish each source system's tables and both CRM views to the catalog, and return counts from a new session.

    ``namespaces`` overrides the namespace of individual systems, e.g. ``linear=tracker``. Data files are written under
    ``output_dir`` if set, otherwise to the namespace's catalog location. A rerun replaces the tables and views. The
    views are not materialized, so they always reflect their tables. To read the published tables in a job, set its
    ``data_dir`` to ``namespaces:`` followed by the same overrides.
    """
    tables = Tables(spark, data_dir)
    catalog = Namespaces(spark, namespaces)
    tables.check(dict.fromkeys(table.source for table in SYSTEM_TABLES))
    system_dirs = {}
    for system, name in catalog.names.items():
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_qualified_name(name)}")
        warehouse_dir = Location(
            spark, spark.catalog.getDatabase(quote_qualified_name(name)).locationUri
        )
        system_dirs[system] = (
            get_job_folder(spark, output_dir, "publish_catalog") / name
            if output_dir
            else warehouse_dir
        )

    def save_table(table: SystemTable) -> None:
        writer = table.split_off(tables.read(table.source)).write
        path = (system_dirs[table.system] / table.name).path
        writer.saveAsTable(
            catalog.qualified(table.system, table.name),
            "parquet",
            "overwrite",
            path=path,
        )

    run_concurrently(spark, save_table, SYSTEM_TABLES)
    views = build_crm_view_queries(catalog)
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {catalog.qualified(CRM, name)} AS {query}")

    reader_session = apply_runtime_settings(spark.newSession())

    def summarize_object(system: str, name: str, kind: str) -> Column:
        df = reader_session.table(catalog.qualified(system, name))
        counts = df.agg(
            F.count("*").alias("row_count"), count_distinct(df[0]).alias("id_count")
        ).first()
        count_cols = {
            column: lit(count).cast("bigint")
            for column, count in counts.asDict().items()
        }
        return record(
            namespace=catalog.names[system],
            object_name=name,
            object_kind=kind,
            **count_cols,
        )

    objects = [(table.system, table.name, "table") for table in SYSTEM_TABLES] + [
        (CRM, name, "view") for name in views
    ]
    return spark.range(1).select(
        inline(
            array(
                *run_concurrently(
                    spark, lambda entry: summarize_object(*entry), objects
                )
            )
        )
    )
