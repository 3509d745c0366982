"""Suggestions for rows missing from the two manually maintained crosswalk sheets.

Links are inferred from time-tracking data, which connects both systems: its clients are named after CRM companies,
and their hours are logged against issues in tracker projects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, desc, lit, nullif, struct

from tallyworks.functions.numbers import total
from tallyworks.functions.text import words
from tallyworks.operators.documents import explode_json
from tallyworks.operators.joins import skew_join
from tallyworks.operators.versions import top_n_per_key
from tallyworks.plans.crm import get_object_attribute_values
from tallyworks.plans.time_tracking import aggregate_project_hours
from tallyworks.session import run_concurrently
from tallyworks.sources.storage import materialize
from tallyworks.sources.tables import Tables

# Smoothing term added to the denominator of each share, which discounts shares based on few entries.
SMOOTHING_ENTRIES = 1


def _normalize_name(column: str) -> Column:
    """Build the ``name_key`` join key from a name's words, ignoring case, spacing and punctuation."""
    return nullif(array_join(words(column), " "), lit("")).alias("name_key")


def _get_unambiguous_client_names(tables: Tables) -> DataFrame:
    """Return current and historical names that map to exactly one client, which excludes shared placeholder names."""
    names = tables.client_versions().groupBy(_normalize_name("client"))
    names = names.agg(
        F.min("client_id").alias("client_id"), F.max("client_id").alias("other")
    )
    return names.where(col("client_id") == col("other")).drop("other")


def _match_clients_to_companies(tables: Tables) -> DataFrame:
    """Return the distinct ``(client_id, company_id)`` pairs whose normalized names match."""
    names = explode_json(
        get_object_attribute_values(tables, "Company").where(col("name") == "name"),
        "value",
        {"text": "value"},
    )
    companies = names.select(
        col("record_id").alias("company_id"), _normalize_name("text")
    )
    return (
        skew_join(companies, _get_unambiguous_client_names(tables), "name_key")
        .select("client_id", "company_id")
        .distinct()
    )


def _add_entry_share(entry_counts: DataFrame, group_key: str) -> DataFrame:
    """Add ``share``, each row's smoothed fraction of the total ``entries`` for its ``group_key``."""
    totals = entry_counts.groupBy(group_key).agg(F.sum("entries").alias("all_entries"))
    share = col("entries") / (col("all_entries") + SMOOTHING_ENTRIES)
    return (
        skew_join(entry_counts, totals, group_key)
        .withColumn("share", share)
        .drop("all_entries")
    )


def _compute_customer_shares(
    entry_counts: DataFrame, sheet: DataFrame, join_key: str, output_column: str
) -> DataFrame:
    """Compute the share of each client's ``entries`` that ``sheet`` maps to each tracker customer, as ``output_column``."""
    mapped = skew_join(entry_counts, sheet.dropna().distinct(), join_key)
    customer_entries = mapped.groupBy("client_id", "linear_customer_id").agg(
        F.sum("entries").alias("entries")
    )
    return _add_entry_share(customer_entries, "client_id").withColumnRenamed(
        "share", output_column
    )


def _match_clients_to_customers(
    project_hours: DataFrame, name_matches: DataFrame, tables: Tables, top_n: int
) -> DataFrame:
    """Return the most likely tracker customers for each client, with a ``score`` based on time entries and name matches."""
    by_time = _compute_customer_shares(
        project_hours, tables.project_sheet(), "project_id", "time"
    )
    by_name = _compute_customer_shares(
        name_matches.withColumn("entries", lit(1)),
        tables.company_sheet(),
        "company_id",
        "name",
    )
    mismatch_probability = (1 - total("time")) * (1 - total("name"))
    candidates = (
        by_time.unionByName(by_name, allowMissingColumns=True)
        .groupBy("client_id", "linear_customer_id")
        .agg(
            (1 - mismatch_probability).alias("score"),
            (count("time") > 0).alias("has_projects"),
        )
    )
    return top_n_per_key(
        candidates,
        ["client_id", "has_projects"],
        [desc("score"), "linear_customer_id"],
        top_n,
    )


def _propose_company_links(
    name_matches: DataFrame, customer_matches: DataFrame, tables: Tables
) -> DataFrame:
    """For companies with no linked project, propose the customers whose projects the name-matched client works on."""
    customers_with_projects = (
        tables.project_sheet().dropna().select("linear_customer_id").distinct()
    )
    linked = (
        skew_join(tables.company_sheet(), customers_with_projects, "linear_customer_id")
        .select("company_id")
        .distinct()
    )
    unlinked = skew_join(name_matches, linked, "company_id", "left_anti")
    return skew_join(
        unlinked, customer_matches.where("has_projects"), "client_id"
    ).withColumn("sheet", lit("company_ids"))


def _propose_project_links(
    project_hours: DataFrame, customer_matches: DataFrame, tables: Tables
) -> DataFrame:
    """For projects with no customer, propose the customers of the clients working on them, weighted by entry share."""
    linked = tables.project_sheet().dropna().select("project_id").distinct()
    unlinked = _add_entry_share(
        skew_join(project_hours, linked, "project_id", "left_anti"), "project_id"
    )
    proposals = skew_join(unlinked, customer_matches, "client_id")
    return proposals.withColumns(
        {"sheet": lit("project_ids"), "score": col("score") * col("share")}
    )


def suggest_sheet_links(
    spark: SparkSession, data_dir: str, per_gap: int = 3
) -> DataFrame:
    """Suggest up to ``per_gap`` sheet rows for each gap: a company with no project or a project with no customer.

    The first four columns are the row to add. ``score`` (0 to 1) sets the review priority, ``rank`` orders the
    candidates within a gap, and ``client_id`` is the time-tracking client the link was inferred from. A gap's top
    customers are always among the top matches of one of its clients, so only those matches are considered.
    """
    tables = Tables(spark, data_dir)
    inputs = [
        aggregate_project_hours(
            tables, "client_id", where=col("client_id").isNotNull()
        ),
        _match_clients_to_companies(tables),
    ]
    project_hours, name_matches = run_concurrently(spark, materialize, inputs)
    customer_matches = materialize(
        _match_clients_to_customers(project_hours, name_matches, tables, per_gap)
    )

    gap_keys = ["sheet", "company_id", "project_id"]
    proposals = (
        _propose_company_links(name_matches, customer_matches, tables)
        .unionByName(
            _propose_project_links(project_hours, customer_matches, tables),
            allowMissingColumns=True,
        )
        .groupBy(*gap_keys, "linear_customer_id")
        .agg(F.max(struct("score", "client_id")).alias("best"))
    )
    return top_n_per_key(
        proposals, gap_keys, [desc("best.score"), "linear_customer_id"], per_gap, "rank"
    ).select(
        "sheet",
        col("company_id").alias("attio_company_id"),
        "linear_customer_id",
        col("project_id").alias("linear_project_id"),
        "best.score",
        "rank",
        "best.client_id",
    )
