"""Views and data quality checks over the CRM attribute table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    exists,
    isnull,
    lit,
    nullif,
    size,
    struct,
    trim,
    when,
)

from tallyworks.functions.json_values import EMPTY_STRUCT_SCHEMA, json_elements
from tallyworks.functions.numbers import total
from tallyworks.functions.text import normalize_text
from tallyworks.operators.components import connected_components, build_star_edges
from tallyworks.operators.documents import (
    explode_json,
    select_without_inlining,
    pivot_attributes,
    with_json,
)
from tallyworks.operators.edit_distance import find_fuzzy_matches
from tallyworks.operators.joins import skew_join
from tallyworks.sources.storage import get_job_folder, materialize, scratch_table
from tallyworks.sources.tables import Tables
from tallyworks.sources.views import replace_temp_view

QUARANTINED_SHAPES = ("invalid", "not_array", "mixed")


def get_object_attribute_values(tables: Tables, object_noun: str) -> DataFrame:
    """Return the attribute rows for records of one CRM object type, such as ``Company``."""
    objects = tables.crm_objects().where(col("singular_noun") == object_noun)
    return tables.read("record_values").join(objects, "record_object_id", "left_semi")


def get_company_domains(tables: Tables) -> DataFrame:
    """Return ``company_id`` and ``domain`` for every company domain. The ``companies`` view keeps only the maximum."""
    values = get_object_attribute_values(tables, "Company").where(
        col("name") == "domains"
    )
    return explode_json(values, "value", {"domain": "domain"}).select(
        col("record_id").alias("company_id"), "domain"
    )


def publish_email_addresses(tables: Tables) -> DataFrame:
    """Replace and return the ``email_addresses`` view. Values are not trimmed, lowercased or deduplicated."""
    values = tables.read("record_values").where(col("name") == "email_addresses")
    addresses = explode_json(
        values, "value", {"email_address": "email_address", "domain": "email_domain"}
    )
    return replace_temp_view(
        addresses.select("record_id", "email_address", "domain"), "email_addresses"
    )


def publish_companies(tables: Tables) -> DataFrame:
    """Replace and return the ``companies`` view. Name and domain are selected independently of each other."""
    attributes = {"company_name": ("name", "value"), "domain": ("domains", "domain")}
    records = pivot_attributes(
        get_object_attribute_values(tables, "Company"), "record_id", attributes
    )
    return replace_temp_view(
        records.withColumnRenamed("record_id", "company_id"), "companies"
    )


def email_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``email_addresses`` view: one row per address of any CRM record, exactly as entered."""
    return publish_email_addresses(Tables(spark, data_dir))


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``companies`` view: one row per CRM company, with its lexicographically largest name and domain."""
    return publish_companies(Tables(spark, data_dir))


def crm_value_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count CRM attribute values by JSON shape, since the views silently skip malformed values.

    Values that are invalid JSON, are not arrays, or contain non-object elements are also written
    to ``quarantine``.
    """
    tables = Tables(spark, data_dir)
    values = tables.read("record_values")
    elements = json_elements("parsed", element=EMPTY_STRUCT_SCHEMA)
    shape = (
        when(col("value").isNull(), "missing")
        .when(col("parsed").isNull(), "invalid")
        .when(elements.isNull(), "not_array")
        .when(size(elements) == 0, "empty")
        .when(exists(elements, isnull), "mixed")
        .otherwise("ok")
    )
    is_malformed = col("shape").isin(*QUARANTINED_SHAPES)
    classified = with_json(values, "parsed", "value", "variant").select(
        *values.columns, shape.alias("shape"), array_size(elements).alias("elements")
    )
    classified = materialize(
        classified.withColumn("value", when(is_malformed, col("value")))
    )
    (get_job_folder(spark, output_dir, "crm_value_audit") / "quarantine").store(
        classified.where(is_malformed).drop("elements")
    )

    enriched = classified.join(tables.crm_objects(), "record_object_id", "left")
    return enriched.groupBy(
        col("singular_noun").alias("object_noun"),
        col("name").alias("attribute"),
        "shape",
    ).agg(
        count("*").alias("row_count"),
        count_distinct("record_id").alias("records"),
        total("elements").alias("elements"),
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster CRM records that share an email address or a domain, directly or transitively.

    The cluster id is the minimum record id. Matching ignores case and leading or trailing spaces.
    """
    values = Tables(spark, data_dir).read("record_values")
    identifier_values = values.where(col("name").isin("email_addresses", "domains"))
    elements = explode_json(
        identifier_values, "value", {"address": "email_address", "domain": "domain"}
    )
    match_key = normalize_text(
        when(col("name") == "domains", col("domain")).otherwise(col("address"))
    )
    tokens = materialize(
        elements.select(
            "record_id", concat("name", lit(":"), match_key).alias("token")
        ).dropna()
    )
    clusters = connected_components(
        build_star_edges(tokens, "record_id", "token")
    ).withColumnRenamed("node", "record_id")
    records = values.select("record_id").distinct()
    return records.join(clusters, "record_id", "left").select(
        "record_id",
        coalesce("component", "record_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def get_match_keys(values: DataFrame) -> DataFrame:
    """Return distinct ``record_id``, ``attribute`` and ``value`` for trimmed names and normalized emails and domains."""
    json_fields = {"full_name": "value"} | {
        field: field for field in ("first_name", "last_name", "email_address", "domain")
    }
    attribute = col("name")
    elements = explode_json(
        values.where(attribute.isin("name", "email_addresses", "domains")),
        "value",
        json_fields,
    )
    name = nullif(
        trim(coalesce("full_name", concat_ws(" ", "first_name", "last_name"))), lit("")
    )
    email_or_domain = normalize_text(
        when(attribute == "domains", col("domain")).otherwise(col("email_address"))
    )
    value = when(attribute == "name", name).otherwise(email_or_domain)
    return (
        select_without_inlining(
            elements, "record_id", attribute.alias("attribute"), value.alias("value")
        )
        .dropna()
        .distinct()
    )


def merge_crm_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each cluster from ``identity_clusters`` into one record that keeps all names, emails and domains.

    An attribute's primary value is the one found in the most records, with ties going to the largest value. Merged
    records are written to ``merged``, and ``survivors`` maps each source record to its surviving record. The source
    CRM table is not modified.
    """
    folder = get_job_folder(spark, output_dir, "merge_crm_records")
    clusters = identity_clusters(spark, data_dir)
    survivors = (folder / "survivors").store(
        clusters.select("record_id", col("cluster_id").alias("survivor_id"))
    )
    cluster_values = skew_join(
        get_match_keys(Tables(spark, data_dir).read("record_values")),
        survivors,
        "record_id",
    )
    key_cols = ["survivor_id", "attribute"]
    with scratch_table(
        cluster_values.groupBy(*key_cols, "value").agg(count("*").alias("records"))
    ) as value_counts:
        primary_values = value_counts.groupBy(*key_cols).agg(
            F.max(struct("records", "value"))["value"].alias("primary")
        )
        merged = skew_join(value_counts, primary_values, key_cols).withColumn(
            "is_primary", col("value") == col("primary")
        )
        return (folder / "merged").store(merged.drop("primary"))


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all company pairs whose names are within edit distance 2, ignoring case and leading or trailing spaces."""
    names = companies(spark, data_dir).select(
        col("company_id").alias("id"), normalize_text("company_name").alias("text")
    )
    return find_fuzzy_matches(names.dropna()).toDF(
        "company_id", "other_company_id", "distance"
    )
