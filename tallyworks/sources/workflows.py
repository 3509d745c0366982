"""Read workflows and their nodes from the automation tool's export files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    from_json,
    map_entries,
    map_zip_with,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyworks.functions.json_values import (
    json_elements,
    json_members,
    json_scalar,
    object_schema,
)
from tallyworks.operators.documents import with_json
from tallyworks.sources.json_files import read_json_files

EXPORT_SCHEMA = "struct<zaps: array<struct<id: variant, title: variant, status: variant, nodes: variant>>>"
NODE_FIELDS = ("id", "parent_id", "root_id", "app")


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of export files, with one subfolder per account, into the exports table schema."""
    return read_json_files(spark, folder).select(
        col("file_id").alias("export_id"),
        xxhash64("folder_name").alias("account_id"),
        col("modified_at").alias("exported_at"),
        "body",
    )


def parse_exports(exports: DataFrame) -> DataFrame:
    """Add a ``workflows`` array column, which is null if the export is invalid JSON or has no workflow list."""
    parsed = with_json(exports, "_export", "body", EXPORT_SCHEMA)
    return parsed.withColumn("workflows", col("_export.zaps")).drop("_export")


def explode_workflows(
    parsed_exports: DataFrame, node_fields: Sequence[str] = NODE_FIELDS
) -> DataFrame:
    """Return one row per workflow, with its ``nodes`` in document order."""
    raw_workflows = from_json("body", "struct<zaps: array<string>>")["zaps"]
    zipped = arrays_zip(col("workflows").alias("workflow"), raw_workflows.alias("text"))
    exploded = parsed_exports.select(
        "export_id",
        "account_id",
        posexplode(zipped).alias("workflow_position", "entry"),
    )
    workflow = col("entry.workflow")
    return exploded.where(workflow.isNotNull()).select(
        "export_id",
        "account_id",
        "workflow_position",
        json_scalar(workflow["id"]).alias("workflow_id"),
        json_scalar(workflow["title"]).alias("title"),
        json_scalar(workflow["status"]).alias("status"),
        extract_nodes(workflow, node_fields, col("entry.text")).alias("nodes"),
    )


def extract_nodes(
    workflow: Column, fields: Sequence[str] = (), raw_json: Column | None = None
) -> Column:
    """Return a parsed workflow's nodes as an array of structs of ``position``, ``key`` and the scalar ``fields``.

    Nodes are stored either in a JSON object or in an array, where the key is the 1-based index. Parsing sorts
    object members by name; pass the workflow's ``raw_json`` to restore their original order.
    """

    def build_node(position: Column, key: Column, value: Column) -> Column:
        field_columns = [json_scalar(value[field]).alias(field) for field in fields]
        return when(
            value.isNotNull(),
            struct(position.alias("position"), key.alias("key"), *field_columns),
        )

    schema = object_schema(fields)
    nodes_by_key = json_members(workflow["nodes"], member=schema)
    if raw_json is not None:
        raw_nodes = from_json(raw_json, "struct<nodes: map<string, string>>")["nodes"]
        nodes_by_key = map_zip_with(
            raw_nodes, nodes_by_key, lambda key, raw_value, value: value
        )
    from_object = transform(
        map_entries(nodes_by_key),
        lambda entry, index: build_node(index, entry["key"], entry["value"]),
    )
    from_array = transform(
        json_elements(workflow["nodes"], element=schema),
        lambda value, index: build_node(index, (index + 1).cast("string"), value),
    )
    return array_compact(coalesce(from_array, from_object, array()))
