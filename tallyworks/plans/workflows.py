"""Reports on workflows exported from the automation tool."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tallyworks.functions.json_values import json_scalar
from tallyworks.functions.structs import record
from tallyworks.functions.text import first_non_blank, has_text
from tallyworks.operators.hierarchy import trace_roots_in_array
from tallyworks.operators.ordered import time_block, with_previous
from tallyworks.operators.versions import latest_per_key
from tallyworks.sources.storage import get_job_folder, materialize, observe_metrics
from tallyworks.sources.tables import Tables
from tallyworks.sources.workflows import (
    read_export_files,
    extract_nodes,
    parse_exports,
    explode_workflows,
)

EXPORT_ORDER = ("exported_at", "export_id")


def read_parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports table and parse each export into a ``workflows`` column."""
    return parse_exports(Tables(spark, data_dir).read("workflow_exports"))


def workflow_roots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_dir: str | None = None,
) -> DataFrame:
    """Write each exported workflow's title and the first non-blank root id among its nodes to ``roots``.

    Exports are read from the JSON files in ``json_dir`` if given, otherwise from the exports table.
    Exports that cannot be parsed are skipped and counted in ``summary.json``.
    """
    folder = get_job_folder(spark, output_dir, "workflow_roots")
    exports = (
        parse_exports(read_export_files(spark, json_dir))
        if json_dir
        else read_parsed_exports(spark, data_dir)
    )
    exports, metrics = observe_metrics(
        exports, exports=count("*"), unreadable=count_if(col("workflows").isNull())
    )
    roots = explode_workflows(exports, ["root_id"]).select(
        first_non_blank(col("nodes.root_id")).alias("root_id"), "title"
    )
    stored_roots = (folder / "roots").store(roots)
    folder.report(**metrics.get)
    return stored_roots


def workflow_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per node of every workflow in every export, numbered in document order."""
    nodes = explode_workflows(read_parsed_exports(spark, data_dir)).withColumn(
        "node", explode_outer("nodes")
    )
    return nodes.where(col("node").isNotNull()).select(
        "export_id",
        "workflow_position",
        col("node.position").alias("node_position"),
        col("node.key").alias("node_key"),
        "workflow_id",
        "title",
        col("node.id").alias("node_id"),
        "node.parent_id",
        "node.root_id",
        "node.app",
    )


def workflow_step_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each step to its workflow's trigger to detect orphaned steps and stale root ids.

    ``depth`` and ``trigger_id`` are null if a step's parent chain has a missing node or a cycle.
    """
    workflows = explode_workflows(
        read_parsed_exports(spark, data_dir), ["id", "parent_id", "root_id"]
    )
    workflows = trace_roots_in_array(workflows, "nodes", "traces")
    steps = workflows.select(
        "export_id", "workflow_position", inline(arrays_zip("nodes", "traces"))
    )
    is_stale = has_text("nodes.root_id") & (
        col("nodes.root_id") != col("traces.root_id")
    ).eqNullSafe(True)
    return steps.select(
        "export_id",
        "workflow_position",
        col("nodes.position").alias("node_position"),
        col("nodes.id").alias("node_id"),
        "traces.depth",
        col("traces.root_id").alias("trigger_id"),
        is_stale.alias("stale_root"),
    )


def _read_pruned_exports(
    spark: SparkSession, data_dir: str, prune_workflow: Callable[[Column], Column]
) -> DataFrame:
    """Read the parseable exports, pruning each of their ``workflows`` to the required fields before any shuffle."""
    valid_exports = read_parsed_exports(spark, data_dir).where(
        col("workflows").isNotNull()
    )
    pruned_workflows = transform(array_compact("workflows"), prune_workflow).alias(
        "workflows"
    )
    return valid_exports.select("account_id", *EXPORT_ORDER, pruned_workflows)


def workflow_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each account's consecutive exports to find added, removed and changed workflows.

    A workflow counts as changed if its title, status or node count differs.
    """

    def prune_workflow(workflow: Column) -> Column:
        fields = [
            json_scalar(workflow[name]).alias(name)
            for name in ("id", "title", "status")
        ]
        return struct(*fields, size(extract_nodes(workflow)).alias("nodes"))

    def tag_with_side(column: str, side: str) -> Column:
        return transform(
            column,
            lambda workflow, position: record(
                side=side, place=position, workflow=workflow
            ),
        )

    def get_first_workflow(side: str) -> Column:
        return min_by("workflow", when(col("side") == side, col("place"))).alias(side)

    exports = materialize(_read_pruned_exports(spark, data_dir, prune_workflow))
    workflow_pairs = (
        with_previous(
            exports,
            "account_id",
            EXPORT_ORDER,
            time_block("exported_at"),
            "workflows",
            "before",
        )
        .where(col("before").isNotNull())
        .select(
            "export_id",
            "account_id",
            inline(
                concat(
                    tag_with_side("before", "old"), tag_with_side("workflows", "new")
                )
            ),
        )
        .where(col("workflow.id").isNotNull())
        .groupBy("export_id", col("workflow.id").alias("workflow_id"), "account_id")
        .agg(get_first_workflow("old"), get_first_workflow("new"))
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diff_columns = {
        f"{side}_{field}": col(side)[field]
        for field in ("title", "status", "nodes")
        for side in ("old", "new")
    }
    return (
        workflow_pairs.where(~old.eqNullSafe(new))
        .withColumns({"change": change_type, **diff_columns})
        .drop("old", "new")
    )


def workflow_app_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the steps, workflows and accounts that use each app, based on each account's latest export."""

    def prune_workflow(workflow: Column) -> Column:
        is_running = json_scalar(workflow["status"]).eqNullSafe("on")
        return record(running=is_running, apps=extract_nodes(workflow, ["app"])["app"])

    latest_exports = latest_per_key(
        _read_pruned_exports(spark, data_dir, prune_workflow),
        ["account_id"],
        EXPORT_ORDER,
    )
    workflows = latest_exports.select(
        "account_id", posexplode("workflows").alias("place", "workflow")
    )
    steps = workflows.select(
        "account_id", "place", "workflow.running", explode("workflow.apps").alias("app")
    )
    per_workflow = steps.groupBy("account_id", "place", "running", "app").count()
    per_account = per_workflow.groupBy("account_id", "app").agg(
        F.sum("count").alias("nodes"),
        count("*").alias("workflows"),
        count_if("running").alias("running_workflows"),
    )
    sums = [
        F.sum(name).alias(name) for name in ("nodes", "workflows", "running_workflows")
    ]
    return per_account.groupBy("app").agg(*sums, count("*").alias("accounts"))
