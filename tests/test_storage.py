from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyworks import cli
from tallyworks.sources.buckets import BucketedLog
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.storage import Location, scratch_folder, scratch_table
from tallyworks.sources.tables import Tables
from tallyworks.streaming.runner import read_table_stream
from tests.builders import attribute, build_linked_customer_tables
from tests.support import (
    Stop,
    assert_same_rows,
    get_output_row_counts,
    collect_rows,
    inject_failure,
    write_tables,
)

SCHEMA = "key string, value int"
EDGE_CASE_STRINGS = [
    'a"b',
    " x ",
    "NA",
    "",
    None,
    "a,b",
    "a\nb",
    "a\r\nb",
    '""',
    "\ufeffx",
    *'\r\\"#\0\t',
]


def test_scratch_folder_uses_configured_checkpoint_dir():
    mock_spark = Mock(conf={"spark.checkpoint.dir": "hdfs://shared/spark"})
    assert scratch_folder(mock_spark, "step").path.startswith(
        "hdfs://shared/spark/tallyworks/step-"
    )


def test_scratch_table_is_deleted_on_exit(spark):
    with scratch_table(spark.range(3)) as df:
        files = [Path(urlparse(file).path) for file in df.inputFiles()]
        assert df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_raises_on_cluster_without_checkpoint_dir(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "step")


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.text('",\\\r\n #'), min_size=20, max_size=40)
)
@example(EDGE_CASE_STRINGS)
def test_csv_round_trip_preserves_strings(spark, texts):
    rows = [(left, right) for left in texts for right in texts]
    df = spark.createDataFrame(rows, "one string, other string")
    assert_same_rows(collect_rows(write_csv(df, scratch_folder(spark, "csv"))), rows)


def test_csv_has_header_and_distinguishes_null_from_empty_string(spark, tmp_path):
    df = spark.createDataFrame(
        [('a"b', " x ", "NA", "", None)],
        "a string, b string, c string, d string, e string",
    )
    for _ in range(2):
        write_csv(df.coalesce(1), Location(spark, tmp_path / "csv"))
    assert [file.read_text() for file in tmp_path.glob("csv/*.csv")] == [
        'a,b,c,d,e\n"a""b", x ,NA,"",\n'
    ]


def test_commits_replace_and_delete_all_rows_for_key(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, SCHEMA)

    table = KeyedTable(Location(spark, tmp_path), ["key"], SCHEMA)
    assert collect_rows(table.read()) == []
    table.replace("first", make_df(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.replace(
        "second", make_df(("a", 6), (None, 7)), keys=make_df(("a", 0), ("b", 0))
    )
    table.replace("2025/06/30 12:00", make_df(("a", 8), ("a", 8)))
    reopened = KeyedTable(Location(spark, tmp_path), ["key"], SCHEMA)
    assert_same_rows(
        collect_rows(reopened.read()), [("a", 8), ("a", 8), (None, 7), ("c", 5)]
    )
    assert (
        reopened.has("second")
        and reopened.has("2025/06/30 12:00")
        and not reopened.has("fourth")
    )


def test_failed_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = KeyedTable(Location(spark, tmp_path), ["key"], SCHEMA)
    table.replace("first", spark.createDataFrame([("a", 1)], SCHEMA))
    inject_failure(monkeypatch, Location, "write_text", call=1)
    with pytest.raises(Stop):
        table.replace("second", spark.createDataFrame([("a", 2)], SCHEMA))
    reopened = KeyedTable(Location(spark, tmp_path), ["key"], SCHEMA)
    assert collect_rows(reopened.read()) == [("a", 1)] and not reopened.has("second")


def test_compaction_preserves_rows_and_deletes_only_current_run_files(spark, tmp_path):
    def make_single_row_df(key, value):
        return spark.range(1).select(lit(key).alias("key"), lit(value).alias("value"))

    KeyedTable(Location(spark, tmp_path), ["key"], SCHEMA).replace(
        "earlier run", make_single_row_df("kept", 0)
    )
    (previous_run_path,) = Path(tmp_path).glob("rows-*")
    table = KeyedTable(Location(spark, tmp_path), ["key"], SCHEMA, compact_after=2)
    for i in range(6):
        table.replace(f"load {i}", make_single_row_df(str(i % 2), i))
    assert_same_rows(collect_rows(table.read()), [("kept", 0), ("0", 4), ("1", 5)])
    assert previous_run_path.exists() and len(list(Path(tmp_path).glob("rows-*"))) == 5
    assert table.has("load 0")


def test_small_batch_avoids_full_table_scan_and_rewrite(spark, tmp_path):
    df = spark.range(400_000, numPartitions=1).selectExpr(
        "string(id) AS key", "int(id) AS value"
    )
    table = KeyedTable(Location(spark, tmp_path), ["key"], SCHEMA, compact_after=2)
    table.replace("all", df)
    table.replace("change", df.where("value = 7").withColumn("value", lit(-7)))
    table.replace("removal", df.limit(0), keys=df.where("value = 8"))
    assert [
        marker.name.split(".")[1] for marker in sorted(tmp_path.glob("commits/0*"))
    ][-1] == "merged"
    matched_df = table.read_for(spark.createDataFrame([("7",), ("8",)], "key string"))
    assert (
        collect_rows(matched_df) == [("7", -7)]
        and sum(get_output_row_counts(matched_df, "Scan parquet")) < 100_000
    )


def test_lookup_by_partial_key(spark, tmp_path):
    df = spark.range(400_000, numPartitions=1).selectExpr(
        "string(nullif(id div 2, 0)) AS key", "int(id) AS value"
    )
    table = KeyedTable(
        Location(spark, tmp_path), ["key", "value"], SCHEMA, looked_up_by=["key"]
    )
    table.replace("all", df)
    table.replace("removal", df.limit(0), keys=df.where("value = 15"))
    matched_df = table.read_for(spark.createDataFrame([("7",), (None,)], "key string"))
    assert_same_rows(collect_rows(matched_df), [("7", 14), (None, 0), (None, 1)])
    assert sum(get_output_row_counts(matched_df, "Scan parquet")) < 100_000


def test_small_batch_avoids_full_log_scan(spark, tmp_path):
    log = BucketedLog(Location(spark, tmp_path / "log"), ["key"], SCHEMA)
    batch_df = spark.createDataFrame([("7", -7)], SCHEMA)
    assert collect_rows(log.read_for(batch_df)) == []
    log.append(
        spark.range(400_000, numPartitions=1).selectExpr(
            "string(id) AS key", "int(id) AS value"
        )
    )
    log.append(batch_df)
    matched_df = log.read_for(batch_df)
    assert (
        sorted(collect_rows(matched_df)) == [("7", -7), ("7", 7)]
        and sum(get_output_row_counts(matched_df, "Scan parquet")) < 50_000
    )


def test_stream_rejects_modified_single_file_source(spark, tables, tmp_path):
    data_dir = tables(record_values=[attribute(1, "name", [])])
    stream_dir = Location(spark, tmp_path)
    for _ in range(2):
        read_table_stream(Tables(spark, data_dir), "record_values", stream_dir)
    write_tables(
        data_dir, record_values=[attribute(1, "name", []), attribute(2, "name", [])]
    )
    with pytest.raises(ValueError, match="changed"):
        read_table_stream(Tables(spark, data_dir), "record_values", stream_dir)


def test_job_reads_catalog_tables_and_publishes_view_for_other_sessions(
    spark, tables, output_dir
):
    data_dir = tables(**build_linked_customer_tables())
    spark.sql("CREATE DATABASE crm")
    for name in ("lookups", "record_values"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.saveAsTable(
            f"crm.{name}"
        )
    cli.main(
        [
            "companies",
            "--data-dir",
            "catalog:crm",
            "--output-dir",
            output_dir,
            "--view",
            "crm.companies",
        ]
    )
    assert collect_rows(spark.newSession().table("crm.companies")) == [
        (2, None, "a.example")
    ]
    assert Tables(spark, "catalog:crm").location("lookups").size() > 0
