import gzip

from pyspark.sql.functions import spark_partition_id

from tallyworks.sources import json_files
from tallyworks.sources.json_files import read_json_files
from tallyworks.sources.storage import Location
from tests.support import assert_same_rows, collect_rows


def test_small_files_are_combined_into_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    bodies = [f'{{\r\n "número": {number}\n}}' for number in range(100 * parallelism)]
    for number, body in enumerate(bodies):
        (tmp_path / f"{number}.json").write_bytes(body.encode())
    rows = collect_rows(
        read_json_files(spark, str(tmp_path)).select("body", spark_partition_id())
    )
    assert sorted(body for body, _ in rows) == sorted(bodies)
    assert len({partition_id for _, partition_id in rows}) <= parallelism


def test_batched_listing_includes_every_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_files, "PATHS_PER_CALL", 3)
    for number in range(7):
        (tmp_path / f"account {number}").mkdir()
        (tmp_path / f"account {number}" / "left empty.json").touch()
    files_df = read_json_files(spark, str(tmp_path)).select("folder_name", "body")
    assert_same_rows(
        collect_rows(files_df), [(f"account {number}", None) for number in range(7)]
    )


def test_decompresses_gzip_files_without_changing_other_rows(spark, tmp_path):
    (tmp_path / "plain.json").write_text("[1]")
    (uncompressed_row,) = read_json_files(spark, str(tmp_path)).collect()
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b"[\n2]"))
    rows = read_json_files(spark, str(tmp_path)).collect()
    assert (
        sorted(row.body for row in rows) == ["[\n2]", "[1]"]
        and uncompressed_row in rows
    )


def test_only_local_filesystem_locations_have_mounted_path(spark, tmp_path):
    folder = str(tmp_path / "my exports")
    assert (
        Location(spark, folder).mounted_path()
        == Location(spark, f"file://{folder}").mounted_path()
        == folder
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./all", tmp_path.as_uri()
    )
    assert Location(spark, "viewfs://exports/all").mounted_path() is None
