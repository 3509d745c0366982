"""Reader for directories that contain one JSON document per file."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    replace,
    split,
    url_decode,
    xxhash64,
)

from tallyworks.functions.dates import to_utc_ntz
from tallyworks.session import apply_runtime_settings
from tallyworks.sources.storage import Location

# Spark counts each file as at least 4 MB, so by default it would start a task for every 32 small files.
FILES_PER_TASK = 1000

PATHS_PER_CALL = 10_000


def _list_input_files(df: DataFrame) -> list[str]:
    """Like ``df.inputFiles()``, but avoids one JVM call per path. Paths are URIs, so they contain no spaces."""
    paths = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    chunks = (
        paths.slice(start, start + PATHS_PER_CALL)
        for start in range(0, paths.length(), PATHS_PER_CALL)
    )
    return [path for chunk in chunks for path in chunk.mkString(" ").split(" ")]


def read_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` recursively into one row per file: ``file_id``, ``folder_name``, ``modified_at`` and ``body``.

    ``body`` is the full text of the file, so documents may span lines and are validated by the same parser as
    those stored in tables. ``file_id`` is a hash of the path; ``folder_name`` is the file's parent directory.

    Spark's readers skip empty files and names that start with ``_`` or a dot. Each such ``.json`` file
    gets a row with a null body, so that it is counted and quarantined like any other unreadable file.
    """
    reader = apply_runtime_settings(spark).read.option("recursiveFileLookup", True)
    files_df = reader.format("binaryFile").load(folder)
    file_paths, root = _list_input_files(files_df), Location(spark, folder)
    num_tasks = max(
        spark.sparkContext.defaultParallelism, len(file_paths) // FILES_PER_TASK
    )
    # Files with other extensions may be compressed. The text reader decompresses them but lists the directory again.
    all_json = all(file_path.endswith(".json") for file_path in file_paths)
    text_df = (
        files_df.withColumnRenamed("content", "value")
        if all_json
        else reader.text(folder, wholetext=True)
    )
    path = col("_metadata.file_path").alias("path")
    modified_at = to_utc_ntz(col("_metadata.file_modification_time")).alias(
        "modified_at"
    )
    documents_df = text_df.select(
        path, modified_at, col("value").cast("string").alias("body")
    ).coalesce(num_tasks)

    depths = {file_path.count("/") for file_path in file_paths} or {0}
    for depth in range(max(depths) - min(depths) + 2):
        file_paths += root.glob("*/" * depth + "[_.]*.json")
    json_paths = pa.table(
        {
            "path": pa.array(
                [uri for uri in file_paths if uri.endswith(".json")], pa.string()
            )
        }
    )
    # Normalize the join key: the two listings format URIs without a host differently.
    normalized_path = replace("path", lit(":///"), lit(":/")).alias("path")
    scanned_df = (
        files_df.select(path).select(normalized_path).coalesce(num_tasks).hint("merge")
    )
    skipped_df = (
        spark.createDataFrame(json_paths)
        .select(normalized_path)
        .join(scanned_df, "path", "left_anti")
    )

    encoded_folder = replace(element_at(split("path", "/"), -2), lit("+"), lit("%2B"))
    return documents_df.unionByName(skipped_df, allowMissingColumns=True).select(
        xxhash64("path").alias("file_id"),
        url_decode(encoded_folder).alias("folder_name"),
        "modified_at",
        "body",
    )
