"""Helpers for reading a table as a stream and processing all available data."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyworks.session import scoped_settings
from tallyworks.sources.schemas import TABLE_SCHEMAS
from tallyworks.sources.storage import Location
from tallyworks.sources.tables import Tables

# Minimum number of micro-batches and maximum micro-batch size when processing a backlog.
CATCH_UP_BATCHES = 3
MAX_BATCH_BYTES = 256 << 30
LANDING_FILE_BYTES = 32 << 20

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_table_stream(tables: Tables, name: str, folder: Location) -> DataFrame:
    """Read a table's files, including any added later, as a stream with the table's declared schema.

    Micro-batches consume whole files, so a single-file table is first split into several files under ``landing``.
    The split happens only once: a growing table must be a folder, and a modified file raises ``ValueError``.
    """
    source = tables.location(name)
    size_bytes = source.size()
    if source.is_file():
        marker, source = f"_LANDED-{size_bytes}-{source.modified()}", folder / "landing"
        existing_markers = [
            entry for entry in source.names() if entry.startswith("_LANDED")
        ]
        if existing_markers and marker not in existing_markers:
            raise ValueError(
                f"The file of {name} changed after the stream began; a table that grows must be a folder"
            )
        if not existing_markers:
            files_per_batch = math.ceil(
                size_bytes / CATCH_UP_BATCHES / LANDING_FILE_BYTES
            )
            source.store(
                tables.read(name).repartition(CATCH_UP_BATCHES * files_per_batch)
            )
            (source / marker).write_text()
    num_files = len(source.load(TABLE_SCHEMAS[name]).inputFiles())
    num_batches = max(CATCH_UP_BATCHES, math.ceil(size_bytes / MAX_BATCH_BYTES))
    reader = tables.spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option(
        "maxFilesPerTrigger", max(1, math.ceil(num_files / num_batches))
    ).parquet(source.path)


def process_available_batches(
    stream: DataFrame, folder: Location, process_batch: Callable[[DataFrame, str], None]
) -> None:
    """Call ``process_batch`` with each micro-batch of new or changed rows and its label until the stream catches up.

    After an interruption the last batch is replayed with the same label, so ``process_batch`` must be idempotent.
    Spark does not prune the scan to the columns that ``process_batch`` uses, so ``stream`` should select only those.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", (folder / "checkpoint").path
    )
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
    )
    # The state partition count is fixed on the first run. Unless configured, use the core count instead of 200.
    spark = stream.sparkSession
    num_partitions = spark.conf.get(SHUFFLE_PARTITIONS, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with scoped_settings(spark, {SHUFFLE_PARTITIONS: num_partitions}):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
