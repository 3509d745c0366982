"""Storage on the cluster's shared file system: job outputs, and scratch tables that truncate lineage."""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


class Location:
    """A file or directory on any file system that Spark can write to. ``location / "name"`` gives a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None for remote storage such as HDFS."""
        file_system, path = self._resolve()
        uri = file_system.makeQualified(path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getModificationTime()

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths under this directory that match a Hadoop glob pattern."""
        file_system, path = (self / pattern)._resolve()
        return [
            status.getPath().toUri().toString()
            for status in file_system.globStatus(path) or []
        ]

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def write_text(self, text: str = "") -> None:
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def report(self, **metrics: Any) -> None:
        """Log the figures of a run and keep them in this folder as ``summary.json``."""
        text = json.dumps(metrics, default=str)
        log.info("%s: %s", self.path, text)
        (self / "summary.json").write_text(text + "\n")

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the Parquet table at this location with ``rows`` and return the data read back."""
        rows.write.parquet(
            self.path, mode="overwrite", partitionBy=list(partition_by) or None
        )
        stored_df = self.spark.read.schema(rows.schema).parquet(self.path)
        return stored_df.select(*rows.columns) if partition_by else stored_df

    def load(self, schema: str) -> DataFrame:
        """Read the Parquet table at this location, or return an empty DataFrame if it does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)


class ManagedFolder(Location):
    """A directory with a unique name generated by this run. The library deletes only directories of this type."""

    def __init__(self, parent: Location, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, (parent / self.name).path)

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    fields = StructType.fromDDL(schema).fields
    return (
        spark.range(1)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in fields])
        .limit(0)
    )


def scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder below the shared one that the session names in ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyworks-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return ManagedFolder(Location(spark, checkpoint_dir) / "tallyworks", label)


def get_job_folder(spark: SparkSession, output_dir: str | None, job: str) -> Location:
    """Return the job's output location: ``output_dir/job``, or a scratch directory for an ad hoc run."""
    return (
        Location(spark, output_dir) / job if output_dir else scratch_folder(spark, job)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table, which truncates lineage and survives executor loss."""
    return scratch_folder(rows.sparkSession, "step").store(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics computed in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to ``rows``. They are collected during the first action on the result."""
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr.alias(name) for name, expr in metrics.items()]
        ),
        observation,
    )


@contextmanager
def scratch_table(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit. ``spark`` is the session used to read it back."""
    scratch_dir = scratch_folder(spark or rows.sparkSession, "step")
    try:
        yield scratch_dir.store(rows)
    finally:
        scratch_dir.remove()


class IterationCheckpoint:
    """Checkpoints loop state to a scratch table, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def store(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``materialize_with_metrics``, but also delete the previous checkpoint."""
        rows, observation = observe_metrics(rows, **metrics)
        previous_dir, self._folder = self._folder, scratch_folder(
            rows.sparkSession, "pass"
        )
        stored_df = self._folder.store(rows)
        if previous_dir:
            previous_dir.remove()
        return stored_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` inside a ``with`` block for reuse across several writes. Lost blocks are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
