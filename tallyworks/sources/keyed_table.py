"""A merge-on-read Parquet table with upserts by key and atomic commits."""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank, struct

from tallyworks.operators.joins import prefilter_by_keys, semi_join_null_safe
from tallyworks.operators.versions import latest_per_key
from tallyworks.sources.buckets import BucketSpec
from tallyworks.sources.storage import Location, ManagedFolder, create_empty_df

# Compaction writes a new snapshot once the deltas reach this fraction of the current snapshot's size.
COMPACTION_THRESHOLD = 0.25


class Commit(NamedTuple):
    """A completed write, recorded by an empty marker file whose name encodes these fields."""

    number: int
    kind: str
    folder: str
    label: str

    def marker(self) -> str:
        return (
            f"{self.number:012d}.{self.kind}.{self.folder}.{quote(self.label, safe='')}"
        )

    @classmethod
    def from_marker(cls, name: str) -> "Commit":
        number, kind, folder, label = name.split(".", 3)
        return cls(int(number), kind, folder, unquote(label))


class KeyedTable:
    """Upserts and deletes on plain Parquet. Supports a single writer at a time.

    Each commit writes only the changed rows to its own directory and becomes visible once its marker exists,
    so a failure at any point leaves the previous version readable. Reads apply the deltas to the latest
    snapshot. Every ``compact_after`` deltas are compacted into one, or into a new snapshot once they reach
    ``COMPACTION_THRESHOLD`` of its size. Files are bucketed (see ``BucketSpec``) by the key, or by the subset of
    key columns in ``looked_up_by``. Commits carry a label, such as a load name, so that a restarted job can tell
    which work is already committed.
    """

    def __init__(
        self,
        location: Location,
        keys: Sequence[str],
        schema: str,
        compact_after: int = 16,
        looked_up_by: Sequence[str] | None = None,
    ):
        self._folder = location
        self._keys = list(keys)
        self._schema = schema
        self._compact_after = compact_after
        self._empty = create_empty_df(location.spark, schema)
        self._buckets = BucketSpec(looked_up_by or keys, self._empty.schema)
        self.columns = self._empty.columns
        self._commits = [
            Commit.from_marker(name) for name in (location / "commits").names()
        ]
        self._written: dict[int, ManagedFolder] = {}

    def exists(self) -> bool:
        return bool(self._commits)

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self._commits)

    def read(
        self, bucket_filter: Column | None = None, superseded: bool = False
    ) -> DataFrame:
        """Return the current rows, optionally limited to the buckets that match ``bucket_filter``.

        With ``superseded``, the result may include rows that were later updated or deleted. For callers that can
        filter those out themselves, this avoids a join, a window ranking and a second scan of the deltas.
        """
        if not self._commits:
            return self._empty
        snapshot, *deltas = self._since_full_copy()
        df = self._load([snapshot], bucket_filter)
        if deltas and superseded:
            df = df.unionByName(self._load(deltas, bucket_filter))
        elif deltas:
            unchanged_df = semi_join_null_safe(
                df, self._load(deltas, bucket_filter), self._keys, how="left_anti"
            )
            df = unchanged_df.unionByName(self._last_changes(deltas, bucket_filter))
        return df.where(~col("_removed")).drop("_commit", "_removed")

    def replace(self, label: str, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all stored rows with the same keys. Keys found only in ``keys`` are deleted."""
        changes_df = df.select(*self.columns, lit(False).alias("_removed"))
        if keys is not None and self._commits:
            tombstones_df = keys.select(*self._keys, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(changes_df, "change" if self._commits else "full", label)
        if len(self._since_full_copy()) > self._compact_after:
            self._compact(label)

    def read_for(
        self, batch: DataFrame, size: int | None = None, superseded: bool = False
    ) -> DataFrame:
        """Return a superset of the stored rows that match ``batch`` on the lookup keys. See ``prefilter_by_keys``."""
        if not self._commits:
            return self._empty
        return prefilter_by_keys(
            self.read(self._buckets.touched_by(batch), superseded),
            batch,
            self._buckets.keys,
            size,
        )

    def newer_rows(
        self,
        versions_df: DataFrame,
        order_by: Sequence[str],
        batch: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key in ``versions_df``, unless the table has an equal or newer version.

        ``batch`` is an optional DataFrame that contains all of the same keys and is cheaper to compute.
        """
        key_aliases = {key: f"_stored_{key}" for key in self._keys}
        stored_df = self.read_for(batch or versions_df).select(
            *self._keys, struct(*order_by).alias("_stored")
        )
        key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
        is_stale = [*key_conditions, struct(*order_by) <= col("_stored")]
        latest_df = latest_per_key(versions_df, self._keys, order_by)
        return latest_df.join(
            stored_df.withColumnsRenamed(key_aliases), is_stale, "left_anti"
        )

    def _since_full_copy(self) -> list[Commit]:
        snapshot_index = max(
            i for i, commit in enumerate(self._commits) if commit.kind == "full"
        )
        snapshot, *deltas = self._commits[snapshot_index:]
        merged_indices = [
            i for i, commit in enumerate(deltas) if commit.kind == "merged"
        ]
        return [snapshot, *deltas[max(merged_indices, default=0) :]]

    def _load(
        self, commits: Sequence[Commit], bucket_filter: Column | None
    ) -> DataFrame:
        reader = self._folder.spark.read.schema(
            f"{self._schema}, _removed boolean, _commit bigint, _bucket int"
        )
        df = reader.parquet(
            *[(self._folder / commit.folder).path for commit in commits]
        )
        return (df if bucket_filter is None else df.where(bucket_filter)).drop(
            "_bucket"
        )

    def _last_changes(
        self, deltas: Sequence[Commit], bucket_filter: Column | None = None
    ) -> DataFrame:
        changes_df = self._load(deltas, bucket_filter)
        if len(deltas) == 1:
            return changes_df
        commit_rank = rank().over(
            Window.partitionBy(*self._keys).orderBy(desc("_commit"))
        )
        return (
            changes_df.withColumn("_age", commit_rank)
            .where(col("_age") == 1)
            .drop("_age")
        )

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        commit_dir = ManagedFolder(self._folder, "rows")
        commit = Commit(len(self._commits), kind, commit_dir.name, label)
        versioned_df = df.withColumn("_commit", lit(commit.number).cast("bigint"))
        self._buckets.lay_out(versioned_df).write.parquet(commit_dir.path)
        (self._folder / "commits" / commit.marker()).write_text()
        self._commits.append(commit)
        self._written[commit.number] = commit_dir

    def _compact(self, label: str) -> None:
        """Merge the deltas, or write a new snapshot.

        The compacted files are retained for in-flight readers. Older files written by this instance are deleted.
        """
        active_commits = self._since_full_copy()
        snapshot_size, *delta_sizes = [
            (self._folder / commit.folder).size() for commit in active_commits
        ]
        if sum(delta_sizes) >= COMPACTION_THRESHOLD * snapshot_size:
            self._commit(self.read().withColumn("_removed", lit(False)), "full", label)
        else:
            self._commit(self._last_changes(active_commits[1:]), "merged", label)
        for number in self._written.keys() - {
            commit.number for commit in (*active_commits, self._commits[-1])
        }:
            self._written.pop(number).remove()
