"""Parquet files sorted by key hash bucket, so that key lookups can skip the Parquet pages of other buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallyworks.operators.joins import prefilter_by_keys
from tallyworks.sources.storage import Location

NUM_BUCKETS = 1024


class BucketSpec:
    """Hash bucketing of a table by its key columns. Data files get an extra ``_bucket`` column."""

    def __init__(self, keys: Sequence[str], schema: StructType):
        self.keys = list(keys)
        self._schema = schema

    def lay_out(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_bucket", self._bucket()).sortWithinPartitions("_bucket")

    def touched_by(self, batch_df: DataFrame) -> Column:
        """Return a pushdown filter for the batch's buckets, with at most ``NUM_BUCKETS`` IDs for any batch size."""
        bucket_ids = batch_df.agg(collect_set(self._bucket())).first()[0] or [-1]
        return expr(
            f"_bucket IS NULL OR _bucket IN ({', '.join(map(str, bucket_ids))})"
        )

    def _bucket(self) -> Column:
        key_cols = [col(key).cast(self._schema[key].dataType) for key in self.keys]
        return pmod(xxhash64(*key_cols), lit(NUM_BUCKETS)).cast("int")


class BucketedLog:
    """An append-only table that uses bucket pruning to look up the keys of a batch."""

    def __init__(self, location: Location, keys: Sequence[str], schema: str):
        self._folder = location
        self._schema = f"{schema}, _bucket int"
        self._buckets = BucketSpec(keys, StructType.fromDDL(schema))

    def append(self, df: DataFrame) -> None:
        self._buckets.lay_out(df).write.parquet(self._folder.path, mode="append")

    def read(self) -> DataFrame:
        return self._folder.load(self._schema).drop("_bucket")

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key is in ``batch_df``.

        Each key has either all of its rows returned or none. See ``prefilter_by_keys``.
        """
        if not self._folder.exists():
            return self.read()
        pruned_df = self._folder.load(self._schema).where(
            self._buckets.touched_by(batch_df)
        )
        return prefilter_by_keys(
            pruned_df.drop("_bucket"), batch_df, self._buckets.keys
        )
