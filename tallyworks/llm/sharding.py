"""Sharding by proportional stratified interleaving, using only built-in DataFrame functions.

Rows within each source are ordered by a seeded hash and assigned evenly spaced fractional ranks in [0, 1). After
sorting by fractional rank, every contiguous range has the same source mix as the full corpus, so shards are simply
consecutive ranges. Both rankings are computed block by block on keys only. The full rows are shuffled once, to join
them to their shard assignments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType, StructType

from tallyworks.llm.columns import fingerprint, pack_row, unpack_row
from tallyworks.llm.steps import with_running_total, hash_to_unit_interval, workspace
from tallyworks.sources.storage import materialize

# Copies of a row are salted (the ``lane`` column) in groups of this size, so heavily duplicated rows spread over tasks.
COPIES_PER_SALT = 256

LOSSLESS_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def interleave_shards(
    docs: DataFrame, shards: int = 24, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive zero-based position within that shard.

    Shard row counts differ by at most one, and each shard approximately preserves the distribution of ``stratum_col``.
    Null is treated as its own stratum, and rows with null or empty text or a null id are assigned normally. Duplicate
    rows are preserved and shuffled independently. The result depends on the data and the seed, not on input order or
    partitioning. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    packed_df = pack_row(
        docs,
        stratum=struct(col(stratum_col).alias("value")),
        identity=xxhash64("doc_id", "text"),
    )
    packed_df = packed_df.withColumn("key", _row_fingerprint(docs.schema))
    assignments_df = _assign_shard_slots(
        packed_df.groupBy("key", "stratum", "identity").agg(count("*").alias("copies")),
        shards,
        seed,
    )

    # The join for salt 0 reuses the existing partitioning by key; only rows with additional salts are shuffled again.
    distinct_df = packed_df.groupBy("key").agg(
        F.first("row").alias("row"), count("*").alias("copies")
    )
    first_salt_df = distinct_df.join(assignments_df.where("lane = 0"), "key")
    extra_salts_df = distinct_df.where(col("copies") > COPIES_PER_SALT).withColumn(
        "lane", _explode_salts(first=1)
    )
    assigned_df = first_salt_df.unionByName(
        extra_salts_df.join(assignments_df.where("lane > 0"), ["key", "lane"])
    )
    return unpack_row(
        assigned_df.where("copies > 0"), shard=col("shard"), slot=col("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Reading files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _assign_shard_slots(key_counts_df: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every copy of each ``key``."""
    salted_df = key_counts_df.withColumn("lane", _explode_salts(first=0)).repartition(
        "key", "lane"
    )
    first_copy = col("lane") * COPIES_PER_SALT
    copies_df = salted_df.withColumn(
        "copy",
        explode(
            sequence(first_copy, least(col("copies"), first_copy + COPIES_PER_SALT) - 1)
        ),
    )
    sort_hash = xxhash64(lit(seed), "identity", "copy")
    # Give each stratum its own pseudorandom offset; otherwise all single-row strata would cluster at the midpoint.
    stratum_offset = hash_to_unit_interval(xxhash64(lit(seed), "stratum"))

    with workspace(key_counts_df.sparkSession) as ws:
        hashed_df = ws.store(
            copies_df.select("key", "lane", "stratum", sort_hash.alias("draw"))
        )
        stratum_ranks_df = with_running_total(
            hashed_df,
            ["stratum"],
            hash_to_unit_interval(col("draw")),
            ["draw", "key", "lane"],
            lit(1),
        )
        fractional_rank = (col("before") + stratum_offset) / col("total")
        fractional_ranks_df = ws.store(
            stratum_ranks_df.select("key", "lane", fractional_rank.alias("fraction"))
        )
        global_ranks_df = with_running_total(
            fractional_ranks_df,
            [],
            col("fraction"),
            ["fraction", "key", "lane"],
            lit(1),
        )
        sharded_df = global_ranks_df.withColumn(
            "shard", expr(f"before * {shards:d} div total")
        )
        slot = col("before") - expr(f"(shard * total + {shards - 1:d}) div {shards:d}")
        return materialize(
            sharded_df.select(
                "key", "lane", col("shard").cast("int"), slot.alias("slot")
            )
        )


def _explode_salts(first: int) -> Column:
    return explode(
        sequence(lit(first).cast("long"), expr(f"(copies - 1) div {COPIES_PER_SALT}"))
    )


def _row_fingerprint(schema: StructType) -> Column:
    """Return a fingerprint that matches only for rows that are equal in every column."""
    field_cols = []
    for i, field in enumerate(schema.fields):
        value = col("row")[field.name]
        is_string_or_binary = isinstance(field.dataType, (StringType, BinaryType))
        field_cols.append(
            (sha2(value, 256) if is_string_or_binary else value).alias(str(i))
        )
    return fingerprint(to_json(struct(*field_cols), LOSSLESS_TIMESTAMP_OPTIONS))
