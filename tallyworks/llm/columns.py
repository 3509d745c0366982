"""Column expressions for documents, and helpers for applying NumPy code to a text column."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.types import DataType

from tallyworks.llm.arrays import slice_by_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are passed to NumPy in chunks small enough for the intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# At this hash length, the probability of any collision among 100 billion texts is below 1e-7.
FINGERPRINT_BYTES = 12


def word_count(text: Column | str) -> Column:
    """Count the tokens separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def fingerprint(text: Column | str) -> Column:
    """Return the SHA-256 hash of a text, truncated to ``FINGERPRINT_BYTES`` bytes."""
    return unhex(substring(sha2(to_utf8_bytes(text), 256), 1, 2 * FINGERPRINT_BYTES))


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the deterministic 25% holdout set. False for a null id."""
    return (crc32(col(id_col).cast("string")) % 4).eqNullSafe(2)


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split an array of texts into slices of about ``max_bytes`` each, never splitting a text."""
    # Freeing a block this large makes the C allocator reuse memory for per-chunk arrays instead of mapping new pages.
    np.empty(16 << 20, np.uint8)
    return slice_by_size(pc.binary_length(texts).to_numpy() + 16, max_bytes)


def make_text_udf(
    batch_fn: Callable[[list[bytes]], pa.Array],
    return_type: DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``batch_fn``, which returns one value per input text, in an Arrow UDF. Nulls are treated as empty.

    Spark broadcasts everything ``batch_fn`` captures, such as a model, so captured objects must be bounded in size.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[chunk].to_pylist()) for chunk in chunks(texts, chunk_bytes)]
        )

    # Marked nondeterministic only so the optimizer does not inline the UDF into a downstream filter and run it twice.
    udf = arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return lambda text: udf(to_utf8_bytes(text))


def pack_row(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct so that ``temp_cols`` can be added without name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in temp_cols.items()]
    )


def unpack_row(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Reverse ``pack_row`` and append ``new_cols``, replacing existing columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    original_cols = [col("row")[name].alias(name) for name in names]
    return rows.select(
        *original_cols, *[value.alias(name) for name, value in new_cols.items()]
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing existing columns of the same name."""
    packed = pack_row(rows, found=struct)
    return unpack_row(
        packed,
        **{name: col("found")[name] for name in packed.schema["found"].dataType.names}
    )
