"""Find the hash keys of each text that occur more than once in the corpus.

Most keys are unique, so one Spark row per key would be wasteful. Instead, keys are hashed into buckets (the ``lane``
column) and shuffled as packed arrays. When a key repeats within a batch, only one record goes to the key's bucket. The
rest are already known to be duplicates and are salted by text id, so even a key found in a third of all texts does not
cause skew.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.llm.arrays import is_run_start, find_run_offsets, splitmix64
from tallyworks.llm.columns import FINGERPRINT_BYTES, chunks, fingerprint, to_utf8_bytes
from tallyworks.llm.steps import get_bucket_count

# Keys are sorted in batches covering this many bytes of text, both before and after the shuffle.
TEXT_BATCH_BYTES = 8 << 20

TEXT_ID_DTYPE = f"V{FINGERPRINT_BYTES}"
PACKED_COLUMNS = ("text_ids", "runs", "keys", "details", "recurs")

KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_duplicate_keys(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    detail_cols: Sequence[str],
    text_bytes: int,
) -> DataFrame:
    """Return the distinct ``(key, text_id, *detail_cols)`` records that share their key with a different record.

    ``extract_keys`` takes a list of texts and returns each record's text index, key and row of 32-bit detail values.
    Identical texts share a ``text_id`` and count once. ``text_bytes``, the total text size, sets the number of buckets.
    """
    num_buckets = get_bucket_count(docs.sparkSession, text_bytes // TEXT_BATCH_BYTES)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], TEXT_BATCH_BYTES):
                yield from _pack_into_buckets(batch[chunk], extract_keys, num_buckets)

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        return _find_duplicates_in_bucket(bucket, detail_cols)

    texts_df = docs.select(
        fingerprint("text").alias("text_id"), to_utf8_bytes("text").alias("text")
    )
    packed_df = texts_df.mapInArrow(
        pack_batches,
        ", ".join(["lane long", *[f"{name} binary" for name in PACKED_COLUMNS]]),
    )
    output_schema = ", ".join(
        ["key long", "text_id binary", *[f"{name} int" for name in detail_cols]]
    )
    return packed_df.groupBy("lane").applyInArrow(find_duplicates, output_schema)


def _pack_into_buckets(
    batch: pa.RecordBatch, extract_keys: KeyExtractor, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    text_ids, first_idx = np.unique(
        _concat_binary_column(batch["text_id"], TEXT_ID_DTYPE), return_index=True
    )
    texts = batch["text"].take(first_idx)
    chunk_results = []
    for chunk in chunks(texts):
        text_idx, keys, details = extract_keys(texts[chunk].to_pylist())
        chunk_results.append((text_idx + chunk.start, keys, details.astype(np.int32)))
    text_idx, keys, details = map(np.concatenate, zip(*chunk_results))
    if not len(keys):
        return

    key_order = np.argsort(keys)
    repeat_positions = np.flatnonzero(~is_run_start(keys[key_order]))
    is_duplicate = np.zeros(len(keys), bool)
    salted_keys = keys.copy()
    repeat_idx = key_order[repeat_positions]
    is_duplicate[repeat_idx] = is_duplicate[key_order[repeat_positions - 1]] = True
    salted_keys[repeat_idx] += np.ndarray(
        len(text_ids), "<u8", text_ids, strides=text_ids.strides
    )[text_idx[repeat_idx]]
    bucket_ids = (splitmix64(salted_keys) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )

    bucket_order = np.argsort(bucket_ids, kind="stable")
    rows = []
    for members in np.split(
        bucket_order, find_run_offsets(bucket_ids[bucket_order])[1:-1]
    ):
        run_offsets = find_run_offsets(text_idx[members])
        run_text_ids = text_ids[text_idx[members[run_offsets[:-1]]]]
        run_lengths = np.diff(run_offsets).astype(np.int32)
        columns = (
            run_text_ids,
            run_lengths,
            keys[members],
            details.take(members, axis=0),
            is_duplicate[members],
        )
        rows.append(
            {
                "lane": int(bucket_ids[members[0]]),
                **dict(zip(PACKED_COLUMNS, map(np.ndarray.tobytes, columns))),
            }
        )
    yield pa.RecordBatch.from_pylist(rows)


def _find_duplicates_in_bucket(
    bucket: pa.Table, detail_cols: Sequence[str]
) -> pa.Table:
    text_ids, text_idx = np.unique(
        _concat_binary_column(bucket["text_ids"], TEXT_ID_DTYPE), return_inverse=True
    )
    text_idx = np.repeat(text_idx, _concat_binary_column(bucket["runs"], np.int32))
    keys = _concat_binary_column(bucket["keys"], np.int64)
    details = _concat_binary_column(bucket["details"], np.int32).reshape(
        -1, len(detail_cols)
    )

    key_order = np.argsort(keys)
    is_key_start = is_run_start(keys[key_order])
    repeat_positions = np.flatnonzero(~is_key_start)
    current = key_order[repeat_positions]
    previous = key_order[repeat_positions - 1]
    is_duplicate = _concat_binary_column(bucket["recurs"], bool)[key_order]
    is_duplicate[repeat_positions] |= (text_idx[current] != text_idx[previous]) | (
        details[current] != details[previous]
    ).any(axis=1)
    duplicate_idx = key_order[
        np.logical_or.reduceat(is_duplicate, np.flatnonzero(is_key_start))[
            np.cumsum(is_key_start) - 1
        ]
    ]

    columns = {
        "key": keys[duplicate_idx],
        "text_id": pa.array(text_ids.tolist(), pa.binary()).take(
            text_idx[duplicate_idx]
        ),
    }
    records = pa.table(columns | dict(zip(detail_cols, details[duplicate_idx].T)))
    return records.group_by(records.column_names, use_threads=False).aggregate([])


def _concat_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
