"""Exact substring deduplication using distributed suffix arrays.

Only suffixes that share their first ``length`` bytes need to be compared, and those have the same minimizer. Suffixes
are therefore bucketed by minimizer. Each bucket is sorted with the difference-cover algorithm, and the prefixes of
adjacent suffixes are compared. Hashes are used only for partitioning; duplicates are confirmed by comparing bytes.

- A segment with a unique minimizer cannot be a duplicate, so its bytes are never shuffled.
- Identical segments have identical suffixes, so only the earliest is sorted. This also runs before the shuffle.
- Segments with a hot minimizer that would overflow a bucket are re-split by longer minimizers, up to the full window.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    when,
)

from tallyworks.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    struct_array,
)
from tallyworks.llm.columns import (
    chunks,
    fingerprint,
    pack_row,
    unpack_row,
    to_utf8_bytes,
)
from tallyworks.llm.minimizers import MAX_WINDOW_BYTES, split_by_minimizer
from tallyworks.llm.recurring import find_duplicate_keys
from tallyworks.llm.steps import Workspace, get_bucket_count, workspace
from tallyworks.llm.suffix_array import min_position_by_prefix, build_suffix_array
from tallyworks.operators.joins import MAX_BROADCAST_KEYS, skew_join
from tallyworks.sources.storage import materialize

BUCKET_BYTES = 1 << 18
MAX_PENDING_BYTES = 1 << 23
TASK_BYTES = 1 << 25

# ``first_id`` (the minimum id of the documents with this text), ``text_id`` and ``start`` define a total order over the
# bytes of the corpus. A segment with null ``data`` is a known duplicate of an earlier one.
SEGMENT_SCHEMA = (
    "key long, first_id long, text_id binary, start int, size int, data binary"
)
SPAN_SCHEMA = "text_id binary, start int, size int"
CORPUS_ORDER = [
    ("first_id", "ascending"),
    ("text_id", "ascending"),
    ("start", "ascending"),
]


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte window that also occurs earlier in the corpus.

    Adds ``spans``, the maximal removed ranges as UTF-8 byte offsets into ``text`` (``start``, exclusive ``end``), and
    ``kept``, the remaining bytes. Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Matches may
    overlap and may split a multi-byte character, but never cross document boundaries.

    Null text is treated as empty, and null ids sort last. Different texts with the same id are ordered by fingerprint;
    rows with the same id and text count as one document and get the same result. Existing ``spans`` and ``kept``
    columns are overwritten.
    """
    if not 1 <= length <= MAX_WINDOW_BYTES:
        raise ValueError(f"length must be from 1 to {MAX_WINDOW_BYTES}")
    rows = pack_row(
        docs, doc_id=col("doc_id").cast("long"), text_id=fingerprint("text")
    )
    gram_sizes = sorted({-(-length * eighths // 8) for eighths in (3, 7, 8)})

    with workspace(docs.sparkSession) as ws:
        eligible_rows = rows.withColumn("size", octet_length("row.text")).where(
            col("size") >= length
        )
        text_stats = eligible_rows.groupBy("text_id").agg(
            F.min("doc_id").alias("first_id"), F.sum("size").alias("bytes")
        )
        distinct_texts, metrics = ws.measure(text_stats, bytes=F.sum("bytes"))
        distinct_texts = distinct_texts.drop("bytes")

        candidates = find_duplicate_keys(
            docs,
            partial(_extract_segment_keys, length, gram_sizes[0]),
            ["start", "size"],
            metrics["bytes"],
        )
        splits = candidates.groupBy("text_id").agg(
            collect_list(struct("key", "start", "size")).alias("cuts")
        )
        splits = ws.store(distinct_texts.join(splits, "text_id"))
        doc_texts = eligible_rows.select(
            struct("doc_id", "text_id").alias("owner"),
            to_utf8_bytes("row.text").alias("text"),
        )
        join_key = struct(col("first_id").alias("doc_id"), "text_id")
        texts_to_split = skew_join(
            doc_texts, splits.withColumn("owner", join_key), "owner"
        ).drop("owner")
        segments = texts_to_split.mapInArrow(
            partial(_segment_in_chunks, _split_texts, "text"), SEGMENT_SCHEMA
        )

        spans = _find_duplicate_spans(
            ws, segments, length, gram_sizes[1:], bucket_bytes
        )
        spans = spans.groupBy("text_id").agg(
            collect_list(struct("start", "size")).alias("spans")
        )
        spans_by_text = materialize(distinct_texts.join(spans, "text_id", "left"))

    full_span = array(
        struct(lit(0).alias("start"), octet_length("row.text").alias("size"))
    )
    is_duplicate_doc = col("first_id").isNotNull() & ~col("first_id").eqNullSafe(
        col("doc_id")
    )
    removed_spans = when(is_duplicate_doc, full_span).otherwise(
        coalesce("spans", array())
    )
    result = skew_join(rows, spans_by_text, "text_id", "left").withColumn(
        "cut", _remove_spans(to_utf8_bytes("row.text"), removed_spans)
    )
    return unpack_row(result, spans=col("cut.spans"), kept=col("cut.kept"))


def _find_duplicate_spans(
    ws: Workspace,
    segments: DataFrame,
    length: int,
    gram_sizes: list[int],
    bucket_bytes: int,
) -> DataFrame:
    """Return spans covering the duplicate windows in ``segments``, re-splitting hot keys by each of ``gram_sizes``."""
    spark = segments.sparkSession
    data_size = octet_length("data")
    segments, metrics = ws.measure(segments, bytes=F.sum(data_size))
    unskewed_dfs, total_bytes = [], metrics["bytes"]
    for gram in gram_sizes:
        bytes_per_key = segments.groupBy("key").agg(F.sum(data_size).alias("bytes"))
        hot_keys, metrics = ws.measure(
            bytes_per_key.where(col("bytes") > bucket_bytes).select("key"),
            keys=count("*"),
        )
        if not metrics["keys"]:
            break
        hot_keys = (
            broadcast(hot_keys) if metrics["keys"] <= MAX_BROADCAST_KEYS else hot_keys
        )
        unskewed_dfs.append(skew_join(segments, hot_keys, "key", "left_anti"))
        resplit = partial(
            _segment_in_chunks, partial(_resplit_segments, length, gram), "data"
        )
        segments = skew_join(segments, hot_keys, "key", "left_semi").mapInArrow(
            resplit, SEGMENT_SCHEMA
        )
        segments, metrics = ws.measure(segments, bytes=F.sum(data_size))
        total_bytes += metrics["bytes"]
    segments = reduce(DataFrame.unionByName, unskewed_dfs, segments)

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return _find_duplicate_spans_in_bucket(bucket, length)

    bucket_id = pmod("key", lit(get_bucket_count(spark, total_bytes // bucket_bytes)))
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), total_bytes // TASK_BYTES
    )
    bucketed = (
        segments.where(col("key").isNotNull())
        .withColumn("bucket", bucket_id)
        .repartition(num_partitions, "bucket")
    )
    spans = bucketed.groupBy("bucket").applyInArrow(process_bucket, SPAN_SCHEMA)
    return spans.unionByName(segments.where(col("key").isNull()).select(*spans.columns))


def _extract_segment_keys(
    length: int, gram: int, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one record per segment.

    A segment that may repeat within itself gets a second, zero-size record so that its key counts as a duplicate.
    """
    segments = split_by_minimizer(texts, length, gram)
    segment_indices = np.repeat(np.arange(len(segments.keys)), 1 + segments.periodic)
    spans = np.column_stack(
        [
            segments.starts[segment_indices],
            segments.sizes[segment_indices] * is_run_start(segment_indices),
        ]
    )
    return segments.owners[segment_indices], segments.keys[segment_indices], spans


def _segment_in_chunks(
    cut: Callable[[pa.RecordBatch], pa.Table],
    column: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split rows into segments with ``cut`` and deduplicate them within buffers of about ``MAX_PENDING_BYTES``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        for chunk in chunks(batch[column]):
            pending.append(cut(batch[chunk]))
            pending_bytes += pending[-1].nbytes
            if pending_bytes > MAX_PENDING_BYTES:
                yield from pa.concat_tables(
                    _deduplicate_segments(pa.concat_tables(pending))
                ).to_batches()
                pending, pending_bytes = [], 0
    if pending:
        yield from pa.concat_tables(
            _deduplicate_segments(pa.concat_tables(pending))
        ).to_batches()


def _split_texts(rows: pa.RecordBatch) -> pa.Table:
    keys, starts, sizes = (
        column.to_numpy() for column in rows["cuts"].flatten().flatten()
    )
    row_indices = np.repeat(
        np.arange(len(rows)), rows["cuts"].value_lengths().to_numpy()
    )
    return _build_segment_table(
        rows, rows["text"].to_pylist(), row_indices, keys, starts, sizes, 0
    ).filter(sizes > 0)


def _resplit_segments(length: int, gram: int, rows: pa.RecordBatch) -> pa.Table:
    texts = rows["data"].to_pylist()
    row_indices, starts, sizes, keys, _ = split_by_minimizer(texts, length, gram)
    return _build_segment_table(
        rows,
        texts,
        row_indices,
        keys.view(np.int64),
        starts,
        sizes,
        rows["start"].to_numpy()[row_indices],
    )


def _build_segment_table(
    rows: pa.RecordBatch,
    texts: list[bytes],
    row_indices: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    offsets: np.ndarray | int,
) -> pa.Table:
    spans = zip(row_indices.tolist(), starts.tolist(), (starts + sizes).tolist())
    columns = {
        "key": keys,
        "first_id": rows["first_id"].take(row_indices),
        "text_id": rows["text_id"].take(row_indices),
        "start": (starts + offsets).astype(np.int32),
        "size": sizes.astype(np.int32),
        "data": pa.array(
            [texts[row][start:end] for row, start, end in spans], pa.binary()
        ),
    }
    return pa.table(columns)


def _deduplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the first occurrence of each segment, and the merged spans of its duplicates with null key and data."""
    segments = segments.sort_by(CORPUS_ORDER).combine_chunks()
    _, first_indices, group_ids = np.unique(
        _dictionary_encode(segments["data"]), return_index=True, return_inverse=True
    )
    positions = _compute_corpus_positions(segments)
    is_duplicate = positions > positions[first_indices][group_ids]
    starts, ends = _merge_spans(
        positions[is_duplicate], segments["size"].to_numpy()[is_duplicate]
    )
    spans = segments.select(["first_id", "text_id", "start"]).take(
        np.searchsorted(positions, starts)
    )
    spans = spans.add_column(0, "key", pa.nulls(len(spans), pa.int64()))
    spans = spans.append_column("size", pa.array(ends - starts, pa.int32()))
    return segments.take(first_indices), spans.append_column(
        "data", pa.nulls(len(spans), pa.binary())
    )


def _merge_spans(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their starts and ends."""
    starts, ends = np.sort(starts), np.sort(starts + sizes)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _dictionary_encode(column: pa.ChunkedArray) -> np.ndarray:
    """Return the dictionary index of each value, assigned in order of first appearance."""
    return (
        pc.dictionary_encode(column.combine_chunks())
        .indices.to_numpy()
        .astype(np.int64)
    )


def _compute_corpus_positions(segments: pa.Table) -> np.ndarray:
    """Pack each segment's text index and byte offset into a sortable integer. The input must be in corpus order."""
    return _dictionary_encode(segments["text_id"]) << 32 | segments["start"].to_numpy()


def _find_duplicate_spans_in_bucket(bucket: pa.Table, length: int) -> pa.Table:
    """Return spans covering the windows in a bucket that also occur earlier in the corpus."""
    segments, duplicate_spans = _deduplicate_segments(bucket)
    sizes = segments["size"].to_numpy()
    packed = Ragged(
        np.frombuffer(b"\0".join([*segments["data"].to_pylist(), b""]), np.uint8),
        lengths_to_offsets(sizes + 1),
    )
    # Terminate each segment with a unique sentinel so that matches cannot cross segment boundaries.
    symbols = packed.values + np.int64(1)
    symbols[packed.bounds[1:] - 1] = 257 + np.arange(len(sizes))
    positions = np.full(len(symbols), -1)
    positions[concat_ranges(packed.bounds[:-1], sizes - length + 1)] = concat_ranges(
        _compute_corpus_positions(segments), sizes - length + 1
    )

    suffixes = build_suffix_array(symbols)
    suffixes = suffixes.compress(positions[suffixes] >= 0)
    is_duplicate = np.zeros(len(symbols), bool)
    is_duplicate[suffixes] = positions[suffixes] > min_position_by_prefix(
        packed.values, suffixes, positions[suffixes], length
    )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    spans = {
        "text_id": segments["text_id"].take(
            np.searchsorted(packed.bounds, run_starts, side="right") - 1
        ),
        "start": positions[run_starts].astype(np.int32),
        "size": (run_ends - run_starts + length - 1).astype(np.int32),
    }
    return pa.concat_tables([pa.table(spans), duplicate_spans.select(list(spans))])


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove spans from a text and return a struct of the merged ``spans`` and the remaining bytes, ``kept``."""

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        starts, sizes = (column.to_numpy() for column in spans.flatten().flatten())
        starts = (
            np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy()) << 32
            | starts
        )
        starts, ends = _merge_spans(starts, sizes)
        bounds = np.searchsorted(starts, np.arange(len(texts) + 1) << 32).astype(
            np.int32
        )
        starts = starts.astype(np.int32)
        ends = ends.astype(np.int32)

        kept_texts = texts.to_pylist()
        for row in np.flatnonzero(np.diff(bounds)).tolist():
            row_slice = slice(bounds[row], bounds[row + 1])
            kept_ranges = zip(
                [0, *ends[row_slice].tolist()], [*starts[row_slice].tolist(), None]
            )
            kept_texts[row] = b"".join(
                [kept_texts[row][start:end] for start, end in kept_ranges]
            )
        merged_spans = pa.ListArray.from_arrays(
            bounds, struct_array(start=starts, end=ends)
        )
        return struct_array(spans=merged_spans, kept=pa.array(kept_texts, pa.binary()))

    return arrow_udf(
        remove_spans_batch, "spans array<struct<start: int, end: int>>, kept binary"
    )(text, spans)
