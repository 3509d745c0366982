"""Similarity self-join that finds all texts within edit distance two, without a cross join.

Each distinct text gets signatures that act as blocking keys: matching texts are guaranteed to share one, while
other texts rarely do. Only texts that share a signature are compared, and the result is still exact.
"""

from functools import reduce
from itertools import combinations
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    pmod,
    sequence,
    substr,
    when,
    xxhash64,
)

from tallyworks.operators.joins import skew_join
from tallyworks.sources.storage import materialize, materialize_with_metrics

MAX_EDITS = 2
LONG_TEXT = 40
PIECES = 8
CROWDED_SIGNATURE = 64
COPIES_PER_CHUNK = 512
ROWS_MADE_PER_TASK = 2_000_000

# For each possible length of the shorter text: every pair of segments, with three shifts unless they are adjacent.
PIECE_SIGNATURES = (MAX_EDITS + 1) * (3 * comb(PIECES, 2) - 2 * (PIECES - 1))


def find_fuzzy_matches(rows: DataFrame) -> DataFrame:
    """Given ``(id, text)`` rows, return ``(id, other_id, distance)`` for each matching pair, with the smaller id first.

    Texts are deduplicated before matching, and the matches are then expanded back to the original rows. The
    expansion is salted, so the pairs for a very frequent text are spread across many tasks.
    """
    rows = materialize(rows.select("id", "text"))
    texts = rows.groupBy("text").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    texts = texts.withColumn("chunks", F.ceil(col("copies") / COPIES_PER_CHUNK))
    texts, metrics = materialize_with_metrics(texts, pairs=F.sum(F.pow("copies", 2)))
    exact_matches = texts.where(col("copies") > 1).select(
        "id", col("id").alias("other_id"), lit(0).alias("distance")
    )
    text_pairs = _match_distinct_texts(texts.select("id", "text")).unionByName(
        exact_matches
    )

    occurrences = skew_join(rows.withColumnRenamed("id", "row"), texts, "text")
    salted_occurrences = occurrences.select(
        col("id").alias("other_id"),
        pmod(F.hash("row"), "chunks").alias("chunk"),
        col("row").alias("other_row"),
    )
    pairs_with_chunks = skew_join(
        text_pairs, texts.select(col("id").alias("other_id"), "chunks"), "other_id"
    )
    return (
        skew_join(occurrences.select("id", "row"), pairs_with_chunks, "id")
        .withColumn("chunk", explode(sequence(lit(0), col("chunks") - 1)))
        .repartition(
            _estimate_partition_count(rows, metrics["pairs"]), "other_id", "chunk"
        )
        .join(salted_occurrences, ["other_id", "chunk"])
        .where((col("distance") > 0) | (col("row") < col("other_row")))
        .select(
            least("row", "other_row").alias("id"),
            greatest("row", "other_row").alias("other_id"),
            "distance",
        )
    )


def _estimate_partition_count(rows: DataFrame, num_output_rows: float | None) -> int:
    """Return a partition count for a high fan-out step, which Spark would otherwise size by its input alone."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil((num_output_rows or 0) / ROWS_MADE_PER_TASK),
    )


def _signature_count(length: Column) -> Column:
    """Return the number of signatures generated for a text of the given length."""
    deletion_count = when(
        length <= LONG_TEXT + MAX_EDITS, length * (length + 1) / 2 + 1
    ).otherwise(0)
    return deletion_count + when(length > LONG_TEXT, PIECE_SIGNATURES).otherwise(0)


def _prevent_broadcast(signatures: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark's size estimate ignores that each text explodes into hundreds of signatures."""
    return signatures.hint("merge")


def _match_distinct_texts(texts: DataFrame) -> DataFrame:
    signatures = _prevent_broadcast(_generate_signatures(texts))
    matches = (
        signatures.alias("one")
        .join(signatures.alias("other"), "signature")
        .where(col("one.id") < col("other.id"))
    )
    candidates = matches.select("one.id", col("other.id").alias("other_id")).distinct()
    text_pairs = skew_join(
        skew_join(candidates, texts, "id"),
        texts.toDF("other_id", "other_text"),
        "other_id",
    )
    distance = levenshtein("text", "other_text", MAX_EDITS)
    return text_pairs.select("id", "other_id", distance.alias("distance")).where(
        col("distance") >= 0
    )


def _generate_signatures(texts: DataFrame) -> DataFrame:
    """Generate ``(id, signature)`` rows for texts of any length.

    Shared boilerplate in long texts turns some signatures into hot keys. Texts with the same signature differ only
    in the segments it omits, so those segments are reprocessed as a shorter text, with that signature as ``context``.
    """
    parts = []
    pending = texts.withColumn("context", lit(0).cast("bigint"))
    while True:
        length = F.length("text").cast("bigint")
        num_signatures, num_long_texts = pending.agg(
            F.sum(_signature_count(length)), count_if(length > LONG_TEXT)
        ).first()
        repartitioned = pending.repartition(
            _estimate_partition_count(pending, num_signatures), "id"
        )
        parts.append(_deletion_signatures(repartitioned))
        if not num_long_texts:
            return reduce(DataFrame.unionByName, parts)
        signatures = _prevent_broadcast(_segment_signatures(repartitioned))
        stats = signatures.groupBy("signature").agg(
            count("*").alias("texts"), bool_or("own_cut").alias("is_cut")
        )
        shared = materialize(
            skew_join(
                signatures, stats.where((col("texts") > 1) & col("is_cut")), "signature"
            )
        )
        is_hot_key = col("texts") > CROWDED_SIGNATURE
        parts.append(shared.where(~is_hot_key).select("id", "signature"))
        pending = shared.where(is_hot_key).select(
            "id", col("left_out").alias("text"), col("signature").alias("context")
        )


def _substring_between(start: Column, end: Column) -> Column:
    """Return the substring of ``text`` from the zero-based offset ``start`` up to, but excluding, ``end``."""
    return substr("text", start + 1, end - start)


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash the deletion neighbourhood of each short text: every variant with up to two characters deleted.

    Texts that share a variant are at most four edits apart, so a common word such as "Ltd" does not
    inflate the number of candidate pairs.
    """
    first = col("first")
    second = col("second")
    length = F.length("text")
    remainder = concat(
        left("text", first),
        _substring_between(first + 1, second),
        substr("text", second + 2),
    )
    # Offsets past the end delete nothing, which covers single deletions and the original text.
    return (
        texts.where(length <= LONG_TEXT + MAX_EDITS)
        .withColumn("first", explode(sequence(lit(0), length)))
        .withColumn("second", explode(sequence(first + 1, greatest(length, first + 1))))
        .select("id", xxhash64("context", remainder).alias("signature"))
    )


def _segment_signatures(texts: DataFrame) -> DataFrame:
    """Generate a fixed number of signatures for each long text, whose deletion neighbourhood would be too large.

    If the shorter of two matching texts is split into segments, the edits affect at most two of them. The prefix
    before those segments and the suffix after them are identical in both texts, and the part between them is shifted
    by at most one position. ``own_cut`` flags the signatures that treat the text as the shorter of the pair.
    """
    length = F.length("text")
    shorter_length = col("shorter")
    shift = col("moved")

    def segment_offset(segment: Column) -> Column:
        return floor(shorter_length * segment / PIECES).cast("int")

    first = col("edited")[0]
    second = col("edited")[1]
    first_start = segment_offset(first)
    first_end = segment_offset(first + 1) + shift
    second_start = segment_offset(second) + shift
    second_end = segment_offset(second + 1) + length - shorter_length
    unedited_parts = (
        left("text", first_start),
        _substring_between(first_end, second_start),
        _substring_between(second_end, length),
    )
    return (
        texts.where(length > LONG_TEXT)
        .withColumn("shorter", explode(sequence(length - MAX_EDITS, length)))
        .withColumn(
            "edited",
            explode(lit([list(pair) for pair in combinations(range(PIECES), 2)])),
        )
        .withColumn("moved", explode(lit([-1, 0, 1])))
        .where((shift == 0) | (second > first + 1))
        .select(
            "id",
            xxhash64("context", "shorter", "edited", *unedited_parts).alias(
                "signature"
            ),
            concat(
                _substring_between(first_start, first_end),
                _substring_between(second_start, second_end),
            ).alias("left_out"),
            ((shorter_length == length) & (shift == 0)).alias("own_cut"),
        )
    )
