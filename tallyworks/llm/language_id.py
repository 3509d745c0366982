"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are bit-sliced: each cell is a bitmask of
languages, so the bitwise AND of an n-gram's cells gives all languages that contain it. A text is assigned the language
with the highest hit rate, after correcting for the false positive rate of each filter.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    pmod,
    shiftrightunsigned,
    when,
)

from tallyworks.llm.arrays import GOLDEN_GAMMA, Ragged, struct_array
from tallyworks.llm.columns import (
    chunks,
    pack_row,
    make_text_udf,
    unpack_row,
    to_utf8_bytes,
    with_struct_fields,
)
from tallyworks.llm.steps import workspace
from tallyworks.llm.words import map_code_points, fold_letter, hash_ngrams

UNDETERMINED_LANGUAGE = "und"

# Each filter has 2**21 cells, so a single 64-bit hash provides all three positions for an n-gram.
BLOOM_INDEX_BITS = 21
NUM_BLOOM_HASHES = 3

# During counting, the low bits of an n-gram's hash store its language id. Filters for 512 languages take 128 MiB.
LANGUAGE_BITS = 9
MAX_LANGUAGES = 1 << LANGUAGE_BITS

MAX_PENDING_COUNTS = 1 << 20


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters. Bit ``b`` of ``cells[p, c]`` is cell ``c`` of the filter for language ``8 * p + b``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: Sequence[bytes]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), 8 * len(self.cells)))
        totals = np.zeros(len(texts))
        mask_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
        for grams in _extract_char_ngrams(texts, self.orders):
            probes, row_offsets = _bloom_positions(grams.values), 256 * grams.owners
            totals += grams.lengths
            for plane, cells in enumerate(self.cells):
                masks = np.bitwise_and.reduce([cells.take(probe) for probe in probes])
                mask_counts = np.bincount(
                    row_offsets + masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits[:, 8 * plane : 8 * plane + 8] += mask_counts @ mask_to_bits
        hit_rates = hits[:, : len(self.languages)] / np.maximum(totals, 1)[:, None]
        return np.clip(
            (hit_rates - self.false_positive_rates)
            / np.maximum(1 - self.false_positive_rates, 1e-9),
            0,
            1,
        )

    def predict(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return each text's top language and its score. Ties go to the language with more training documents."""
        scores = self.shares(texts) if self.languages else np.zeros((len(texts), 1))
        best = np.where(
            [bool(text) for text in texts], scores.argmax(axis=1), len(self.languages)
        )
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(best),
            score=scores.max(axis=1),
        )


def train_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (2, 4),
    min_rate: float = 2e-6,
    min_dominance: float = 0.1,
) -> LanguageBloomFilters:
    """Train one Bloom filter per language on rows with non-null ``text`` and ``lang``. Rows are not deduplicated.

    An n-gram of the given ``orders`` is added to a language's filter if its relative frequency in that language is at
    least ``min_rate`` and at least ``min_dominance`` times its relative frequency in any other language. The first
    threshold bounds the filter's load at any corpus size; the second excludes quotations and mislabelled documents.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = docs.where(col("lang").isNotNull() & col("text").isNotNull())
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    languages = tuple(row["lang"] for row in doc_counts)

    with workspace(docs.sparkSession) as ws:
        partial_counts = labelled.select(
            "lang", to_utf8_bytes("text").alias("text")
        ).mapInArrow(
            lambda batches: _count_ngrams(batches, languages, orders),
            "key long, uses long",
        )
        counts = ws.store(
            partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))
        ).select(
            shiftrightunsigned("key", LANGUAGE_BITS).alias("gram"),
            pmod("key", lit(MAX_LANGUAGES)).alias("language"),
            "uses",
        )
        totals = broadcast(counts.groupBy("language").agg(F.sum("uses").alias("total")))
        rate = col("uses") / col("total")
        frequent = counts.join(totals, "language").where(rate >= min_rate)
        with_top_rate = frequent.withColumn(
            "top_rate", F.max(rate).over(Window.partitionBy("gram"))
        )
        selected = with_top_rate.where(rate >= min_dominance * col("top_rate")).select(
            "language", "gram"
        )
        filters = (
            selected.groupBy("language")
            .applyInArrow(_build_bloom_filter, "language long, bits binary")
            .collect()
        )

    cells = np.zeros((-(-len(languages) // 8), 1 << BLOOM_INDEX_BITS), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language_id, packed_bits in filters:
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
        cells[language_id // 8] |= bits << language_id % 8
        fp_rates[language_id] = bits.mean() ** NUM_BLOOM_HASHES
    return LanguageBloomFilters(languages, tuple(orders), cells, fp_rates)


def identify_language(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams that belong to the predicted language.

    Only ``text`` is read, so identical texts get identical results. The result is ``und`` with score 0 if the text is
    null or has no letters, or if ``filters`` has no languages. Existing columns with either name are replaced.
    """
    return with_struct_fields(docs, _predict_language(filters))


def filter_by_language(
    docs: DataFrame,
    filters: LanguageBloomFilters,
    languages: Sequence[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Return the rows, unchanged, identified as one of ``languages`` (default: any) with at least ``min_score``."""
    language = col("found.lang_pred")
    is_allowed = (
        language != UNDETERMINED_LANGUAGE
        if languages is None
        else language.isin(*languages)
    )
    return unpack_row(
        pack_row(docs, found=_predict_language(filters)).where(
            is_allowed & (col("found.score") >= min_score)
        )
    )


def _predict_language(filters: LanguageBloomFilters) -> Column:
    text_with_letters = when(col("text").rlike(r"\p{L}"), col("text"))
    return make_text_udf(filters.predict, "lang_pred string, score double")(
        text_with_letters
    )


def _extract_char_ngrams(
    texts: Sequence[bytes], orders: Sequence[int]
) -> Iterator[Ragged]:
    """Yield hashed character n-grams for each order, after lowercasing and collapsing non-letter runs to one space."""
    code_points = map_code_points(texts, fold_letter)
    keep_mask = code_points.values != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[code_points.bounds[:-1]] = True
    normalized = code_points.where(keep_mask)
    for order in orders:
        hashes, offsets = hash_ngrams(normalized, range(order))
        yield Ragged(hashes >> LANGUAGE_BITS, offsets)


def _bloom_positions(grams: np.ndarray) -> list[np.ndarray]:
    hashes = (grams.view(np.uint64) * GOLDEN_GAMMA).view(np.int64)
    return [
        hashes >> BLOOM_INDEX_BITS * probe & (1 << BLOOM_INDEX_BITS) - 1
        for probe in range(NUM_BLOOM_HASHES)
    ]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: Sequence[str], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts per language within a task, flushing them when they exceed the memory budget."""
    pending = []
    for batch in batches:
        language_ids = (
            pc.index_in(batch["lang"], pa.array(languages, pa.string()))
            .to_numpy()
            .astype(np.uint64)
        )
        for chunk in chunks(batch["text"]):
            for grams in _extract_char_ngrams(batch["text"][chunk].to_pylist(), orders):
                keys = grams.values << LANGUAGE_BITS | np.repeat(
                    language_ids[chunk], grams.lengths
                )
                pending.append(
                    pa.table(
                        list(np.unique(keys.view(np.int64), return_counts=True)),
                        ["key", "uses"],
                    )
                )
            if sum(map(len, pending)) > 2 * MAX_PENDING_COUNTS:
                pending = [_sum_counts(pending)]
                if len(pending[0]) > MAX_PENDING_COUNTS:
                    yield from pending.pop().to_batches()
    if pending:
        yield from _sum_counts(pending).to_batches()


def _sum_counts(counts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(counts)
        .group_by("key", use_threads=False)
        .aggregate([("uses", "sum")])
    )
    return pa.table({"key": sums["key"], "uses": sums["uses_sum"]})


def _build_bloom_filter(grams: pa.Table) -> pa.Table:
    bits = np.zeros(1 << BLOOM_INDEX_BITS, bool)
    bits[np.concatenate(_bloom_positions(grams["gram"].to_numpy()))] = True
    return pa.table(
        {"language": grams["language"][:1], "bits": [np.packbits(bits).tobytes()]}
    )
