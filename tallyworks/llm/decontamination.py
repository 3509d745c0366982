"""Benchmark decontamination: retrieve candidate test items for each passage with BM25, then verify n-gram overlap.

Items are indexed in segments of at most ``PASSAGE_STRIDE`` words. Passages are sliding windows of twice that length,
starting every ``PASSAGE_STRIDE`` words, so any quoted segment is fully contained in one passage. BM25 ignores word
order, so the word n-gram check is what distinguishes a quotation from a text on the same topic. Matching ignores case
and punctuation.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    ceil,
    concat,
    explode,
    floor,
    lit,
    log1p,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    xxhash64,
)

from tallyworks.llm.arrays import (
    KeyIndex,
    Ragged,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    splitmix64,
    struct_array,
)
from tallyworks.llm.bm25 import Bm25Index
from tallyworks.llm.columns import WORD_PATTERN, pack_row, make_text_udf, unpack_row
from tallyworks.llm.steps import Workspace, workspace
from tallyworks.llm.words import hash_ngrams, hash_normalized_words
from tallyworks.sources.storage import materialize

PASSAGE_STRIDE = 64

# An index of this many words takes about 150 MB. Larger benchmarks are partitioned, with one corpus scan per partition.
MAX_INDEX_WORDS = 2_000_000


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding that a text is contaminated by a benchmark item.

    At least one passage must reach ``min_score`` times the BM25 self-score of one of the item's segments. The text must
    also contain at least a ``min_overlap`` fraction of the distinct word n-grams of the question, or of the question
    and answer combined. With ``require_answer``, the question and the answer must each meet that threshold. A question
    or answer shorter than ``ngram`` words counts as a single n-gram. Items with fewer than ``min_words`` words never
    match, because a match would be indistinguishable from chance.
    """

    min_score: float = 0.5
    ngram: int = 3
    min_overlap: float = 0.5
    require_answer: bool = False
    min_words: int = 5


def split_into_completions(
    items: DataFrame, answer_fraction: float = 0.25
) -> DataFrame:
    """Split each item's ``text`` into a ``question`` and an ``answer``, the last ``answer_fraction`` of its words."""
    tokenized = items.select(
        "item_id", regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
    )
    num_words = array_size("words")
    question_length = num_words - floor(num_words * answer_fraction).cast("int")
    return tokenized.select(
        "item_id",
        array_join(F.slice("words", 1, question_length), " ").alias("question"),
        array_join(F.slice("words", question_length + 1, num_words), " ").alias(
            "answer"
        ),
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    max_index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Add ``leaks``: the ``item_id``, best ``score``, ``question_overlap`` and ``answer_overlap`` of each matched item.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. A question or answer that is null or has no
    words is not required to match, and its overlap is null. Duplicate items count once, and items with a null id are
    matched like any other. Each row of ``docs`` is evaluated independently on its full ``text``; null or empty texts
    have no matches. An existing ``leaks`` column is replaced.
    """
    return unpack_row(
        _with_contamination(docs, items, rule, max_index_words),
        leaks=sort_array("leaks"),
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    max_index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, unchanged. Does not shuffle the corpus."""
    return unpack_row(
        _with_contamination(docs, items, rule, max_index_words).where(
            size("leaks") == 0
        )
    )


def _with_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule, max_index_words: int
) -> DataFrame:
    id_type = items.schema["item_id"].dataType.simpleString()
    leaks_schema = f"array<struct<item_id: {id_type}, score: double, question_overlap: double, answer_overlap: double>>"
    packed = pack_row(docs, leaks=array().cast(leaks_schema))
    with workspace(docs.sparkSession) as ws:
        for partition_id, index in enumerate(
            _build_partitioned_indexes(ws, items, rule, max_index_words)
        ):
            packed = materialize(packed) if partition_id else packed
            packed = packed.withColumn(
                "leaks",
                concat(
                    "leaks",
                    make_text_udf(index.leaks, leaks_schema, 1 << 20)("row.text"),
                ),
            )
    return packed


def _build_partitioned_indexes(
    ws: Workspace, items: DataFrame, rule: ContaminationRule, max_words: int
) -> Iterator["ItemIndex"]:
    """Yield indexes of up to roughly ``max_words`` words each, all using BM25 statistics from the full benchmark."""
    hash_words = make_text_udf(
        lambda texts: hash_normalized_words(texts).to_arrow(), "array<long>"
    )
    hashed = items.select(
        "item_id",
        hash_words("question").alias("question"),
        hash_words("answer").alias("answer"),
    )
    words = concat("question", "answer")
    eligible_items, metrics = ws.measure(
        hashed.where(size(words) >= max(rule.min_words, 1)).distinct(),
        items=F.count("*"),
        words=F.sum(size(words)),
        pieces=F.sum(ceil(size(words) / PASSAGE_STRIDE)),
    )
    term = explode(array_distinct(words)).alias("term")
    idf = log1p((metrics["items"] - F.count("*") + 0.5) / (F.count("*") + 0.5))
    terms = ws.store(eligible_items.select(term).groupBy("term").agg(idf.alias("idf")))
    num_partitions = -(-metrics["words"] // max_words)
    for partition_id in range(num_partitions):
        partition_items = eligible_items.where(
            pmod(xxhash64("item_id", words), lit(num_partitions)) == partition_id
        )
        if len(items_table := partition_items.toArrow()):
            terms_table = terms.join(
                partition_items.select(term).distinct(), "term"
            ).toArrow()
            yield ItemIndex(
                items_table, terms_table, metrics["words"] / metrics["pieces"], rule
            )


class ItemIndex:
    """In-memory BM25 index and n-gram sets for matching a partition of benchmark items against texts."""

    def __init__(
        self,
        items: pa.Table,
        terms: pa.Table,
        mean_length: float,
        rule: ContaminationRule,
    ):
        self.rule = rule
        self.item_ids = items["item_id"].combine_chunks()
        fields = [Ragged.from_arrow(items[name]) for name in ("question", "answer")]
        self.grams = [
            hash_ngrams(field, range(rule.ngram), pad=True).distinct()
            for field in fields
        ]
        lengths = np.concatenate([field.lengths for field in fields])
        self.orders = np.unique(np.minimum(lengths[lengths > 0], rule.ngram)).tolist()

        hashes = terms["term"].to_numpy().view(np.uint64)
        sort_order = np.argsort(hashes)
        self.vocabulary = KeyIndex(hashes[sort_order])
        words = Ragged.side_by_side(fields)
        segment_counts = -(-words.lengths // PASSAGE_STRIDE)
        self.item_of = item_idx = np.repeat(
            np.arange(len(segment_counts)), segment_counts
        )
        starts = (
            words.bounds[item_idx]
            + concat_ranges(0, segment_counts)
            * words.lengths[item_idx]
            // segment_counts[item_idx]
        )
        segments = Ragged(
            self.vocabulary.find(words.values.view(np.uint64)),
            np.append(starts, words.bounds[-1]),
        )
        self.index = Bm25Index(
            segments, terms["idf"].to_numpy()[sort_order], mean_length, rule.min_score
        )

    def leaks(self, texts: Sequence[bytes]) -> pa.Array:
        words = hash_normalized_words(texts)
        passages, passage_to_text = self._passages(words)
        passage_idx, segment_idx, scores = self.index.search(passages)
        text_idx = passage_to_text[passage_idx]
        item_idx = self.item_of[segment_idx]
        best = np.lexsort((-scores, item_idx, text_idx))
        best = best[is_run_start(text_idx[best], item_idx[best])]
        text_idx = text_idx[best]
        item_idx = item_idx[best]
        scores = scores[best]

        hits, totals = self._overlaps(words, text_idx, item_idx)
        field_match = hits >= self.rule.min_overlap * totals
        combined_match = hits.sum(axis=0) >= self.rule.min_overlap * totals.sum(axis=0)
        is_match = (
            field_match.all(axis=0)
            if self.rule.require_answer
            else combined_match | field_match[0] & (totals[0] > 0)
        )
        hits, totals = hits[:, is_match], totals[:, is_match]
        question, answer = (
            pa.array(count / np.maximum(total, 1), mask=total == 0)
            for count, total in zip(hits, totals)
        )
        item_ids = self.item_ids.take(item_idx[is_match])
        matches = struct_array(
            item_id=item_ids,
            score=scores[is_match],
            question_overlap=question,
            answer_overlap=answer,
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx[is_match], np.arange(len(texts) + 1)).astype(
                np.int32
            ),
            matches,
        )

    def _passages(self, words: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the distinct in-vocabulary terms of each passage and the index of its source text."""
        passage_counts = np.maximum(-(-words.lengths // PASSAGE_STRIDE) - 1, 1)
        text_idx = np.repeat(np.arange(len(passage_counts)), passage_counts)
        starts = words.bounds[text_idx] + PASSAGE_STRIDE * concat_ranges(
            0, passage_counts
        )
        terms = self.vocabulary.find(words.values)
        in_vocab = np.flatnonzero(terms >= 0)
        begin, end = np.searchsorted(
            in_vocab,
            [
                starts,
                np.minimum(starts + 2 * PASSAGE_STRIDE, words.bounds[text_idx + 1]),
            ],
        )
        return (
            Ragged(
                terms[in_vocab][concat_ranges(begin, end - begin)],
                lengths_to_offsets(end - begin),
            ).distinct(),
            text_idx,
        )

    def _overlaps(
        self, words: Ragged, text_idx: np.ndarray, item_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched and total n-gram counts for the question and answer of each (text, item) pair."""
        candidates, candidate_idx = np.unique(text_idx, return_inverse=True)
        words = words.rows(candidates)
        text_ngrams = [hash_ngrams(words, range(order)) for order in self.orders]
        text_ngrams = np.concatenate(
            [ngrams.values + splitmix64(ngrams.owners) for ngrams in text_ngrams]
        )
        text_ngrams = np.append(np.sort(text_ngrams), np.uint64(2**64 - 1))
        hits, totals = [], []
        for ngrams in (field.rows(item_idx) for field in self.grams):
            keys = ngrams.values + splitmix64(candidate_idx[ngrams.owners])
            hits.append(
                np.bincount(
                    ngrams.owners,
                    text_ngrams[np.searchsorted(text_ngrams, keys)] == keys,
                    len(item_idx),
                )
            )
            totals.append(ngrams.lengths)
        return np.array(hits), np.array(totals)
