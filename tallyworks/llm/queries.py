"""Queries that run each operator on the full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text) and ``embeddings`` (vec_id, embedding). Documents marked ``held_out`` are excluded from training.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, length, lit, sha2, size, when

from tallyworks.llm.columns import held_out, to_utf8_bytes
from tallyworks.llm.decontamination import split_into_completions, find_contamination
from tallyworks.llm.ftrl import MAX_EXAMPLES, build_labelled_examples
from tallyworks.llm.jaccard_join import near_copy_groups
from tallyworks.llm.language_id import identify_language, train_language_filters
from tallyworks.llm.mixing import mix_sources
from tallyworks.llm.parity import JaccardSimilarity
from tallyworks.llm.quality import score_quality, train_quality_model
from tallyworks.llm.sharding import interleave_shards
from tallyworks.llm.substring_dedup import remove_duplicate_substrings
from tallyworks.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_vocabulary,
)
from tallyworks.llm.toxicity import score_toxicity, train_toxicity_model
from tallyworks.llm.vector_search import build_forest, quantize, search_top_k
from tallyworks.session import apply_runtime_settings


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_runtime_settings(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        docs.select("doc_id", "text"), train_language_filters(docs.where(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mixture, with source weights cycling through 5, 2, 1."""
    mixture = mix_sources(read_table(spark, data_dir, "documents"))
    sizes = mixture.inventory.group_sizes("source")
    targets = mixture.targets["source"]
    columns = {
        "source": list(sizes),
        "source_size": list(sizes.values()),
        "target": [targets[name] for name in sizes],
    }
    schema = pa.schema(
        {"source": pa.string(), "source_size": pa.int64(), "target": pa.float64()}
    )
    sources_df = broadcast(spark.createDataFrame(pa.table(columns, schema=schema)))
    plan_df = mixture.ledger().join(
        sources_df, col("cell.source").eqNullSafe(col("source"))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def toxicity(
    spark: SparkSession, data_dir: str, max_examples: int | None = MAX_EXAMPLES
) -> DataFrame:
    """Score each document for toxicity, using a model trained on at most ``max_examples`` labelled documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(
        _load_training_examples(docs, data_dir, col("toxic"), max_examples)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards balanced by row count, and include a checksum of its text."""
    sharded_df = interleave_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return sharded_df.select(
        "doc_id",
        (length(to_utf8_bytes("text")).cast("long") + 8).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def quality(
    spark: SparkSession, data_dir: str, max_examples: int | None = MAX_EXAMPLES
) -> DataFrame:
    """Predict each document's expected grade, using a model trained on at most ``max_examples`` labelled documents.

    The ``quality`` and ``toxic`` labels map to three grades: 0 is low quality, 1 is high quality but toxic, and 2 is
    high quality and not labelled toxic. A document is kept if it is likely to be grade 1 or higher.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    grade = when(col("quality") == 0, 0).when(
        col("quality") == 1, when(col("toxic") == 1, 1).otherwise(2)
    )
    scored_df = score_quality(
        docs,
        train_quality_model(
            _load_training_examples(docs, data_dir, grade, max_examples), grades=3
        ),
    )
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "keep",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document for benchmark contamination and list the leaked items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks_df = find_contamination(
        docs, split_into_completions(read_table(spark, data_dir, "benchmark"))
    )
    n_items = size("leaks")
    return leaks_df.select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items"), "leaks"
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the words and subword tokens in each document. ``vocabulary`` is a file path for ``read_vocabulary``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, LongestMatchAutomaton(read_vocabulary(vocabulary))).drop(
        "text"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 100 bytes that occur earlier in the corpus.

    Return removal statistics and a digest of the remaining text for each document.
    """
    deduped_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = length(to_utf8_bytes("text")).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with a Jaccard similarity of at least 0.9 on 3-word shingles."""
    return near_copy_groups(
        read_table(spark, data_dir, "documents"),
        JaccardSimilarity(shingle_words=3, threshold=0.9),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return search_top_k(build_forest(vectors), vectors.where(col("vec_id") % 100 == 0))


def _load_training_examples(
    docs: DataFrame, data_dir: str, label: Column, max_examples: int | None
) -> DataFrame:
    labels = read_table(docs.sparkSession, data_dir, "labels").where(~held_out())
    return build_labelled_examples(
        docs, labels.select("doc_id", label.alias("label")), max_examples
    )
