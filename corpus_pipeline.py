"""Pipeline from raw documents to training shards: language filter, deduplication, decontamination, mixing, sharding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.decontamination import split_into_completions, decontaminate
from tallyworks.llm.jaccard_join import drop_near_duplicates
from tallyworks.llm.language_id import filter_by_language, train_language_filters
from tallyworks.llm.mixing import mix_sources
from tallyworks.llm.parity import JaccardSimilarity
from tallyworks.llm.queries import read_table
from tallyworks.llm.sharding import interleave_shards
from tallyworks.sources.storage import scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the corpus labels."""
    return filter_by_language(docs, train_language_filters(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows at 0.8 Jaccard similarity of 5-word shingles, keeping one row per cluster (the lowest id)."""
    return drop_near_duplicates(docs, JaccardSimilarity(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item in the ``benchmark`` table. Null and empty texts never match."""
    return decontaminate(
        docs, split_into_completions(read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so source word counts follow the cyclic weights 5, 2, 1 (null last)."""
    return mix_sources(docs).documents()


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a ``shard`` and ``slot`` so all 24 shards have the same data mixture."""
    return interleave_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output stays on shared storage until the next stage completes."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        docs = folder.store(stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
