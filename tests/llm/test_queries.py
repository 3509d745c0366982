"""Run the jobs on the generated tables and validate them against reference SQL or held-out documents."""

import zlib

import pandas as pd
import pytest

from tallyworks.llm import queries, queries_sql
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def result(spark, data_dir):
    """Return a function that runs a job, asserts one output row per document, and joins the documents and labels."""
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )

    def run_job(job):
        result_pdf = job(spark, data_dir).toArrow().to_pandas()
        assert sorted(result_pdf.doc_id) == sorted(docs_pdf.doc_id)
        return result_pdf.merge(docs_pdf).merge(labels_pdf, how="left")

    return run_job


def test_jaccard_groups_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.jaccard_groups(spark, data_dir), data_dir, queries_sql.JACCARD_GROUPS
    )


def test_nearest_vectors_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir), data_dir, queries_sql.NEAREST_VECTORS
    )


def test_language_id_accuracy_on_held_out_documents(result):
    pdf = result(queries.language_id)
    assert list(pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.98


def test_toxicity_flag_rates_on_held_out_documents(result):
    flag_rates = (
        result(queries.toxicity).query("held_out").groupby("toxic").predicted.mean()
    )
    assert flag_rates[0] < 0.02 and flag_rates[1] > 0.5


def test_quality_keep_rates_on_held_out_documents(result):
    keep_rates = (
        result(queries.quality).query("held_out").groupby("quality").keep.mean()
    )
    assert keep_rates[0] < 0.2 and keep_rates[1] > 0.95


def test_source_mix_meets_targets_within_tolerance(result):
    pdf = result(queries.source_mix)
    assert list(pdf["size"]) == [len(text.encode().split()) for text in pdf.text]
    for _, source_pdf in pdf.groupby("source"):
        assert set(source_pdf.source_size) == {source_pdf["size"].sum()}
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.max())
            <= source_pdf["size"].max() / 2
        )


def test_shard_record_sizes_and_checksums_match_texts(result):
    pdf = result(queries.shards)
    expected = [
        (len(text.encode()) + 8, zlib.crc32(text.encode())) for text in pdf.text
    ]
    assert list(zip(pdf["size"], pdf.text_crc32)) == expected and set(pdf.shard) == set(
        range(24)
    )


def test_flags_verbatim_benchmark_items_as_contamination(result, data_dir):
    items = list(pd.read_parquet(f"{data_dir}/benchmark.parquet").text)
    pdf = result(queries.benchmark_leaks)
    has_verbatim_item = pdf.text.map(lambda text: any(item in text for item in items))
    assert (
        has_verbatim_item.any()
        and pdf.contaminated[has_verbatim_item].all()
        and pdf.contaminated[~has_verbatim_item].mean() < 0.005
    )


def test_substring_dedup_removes_all_bytes_of_later_duplicates(result):
    pdf = result(queries.substring_dedup).sort_values("doc_id")
    duplicates_pdf = pdf[pdf.text.duplicated() & (pdf.n_bytes >= 100)]
    assert (
        len(duplicates_pdf)
        and (duplicates_pdf.n_removed == duplicates_pdf.n_bytes).all()
        and set(duplicates_pdf.n_spans) == {1}
    )


def test_tokenizes_every_word_without_unknown_tokens(result):
    pdf = result(queries.token_counts)
    assert list(pdf.n_words) == [len(text.encode().split()) for text in pdf.text]
    assert (pdf.n_tokens >= pdf.n_words).all() and not pdf.n_unknown.any()
