import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from tallyworks.llm.sharding import COPIES_PER_SALT, interleave_shards, write_shards
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text


@pytest.fixture(scope="module")
def docs(frame, cluttered):
    rng = random.Random(1)
    sources = ["big"] * 700 + ["small"] * 70 + [None] * 140
    rows = [
        (i, generate_text(rng, 3), None, source) for i, source in enumerate(sources)
    ]
    edge_case_rows = [
        (None, None),
        (None, ""),
        (5, "long " * 200_000),
        (7, "twin", "x", "big"),
        (7, "twin", "y", "big"),
    ]
    return cluttered(
        frame(
            rows
            + edge_case_rows
            + [(9, "again", None, "big")] * (2 * COPIES_PER_SALT + 1),
            DOCUMENT_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def sharded(docs):
    return interleave_shards(docs.withColumn("Shard", lit("old")), shards=7)


def test_assigns_unique_contiguous_slots_in_balanced_shards(docs, sharded):
    rows = sharded.collect()
    assert Counter(row[:-2] for row in rows) == Counter(map(tuple, docs.collect()))
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(7))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert {row[-2:] for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }


def test_windows_preserve_source_proportions_and_duplicates_spread_across_shards(
    sharded,
):
    rows = sharded.orderBy("shard", "slot").collect()
    total_counts = Counter(row.source for row in rows)
    for start in range(0, len(rows) - 60, 17):
        window_counts = Counter(row.source for row in rows[start : start + 60])
        assert all(
            abs(window_counts[source] - 60 * count / len(rows)) < 2
            for source, count in total_counts.items()
        )
    assert (
        min(
            Counter(row.shard for row in rows if row.text == "again")[shard]
            for shard in range(7)
        )
        > 40
    )


def test_order_depends_on_seed_but_not_partitioning(frame):
    docs = frame([(i, str(i), None, "s") for i in range(30)], DOCUMENT_SCHEMA)
    docs = docs.withColumn("tags", create_map("text", "text"))
    baseline, repartitioned, reseeded = (
        sorted(
            interleave_shards(df, 4, seed=seed)
            .select("doc_id", "shard", "slot")
            .collect()
        )
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_files_are_sorted_by_slot_and_plan_has_no_python_udfs(
    sharded, tmp_path, capsys
):
    write_shards(sharded.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(204))
    sharded.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_handles_fewer_rows_than_shards(frame):
    assert interleave_shards(frame([], DOCUMENT_SCHEMA)).collect() == []
    assignments = (
        interleave_shards(frame([(1,), (2,)], DOCUMENT_SCHEMA))
        .select("shard", "slot")
        .collect()
    )
    assert sorted(assignments) == [(0, 0), (12, 0)]
