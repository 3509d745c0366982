import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, edited, generate_text


def write_input_tables(frame, data_dir, docs_df, benchmark_rows):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    frame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(
    spark, frame, cluttered, tmp_path, monkeypatch
):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 40)
    clean_rows = [
        (i, generate_text(rng, 120, lang), lang, ["s", "t", None][i % 3])
        for i, lang in enumerate(["aa", "bb"] * 30)
    ]
    clean_rows += [
        (None, generate_text(rng, 120), None, "s"),
        (60, generate_text(rng, 20_000), "aa", "t"),
    ]
    unknown_language_rows = [
        (100, None),
        (101, ""),
        (102, "1 2 3"),
        (103, "漢字漢字 漢字"),
    ]
    duplicate_rows = [
        clean_rows[0],
        (200, *clean_rows[1][1:]),
        (201, edited(rng, clean_rows[2][1], 1), "aa", "s"),
    ]
    contaminated_rows = [(300, f"{generate_text(rng, 90)} {benchmark_text}", "aa", "s")]
    docs_df = cluttered(
        frame(
            clean_rows + unknown_language_rows + duplicate_rows + contaminated_rows,
            DOCUMENT_SCHEMA,
        )
    )
    data_dir = write_input_tables(
        frame, tmp_path, docs_df, [(1, benchmark_text), (2, None)]
    )

    stage_inputs = []

    def capture_input(stage):
        return lambda session, df, input_dir: stage_inputs.append(
            df.collect()
        ) or stage(session, df, input_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    sharded_df = corpus_pipeline.run(spark, data_dir)

    for rows, expected in zip(
        stage_inputs[1:],
        [
            clean_rows + duplicate_rows + contaminated_rows,
            clean_rows + contaminated_rows,
            clean_rows,
        ],
    ):
        assert Counter(row[:4] for row in rows) == Counter(expected)
    sampled_counts = Counter(row.source for row in stage_inputs[4])
    assert sampled_counts["s"] == 3 * 21 and sampled_counts["t"] < 21
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert Counter(row[:-2] for row in sharded_df.collect()) == Counter(
        map(tuple, stage_inputs[4])
    )


def test_handles_empty_tables(spark, frame, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(frame, tmp_path, frame([], DOCUMENT_SCHEMA), [])
        ).collect()
        == []
    )
