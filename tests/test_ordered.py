"""Tests that block-partitioned operators match a single ordered pass over each key."""

import math
import random
from datetime import timedelta
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from tallyworks.operators.ordered import (
    collapse_runs,
    number_block,
    time_block,
    with_preceding_max,
    with_previous,
)
from tallyworks.operators.quantiles import exact_quantiles
from tests.builders import START
from tests.support import assert_same_rows, get_output_row_counts, collect_rows

NUMBERS = sorted(
    {*random.Random(1).sample(range(-300_000, 900_000), 60), 65_535, 65_536, 10**9}
)


def test_with_previous_crosses_block_boundaries(spark):
    df = spark.createDataFrame(
        [("k", number) for number in NUMBERS], "key string, number bigint"
    )
    result_df = with_previous(
        df, "key", ["number"], number_block("number"), "number", "previous"
    )
    assert_same_rows(
        collect_rows(result_df.drop("key")), zip(NUMBERS, [None, *NUMBERS])
    )


def test_with_preceding_max_crosses_block_boundaries(spark):
    values = [i + random.Random(i).randrange(20) for i in range(len(NUMBERS))]
    df = spark.createDataFrame(
        zip(NUMBERS, values), "number bigint, value int"
    ).withColumn("key", lit("k"))
    result_df = with_preceding_max(df, "key", col("number"), col("value"), "best")
    expected = [
        (number, max(values[:i], default=None)) for i, number in enumerate(NUMBERS)
    ]
    assert_same_rows(collect_rows(result_df.select("number", "best")), expected)


@pytest.mark.parametrize("minutes", [7, 7_000])
def test_collapse_runs_merges_across_blocks_and_sections(spark, minutes):
    rng = random.Random(2)
    values = [
        value
        for _ in range(60)
        for value in [rng.choice(["a", "b", None])] * rng.choice([1, 1, 2, 25])
    ]
    points = [
        ("k", START + timedelta(minutes=minutes * i), value)
        for i, value in enumerate(values)
    ]
    runs = [
        (value, [time for _, time, _ in run])
        for value, run in groupby(points, lambda point: point[2])
    ]
    expected = [
        (value, prev_run[0], times[0], next_run[1][0], len(times))
        for prev_run, (value, times), next_run in zip(
            [(None,), *runs], runs, [*runs[1:], (None, [None])]
        )
    ]
    df = spark.createDataFrame(
        points + points[:9], "key string, time timestamp_ntz, value string"
    )
    result_df = collapse_runs(df, "key", "time", "value")
    assert_same_rows(
        collect_rows(
            result_df.select("value", "previous", "run_start", "run_end", "run_length")
        ),
        expected,
    )


def test_history_with_one_row_per_block_is_not_shuffled_to_one_task(spark):
    num_hours = 5_000
    points = [("k", START + timedelta(hours=hour), hour) for hour in range(num_hours)]
    df = spark.createDataFrame(points, "key string, time timestamp_ntz, value int")
    previous_df = with_previous(
        df, "key", ["time"], time_block("time"), "value", "previous"
    )
    for result_df in (previous_df, collapse_runs(df, "key", "time", "value")):
        result_df = result_df.select("value", "previous")
        assert_same_rows(
            collect_rows(result_df), zip(range(num_hours), [None, *range(num_hours)])
        )
        assert (
            min(get_output_row_counts(result_df, "Exchange", "shuffleRecordsWritten"))
            <= 12
        )


def test_quantiles_are_exact_with_ties_and_null_keys(spark):
    rng = random.Random(3)
    sizes = {None: 10, "one": 1, "two": 2, "many": 501}
    groups = {
        key: sorted(rng.choice([7, rng.randrange(-50, 300)]) for _ in range(n))
        for key, n in sizes.items()
    }
    quantiles = {
        "low": Fraction(1, 100),
        "median": Fraction(1, 2),
        "p90": Fraction(9, 10),
        "top": Fraction(1),
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key string, value bigint")
    expected = [
        (
            key,
            len(values),
            *[values[math.ceil(q * len(values)) - 1] for q in quantiles.values()],
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_rows(exact_quantiles(df, ["key"], "value", quantiles, block_bits=4)),
        expected,
    )
