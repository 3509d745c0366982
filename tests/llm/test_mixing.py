import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm.mixing import (
    CorpusInventory,
    DataMixture,
    compute_capped_targets,
    mix_sources,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, split_words


@given(st.lists(st.tuples(st.integers(0, 1000), st.sampled_from([1, 2, 5]))))
def test_capped_targets_match_iterative_redistribution(groups):
    sizes, weights = (
        {name: group[field_index] for name, group in enumerate(groups)}
        for field_index in (0, 1)
    )
    capped = {}
    while True:
        uncapped, remaining_budget = [
            name for name in sizes if name not in capped
        ], sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining_budget
            * weights[name]
            / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if shares[name] > 3 * sizes[name]
            }
        ):
            break
        capped |= newly_capped
    assert compute_capped_targets(sizes, weights) == pytest.approx(
        capped | shares, abs=1e-6
    )


def test_sources_reach_targets_within_half_a_document(frame, cluttered):
    rng = random.Random(1)
    sources = ["B"] * 5 + ["a"] * 300 + ["é"] * 60 + [None] * 100
    rows = [
        (i, generate_text(rng, rng.randint(1, 40)), None, source)
        for i, source in enumerate(sources)
    ]
    rows += [
        (None, "one two", None, "a"),
        (900, None, None, "void"),
        (901, " \t", None, "a"),
    ]
    rows += [(902, "x", None, "é")] * 2
    docs_df = cluttered(frame(rows, DOCUMENT_SCHEMA), "rate")
    mixture = mix_sources(docs_df)
    sampled_rows = mixture.documents().collect()
    sizes = mixture.inventory.group_sizes("source")
    targets = mixture.targets["source"]

    assert (
        list(sizes) == ["B", "a", "void", "é", None]
        and targets["B"] == 3 * sizes["B"]
        and targets["void"] == 0
    )
    assert targets["a"] == pytest.approx(targets[None]) and sum(
        targets.values()
    ) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        assert (
            abs(
                sum(
                    len(split_words(row.text))
                    for row in sampled_rows
                    if row.source == source
                )
                - target
            )
            <= 20
        )
    input_counts = Counter(docs_df.collect())
    assert all(
        count <= 3 * input_counts[row] for row, count in Counter(sampled_rows).items()
    )
    ledger_rows = mix_sources(docs_df.repartition(5)).ledger().collect()
    assert len(ledger_rows) == len(rows)
    assert Counter(
        row.doc_id for row in ledger_rows for _ in range(row.copies)
    ) == Counter(row.doc_id for row in sampled_rows)


@pytest.fixture(scope="module")
def crossed(frame):
    """Return an inventory of two sources by two languages, with strata of 4,000, 1,000, 1,000 and 4,000 words."""
    strata = (
        [("x", "s")] * 40 + [("y", "s")] * 10 + [("x", "t")] * 10 + [("y", "t")] * 40
    )
    rows = [(i, "word " * 100, *stratum) for i, stratum in enumerate(strata)]
    return CorpusInventory(frame(rows, DOCUMENT_SCHEMA), ["lang", "source"])


def get_sampling_rates(mixture):
    return {"".join(row.cell): row.rate for row in mixture.ledger().collect()}


def test_overlapping_targets_are_met_by_multiplicative_weights(crossed):
    rates = get_sampling_rates(
        DataMixture(
            crossed, {"source": {"s": 6000, "t": 4000}, "lang": {"x": 4500, "y": 5500}}
        )
    )
    assert 4 * rates["xs"] + rates["ys"] == pytest.approx(6) and 4 * rates[
        "xs"
    ] + rates["xt"] == pytest.approx(4.5)
    assert rates["xs"] * rates["yt"] == pytest.approx(rates["ys"] * rates["xt"])


def test_other_strata_compensate_for_capped_stratum(crossed):
    rates = get_sampling_rates(
        DataMixture(crossed, {"source": {"s": 7000}, "lang": {"y": 9000}}, max_copies=2)
    )
    assert rates == pytest.approx({"ys": 2, "xs": 1.25, "yt": 1.75, "xt": 1})


def test_infeasible_target_raises(crossed):
    with pytest.raises(ValueError, match="3 times"):
        DataMixture(crossed, {"source": {"s": 15_001}})


def test_handles_empty_table_and_very_long_text(frame):
    assert mix_sources(frame([], DOCUMENT_SCHEMA)).documents().collect() == []
    assert mix_sources(
        frame([(1, "word " * 300_000)], DOCUMENT_SCHEMA)
    ).ledger().first()[2:] == (300_000, 1.0, 1)
