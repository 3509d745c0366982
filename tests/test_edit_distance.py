import random
from itertools import combinations

import pytest

from tallyworks.operators import edit_distance
from tallyworks.plans.crm import similar_company_names
from tallyworks.plans.crm_sql import COMPANIES
from tests.support import assert_same_rows, get_physical_plan, collect_rows, run_sql


def is_within_edit_distance(left, right, max_edits):
    """Check by exhaustive search whether the Levenshtein distance between two strings is at most ``max_edits``."""
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right or not max_edits:
        return len(left) + len(right) <= max_edits
    return any(
        is_within_edit_distance(*suffixes, max_edits - 1)
        for suffixes in ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    )


def brute_force_near_pairs(texts):
    return [
        (
            left_id,
            right_id,
            min(
                edits
                for edits in range(3)
                if is_within_edit_distance(left, right, edits)
            ),
        )
        for (left_id, left), (right_id, right) in combinations(sorted(texts), 2)
        if is_within_edit_distance(left, right, 2)
    ]


@pytest.mark.parametrize("crowd", [1, 64], ids=["always refined", "seldom refined"])
def test_fuzzy_matching_finds_all_pairs_across_string_lengths(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(edit_distance, "CROWDED_SIGNATURE", crowd)
    monkeypatch.setattr(edit_distance, "COPIES_PER_CHUNK", 4)
    rng, alphabet = random.Random(3), "abé 🚧"

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            position = rng.choice(
                [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
            )
            text = (
                text[:position]
                + rng.choice(["", "", *alphabet])
                + text[position + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 3, 12, 39, 40, 41, 42, 43, 47, 300)
    ]
    texts = list(
        enumerate(add_typos(original) for original in originals for _ in range(40))
    )
    matches_df = edit_distance.find_fuzzy_matches(
        spark.createDataFrame(texts, "id bigint, text string")
    )
    assert_same_rows(collect_rows(matches_df), brute_force_near_pairs(texts))


def test_common_prefix_does_not_cause_signature_skew(spark):
    text_expr = "concat('The Worshipful Company of Long Names and Sons, branch ', left(md5(string(id)), 8)) AS text"
    signatures_df = edit_distance._generate_signatures(
        spark.range(300).selectExpr("id", text_expr)
    )
    assert (
        signatures_df.groupBy("signature")
        .count()
        .where(f"count > {edit_distance.CROWDED_SIGNATURE}")
        .isEmpty()
    )


def test_similar_company_names_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    names = [
        (key, name.strip(" ").lower())
        for key, name, _ in run_sql(data_dir, COMPANIES)[1]
        if name
    ]
    expected = brute_force_near_pairs([(key, name) for key, name in names if name])
    matches_df = similar_company_names(spark, data_dir)
    assert matches_df.dtypes == [
        ("company_id", "bigint"),
        ("other_company_id", "bigint"),
        ("distance", "int"),
    ]
    assert "SortMergeJoin [signature" in get_physical_plan(matches_df)
    assert {distance for _, _, distance in expected} == {0, 1, 2}
    assert_same_rows(collect_rows(matches_df), expected)
