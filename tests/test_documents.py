"""Tests for JSON parsing. The malformed documents are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyworks.operators.documents import explode_json, with_json, with_json_member
from tests.support import get_physical_plan, collect_rows


def extract_json_ids(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    return [
        row.id for row in sorted(with_json_member(df, "id", "text", "id").collect())
    ]


def test_only_scalars_are_extracted_as_strings(spark):
    values = [
        "20",
        '"[x]"',
        "true",
        '""',
        "100000000000000000000",
        "[1]",
        '{"b":1}',
        "null",
    ]
    expected = ["20", "[x]", "true", "", "100000000000000000000", None, None, None]
    assert (
        extract_json_ids(spark, [f'{{"id":{value}}}' for value in values]) == expected
    )


def test_malformed_json_returns_null(spark):
    valid = '{"id":"A"}'
    suffixes = [" x", "}", "]", ",", valid, f",{valid}", ',"more"]']
    malformed = [
        *(valid + suffix for suffix in suffixes),
        valid[:-1],
        "{'id':'A'}",
        '{"id":"A",}',
        '{"id":"A\n"}',
        "",
        None,
    ]
    assert extract_json_ids(spark, [f" {valid}\n", *malformed]) == ["A"] + [None] * len(
        malformed
    )


def test_key_lookup_is_top_level_and_case_sensitive(spark):
    texts = [
        '{"group":{"id":"A"}}',
        '{"ID":"A"}',
        '[{"id":"A"}]',
        json.dumps('{"id":"A"}'),
    ]
    assert extract_json_ids(spark, texts) == [None] * 4


def test_duplicate_keys_do_not_invalidate_document(spark):
    assert extract_json_ids(
        spark, ['{"id":"A","id":"B"}', '{"x":1,"x":2,"id":"C"}']
    ) == ["B", "C"]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text(), st.text('id" \\,:{}é'), st.booleans()),
        min_size=20,
        max_size=40,
    )
)
def test_flat_object_extraction_matches_json_parser(spark, cases):
    documents = [
        ({"id": value, f"x{other}": other}, ensure_ascii)
        for value, other, ensure_ascii in cases
    ]
    texts = [
        json.dumps(document, ensure_ascii=ensure_ascii, separators=(",", ":"))
        for document, ensure_ascii in documents
    ]
    assert extract_json_ids(spark, texts) == [value for value, _, _ in cases]


def test_explode_returns_nulls_for_non_object_elements_and_skips_non_arrays(spark):
    texts = ['[{"a":"x"},7,null,"{\\"a\\":1}"]', '{"a":"lone"}', "[]", '[{"a":"cut"}']
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert collect_rows(explode_json(df, "text", {"a": "a"}).select("a")) == [
        ("x",),
        (None,),
        (None,),
        (None,),
    ]


def test_filters_do_not_reparse_json(spark):
    parsed_df = with_json(
        spark.range(3).select(col("id").cast("string")),
        "parsed",
        "id",
        "struct<a: int, b: int>",
    )
    assert (
        get_physical_plan(parsed_df.where("parsed.a > 1 OR parsed.b > 1")).count(
            "parseJson"
        )
        == 1
    )
