"""Test that verdict joins give the same results with a broadcast or a Bloom filter."""

from collections import Counter

import pytest

from tabforge.llm.verdicts import split_by_bloom_filter, join_verdicts, without
from tabforge.runtime import create_small_df
from tests.llm.support import row_counts
from tests.support import plan_of

ROWS = (
    [(key, f"text {key}") for key in range(400)]
    + [(7, "hot")] * 200
    + [(None, "no key"), (None, None)]
)


@pytest.mark.parametrize(
    "judged", [[], [None, 7, 8, 1_000], range(0, 400, 2)], ids=["none", "few", "many"]
)
def test_joins_each_row_to_its_verdict_exactly_once(any_spark, judged):
    expected = {key: f"verdict {key}" for key in judged}
    df = create_small_df(any_spark, ROWS, "id bigint, text string")
    verdicts_df = create_small_df(any_spark, expected.items(), "id int, verdict string")
    joined_counts = row_counts(
        join_verdicts(df, verdicts_df, ["id"]), "id", "text", "verdict"
    )
    assert joined_counts == Counter(
        (key, text, expected.get(key)) for key, text in ROWS
    )
    unmatched_counts = row_counts(without(df, verdicts_df.select("id")), "id", "text")
    assert unmatched_counts == Counter(row for row in ROWS if row[0] not in expected)


def test_anti_join_on_empty_input_returns_no_rows(cramped_spark):
    empty_df, rejected_df = (
        create_small_df(cramped_spark, keys, "id bigint") for keys in ([], [(1,)])
    )
    assert without(empty_df, rejected_df).collect() == []


def test_bloom_filter_keeps_all_members_with_few_false_positives_and_no_shuffle(spark):
    candidates_df, excluded_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 100), ["id"], words=200
    )
    candidate_keys = {key for (key,) in candidates_df.collect()}
    assert candidate_keys >= set(range(0, 100_000, 100)) and len(candidate_keys) < 4_000
    assert excluded_df.count() == 100_000 - len(candidate_keys)
    assert "hashpartitioning" not in plan_of(excluded_df)
