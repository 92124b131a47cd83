"""Test counts and rankings against hand-computed results for a small table."""

import pytest

from tabforge.operators import profile, summaries
from tabforge.operators.distributions import compute_pairwise_histograms
from tabforge.operators.frames import stack
from tabforge.operators.ranking import top_n_rows
from tabforge.runtime import create_small_df


@pytest.fixture
def answers(spark):
    rows = [
        (1, "No", 4.0),
        (2, "Yes", None),
        (3, "No", 0.0),
        (4, None, 4.0),
        (5, "no", 1.0),
    ]
    return create_small_df(spark, rows, "id bigint, answer string, score double")


def collect_sorted_tuples(df, *columns):
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()))


def test_counts_values_nulls_and_tokens_per_column(answers):
    expected = [
        ("answer", 2, "string", 5, 4, 1),
        ("id", 1, "bigint", 5, 5, 0),
        ("score", 3, "double", 5, 4, 1),
    ]
    assert collect_sorted_tuples(profile.profile_columns(answers)) == expected
    assert collect_sorted_tuples(profile.token_counts(answers, "No")) == [
        ("answer", 2, 4),
        ("id", 0, 5),
        ("score", 0, 4),
    ]


def test_distinct_values_are_ordered_by_first_occurrence(answers):
    assert collect_sorted_tuples(profile.distinct_values(answers, "id")) == [
        ("answer", 1, 1, "No", None),
        ("answer", 2, 2, "Yes", None),
        ("answer", 3, 4, None, None),
        ("answer", 4, 5, "no", None),
        ("score", 1, 1, None, 4.0),
        ("score", 2, 2, None, None),
        ("score", 3, 3, None, 0.0),
        ("score", 4, 5, None, 1.0),
    ]


def test_categories_are_ranked_by_frequency_then_code_point(answers):
    ranked_df = profile.ranked_category_counts(answers, ["answer"])
    assert collect_sorted_tuples(ranked_df, "place", "category", "n") == [
        (1, "No", 2),
        (2, "Yes", 1),
        (3, "no", 1),
    ]
    assert collect_sorted_tuples(summaries.top_categories(answers, "answer", 2)) == [
        ("No", 2, 1),
        ("Yes", 1, 2),
    ]
    top_groups_df = summaries.top_group_summary(answers, "answer", "score", 2)
    assert collect_sorted_tuples(top_groups_df, "place", "answer", "n", "median") == [
        (1, "No", 2, 2.0),
        (2, "Yes", 0, None),
    ]


def test_top_n_rows_breaks_ties_by_key(answers):
    top_rows_df = top_n_rows(answers, [answers.score.desc_nulls_last(), answers.id], 3)
    assert collect_sorted_tuples(top_rows_df, "place", "id") == [(1, 1), (2, 4), (3, 5)]


def test_pairwise_histograms_count_rows_with_both_columns_non_null(answers):
    histogram = collect_sorted_tuples(
        compute_pairwise_histograms(answers, ["id", "score"], bins=2),
        "bin_a",
        "bin_b",
        "n",
        "centre_a",
        "centre_b",
    )
    assert histogram == [(0, 1, 1, 2.0, 3.0), (1, 0, 2, 4.0, 1.0), (1, 1, 1, 4.0, 3.0)]


def test_stack_unions_by_name_and_keeps_duplicates(spark, answers):
    extra_df = create_small_df(spark, [(2.0, "Yes")] * 2, "score double, answer string")
    union_df = stack({"first": answers.filter("id = 1"), "second": extra_df})
    assert collect_sorted_tuples(union_df) == [
        ("first", 1, "No", 4.0),
        *[("second", None, "Yes", 2.0)] * 2,
    ]
