"""Test running totals, row numbers and dataset splits across range partitions."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabforge.operators.ranking import (
    add_row_numbers,
    add_row_numbers_with_ties,
    running_totals,
)
from tabforge.operators.split import (
    assign_folds,
    class_counts,
    class_weight_column,
    assign_holdout,
    assign_holdout_by_hash,
)
from tabforge.runtime import create_small_df
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import plan_of, to_pandas


def test_running_totals_match_cumsum_with_skewed_and_null_groups(any_spark):
    rng = np.random.default_rng(1)
    groups = rng.choice(np.array(["hot"] * 12 + [None] * 4 + list("abcdefgh")), 900)
    rows = zip(groups, rng.permutation(900) - 450.5, rng.integers(0, 9, 900))
    df = create_small_df(any_spark, rows, "g string, x double, w bigint").repartition(3)
    result = to_pandas(running_totals(df, ["x"], {"w": col("w")}, ["g"]), "x")
    weights = result.groupby("g", dropna=False).w
    assert len(result) == 900
    assert result.w_before.equals(weights.cumsum() - result.w)
    assert result.w_total.equals(weights.transform("sum"))


def test_only_subtotals_are_shuffled_to_single_partition(cramped_spark):
    plan_nodes = plan_of(
        add_row_numbers(cramped_spark.range(500), ["id"], "place")
    ).splitlines()
    single_partition_inputs = [
        child for node, child in pairwise(plan_nodes) if "SinglePartition" in node
    ]
    assert any("Sort [_slice" in node and "id#" in node for node in plan_nodes)
    assert all(
        "HashAggregate(keys=[_slice" in child for child in single_partition_inputs
    )


def test_row_numbers_order_strings_by_code_point(any_spark):
    texts = [f"{text}{i}" for text in EDGE_CASE_STRINGS for i in range(30)]
    numbered_df = add_row_numbers(
        create_small_df(any_spark, zip(texts), "text string"),
        ["text"],
        "place",
        start=1,
    )
    assert dict(numbered_df.collect()) == {
        text: row_number for row_number, text in enumerate(sorted(texts), 1)
    }


def test_duplicates_get_consecutive_row_numbers(any_spark):
    values = [7] * 300 + list(range(200))
    result = to_pandas(
        add_row_numbers_with_ties(
            create_small_df(any_spark, zip(values), "x int"), ["x"], "no"
        ),
        "no",
    )
    assert result.no.tolist() == list(range(500))
    assert result.x.tolist() == sorted(values)


def labelled(spark, num_rows=503):
    return spark.range(num_rows).selectExpr(
        "id", "CASE WHEN id < 3 THEN 2 ELSE int(id % 6 = 0) END AS label"
    )


def test_stratified_folds_are_balanced_overall_and_per_class(any_spark):
    result = to_pandas(
        assign_folds(labelled(any_spark), "id", 5, stratify_by=["label"])
    )
    fold_sizes = pd.crosstab(result.label, result.fold, margins=True).drop(
        columns="All"
    )
    assert fold_sizes.shape == (4, 5)
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()


def test_folds_depend_on_seed_but_not_partitioning(spark, cramped_spark):
    def get_folds(df, seed):
        return to_pandas(assign_folds(df, "id", seed=seed), "id").fold

    assert get_folds(labelled(spark), 1).equals(
        get_folds(labelled(cramped_spark).repartition(7), 1)
    )
    assert (
        0.1
        < (get_folds(labelled(spark), 1) == get_folds(labelled(spark), 2)).mean()
        < 0.3
    )


@pytest.mark.parametrize(
    ("count", "share", "expected"),
    [(500, 0.2, 100), (503, 0.2, 101), (10, 0.7, 7), (1, 0.2, 1)],
)
def test_holdout_size_matches_requested_fraction(spark, count, share, expected):
    result = to_pandas(
        assign_holdout(labelled(spark, count), "id", share, stratify_by=["label"])
    )
    per_class = result.groupby("label").held_out
    assert result.held_out.sum() == expected
    assert ((per_class.sum() - share * per_class.size()).abs() < 1).all()


def test_hash_split_is_stable_when_rows_are_added(spark):
    small_pdf, large_pdf = (
        to_pandas(assign_holdout_by_hash(spark.range(num_rows), "id"), "id")
        for num_rows in (100, 5_000)
    )
    assert small_pdf.held_out.equals(large_pdf.held_out[:100])
    assert large_pdf.held_out.mean() == pytest.approx(0.2, abs=0.02)


@pytest.mark.parametrize("share", [0, 1, -0.1, 1.5])
def test_invalid_holdout_fraction_raises(spark, share):
    with pytest.raises(ValueError, match="strictly between 0 and 1"):
        assign_holdout(labelled(spark), "id", share)


def test_balanced_weights_give_every_class_the_same_total(spark):
    df = labelled(spark)
    counts = class_counts(df, "label")
    totals_df = df.groupBy("label").agg(
        F.round(F.sum(class_weight_column("label", counts, "balanced")), 6)
    )
    assert Counter(total for _, total in totals_df.collect()) == {counts[0]: 3}
