"""Test the active indices produced by one-hot encoding."""

from tabforge.operators.encode import IndicatorEncoder
from tests.support import plan_of


def test_indices_skip_unseen_values_without_higher_order_functions(spark):
    df = spark.range(4).selectExpr(
        "string(nullif(id, 2)) AS first", "string(id % 2) AS second"
    )
    indices_df = (
        IndicatorEncoder(df.columns)
        .fit(df.filter("first < '3'"))
        .transform(df)
        .select("hot_places")
    )
    assert [indices for (indices,) in indices_df.collect()] == [
        [0, 2],
        [1, 3],
        [2],
        [3],
    ]
    assert "lambda" not in plan_of(indices_df)
