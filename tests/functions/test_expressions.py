"""Tests for column expressions against hand-computed expected values."""

import math
from statistics import NormalDist

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, IntegerType

from tabforge.functions import derived, parsing
from tabforge.functions.columns import col, constant, number
from tabforge.functions.normal import normal_quantile
from tabforge.functions.vectors import sparse_vector
from tabforge.runtime import create_small_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="double"):
        df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
        return [result for (result,) in df.select(expression).collect()]

    return evaluate_expression


def test_undefined_arithmetic_returns_null(evaluate):
    assert evaluate(derived.ratio(lit(6), "x"), [3.0, 0.0, None, math.nan]) == [
        2.0,
        None,
        None,
        None,
    ]
    assert evaluate(derived.product(lit(6), "x"), [3.0, None]) == [18.0, None]
    assert evaluate(derived.to_log_scale("x"), [0.0, -1.0, -2.0]) == [0.0, None, None]


def test_from_log_scale_clips_at_zero_and_preserves_nulls(evaluate):
    assert evaluate(derived.from_log_scale("x"), [math.log(5), -1.0, None]) == [
        pytest.approx(4),
        0.0,
        None,
    ]


def test_body_mass_index_is_finite_for_zero_height(evaluate):
    assert evaluate(
        derived.body_mass_index(lit(80), "x"), [200.0, 0.0]
    ) == pytest.approx([20, 8e7])


def test_category_cross_and_map_category_preserve_nulls(evaluate):
    assert evaluate(
        derived.category_cross("x", lit("b")), ["a", "", None], "string"
    ) == ["a_b", "_b", None]
    assert evaluate(
        derived.map_category("x", {"a": 1}), ["a", "A", None], "string"
    ) == [1, None, None]


def test_equal_width_bin_includes_upper_bound_and_handles_constant_column(evaluate):
    assert evaluate(
        derived.equal_width_bin(F.col("x"), 0.0, 10.0, 5), [0.0, 2.0, 10.0, None]
    ) == [0, 1, 4, None]
    assert evaluate(derived.equal_width_bin(F.col("x"), 3.0, 3.0, 5), [3.0]) == [0]


def test_normal_quantile_is_accurate_in_extreme_tails(evaluate):
    probabilities = [1e-300, 1e-12, 0.001, 0.075, 0.3, 0.5, 0.9, 1 - 1e-9]
    expected = [NormalDist().inv_cdf(probability) for probability in probabilities]
    assert evaluate(normal_quantile(F.col("x")), probabilities) == pytest.approx(
        expected, rel=1e-13
    )


def test_split_record_enforces_strict_quoting(evaluate):
    # Synthetic records; the last three are intentionally malformed.
    lines = ["a,,b ", '"a,b","c""d",""', 'a"b,c', '"a"b,c', '"a,b']
    expected = [["a", "", "b "], ["a,b", 'c"d', ""], None, None, None]
    assert evaluate(parsing.split_record(F.col("x")), lines, "string") == expected


def test_split_record_does_not_truncate_long_quoted_field(evaluate):
    assert evaluate(
        parsing.split_record(F.col("x")), ['"' + 'a"",' * 50_000 + '"'], "string"
    ) == [['a",' * 50_000]]


def test_infer_cell_type_does_not_trim_whitespace(evaluate):
    cases = {
        "": "missing",
        "N/A": "missing",
        "+7": "integer",
        "9" * 19: "decimal",
        ".5e3": "decimal",
        " 7": "text",
    }
    assert evaluate(parsing.infer_cell_type(F.col("x")), cases, "string") == list(
        cases.values()
    )


def test_parse_cell_returns_null_for_invalid_values(evaluate):
    int_expr, double_expr = (
        parsing.parse_cell(F.col("x"), data_type)
        for data_type in (IntegerType(), DoubleType())
    )
    assert evaluate(int_expr, ["-4", "4.0", str(2**31)], "string") == [-4, None, None]
    assert evaluate(double_expr, ["1e2", "1d", "Infinity", "1e999"], "string") == [
        100.0,
        None,
        None,
        None,
    ]


def test_special_characters_in_column_names_and_constants_are_treated_literally(spark):
    name = "Work/Study a.b `c` ?"
    text = 'it\'s "${x}"\\\n'
    df = (
        spark.range(1)
        .toDF(name)
        .select(col(name), number(name), constant([text], "array<string>"))
    )
    assert tuple(df.first()) == (0, 0.0, [text])


def test_sparse_vector_sets_values_at_given_indices(evaluate):
    vector = sparse_vector(10**6, F.col("x"), F.col("x").cast("array<double>"))
    expected = [Vectors.sparse(10**6, {3: 3, 70: 70}), Vectors.sparse(10**6, {})]
    assert evaluate(vector, [[3, 70], []], "array<int>") == expected
