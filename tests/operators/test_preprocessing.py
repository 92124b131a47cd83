"""Test imputers and encoders: fitted values, training row selection and model persistence."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit

from tabforge.operators.encode import (
    CategoryCross,
    CategoryEncoder,
    IndicatorEncoder,
    Standardizer,
)
from tabforge.operators.frames import MissingColumnsError
from tabforge.operators.impute import MedianImputer, ModeImputer, SegmentImputer
from tabforge.operators.rare import RareRowRemover, RareValueMasker
from tabforge.runtime import create_small_df
from tabforge.stages import Chain, fit_transform
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import plan_of


def make_string_df(spark, *values):
    return create_small_df(spark, enumerate(values), "id int, x string")


def column(df, name="x"):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.id)]


def test_median_imputer_interpolates_and_uses_fallback_for_empty_column(spark):
    rows = [
        (0, 1, None),
        (1, 2, math.nan),
        (2, 4, None),
        (3, 30, None),
        (4, None, None),
    ]
    df = create_small_df(spark, rows, "id int, x int, y double")
    model = MedianImputer(["x", "y"]).fit(df)
    assert model.values == {"x": 3.0, "y": 0.0}
    assert column(model.transform(df.drop("y"))) == [1.0, 2.0, 4.0, 30.0, 3.0]


def test_mode_imputer_breaks_ties_by_smallest_value(spark):
    df = make_string_df(spark, "b", "a", "b", "a", None, None, None).withColumn(
        "y", lit(None).cast("string")
    )
    assert ModeImputer(["x", "y"]).fit(df).values == {"x": "a", "y": None}


@pytest.mark.parametrize(
    ("overwrite", "expected"),
    [(False, [0.0, 4.0, None, None]), (True, [0.0, 0.0, None, None])],
)
def test_segment_imputer_requires_exact_segment_match(spark, overwrite, expected):
    rows = [(0, "A", None), (1, "A", 4.0), (2, "a", None), (3, None, None)]
    df = create_small_df(spark, rows, "id int, segment string, x double")
    assert (
        column(SegmentImputer("segment", {"A": {"x": 0.0}}, overwrite).transform(df))
        == expected
    )


@pytest.mark.parametrize(("first_seen_by", "order"), [(None, sorted), ("id", list)])
def test_category_encoder_assigns_codes_in_order_and_flags_unseen_values(
    any_spark, first_seen_by, order
):
    model = CategoryEncoder(["x"], first_seen_by).fit(
        make_string_df(any_spark, None, *EDGE_CASE_STRINGS, *EDGE_CASE_STRINGS)
    )
    encoded_df = model.transform(
        make_string_df(any_spark, *order(EDGE_CASE_STRINGS), "unseen", None)
    )
    assert column(encoded_df) == [*range(len(EDGE_CASE_STRINGS)), -1, None]


def test_large_vocabulary_uses_lookup_table_and_small_vocabulary_avoids_join(spark):
    df = spark.range(500).selectExpr(
        "id", "lpad(id, 3, '0') AS x", "string(id % 2) AS y"
    )
    large_vocab_model, small_vocab_model = (
        CategoryEncoder([name]).fit(df) for name in ("x", "y")
    )
    assert large_vocab_model.vocabulary.short == {}
    assert column(large_vocab_model.transform(df)) == list(range(500))
    assert "Join" not in plan_of(small_vocab_model.transform(df))


def test_strict_encoder_raises_on_unseen_value_or_missing_column(spark):
    model = CategoryEncoder(["x"], fail_on_unseen=True).fit(make_string_df(spark, "a"))
    with pytest.raises(PySparkException, match="x holds a value unseen in training: b"):
        model.transform(make_string_df(spark, "b")).collect()
    with pytest.raises(MissingColumnsError, match="x"):
        model.transform(spark.range(1))


def test_one_hot_output_formats_are_consistent(any_spark):
    model = IndicatorEncoder(["y", "x"]).fit(
        make_string_df(any_spark, "b", "a", "c").withColumn("y", lit("k"))
    )
    encoded_df = model.transform(
        make_string_df(any_spark, "c", "unseen").withColumn("y", lit("k"))
    ).orderBy("id")
    assert [row.feature_name for row in sorted(model.names().collect())] == [
        "y_k",
        "x_a",
        "x_b",
        "x_c",
    ]
    assert column(encoded_df, "hot_names") == [["y_k", "x_c"], ["y_k"]]
    assert encoded_df.select(*model.as_columns()).collect() == [
        (1, 0, 0, 1),
        (1, 0, 0, 0),
    ]
    assert tuple(encoded_df.select(model.as_array(), model.as_vector()).first()) == (
        [1, 0, 0, 1],
        Vectors.sparse(4, {0: 1, 3: 1}),
    )


def test_standardizer_uses_population_stddev(spark):
    df = create_small_df(
        spark, [(1.0, 0.1), (3.0, 0.1), (None, 0.1)], "x double, constant double"
    )
    assert Standardizer(df.columns).fit(df).transform(df).collect() == [
        (-1, 0),
        (1, 0),
        (None, 0),
    ]


def test_value_at_min_count_is_not_rare(any_spark):
    train_df = make_string_df(any_spark, *"aabbccd", None, None)
    test_df = make_string_df(any_spark, "a", "d", "unseen", None)
    masked_df = RareValueMasker(["x"], 2, "lost").fit(train_df).transform(test_df)
    assert (column(masked_df), column(masked_df, "lost")) == (
        ["a", None, None, None],
        [0, 1, 1, 0],
    )
    remover = RareRowRemover(["x"], 2).fit(train_df)
    assert column(remover.transform(test_df)) == ["a"]
    assert column(remover.verdicts(test_df), "first_failing_column") == [
        None,
        "x",
        "x",
        "x",
    ]


def test_feature_cross_is_skipped_when_input_column_is_missing(spark):
    assert CategoryCross("x", "absent", "both").transform(
        make_string_df(spark, "a")
    ).columns == ["id", "x"]


def test_fit_uses_only_training_rows(spark):
    df = create_small_df(
        spark, [(0, 1.0), (1, 3.0), (2, 900.0), (3, None)], "id int, x double"
    )
    _, transformed_df = fit_transform(
        df, col("id") < 2, [MedianImputer(["x"])], [Standardizer(["x"])]
    )
    assert column(transformed_df) == [-1.0, 1.0, 898.0, 0.0]


def test_loading_missing_model_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        Chain.load(str(tmp_path / "absent"))
