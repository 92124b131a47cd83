"""Test joins, column selection and rule-based row filtering."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tabforge.operators import frames
from tabforge.operators.joins import (
    lookup_join,
    estimate_row_bytes,
    semi_join,
    anti_join,
    pivot_tables_by_key,
)
from tabforge.runtime import create_small_df
from tests.support import plan_of


def make_skewed_df(spark):
    return spark.range(0, 3_000, 1, 6).selectExpr(
        "id", "CASE WHEN id < 2000 THEN 7 WHEN id < 2900 THEN id END AS key"
    )


def test_lookup_join_preserves_rows_and_matches_null_keys(any_spark):
    names = {7: "hot", 2_001: "cold", None: "nothing", -1: "unused"}
    joined_df = lookup_join(
        make_skewed_df(any_spark),
        create_small_df(any_spark, names.items(), "key int, name string"),
        ["key"],
    )
    assert joined_df.columns == ["id", "key", "name"]
    assert sorted(joined_df.collect()) == [
        (i, key, names.get(key)) for i, key in make_skewed_df(any_spark).collect()
    ]


def test_lookup_join_broadcasts_only_within_size_threshold(spark, cramped_spark):
    def get_join_plan(session):
        return plan_of(
            lookup_join(
                make_skewed_df(session),
                session.range(9).selectExpr("id AS key", "1 AS one"),
                ["key"],
            )
        )

    assert "Broadcast" in get_join_plan(
        spark
    ) and "hashpartitioning" not in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(cramped_spark)


def test_shuffle_lookup_join_spreads_duplicate_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.tabforge.groupRows", 500)
    session.conf.set("spark.tabforge.broadcastBytes", 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_keys_df = make_skewed_df(session).select("key")
    joined_df = lookup_join(
        skewed_keys_df,
        session.range(3_000).selectExpr("id AS key", "1 AS one"),
        ["key"],
    )
    partition_counts_df = (
        joined_df.select(spark_partition_id().alias("task"), "one")
        .groupBy("task")
        .count()
    )
    assert max(num_rows for _, num_rows in partition_counts_df.collect()) < 2_000


def test_row_size_estimate_includes_full_length_of_nested_strings(spark):
    df = spark.sql(
        "SELECT array(named_struct('text', repeat('x', 5000))) AS a, map(1, repeat('y', 3000)) AS b"
    )
    assert 8_000 < df.select(estimate_row_bytes(df)).first()[0] < 8_200


def test_semi_and_anti_joins_are_complementary(any_spark):
    df = make_skewed_df(any_spark)
    keys_df = create_small_df(any_spark, [(7,), (7,), (2_500,)], "key bigint")
    assert (semi_join(df, keys_df).count(), anti_join(df, keys_df).count()) == (
        2_001,
        999,
    )


def test_pivot_aligns_predictions_by_key(spark):
    first_df = create_small_df(spark, [(1, 0.1), (2, 0.2)], "id int, p double")
    second_df = create_small_df(spark, [(3, 0.9), (1, 0.7)], "id int, p double")
    pivoted_df = pivot_tables_by_key({"a": first_df, "b": second_df}, ["id"], "p")
    assert sorted(pivoted_df.collect()) == [
        (1, 0.1, 0.7),
        (2, 0.2, None),
        (3, None, 0.9),
    ]


def test_selects_columns_by_type_and_name(spark):
    df = create_small_df(spark, [], "id bigint, a_season string, b float, c string")
    assert frames.numeric_columns(df, except_for=["id"]) == ["b"]
    assert frames.string_columns(df) == ["a_season", "c"]
    assert frames.columns_matching(df, "_season$") == ["a_season"]
    assert frames.align_columns(df, ["c", "id"]).columns == ["c", "id"]
    with pytest.raises(frames.MissingColumnsError, match="lacks the columns: x, y"):
        frames.align_columns(df, ["x", "id", "y"])


def test_dropped_rows_are_counted_under_first_failed_rule(spark):
    df = create_small_df(
        spark, [(1, 1), (None, None), (0, 1), (2, None)], "x int, label int"
    )
    result = frames.filter_by_rules(
        df, {"low": col("x") > 0, "unlabelled": col("label").isNotNull()}
    )
    assert (result.kept, result.dropped) == (1, {"low": 2, "unlabelled": 1})
    assert result.rows.collect() == [(1, 1)]


def test_all_null_label_column_raises(spark):
    with pytest.raises(ValueError, match="no row has a value for label"):
        frames.drop_unlabelled_rows(
            create_small_df(spark, [(None,)], "label double"), "label"
        )
