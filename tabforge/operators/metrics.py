"""Model evaluation metrics. Metrics can be computed per group, so one job scores all folds and models."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    floor,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from tabforge.functions.columns import col, number, zero_if_tiny
from tabforge.functions.derived import clip_at_zero, map_category
from tabforge.operators.frames import unpivot_numeric_columns
from tabforge.operators.ranking import running_totals
from tabforge.runtime import materialize, create_small_df

# Weights of ROC AUC and PR AUC in the blended tuning objective.
ROC_SHARE, PR_SHARE = 0.4, 0.6


def mse(label: str | Column, prediction: str | Column) -> Column:
    """Return an aggregate expression for the mean squared error."""
    return avg(F.pow(col(label) - col(prediction), 2))


def rmse(label: str | Column, prediction: str | Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(mse(label, prediction))


def rmsle(label: str | Column, prediction: str | Column) -> Column:
    """Return an aggregate expression for the RMSE of ln(1 + x), with negative predictions clipped to 0."""
    return rmse(log1p(col(label)), log1p(clip_at_zero(prediction)))


def summarize_fold_scores(scores: Sequence[float | None]) -> dict[str, float | None]:
    """Return the mean and population standard deviation of the fold scores, ignoring None."""
    valid_scores = [score for score in scores if score is not None]
    if not valid_scores:
        return {"mean": None, "std": None}
    return {"mean": float(np.mean(valid_scores)), "std": float(np.std(valid_scores))}


def compute_fold_rmsle(
    df: DataFrame, label: str, prediction: str | Column
) -> DataFrame:
    """Compute the row count and RMSLE per ``fold``, plus the pooled RMSLE and the mean and stddev across folds."""
    folds = sorted(
        df.groupBy("fold").agg(count("*"), rmsle(label, prediction)).collect()
    )
    scored = [(n, score) for _, n, score in folds if score is not None]
    pooled = (
        math.sqrt(sum(n * score**2 for n, score in scored) / sum(n for n, _ in scored))
        if scored
        else None
    )
    summary = summarize_fold_scores([score for _, score in scored])
    return create_small_df(
        df.sparkSession,
        [(*fold, pooled, summary["mean"], summary["std"]) for fold in folds],
        "fold int, n bigint, rmsle double, pooled_rmsle double, mean_rmsle double, std_rmsle double",
    )


def compute_auc_metrics(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ``roc_auc``, ``pr_auc``, their weighted ``blend`` and the class counts for a 0/1 label.

    Uses distributed cumulative sums of the row counts per distinct score. Tied pairs count as 0.5
    in ROC AUC. The precision-recall curve starts at the precision of its first point and is linearly
    interpolated. Null scores are ignored, and the AUCs are null unless both classes are present.
    """
    has_score = number(score).isNotNull()
    score_counts = df.groupBy(*map(col, by), number(score).alias("_score")).agg(
        count_if(has_score & (col(label) == 1)).alias("hits"),
        count_if(has_score & (col(label) == 0)).alias("misses"),
    )
    weights = {"hits": F.col("hits"), "misses": F.col("misses")}
    curve = running_totals(materialize(score_counts), [-F.col("_score")], weights, by)
    precision = (
        "try_divide(hits_before + hits, hits_before + hits + misses_before + misses)"
    )
    prev_precision = (
        f"coalesce(try_divide(hits_before, hits_before + misses_before), {precision})"
    )
    sums = curve.groupBy(*map(col, by)).agg(
        expr("coalesce(sum(hits), 0) AS positives"),
        expr("coalesce(sum(misses), 0) AS negatives"),
        expr("sum(misses * (hits_before + hits / 2)) AS pairs_won"),
        expr(f"sum(hits * ({precision} + {prev_precision}) / 2) AS precision_mass"),
    )
    return auc_from_sums(sums)


def auc_from_sums(sums: DataFrame) -> DataFrame:
    """Normalize ``pairs_won`` and ``precision_mass`` into AUCs using the ``positives`` and ``negatives`` counts."""
    has_both_classes = (F.col("positives") > 0) & (F.col("negatives") > 0)
    roc = when(
        has_both_classes, F.col("pairs_won") / F.col("positives") / F.col("negatives")
    )
    pr = when(has_both_classes, F.col("precision_mass") / F.col("positives"))
    auc_exprs = {"roc_auc": roc, "pr_auc": pr, "blend": ROC_SHARE * roc + PR_SHARE * pr}
    return sums.withColumns(auc_exprs).drop("pairs_won", "precision_mass")


def compute_auc_bounds(
    df: DataFrame, label: str, score: str, width: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``[lower, upper]`` bounds on the AUCs of :func:`compute_auc_metrics` from a score histogram.

    Bins have a fixed ``width``, so partial counts merge without shuffling input rows. Only the order within a bin is
    unknown: the lower bound ranks negatives first, the upper bound positives. Bins with one distinct score are exact.
    """
    bins = (
        df.filter(number(score).isNotNull())
        .groupBy(*map(col, by), floor(number(score) / width).alias("_bin"))
        .agg(
            count_if(col(label) == 1).alias("hits"),
            count_if(col(label) == 0).alias("misses"),
            (F.min(number(score)) == F.max(number(score))).alias("is_tie"),
        )
    )
    return _aggregate_auc_bounds(bins, by)


def auc_bounds_from_bins(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the same bounds as :func:`compute_auc_bounds` from partial aggregates.

    Each row has a ``bin``, its class counts (``hits``, ``misses``) and its score range (``low``, ``high``).
    """
    aggs = (
        "sum(hits) AS hits",
        "sum(misses) AS misses",
        "min(low) = max(high) AS is_tie",
    )
    return _aggregate_auc_bounds(
        partials.groupBy(*map(col, by), F.col("bin").alias("_bin")).agg(
            *map(expr, aggs)
        ),
        by,
    )


def _aggregate_auc_bounds(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    curve = running_totals(
        materialize(bins),
        [-F.col("_bin")],
        {"hits": F.col("hits"), "misses": F.col("misses")},
        by,
    )

    def precision_sql(tp: str, fp: str) -> str:
        return (
            f"try_divide(hits_before + {tp}, hits_before + {tp} + misses_before + {fp})"
        )

    end_precision = precision_sql("hits", "misses")
    tie_precision = (
        f"({end_precision} + coalesce({precision_sql('0', '0')}, {end_precision})) / 2"
    )
    bounds = []
    for tp, fp in (("0", "misses"), ("hits", "0")):
        roc = expr(
            f"sum(misses * (hits_before + IF(is_tie, hits / 2, {tp}))) / sum(hits) / sum(misses)"
        )
        pr = expr(
            f"sum(hits * IF(is_tie, {tie_precision}, coalesce({precision_sql(tp, fp)}, 1))) / sum(hits)"
        )
        bounds.append(
            {"roc_auc": roc, "pr_auc": pr, "blend": ROC_SHARE * roc + PR_SHARE * pr}
        )
    has_both_classes, (lower, upper) = expr("sum(hits) > 0 AND sum(misses) > 0"), bounds
    auc_exprs = (
        when(has_both_classes, array(lower[name], upper[name])).alias(name)
        for name in lower
    )
    return curve.groupBy(*map(col, by)).agg(*auc_exprs)


def compare_scores(df: DataFrame, label: str, scores: Sequence[str]) -> DataFrame:
    """Run :func:`compute_auc_metrics` on several score columns, returning one row per ``score_name``."""
    long_df = unpivot_numeric_columns(df, scores, [label]).withColumnRenamed(
        "column_name", "score_name"
    )
    return compute_auc_metrics(long_df, label, "value", ["score_name"])


def approximate_roc_auc(
    df: DataFrame, label: str, scores: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Estimate each score's ROC AUC within ``max_error`` in two scans, without shuffling or sorting input rows.

    Scores are binned by quantiles of the positive class. Each quantile value gets its own bin, so
    ties stay exact. Only pairs within the same open interval can contribute error, 0.5 per pair,
    and no open interval contains more than ``1.5 * max_error`` of the positives.
    """
    bins = round(1 / max_error)
    inputs = [f"score_{i}" for i in range(len(scores))]
    # Adding zero normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as distinct values.
    scores_df = df.select(
        col(label).alias("label"),
        *((number(s) + 0.0).alias(i) for s, i in zip(scores, inputs)),
    )
    probabilities = ", ".join(f"{step / bins!r}D" for step in range(bins + 1))
    sketches = (
        f"percentile_approx(IF(label = 1, {i}, NULL), array({probabilities}), {8 * bins})"
        for i in inputs
    )
    splits = [
        _bin_splits_from_edges(edges or [0.0])
        for edges in scores_df.selectExpr(*sketches).first()
    ]
    outputs = [f"bin_{i}" for i in range(len(scores))]
    bucketizer = Bucketizer(splitsArray=splits, inputCols=inputs, outputCols=outputs)
    return compare_scores(bucketizer.transform(scores_df), "label", outputs).select(
        map_category("score_name", dict(zip(outputs, scores)), "string").alias(
            "score_name"
        ),
        "positives",
        "negatives",
        F.col("roc_auc").alias("auc_estimate"),
    )


def _bin_splits_from_edges(edges: Sequence[float]) -> list[float]:
    """Return Bucketizer splits with one bin per edge value and one per interval between edges."""
    return np.unique([-np.inf, *edges, *np.nextafter(edges, np.inf), np.inf]).tolist()


def quadratic_kappa(
    df: DataFrame, label: str | Column, prediction: str | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute quadratic weighted Cohen's ``kappa`` and the row count ``n`` per group.

    Weights use each class's dense rank within its group, so absent classes do not affect the
    distances. All steps after the initial count operate on the confusion matrix.
    """
    group_columns = [col(name) for name in by]
    confusion_matrix = (
        df.filter(col(label).isNotNull() & col(prediction).isNotNull())
        .groupBy(
            *group_columns,
            col(label).alias("_label"),
            col(prediction).alias("_predicted"),
        )
        .agg(count("*").alias("_rows"))
    )
    class_rank = (
        dense_rank()
        .over(Window.partitionBy(*group_columns).orderBy("_class"))
        .cast("double")
    )
    ranked_df = (
        confusion_matrix.withColumn("_class", explode(array("_label", "_predicted")))
        .withColumn("_position", class_rank)
        .groupBy(*group_columns, "_label", "_predicted", "_rows")
        .agg(
            expr("max(IF(_class = _label, _position, NULL)) AS i"),
            expr("max(IF(_class = _predicted, _position, NULL)) AS j"),
        )
    )

    def weighted_mean(term: str) -> Column:
        return expr(f"sum(_rows * {term}) / sum(_rows)")

    expected_error = (
        weighted_mean("i * i")
        + weighted_mean("j * j")
        - 2 * weighted_mean("i") * weighted_mean("j")
    )
    kappa = 1 - try_divide(weighted_mean("(i - j) * (i - j)"), expected_error)
    return ranked_df.groupBy(*group_columns).agg(
        coalesce(F.sum("_rows"), lit(0)).alias("n"), zero_if_tiny(kappa).alias("kappa")
    )
