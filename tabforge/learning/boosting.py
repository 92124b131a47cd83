"""Gradient-boosted trees with class weights and access to the model at any earlier round.

The trees match those MLlib would fit, and are scored and saved as MLlib models. They are grown from binned
blocks because MLlib's own training re-caches several objects per row for every tree and cannot be resumed.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from tabforge.learning import histograms, packing
from tabforge.learning.binned import STORE_EVERY, BinnedRows, Bins, pack_rows
from tabforge.learning.draws import sample_node_features
from tabforge.learning.forests import (
    BoostedModel,
    ForestPart,
    ModelBuilder,
    broadcast_trees,
    slice_model,
)
from tabforge.learning.growth import Tree
from tabforge.learning.packed import PackedRows, Rows
from tabforge.learning.settings import Boosting
from tabforge.operators.split import (
    class_counts,
    class_weight_column,
    compute_class_weights,
)
from tabforge.stages import Learner, Stage

_INTERMEDIATE_COLUMNS = ("_output", "_raw", "_probability", "_leaves")


@dataclass(eq=False)
class BoostedTrees(Stage):
    """A fitted model truncated to its first ``rounds`` trees.

    ``transform`` adds ``prediction``: the regression output, or the probability of class 1.
    The *margin* is the sum of the tree outputs: the prediction for a regressor, or the log-odds for a classifier.
    """

    model: BoostedModel
    rounds: int

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.rounds < self.model.getNumTrees:
            self.model = slice_model(self.model, 0, self.rounds)

    @property
    def is_classifier(self) -> bool:
        """Whether the model is a classifier, in which case the margin is the log-odds."""
        return isinstance(self.model, GBTClassificationModel)

    def as_of(self, round_no: int) -> "BoostedTrees":
        """Return the model as of the given 1-based round, without refitting."""
        return BoostedTrees(self.model, round_no) if round_no < self.rounds else self

    def after(self, round_no: int) -> "BoostedTrees":
        """Return the trees fitted after the given round. Their margin is the increment over that round's margin."""
        return (
            BoostedTrees(
                slice_model(self.model, round_no, self.rounds), self.rounds - round_no
            )
            if round_no
            else self
        )

    def followed_by(self, tree: BoostedModel, weight: float) -> "BoostedTrees":
        """Return a new model with the tree of a single-tree model appended at the given weight."""
        return BoostedTrees(
            slice_model(self.model, 0, self.rounds, (tree, weight)), self.rounds + 1
        )

    @cached_property
    def parts(self) -> list[ForestPart]:
        """The trees as broadcast arrays, with each leaf holding its contribution to the margin."""
        # MLlib's classifier trees sum to half the log-odds.
        return broadcast_trees(self.model, scale=2.0 if self.is_classifier else 1.0)

    def split_counts(self) -> Counter[int]:
        """Count the splits on each feature index."""
        forests = (chunk.forest.value for chunk in self.parts)
        return Counter(
            feature
            for forest in forests
            for feature in forest.feature[forest.left >= 0].tolist()
        )

    def with_margin(self, rows: DataFrame, output_col: str = "margin") -> DataFrame:
        """Add the margin as ``output_col``."""
        return self._with(rows, output_col, self._margin())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = self._margin()
        return self._with(
            dataset, "prediction", probability(margin) if self.is_classifier else margin
        )

    def _with(self, rows: DataFrame, output_col: str, value: Column) -> DataFrame:
        return (
            self.model.transform(rows)
            .withColumn(output_col, value)
            .drop(*_INTERMEDIATE_COLUMNS)
        )

    def _margin(self) -> Column:
        return (
            2 * vector_to_array(col("_raw"))[1]
            if self.is_classifier
            else col("_output")
        )


def probability(log_odds: Column) -> Column:
    """Convert a classifier's margin to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))


def to_mllib_params(settings: Boosting) -> dict:
    """Convert the settings to keyword arguments for MLlib's GBT estimators."""
    return {
        "maxIter": settings.rounds,
        "stepSize": settings.learning_rate,
        "maxDepth": settings.depth,
        "subsamplingRate": settings.subsample,
        "featureSubsetStrategy": (
            "all" if settings.feature_share == 1 else repr(settings.feature_share)
        ),
        "minInstancesPerNode": settings.min_leaf_rows,
        "minInfoGain": settings.min_gain,
        "maxBins": settings.max_bins,
        "seed": settings.seed,
        "predictionCol": "_output",
        "weightCol": "_weight",
    }


class Booster:
    """Incremental trainer for rows with ``features`` and ``label``. Holds cached blocks until closed.

    The first tree is fitted to the labels with weight 1. Each later tree is fitted to the pseudo-residuals
    from ``gradient_fn`` and scaled by the learning rate. Classifiers supply class weights via ``class_weight_fn``.
    """

    def __init__(
        self,
        rows: Rows,
        settings: Boosting,
        estimator: GBTRegressor | GBTClassifier,
        gradient_fn: histograms.TargetFunction,
        store_every: int,
        class_weight_fn: Callable[[PackedRows], Sequence[float]] | None = None,
    ) -> None:
        packed_rows = rows if isinstance(rows, PackedRows) else pack_rows(rows)
        if packed_rows.count() == 0:
            raise ValueError("there are no rows to learn from")
        class_weights = class_weight_fn and class_weight_fn(packed_rows)
        self.bins = Bins.fit(packed_rows, settings, class_weights)
        self.increments: list[histograms.TreeUpdate] = []
        self._spark = packed_rows.table.sparkSession
        self._settings = settings
        self._slope = gradient_fn
        self._builder = ModelBuilder(self._spark, estimator, len(self.bins.edges))
        self._rows = BinnedRows(
            packed_rows,
            self.bins,
            packed_rows is rows,
            class_weights,
            settings,
            store_every,
        )

    def grow_to(self, rounds: int) -> BoostedTrees:
        """Train until the model has at least ``rounds`` trees and return it. Existing trees are not refitted."""
        for completed_rounds in range(len(self.increments), rounds):
            target, weight = histograms.own_label, 1.0
            if completed_rounds:
                target = self._slope
                weight = self._settings.learning_rate
                self._rows.add(self.increments[-1:])
            feature_subsets = sample_node_features(
                self._spark, self._settings, completed_rounds, len(self.bins.edges)
            )
            tree = Tree(self.bins, self._settings).grow(
                self._rows, target, feature_subsets
            )
            self.increments.append(tree.increment(weight))
            self._builder.add(tree.node_table(), weight)
        return BoostedTrees(self._builder.model(), len(self.increments))

    def close(self) -> None:
        """Unpersist the cached rows. Fitted models remain usable."""
        self._rows.close()


@dataclass(eq=False)
class BoostedRegressor(Learner):
    """Gradient-boosted tree regressor with squared error loss."""

    settings: Boosting

    def start(self, dataset: Rows, store_every: int = STORE_EVERY) -> Booster:
        """Create a :class:`Booster` for incremental training."""
        regressor = GBTRegressor(**to_mllib_params(self.settings))
        return Booster(
            dataset,
            self.settings,
            regressor,
            histograms.squared_error_slope,
            store_every,
        )

    def _fit(self, dataset: Rows) -> BoostedTrees:
        with closing(self.start(dataset)) as booster:
            return booster.grow_to(self.settings.rounds)


@dataclass(eq=False)
class BoostedClassifier(Learner):
    """Gradient-boosted tree classifier with log loss for 0/1 labels. Class weights are computed from the training data."""

    settings: Boosting

    def weighted(self, dataset: DataFrame) -> DataFrame:
        """Add a ``_weight`` column with each row's class weight."""
        scheme = self.settings.class_weighting
        counts = {} if scheme == "none" else class_counts(dataset, "label")
        return dataset.withColumn(
            "_weight",
            (
                class_weight_column("label", counts, scheme)
                if len(counts) > 1
                else lit(1.0)
            ),
        )

    def start(self, dataset: Rows, store_every: int = STORE_EVERY) -> Booster:
        """Create a :class:`Booster` for incremental training."""
        classifier = GBTClassifier(**to_mllib_params(self.settings))
        classifier.setRawPredictionCol("_raw").setProbabilityCol("_probability")
        return Booster(
            dataset,
            self.settings,
            classifier,
            histograms.log_loss_slope,
            store_every,
            self._class_weights,
        )

    def _class_weights(self, rows: PackedRows) -> list[float]:
        if rows.count(packing.OTHER_LABEL_KIND):
            raise ValueError("a label must be 0 or 1")
        counts = {label: rows.count(label) for label in (0, 1)}
        weights = (
            compute_class_weights(counts, self.settings.class_weighting)
            if all(counts.values())
            else {}
        )
        return [weights.get(label, 1.0) for label in counts]

    def _fit(self, dataset: Rows) -> BoostedTrees:
        with closing(self.start(dataset)) as booster:
            return booster.grow_to(self.settings.rounds)
