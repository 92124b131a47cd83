"""Build MLlib GBT models from individual trees, and broadcast their trees as node arrays."""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.param import Params
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabforge.learning import trees
from tabforge.limits import BROADCAST_BYTES
from tabforge.runtime import new_scratch_dir, register_pickle_by_value
from tabforge.sources.files import remove_directory

register_pickle_by_value(trees)

type BoostedModel = GBTRegressionModel | GBTClassificationModel


class ForestPart(NamedTuple):
    """The broadcast trees for a consecutive range of boosting ``rounds`` (1-based)."""

    rounds: range
    forest: Broadcast[trees.Forest]


def broadcast_trees(model: BoostedModel, scale: float) -> list[ForestPart]:
    """Broadcast the trees in chunks that fit the broadcast limit. An oversized tree gets its own chunk.

    PySpark exposes tree nodes only through the saved model data. Sizes are computed before any chunk is collected.
    """
    spark = SparkSession.active()
    model.save(path := new_scratch_dir(spark, "nodes"))
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    weight = col("impurityStats")[0].alias("weight")
    nodes_df = nodes_df.select(
        "treeID", "id", "leftChild", "rightChild", "prediction", weight, "split.*"
    )
    size_expr = F.sum(
        trees.NODE_BYTES + trees.OPERAND_BYTES * F.size("leftCategoriesOrThreshold")
    )
    tree_sizes = [
        tree_bytes
        for _, tree_bytes in sorted(nodes_df.groupBy("treeID").agg(size_expr).collect())
    ]
    chunks = []
    scales = scale * np.array(model.treeWeights)
    for rounds in _split_by_size_limit(tree_sizes, BROADCAST_BYTES.of(nodes_df)):
        chunk_df = nodes_df.filter(col("treeID").between(rounds[0] - 1, rounds[-1] - 1))
        chunks.append(
            ForestPart(
                rounds,
                spark.sparkContext.broadcast(trees.flatten(chunk_df.toArrow(), scales)),
            )
        )
    remove_directory(spark, path)
    return chunks


def _split_by_size_limit(sizes: Sequence[int], limit: int) -> list[range]:
    starts, chunk_bytes = [], 0
    for round_no, size in enumerate(sizes, 1):
        if not starts or chunk_bytes + size > limit:
            starts.append(round_no)
            chunk_bytes = 0
        chunk_bytes += size
    return list(map(range, starts, [*starts[1:], len(sizes) + 1]))


def slice_model[M: BoostedModel](
    model: M, start: int, end: int, extra: tuple[BoostedModel, float] | None = None
) -> M:
    """Return a copy of ``model`` with only the trees from ``start`` (inclusive) to ``end`` (exclusive).

    If an ``extra`` (model, weight) pair is given, that model's first tree is appended with that weight.
    MLlib has a public constructor for this, but only on the JVM.
    """
    jvm = SparkSession.active()._jvm
    original = model._java_obj
    size = end - start + bool(extra)

    def copy_slice(array: JavaArray) -> JavaArray:
        copy = getattr(jvm, "java.lang.reflect.Array").newInstance(
            array.getClass().getComponentType(), size
        )
        getattr(jvm, "java.lang.System").arraycopy(array, start, copy, 0, end - start)
        return copy

    java_trees = copy_slice(original.trees())
    weights = copy_slice(original.treeWeights())
    if extra:
        java_trees[end - start], weights[end - start] = extra[0]._java_obj.trees()[
            0
        ], float(extra[1])
    return _wrap_java_model(
        type(model),
        getattr(jvm, original.getClass().getName())(model.uid, java_trees, weights),
        model,
    )


class ModelBuilder:
    """Assembles trees over ``width`` features into the GBT model type that matches an MLlib ``estimator``."""

    def __init__(
        self, spark: SparkSession, estimator: GBTRegressor | GBTClassifier, width: int
    ) -> None:
        self._jvm = spark._jvm
        self._new_array = spark.sparkContext._gateway.new_array
        self._estimator, self._width = estimator, width
        self._tree = getattr(
            self._jvm, "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
        )
        read_write_class = "org.apache.spark.ml.tree.DecisionTreeModelReadWrite"
        self._root_of = getattr(self._jvm, read_write_class).buildTreeFromNodes
        self._node_table = self._new_array(
            getattr(self._jvm, f"{read_write_class}$NodeData"), 0
        ).getClass()
        # Serializing a tree as JSON sends it to the JVM in one Py4J call instead of several per node.
        self._json = getattr(self._jvm, "com.fasterxml.jackson.databind.ObjectMapper")()
        self._json.registerModule(
            getattr(
                self._jvm, "com.fasterxml.jackson.module.scala.DefaultScalaModule"
            )()
        )
        self._members = getattr(self._jvm, "java.util.ArrayList")()
        self._weights = []

    def add(self, node_table: list[dict], weight: float) -> None:
        """Append a tree, given as node records in MLlib's persistence format."""
        root = self._root_of(
            self._json.readValue(json.dumps(node_table), self._node_table), "variance"
        )
        self._members.add(self._tree(root, self._width))
        self._weights.append(weight)

    def model(self) -> BoostedModel:
        """Build a model from all trees added so far."""
        cls = (
            GBTClassificationModel
            if isinstance(self._estimator, GBTClassifier)
            else GBTRegressionModel
        )
        java_trees = self._new_array(self._tree, len(self._weights))
        getattr(self._jvm, "java.lang.System").arraycopy(
            self._members.toArray(), 0, java_trees, 0, len(self._weights)
        )
        weights = self._json.readValue(
            json.dumps(self._weights), self._new_array(self._jvm.double, 0).getClass()
        )
        java_cls = getattr(
            self._jvm,
            f"{cls.__module__}.{cls.__name__}".replace("pyspark", "org.apache.spark"),
        )
        return _wrap_java_model(
            cls,
            java_cls(self._estimator.uid, java_trees, weights, self._width),
            self._estimator,
        )


def _wrap_java_model[M: BoostedModel](
    model_cls: type[M], java_model: JavaObject, params: Params
) -> M:
    model = model_cls.__new__(model_cls)
    # Shadow ``trees`` during init: param discovery would otherwise wrap every tree in Python, at about 10 ms each.
    model.trees = []
    model.__init__(java_model)
    params._copyValues(model)
    del model.trees
    return model
