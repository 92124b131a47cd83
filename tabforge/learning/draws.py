"""Row and feature sampling for boosting. Uses Spark's own samplers, so a seed gives the same samples as in MLlib."""

import json
import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabforge.learning.settings import Boosting

ROUNDS_PER_WORD = 32


def sample_for_bin_edges(df: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample the rows whose quantiles are used as bin edges."""
    if share == 1:
        return df
    spark = df.sparkSession
    sample_seed = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(
        seed
    ).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, share, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def row_sample_bitmask(
    settings: Boosting, completed_rounds: int, num_rounds: int
) -> Column:
    """Build a bitmask marking which of the next ``num_rounds`` rounds sample a row, least significant bit first."""
    first_seed = settings.seed + completed_rounds + 1
    fraction = float(settings.subsample)
    bit_exprs = (
        f"IF(rand({first_seed + bit}L) < {fraction!r}D, {1 << bit}L, 0L)"
        for bit in range(num_rounds)
    )
    return expr(" | ".join(bit_exprs))


def sample_node_features(
    spark: SparkSession, settings: Boosting, completed_rounds: int, width: int
) -> Iterator[np.ndarray]:
    """Yield the candidate split features for each node of the next tree. Ties go to the feature listed first."""
    subset_size = math.ceil(settings.feature_share * width)
    if subset_size == width:
        yield from repeat(np.arange(width))
    jvm = spark._jvm
    rng = getattr(jvm, "java.util.Random")(settings.seed + completed_rounds)
    features = getattr(jvm, "scala.collection.immutable.Range$Exclusive")(0, width, 1)
    reservoir_sample = getattr(
        jvm, "org.apache.spark.util.random.SamplingUtils"
    ).reservoirSampleAndCount
    int_tag = getattr(jvm, "scala.reflect.ClassTag").Int()
    to_string = getattr(jvm, "java.util.Arrays").toString
    while True:
        yield np.array(
            json.loads(
                to_string(
                    reservoir_sample(
                        features.iterator(), subset_size, rng.nextLong(), int_tag
                    )._1()
                )
            )
        )
