"""Small synthetic regression and classification datasets with a known signal."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tabforge.learning.features import FeatureEncoder, materialize_training_table

FEATURES = ["x", "colour", "noise", "constant"]


@pytest.fixture(scope="package")
def regression_rows(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=600)
    colour = rng.choice(np.array(["red", "green", "blue", None]), 600)
    label = 2 * x + 3 * (colour == "green") * (x > 0) + rng.normal(size=600)
    pdf = pd.DataFrame(
        {
            "id": range(600),
            "x": x,
            "colour": colour,
            "noise": rng.random(600),
            "label": label,
        }
    )
    pdf.loc[::25, "x"] = np.nan
    df = spark.createDataFrame(
        pdf.assign(constant=1.0, fold=(pdf.id % 3).astype("int32"))
    )
    return materialize_training_table(
        FeatureEncoder(FEATURES).fit(df).transform(df), "id"
    )


@pytest.fixture(scope="package")
def classification_rows(regression_rows):
    return regression_rows.withColumn("label", (col("label") > 2).cast("int"))
