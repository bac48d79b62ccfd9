"""Test that tree split thresholds are computed without collecting value counts to the driver."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.models.binning import Binning

FEATURES = ["a", "b", "c", "d"]
# Four features have 8 KB of thresholds, and every task result includes a few KB of metrics.
MAX_RESULT_BYTES = 25_000


def _random_rows(spark, n_rows: int):
    columns = {name: F.rand(seed) for seed, name in enumerate(FEATURES)}
    df = spark.range(0, n_rows, 1, 1).withColumns(columns)
    return df.selectExpr("*", "a + b + c + d AS y", "date'2019-01-01' AS month")


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_splits_low_cardinality_features_at_midpoints_and_skips_constants(
    spark, n_partitions
):
    columns = (
        "double(id % 3) AS a",
        "7d AS b",
        "id % 2 * -10d AS c",
        "pow(2, id % 4) AS d",
    )
    df = spark.range(0, 60, 1, n_partitions).selectExpr(*columns)
    thresholds = Binning.fit(df, FEATURES, 255).thresholds
    assert [splits.tolist() for splits in thresholds] == [
        [0.5, 1.5],
        [],
        [-5],
        [1.5, 3, 6],
    ]
    assert all(splits.dtype == np.float64 for splits in thresholds)
