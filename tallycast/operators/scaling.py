"""Feature standardization and outlier detection using the training ``mean`` and ``std``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.reshape import explode_rows
from tallycast.functions.stats import exceeds_threshold, snap_to_zero, z_score

Scales = Mapping[str, Mapping[str, float]]


def standardize(df: DataFrame, scales: Scales) -> DataFrame:
    """Replace each feature with its z-score, or with 0 if it was constant in training."""
    scores = {
        name: (
            snap_to_zero((F.col(name) - stats["mean"]) / stats["std"])
            if stats["std"]
            else F.lit(0.0)
        )
        for name, stats in scales.items()
    }
    return df.withColumns(scores)


def find_feature_outliers(
    df: DataFrame, keys: Sequence[str], scales: Scales, threshold: float = 3.0
) -> DataFrame:
    """Return one row per value over ``threshold`` standard deviations from its training mean."""
    values = explode_rows(
        {
            "feature": name,
            "value": F.col(name),
            "train_mean": stats["mean"],
            "train_std": stats["std"],
        }
        for name, stats in scales.items()
    )
    score = z_score(F.col("value"), F.col("train_mean"), F.col("train_std"))
    return (
        df.select(*keys, values)
        .filter(exceeds_threshold(score, threshold))
        .withColumn("z_score", score)
    )
