"""Per-market correlations between indicators, and between lag features and the target."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.reshape import explode_rows
from tallycast.functions.stats import pearson, snap_to_zero
from tallycast.operators.indicators import INDICATORS, TARGET, Indicator
from tallycast.operators.lags import LAG_FEATURES, LAGS, Lag
from tallycast.session import create_local_dataframe

# Absolute correlation thresholds above which a feature is a strong or moderate predictor.
STRONG_CORRELATION = 0.80
MODERATE_CORRELATION = 0.50


def compute_correlation_matrix(
    merged_df: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Compute each market's indicator correlation matrix in long format, one row per cell."""
    indicator_names = [indicator.name for indicator in indicators]
    upper_triangle = explode_rows(
        {"a": name_a, "b": name_b, "x": F.col(name_a), "y": F.col(name_b)}
        for name_a, name_b in combinations_with_replacement(indicator_names, 2)
    )
    a, b = F.col("a"), F.col("b")
    return (
        merged_df.select("market_id", upper_triangle)
        .groupBy("market_id", a, b)
        .agg(F.count("*").alias("n_months"), _correlation("x", "y"))
        .withColumn("indicator_a", F.explode(F.array_distinct(F.array(a, b))))
        .withColumn("indicator_b", F.when(F.col("indicator_a") == a, b).otherwise(a))
        .select("market_id", "indicator_a", "indicator_b", "n_months", "r")
    )


def compute_target_correlations(
    df: DataFrame, features: Sequence[str] = LAG_FEATURES, target: str = TARGET
) -> DataFrame:
    """Compute each feature's Pearson correlation ``r`` with the target, per market."""
    feature_values = F.posexplode(F.array(*features)).alias("index", "value")
    return (
        df.select("market_id", target, feature_values)
        .groupBy("market_id", "index")
        .agg(F.count("*").alias("n_rows"), _correlation("value", target))
        .select(
            "market_id",
            F.get(F.lit(list(features)), "index").alias("feature"),
            "n_rows",
            "r",
        )
    )


def rank_features(
    correlations_df: DataFrame, strong_threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Rank and label each market's features by absolute ``r``, and recommend the strong ones."""
    # Round so that floating-point summation order cannot break ties between features.
    abs_r = F.round(F.abs("r"), 9)
    rank_window = Window.partitionBy("market_id").orderBy(
        abs_r.desc_nulls_last(), "feature"
    )
    strength = (
        F.when(abs_r > strong_threshold, "strong")
        .when(abs_r > MODERATE_CORRELATION, "moderate")
        .otherwise("weak")
    )
    return correlations_df.withColumns(
        {
            "position": F.row_number().over(rank_window),
            "strength": strength,
            "recommended": strength == "strong",
        }
    )


def compute_correlation_decay(
    correlations_df: DataFrame, lags: Sequence[Lag] = LAGS
) -> DataFrame:
    """Compute each lag's mean correlation across markets and its decay from the shortest lag."""
    means_df = correlations_df.groupBy("feature").agg(
        F.count("r").alias("n_markets"),
        snap_to_zero(F.avg("r")).alias("mean_r"),
        F.avg(F.abs("r")).alias("mean_abs_r"),
    )
    features_df = create_local_dataframe(
        correlations_df.sparkSession,
        [(lag.name, lag.column, lag.months) for lag in lags],
        "feature string, indicator string, lag_months int",
    )
    baseline_abs_r = F.first("mean_abs_r").over(
        Window.partitionBy("indicator").orderBy("lag_months")
    )
    return (
        features_df.join(means_df, "feature", "left")
        .fillna({"n_markets": 0})
        .withColumn("decay", snap_to_zero(baseline_abs_r - F.col("mean_abs_r")))
        .drop("feature")
    )


def _correlation(x: str, y: str) -> Column:
    return snap_to_zero(pearson(F.col(x), F.col(y))).alias("r")
