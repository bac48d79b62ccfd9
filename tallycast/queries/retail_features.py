"""Feature engineering and correlation analysis queries for the retail models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.models.moments import Moments, PrincipalComponents, compute_vif
from tallycast.operators import correlations, indicator_features
from tallycast.operators.indicators import (
    INDICATORS,
    SERIES_KEYS,
    TARGET,
    deduplicate_observations,
)
from tallycast.operators.lags import LAG_FEATURES, ROW_KEYS, add_lags, has_all_lags
from tallycast.operators.scaling import standardize
from tallycast.operators.splits import RETAIL_SPLIT
from tallycast.operators.stress import add_stress_features
from tallycast.plans.training_set import build_training_set
from tallycast.queries import inputs
from tallycast.session import create_local_dataframe
from tallycast.storage.filesystem import write_json
from tallycast.storage.workspace import materialize, make_work_path


def availability_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the 33 lags available at forecast time and a completeness flag to the merged rows."""
    return add_lags(inputs.merged(spark, data_dir)).withColumn(
        "complete", has_all_lags()
    )


def engineer_indicator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature table: lags, calendar fields, rolling statistics and growth rates."""
    return indicator_features.engineer_features(inputs.merged(spark, data_dir))


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 3-, 6- and 12-period exponential moving averages of each series' prior values."""
    observations = deduplicate_observations(inputs.history(spark, data_dir)).dropna()
    return indicator_features.add_exponential_averages(
        observations, SERIES_KEYS, "observation_date", "value"
    )


def indicator_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period-over-period and year-over-year growth of the latest published values."""
    return indicator_features.compute_growth_rates(inputs.merged(spark, data_dir))


def indicator_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise products of the indicators' latest published values."""
    return indicator_features.compute_interactions(inputs.merged(spark, data_dir))


def economic_stress_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four economic stress measures and an overall stress flag per market and month."""
    features = add_stress_features(inputs.merged(spark, data_dir))
    return features.drop(*[indicator.name for indicator in INDICATORS])


def indicator_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the five indicators for each market."""
    return correlations.compute_correlation_matrix(inputs.merged(spark, data_dir))


def rank_lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and label each market's lag features by their correlation with sales."""
    market_correlations = correlations.compute_target_correlations(
        inputs.load_complete_lag_rows(spark, data_dir)
    )
    return correlations.rank_features(market_correlations)


def correlation_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each indicator's sales correlation decays with lag, averaged across markets."""
    market_correlations = correlations.compute_target_correlations(
        inputs.load_complete_lag_rows(spark, data_dir)
    )
    return correlations.compute_correlation_decay(market_correlations)


def build_indicator_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows with the strongly correlated lags in arrays to keep the schema fixed."""
    training_set = build_training_set(
        inputs.history(spark, data_dir), make_work_path(spark, "training-set")
    )
    return training_set.rows.select(
        *ROW_KEYS,
        TARGET,
        F.lit(training_set.features).cast("array<string>").alias("feature_names"),
        F.array(*training_set.features).cast("array<double>").alias("feature_values"),
    )


def scale_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize lag features using training set statistics, which are saved for scoring."""
    features = materialize(
        inputs.load_complete_lag_rows(spark, data_dir), "training-rows"
    )
    scales = Moments.of(features.filter(RETAIL_SPLIT.is_train), LAG_FEATURES).scales
    write_json(spark, f"{make_work_path(spark, 'scaling')}/scales.json", scales)
    split = F.when(RETAIL_SPLIT.is_train, "train").otherwise("test").alias("split")
    return standardize(features, scales).select(*ROW_KEYS, split, TARGET, *LAG_FEATURES)


def variance_inflation_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lag's R-squared against the other lags and its variance inflation factor."""
    moments = Moments.of(inputs.load_complete_lag_rows(spark, data_dir), LAG_FEATURES)
    rows = [
        (name, moments.n_rows, *stats) for name, stats in compute_vif(moments).items()
    ]
    return create_local_dataframe(
        spark, rows, "feature string, n_rows bigint, r_squared double, vif double"
    )


def lag_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lags' principal components and write each row's leading component scores."""
    features = materialize(
        inputs.load_complete_lag_rows(spark, data_dir), "training-rows"
    )
    pca = PrincipalComponents.of(Moments.of(features, LAG_FEATURES))
    pca.scores(features, ROW_KEYS).write.parquet(
        make_work_path(spark, "component-scores")
    )
    columns = pca.eigenvalues, pca.shares, pca.shares.cumsum(), pca.loadings
    return create_local_dataframe(
        spark,
        [(component, *values) for component, values in enumerate(zip(*columns), 1)],
        "component int, eigenvalue double, explained_share double, cumulative_share double, "
        "loadings array<double>",
    )
