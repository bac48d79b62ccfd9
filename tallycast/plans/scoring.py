"""On-demand scoring: serve prediction requests and refresh the feature lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.models.demand import load_demand_model
from tallycast.models.trees import BoostedTrees
from tallycast.operators.demand_features import build_next_month_features
from tallycast.sources.requests import parse_payloads
from tallycast.sources.tables import replace_table


def build_responses(requests: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return one response per ``request_id``, with forecasts in payload order or an error message.

    Redelivered requests are deduplicated after scoring, so the small responses are shuffled
    rather than the payloads.
    """
    response_columns = {
        "status": F.when(F.col("problem").isNull(), "success").otherwise("error"),
        "prediction": model.predict_lists(F.col("values")),
        "message": F.col("problem"),
    }
    responses = parse_payloads(requests, model.features).withColumns(response_columns)
    return responses.drop("values", "problem").dropDuplicates(["request_id"])


def score_and_write_responses(
    requests: DataFrame, model_path: str, output_dir: str
) -> DataFrame:
    """Score the requests, overwrite the ``responses`` audit table and return it."""
    model = load_demand_model(requests.sparkSession, model_path)
    return replace_table(build_responses(requests, model), f"{output_dir}/responses")


def refresh_feature_lookup(totals: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite and return the ``next_month_features`` table, which has one row per product.

    Files are sorted by product, so a lookup reads only one row group per file.
    """
    features = build_next_month_features(totals).sortWithinPartitions("product_id")
    return replace_table(features, f"{output_dir}/next_month_features")
