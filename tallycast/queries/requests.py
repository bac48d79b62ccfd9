"""Queries that parse, validate and score JSON prediction requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallycast.models.moments import Moments
from tallycast.operators.demand_features import FEATURES
from tallycast.operators.scaling import find_feature_outliers
from tallycast.operators.splits import DEMAND_SPLIT
from tallycast.plans.scoring import score_and_write_responses
from tallycast.queries import inputs
from tallycast.sources.csv_files import write_reports
from tallycast.sources.requests import (
    parse_and_deduplicate_requests,
    find_invalid_requests,
    explode_request_records,
)
from tallycast.storage.workspace import materialize, make_work_path
from tallycast.streaming.inbox import backfill
from tallycast.streaming.requests import follow_requests, read_responses


def parse_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid requests into one feature row per record; report invalid ones with reasons."""
    parsed = materialize(
        parse_and_deduplicate_requests(inputs.requests(spark, data_dir), FEATURES),
        "requests",
    )
    write_reports(
        {"invalid": find_invalid_requests(parsed)}, make_work_path(spark, "requests")
    )
    return explode_request_records(parsed, FEATURES)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the saved model, returning a list of forecasts or an error."""
    requests = inputs.requests(spark, data_dir)
    work_dir = make_work_path(spark, "responses")
    return score_and_write_responses(
        requests, inputs.model_path(data_dir), work_dir
    ).drop("received_at")


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests in a streaming job and return the response table."""
    work_dir = make_work_path(spark, "request-stream")
    start_stream = partial(follow_requests, model_path=inputs.model_path(data_dir))
    backfill(inputs.requests(spark, data_dir), start_stream, work_dir)
    return read_responses(spark, work_dir)


def flag_anomalous_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request features more than three standard deviations from the training mean."""
    train = inputs.load_demand_features(spark, data_dir).filter(DEMAND_SPLIT.is_train)
    parsed = parse_and_deduplicate_requests(inputs.requests(spark, data_dir), FEATURES)
    records = explode_request_records(parsed, FEATURES)
    return find_feature_outliers(
        records, ["request_id", "record_no"], Moments.of(train, FEATURES).scales
    )
