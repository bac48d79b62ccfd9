"""Score prediction requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallycast.models.demand import load_demand_model
from tallycast.plans.scoring import build_responses
from tallycast.storage.committed_table import CommittedTable
from tallycast.storage.workspace import cached
from tallycast.streaming.inbox import read_inbox, start

RESPONSE_SCHEMA = (
    "request_id string, received_at timestamp_ntz, status string, prediction array<double>, "
    "message string"
)


def follow_requests(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    model_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one response per request to the ``responses`` table, ignoring duplicate deliveries.

    The model is loaded once at query start. Duplicates share the original's ``received_at``, so
    each batch is deduplicated only against the responses in its own date partitions.
    """
    model = load_demand_model(spark, model_path)
    table = _response_table(spark, output_dir)

    def score_batch(batch: DataFrame, load_id: str) -> None:
        with cached(build_responses(batch, model)) as responses:
            existing = table.read(table.periods_of(responses))
            table.append(responses.join(existing, "request_id", "left_anti"), load_id)

    return start(
        read_inbox(spark, inbox, "predict_requests"), score_batch, output_dir, interval
    )


def read_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the responses committed so far by ``follow_requests``."""
    return _response_table(spark, output_dir).read()


def _response_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    received_date = F.col("received_at").cast("date")
    return CommittedTable(
        spark, f"{output_dir}/responses", RESPONSE_SCHEMA, received_date
    )
