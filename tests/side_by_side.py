"""Run queries concurrently. Small Spark jobs mostly wait, so this speeds up the test suite."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession

from tallycast.queries.catalog import QUERIES


def run_queries(
    spark: SparkSession, data_dir: str, query_names: Iterable[str]
) -> dict[str, Future]:
    """Return a completed future per query, holding its Arrow table or exception."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }
