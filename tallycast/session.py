"""Utilities for creating a Spark session and sharing it across concurrent jobs."""

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression slows down wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A short Python task can wait 40 ms for a TCP ACK, and fitting a model runs thousands of tasks.
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
}
MAX_CONCURRENT_JOBS = 8

_N_CONCURRENT: ContextVar[int] = ContextVar("concurrent jobs", default=1)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("tallycast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(conf or {})}).getOrCreate()
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions(spark)))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count (default: one per core locally, otherwise 200)."""
    fallback = str(spark.sparkContext.defaultParallelism) if is_local(spark) else "200"
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions", fallback)
    )


def map_concurrently(
    job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool to use cores that would otherwise be idle."""
    items = list(items)

    def run_job(item: Item) -> Result:
        _N_CONCURRENT.set(_N_CONCURRENT.get() * min(len(items), MAX_CONCURRENT_JOBS))
        return job(item)

    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(run_job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def cores_per_job(spark: SparkSession) -> int:
    """Return a job's core budget: up to twice its fair share, since other jobs are often idle."""
    cores = spark.sparkContext.defaultParallelism
    return min(cores, math.ceil(2 * cores / _N_CONCURRENT.get()))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. one row per feature or fold, without triggering a Spark job.

    Each row is a tuple in ``schema`` order, or a dict whose missing keys become null.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
