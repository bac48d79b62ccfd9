"""Helpers for measuring the resource usage of Spark jobs."""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def peak_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the peak observed disk usage of its shuffle files, in bytes."""
    local_dirs = list(
        spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    )

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    preexisting, peak = get_file_sizes(), 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while wait([future], timeout=0.02).not_done:
            peak = max(
                peak,
                sum(
                    size
                    for path, size in get_file_sizes().items()
                    if path not in preexisting
                ),
            )
        future.result()
    return peak


def max_task_result_bytes(
    spark: SparkSession, job: Callable[[], object], module: str = ""
) -> float:
    """Run ``job`` and return the largest mean task result size of any result stage, in bytes.

    If ``module`` is given, only stages submitted from that module are considered.
    """
    store = spark.sparkContext._jsc.sc().statusStore()
    stages = [
        store.lastStageAttempt(max(stage_ids))
        for stage_ids in _stages_by_job(spark, job)
    ]
    return max(
        stage.resultSize() / stage.numTasks()
        for stage in stages
        if module in stage.name()
    )


def task_result_totals(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[int, int]:
    """Run ``job`` and return the number of completed tasks and their total result size in bytes."""
    store = spark.sparkContext._jsc.sc().statusStore()
    stages = list(map(store.lastStageAttempt, set().union(*_stages_by_job(spark, job))))
    n_tasks = sum(stage.numCompleteTasks() for stage in stages)
    return n_tasks, sum(stage.resultSize() for stage in stages)


def _stages_by_job(spark: SparkSession, job: Callable[[], object]) -> list[list[int]]:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return [
        list(job_info.stageIds)
        for job_info in map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    ]
