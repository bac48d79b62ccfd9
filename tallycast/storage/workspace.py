"""Intermediate tables on shared cluster storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallycast.session import is_local
from tallycast.storage.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for ``checkpoint()`` as well.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallycast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/tallycast/{label}-{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Like ``make_work_path``, but deleted when the ``scratch_scope`` or the application exits."""
    temp_folder = TemporaryFolder(
        spark, f"{ensure_checkpoint_dir(spark)}/tallycast/{label}"
    )
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(temp_folder.remove)
    return f"{temp_folder.path}/data"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit. Can decorate jobs that return no DataFrame."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, truncating its lineage.

    Use this when several jobs reuse an expensive result. Unlike a cache, it survives executor
    loss, and later scans still benefit from column pruning and predicate pushdown.
    """
    spark = frame.sparkSession
    path = make_scratch_path(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block; lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
