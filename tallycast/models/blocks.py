"""Training rows cached on the executors as NumPy blocks, for iterative model fitting.

This is the only module that creates RDDs, as MLlib's iterative solvers do. Fitting makes hundreds
of passes over the same rows. With DataFrame queries, every pass would repeat query planning and
the conversion to Arrow.
"""

import gc
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from tallycast.models.arrays import coalesce_batches
from tallycast.session import cores_per_job
from tallycast.storage.workspace import ensure_checkpoint_dir

Block = TypeVar("Block")

# With fewer rows, a task spends more time returning its summary than computing it.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 4_000_000
# Approximate limit on the summaries merged by one process. Larger jobs use tree aggregation.
MAX_FAN_IN = 32
# Up to this row count, a separate reduce stage would double the duration of a pass. Instead, both
# tasks run the reduce step at the start of the next pass.
MAX_ROWS_FOR_ONE_STAGE = 100_000


class Blocks(Generic[Block]):
    """The rows of a DataFrame, converted to cached blocks. Use as a context manager.

    The original blocks are checkpointed to the shared directory once. Updated blocks are only
    cached: if an executor is lost, its tasks reload the checkpoint and replay the updates.
    """

    def __init__(
        self, df: DataFrame, n_rows: int, convert: Callable[[pa.Table], Block]
    ):
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in coalesce_batches(batches):
                yield pa.record_batch({"block": [pickle.dumps(convert(table))]})

        spark = df.sparkSession
        ensure_checkpoint_dir(spark)
        # More tasks speed up summarizing but slow down merging. The square root balances the two.
        parallelism = min(
            cores_per_job(spark), math.ceil(math.sqrt(n_rows / MIN_ROWS_PER_TASK))
        )
        self._n_tasks = max(2, parallelism, math.ceil(n_rows / MAX_ROWS_PER_TASK))
        serialized = df.repartition(self._n_tasks).mapInArrow(
            serialize_blocks, "block binary"
        )
        self._originals = _persist_blocks(
            serialized.rdd.map(lambda row: pickle.loads(row[0]))
        )
        self._originals.checkpoint()
        self._versions = [self._originals]
        self._codes: dict[tuple, bytes] = {}
        self._has_one_stage = n_rows <= MAX_ROWS_FOR_ONE_STAGE and self._n_tasks == 2
        self._n_expected_passes = 1
        self._conclusions: list[RDD] = []

    def __enter__(self) -> "Blocks[Block]":
        return self

    def __exit__(self, *_) -> None:
        self.forget()
        self._release(keep=0)

    def total(
        self, summarize: Callable[..., list[np.ndarray]], *arguments
    ) -> list[np.ndarray]:
        """Summarize each block as a list of arrays and sum the lists element-wise, in one pass.

        Serializing a function costs as much as a short pass, so a reused ``summarize`` is
        serialized only once. Supply values that vary between passes as plain ``arguments``.
        """
        _, sums = _merge(self._summaries(summarize, arguments).collect())
        self._release(keep=1)
        return sums

    def conclude(
        self,
        summarize: Callable[..., list[np.ndarray]],
        decide: Callable[..., tuple],
        request: list,
        *arguments,
    ) -> tuple:
        """Aggregate like ``total``, but process the sums on executors and collect only the result.

        Given the sums of ``summarize(block, request, *arguments)``, ``decide(state, sums,
        request)`` returns the new state and the next request, both as plain data. The state stays
        on the executors for the next call. It is None initially and after ``forget``.

        Returns the next request, plus the state once that request is empty. For a small table,
        the first call chains up to as many passes as the previous run needed to finish.
        """
        summaries = self._summaries(summarize, (request, *arguments)).partitionBy(
            1, int
        )
        is_chained = self._has_one_stage and not self._conclusions
        if self._conclusions:
            summaries = self._conclusions[-1].cartesian(summaries).map(_with_progress)
        elif is_chained:
            run_next_pass = self._task(
                _finish_pass_and_summarize, (decide, summarize), request, arguments
            )
            for _ in range(self._n_expected_passes - 1):
                pairs = self._versions[-1].cartesian(summaries)
                summaries = pairs.mapPartitionsWithIndex(run_next_pass).partitionBy(
                    1, int
                )
        result_rdd = summaries.mapPartitions(self._task(_finish_pass, decide, request))
        self._conclusions.append(
            result_rdd if is_chained else _persist_blocks(result_rdd)
        )
        ((self._n_expected_passes, request, state),) = result_rdd.values().collect()
        self._release(keep=1)
        return request, state

    def forget(self) -> None:
        """Release the state kept by ``conclude`` and the shuffle files needed to recompute it."""
        for result_rdd in self._conclusions:
            if result_rdd.is_cached:
                result_rdd.unpersist()
        if self._conclusions:
            self._conclusions[-1].cleanShuffleDependencies()
        self._conclusions = []

    @contextmanager
    def grouped(
        self, emit_pairs: Callable[[Iterable[Block]], Iterable[tuple]], n_tasks: int
    ) -> Iterator[RDD]:
        """Map each partition's blocks to key-value pairs with ``emit_pairs`` and group by key.

        Integer key ``k`` goes to task ``k % n_tasks``, which holds all of its values in memory.
        The shuffle files are released when the context exits.
        """
        shuffled = (
            self._versions[-1].mapPartitions(emit_pairs).partitionBy(n_tasks, int)
        )
        try:
            yield shuffled.mapPartitions(_group_by_key)
        finally:
            shuffled.cleanShuffleDependencies(blocking=True)

    def update(self, change: Callable[[Block], Block]) -> None:
        """Replace each block with an updated copy, which the next pass computes and caches."""
        self._versions.append(_persist_blocks(self._versions[-1].map(change)))

    def restart(self, change: Callable[[Block], Block]) -> None:
        """Like ``update``, but start from the original blocks to keep the lineage short."""
        self._versions.append(_persist_blocks(self._originals.map(change)))

    def _summaries(self, summarize: Callable, arguments: tuple) -> RDD:
        """Tree-aggregate the block summaries into at most ``MAX_FAN_IN`` partial sums."""
        blocks = self._versions[-1]
        n_partitions = self._n_tasks
        summaries = blocks.mapPartitionsWithIndex(
            self._task(_summarize_partition, summarize, arguments)
        )
        while n_partitions > MAX_FAN_IN:
            n_partitions = math.ceil(n_partitions / MAX_FAN_IN)
            summaries = summaries.partitionBy(n_partitions, int).mapPartitionsWithIndex(
                _merge_summaries
            )
        return summaries

    def _task(self, step: Callable, function: Callable | tuple, *arguments) -> Callable:
        if (step, function) not in self._codes:
            self._codes[step, function] = cloudpickle.dumps(partial(step, function))
        return partial(_run_serialised_step, self._codes[step, function], *arguments)

    def _release(self, keep: int) -> None:
        while len(self._versions) > keep:
            self._versions.pop(0).unpersist()


def _persist_blocks(blocks: RDD) -> RDD:
    # Serialized storage levels would decompress every block on every pass.
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _group_by_key(parts: Iterable[tuple]) -> Iterator[tuple[int, list]]:
    groups = defaultdict(list)
    for key, value in parts:
        groups[key].append(value)
    while groups:
        yield groups.popitem()


def _run_serialised_step(code: bytes, *arguments):
    # Workers run a full garbage collection after every task, which takes longer than a short
    # pass. Freeze once to exclude the imported modules from those collections.
    step = pickle.loads(code)
    if not gc.get_freeze_count():
        gc.freeze()
    return step(*arguments)


def _summarize_partition(
    summarize: Callable, arguments: tuple, index: int, blocks: Iterable
) -> list[tuple]:
    return [(index, (None, _compute_sparse_summary(summarize, arguments, blocks)))]


def _compute_sparse_summary(
    summarize: Callable, arguments: tuple, blocks: Iterable
) -> list[tuple]:
    sums = reduce(
        _add_summaries, (summarize(block, *arguments) for block in blocks), []
    )
    return list(map(_to_sparse, sums))


def _merge_summaries(index: int, parts: Iterable[tuple]) -> list[tuple]:
    progress, sums = _merge(parts)
    return [(index, (progress, list(map(_to_sparse, sums))))]


def _with_progress(pair: tuple) -> tuple:
    (progress, _), (source_partition, (_, sums)) = pair
    return source_partition, (progress, sums)


def _finish_pass(
    decide: Callable, first_question: list, parts: Iterable[tuple]
) -> list[tuple]:
    n_passes, request, state = progress = _advance_progress(
        decide, first_question, parts
    )
    return [(progress, (n_passes, request, None if request else state))]


def _finish_pass_and_summarize(
    functions: tuple,
    first_question: list,
    arguments: tuple,
    index: int,
    pairs: Iterable[tuple],
) -> list[tuple]:
    """Finish a pass and run the next, given the cross join of a task's blocks and partial sums."""
    (decide, summarize), parts, blocks = functions, {}, []
    for block, (source_partition, part) in pairs:
        parts[source_partition] = part
        if source_partition == next(iter(parts)):
            blocks.append(block)
    if not blocks:
        return []
    _, request, _ = progress = _advance_progress(decide, first_question, parts.items())
    summary = (
        _compute_sparse_summary(summarize, (request, *arguments), blocks)
        if request
        else []
    )
    return [(index, (progress, summary))]


def _advance_progress(
    decide: Callable, first_question: list, parts: Iterable[tuple]
) -> tuple:
    """Return the progress after a pass: the pass count, the next request and the state.

    ``first_question`` is the initial request, used when ``parts`` carries no earlier progress.
    """
    progress, sums = _merge(parts)
    n_passes, request, state = progress or (0, first_question, None)
    if request:
        n_passes, (state, request) = n_passes + 1, decide(state, sums, request)
    return n_passes, request, state


def _merge(parts: Iterable[tuple]) -> tuple:
    progress, sums = None, []
    for _, (part_progress, sparse_sums) in parts:
        progress = progress if part_progress is None else part_progress
        sums = _add_summaries(sums, [_to_dense(*array) for array in sparse_sums])
    return progress, sums


def _add_summaries(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
    if not (left and right):
        return left or right
    return [first + second for first, second in zip(left, right, strict=True)]


def _to_sparse(array: np.ndarray) -> tuple:
    is_nonzero = np.ravel(array) != 0
    return np.shape(array), np.packbits(is_nonzero), np.compress(is_nonzero, array)


def _to_dense(shape: tuple, bitmask: np.ndarray, values: np.ndarray) -> np.ndarray:
    array = np.zeros(math.prod(shape), values.dtype)
    array[np.flatnonzero(np.unpackbits(bitmask).view(bool))] = values
    return array.reshape(shape)
