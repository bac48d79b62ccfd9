"""Global row numbers and exact quantiles, without shuffling all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.reshape import explode_rows
from tallycast.session import create_local_dataframe
from tallycast.storage.workspace import materialize


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Prepend a 1-based ``position`` column ordered by ``order_by``, which must have no ties.

    An unpartitioned ``row_number`` would sort the whole table in a single task. Instead, rows are
    range-partitioned, numbered within each partition and offset by the preceding partitions' sizes.
    """
    id_exprs = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_exprs), "ordered")
    # Collects only one row per shuffle partition, regardless of table size.
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )
    start_positions = accumulate(
        (n_rows for _, _, n_rows in partition_stats), initial=1
    )
    offsets_df = create_local_dataframe(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(
                partition_stats, start_positions
            )
        ],
        "_slice int, _shift bigint",
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    return sorted_df.join(F.broadcast(offsets_df), "_slice").select(
        position, *df.columns
    )


def exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    levels: Mapping[str, float],
    row_keys: Sequence[str],
) -> DataFrame:
    """Compute each group's linearly interpolated quantiles at the named ``levels``.

    Spark's ``percentile`` buffers a group's values in one task's memory. This instead uses a
    range-partitioned sort and looks up the two rows around each quantile, so groups can be of any
    size. ``row_keys`` identify a row within its group, which lets tied values span partitions too.
    """
    sort_cols = [group_col, value_col, *row_keys]
    ranked_df = with_global_row_number(df.select(sort_cols), sort_cols)
    groups_df = ranked_df.groupBy(group_col).agg(
        F.min("position").alias("start"), F.count("*").alias("size")
    )
    offsets = {name: (F.col("size") - 1) * level for name, level in levels.items()}
    bounding_positions = explode_rows(
        {
            "level": name,
            "position": F.col("start") + round_fn(offset),
            "weight": offset % 1,
        }
        for name, offset in offsets.items()
        for round_fn in (F.floor, F.ceil)
    )
    lower, upper = F.min(value_col), F.max(value_col)
    return (
        ranked_df.join(groups_df.select(bounding_positions), "position")
        .groupBy(group_col)
        .pivot("level", list(levels))
        .agg(lower + F.max("weight") * (upper - lower))
    )
