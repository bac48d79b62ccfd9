"""Repartitioning helpers that maintain parallelism in compute-heavy stages with small inputs."""

from pyspark.sql import DataFrame

from tallycast.session import shuffle_partitions


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into exactly the configured number of shuffle partitions.

    An explicit count stops adaptive query execution from coalescing partitions by input size,
    which leaves cores idle when a small input produces many rows or is expensive to process.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer partitions than cores.

    Intended for tables with one document per row, where decoding costs far more than reading.
    Large tables already have enough partitions and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df
