"""Lookup joins for fact tables whose join keys may be heavily skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 2**20
# Keys above this share of the fact rows are salted, so there are at most 100 hot keys.
# Milder skew is left to adaptive query execution (AQE).
HOT_KEY_SHARE = 0.01
N_SALTS = 256


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join ``facts_df`` with ``lookup_df``, which must have one row per ``join_key``.

    The lookup table's size is estimated first, and it is broadcast only if small enough. Otherwise
    hot keys are salted to spread their fact rows across tasks, and only those keys' lookup rows
    are replicated.
    """
    row_bytes = F.octet_length(F.to_json(F.struct(*lookup_df.columns)))
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return facts_df.join(F.broadcast(lookup_df), join_key, "left")

    # Identify hot keys by hash, since a composite key cannot be expressed as a literal.
    # Cast to a common type so that equal keys of different types get the same hash.
    key_type = (
        facts_df.select(join_key).union(lookup_df.select(join_key)).schema[0].dataType
    )
    key_hash = F.xxhash64(F.col(join_key).cast(key_type))
    hot_key_hashes = (
        facts_df.select(key_hash.alias("_hash"))
        .freqItems(["_hash"], HOT_KEY_SHARE)
        .first()[0]
    )
    is_hot_key = F.col(join_key).isNull() | key_hash.isin(hot_key_hashes)
    n_salts = F.when(is_hot_key, N_SALTS).otherwise(1)
    salted_df = facts_df.withColumn("_salt", F.pmod(_row_hash(facts_df), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash that differs for duplicates across partitions but is stable on task retry."""
    return F.hash(F.spark_partition_id(), *df.columns)
