"""Persisted indicator history, with upserts for newly published and revised values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.operators.releases import (
    STORED_HISTORY_SCHEMA,
    apply_releases,
    to_stored_history,
)
from tallycast.storage.committed_table import CommittedTable

_INITIAL_LOAD = "history"


class StoredHistory:
    """One row per observation, partitioned by year so revisions rewrite only the affected years."""

    def __init__(self, spark: SparkSession, table_dir: str):
        year = F.year("observation_date")
        self._table = CommittedTable(spark, table_dir, STORED_HISTORY_SCHEMA, year)

    def read(self) -> DataFrame:
        """Return the current history, which can be used wherever observations are expected."""
        return self._table.read()

    def is_initialized(self) -> bool:
        """Return whether the initial load has been committed."""
        return self._table.has_load(_INITIAL_LOAD)

    def initialize(self, history: DataFrame) -> None:
        """Store the history that releases are applied to. Only the first call has an effect."""
        self._table.append(to_stored_history(history), _INITIAL_LOAD)

    def apply(self, releases: DataFrame) -> None:
        """Upsert a load of releases. Loads may arrive out of order or more than once."""
        if not self.is_initialized():
            raise ValueError("Store the history before applying releases to it.")
        self._table.merge(releases, apply_releases)
