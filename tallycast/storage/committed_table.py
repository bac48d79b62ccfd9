"""A Parquet table with atomic commits that stays readable during writes.

Overwriting Parquet in place loses data if the job fails midway. Instead, each write creates new
directories for the affected partitions, then publishes a small commit file listing the active
directories. Until then, readers see the previous snapshot. The table assumes a single writer; if
two write concurrently, the second to commit fails.
"""

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallycast.session import create_local_dataframe
from tallycast.storage import filesystem
from tallycast.storage.workspace import cached

_PARTITION_COLUMN = "partition"


class CommittedTable:
    """A table with atomic appends and merges.

    ``partition_by`` partitions rows by calendar period. A merge reads and rewrites only the
    affected partitions, so rows with the same key must be in the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._period = (
            F.lit("all") if partition_by is None else partition_by.cast("string")
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest committed snapshot, optionally limited to the given partitions."""
        folders = self._latest_commit()["folders"]
        selected = [
            partition
            for partition in folders
            if partitions is None or partition in partitions
        ]
        paths = [
            f"{self._path}/{folder}"
            for partition in selected
            for folder in folders[partition]
        ]
        if not paths:
            return create_local_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values (calendar periods) in ``df``."""
        return [row[0] for row in df.select(self._period).distinct().collect()]

    def has_load(self, load_id: str) -> bool:
        """Return whether ``load_id`` has been committed."""
        return load_id in self._latest_commit()["loads"]

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df`` unless ``load_id`` has already been committed."""
        commit = self._latest_commit()
        if load_id in commit["loads"]:
            return
        for partition, folder in self._write(df).items():
            commit["folders"].setdefault(partition, []).append(folder)
        self._publish(commit, load_id)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``.

        Pass a ``load_id`` if ``merge_fn`` is not idempotent.
        """
        commit = self._latest_commit()
        if load_id in commit["loads"]:
            return
        with cached(updates):
            new_folders = self._write(
                merge_fn(self.read(self.periods_of(updates)), updates)
            )
        for partition, folder in new_folders.items():
            commit["folders"][partition] = [folder]
        self._publish(commit, load_id)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with matching keys. This is idempotent."""
        self.merge(
            df,
            lambda existing, new: existing.join(
                new, list(keys), "left_anti"
            ).unionByName(new),
        )

    def superseded_folders(self) -> list[str]:
        """List directories the latest commit does not reference, for a retention job to delete.

        The table never deletes them itself, as readers of older snapshots may still be using them.
        """
        referenced = {
            name
            for names in self._latest_commit()["folders"].values()
            for name in names
        }
        return [
            f"{self._path}/{folder}"
            for write_id in filesystem.list_names(self._spark, f"{self._path}/data")
            for folder in self._folders_of(write_id).values()
            if folder not in referenced
        ]

    def _write(self, df: DataFrame) -> dict[str, str]:
        write_id = uuid.uuid4().hex
        # Rebalancing splits a large partition across tasks and keeps a small one in a single file.
        (
            df.select(*self._columns, self._period.alias(_PARTITION_COLUMN))
            .hint("rebalance", _PARTITION_COLUMN)
            .write.partitionBy(_PARTITION_COLUMN)
            .parquet(f"{self._path}/data/{write_id}")
        )
        return self._folders_of(write_id)

    def _folders_of(self, write_id: str) -> dict[str, str]:
        names = filesystem.list_names(self._spark, f"{self._path}/data/{write_id}")
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"data/{write_id}/{name}"
            for name in names
        }

    def _latest_commit(self) -> dict:
        commit_files = filesystem.list_names(self._spark, f"{self._path}/commits")
        if not commit_files:
            return {"version": 0, "loads": [], "folders": {}}
        return filesystem.read_json(
            self._spark, f"{self._path}/commits/{commit_files[-1]}"
        )

    def _publish(self, commit: dict, load_id: str | None) -> None:
        commit["version"] += 1
        if load_id is not None:
            commit["loads"].append(load_id)
        path = f"{self._path}/commits/{commit['version']:010d}.json"
        filesystem.write_json(self._spark, path, commit, replace=False)
