"""A partitioned Parquet table with atomic, idempotent batch merges."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import month, year

from lastro import storage


@dataclass(frozen=True)
class MergedTable:
    """A table at ``path`` whose partitions are replaced atomically.

    Overwriting partitions in place loses rows if a job fails between deleting and moving files.
    Instead, a merge writes its partitions to a new folder and then adds a small commit file, which
    lists the current folder of every partition and the applied batch IDs. Readers see the previous
    state until the commit. Concurrent writers are not supported.

    ``partition`` is a non-null, low-cardinality numeric partition expression, such as a month.
    ``is_streamed`` means only the latest batch can be replayed, so only its ID is retained.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: Column
    is_streamed: bool = False

    def read(self, partition_values: Iterable[int] | None = None) -> DataFrame:
        """Read the latest committed version, optionally pruned to ``partition_values``."""
        partitions = self._state()["partitions"]
        names = (
            partitions
            if partition_values is None
            else (f"part={v}" for v in partition_values)
        )
        return self._read(partitions[name] for name in names if name in partitions)

    def deliveries(self) -> list[str]:
        """Return the IDs of the batches merged so far, oldest first."""
        return self._state()["deliveries"]

    def merge(
        self,
        batch_id: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        whole_table: bool = False,
    ) -> bool:
        """Replace the partitions affected by ``df`` with ``merge_fn(existing rows, df)``.

        Other partitions are neither read nor written unless ``whole_table`` is set. Returns
        False without making changes if ``batch_id`` has already been merged.
        """
        state = self._state()
        if batch_id in state["deliveries"]:
            return False
        version = f"{len(self._commits()):010d}"
        partitions = state["partitions"]
        folder = f"data/{version}-{uuid.uuid4().hex[:12]}"
        with storage.temporary_materialization(df, "delivery") as source:
            affected = [*partitions] if whole_table else self._partitions_of(source)
            target = self._read(
                [partitions.pop(name) for name in affected if name in partitions]
            )
            merged = (
                merge_fn(target, source)
                .to(target.schema)
                .withColumn("part", self.partition)
            )
            # Rebalance to write one file per small partition and split large ones across tasks.
            writer = merged.hint("rebalance", "part").write.partitionBy("part")
            writer.parquet(f"{self.path}/{folder}")
        for name in storage.list_names(self.spark, f"{self.path}/{folder}"):
            partitions[name] = f"{folder}/{name}"
        previous_ids = [] if self.is_streamed else state["deliveries"]
        commit = {"deliveries": [*previous_ids, batch_id], "partitions": partitions}
        storage.create_text(
            self.spark, f"{self.path}/commits/{version}.json", json.dumps(commit)
        )
        return True

    def upsert(self, batch_id: str, df: DataFrame, keys: Sequence[str]) -> bool:
        """Upsert ``df``, replacing existing rows that match on ``keys`` and inserting the rest."""

        def upsert_rows(target: DataFrame, source: DataFrame) -> DataFrame:
            return target.join(source, list(keys), "left_anti").unionByName(source)

        return self.merge(batch_id, df, upsert_rows)

    def unused_folders(self) -> list[str]:
        """List data folders the latest commit does not reference, for retention cleanup."""
        in_use = {
            folder.split("/")[1] for folder in self._state()["partitions"].values()
        }
        names = storage.list_names(self.spark, f"{self.path}/data")
        return [f"{self.path}/data/{name}" for name in names if name not in in_use]

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [
            f"part={row[0]}" for row in df.select(self.partition).distinct().collect()
        ]

    def _commits(self) -> list[str]:
        return storage.list_names(self.spark, f"{self.path}/commits")

    def _state(self) -> dict:
        commits = self._commits()
        if not commits:
            return {"deliveries": [], "partitions": {}}
        return json.loads(
            storage.read_text(self.spark, f"{self.path}/commits/{commits[-1]}")
        )

    def _read(self, folders: Iterable[str]) -> DataFrame:
        if paths := [f"{self.path}/{folder}" for folder in folders]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return self.spark.createDataFrame([], self.schema).limit(0)


def month_partition(date_col: str) -> Column:
    """Return the month of a date column as a YYYYMM integer."""
    return year(date_col) * 100 + month(date_col)
