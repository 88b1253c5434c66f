"""A keyed table that supports streaming upserts without rewriting existing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number

from ledgerdock.sources.write_once import WriteOnceTable
from ledgerdock.streaming.job import BATCH_ID

DELETED = "deleted"


class UpsertTable:
    """A merge-on-read table: batches write only changed rows, and reads take the latest per key.

    A full snapshot is written every ``snapshot_every`` batches, so a read never merges more than
    that many batches of changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        key: Sequence[str],
        snapshot_every: int = 20,
    ):
        self._key = key
        self._snapshot_every = snapshot_every
        self._snapshots = WriteOnceTable(spark, f"{folder}/snapshots", ddl, BATCH_ID)
        self.changes = WriteOnceTable(
            spark, f"{folder}/changes", f"{ddl}, {DELETED} boolean", BATCH_ID
        )

    def upsert(self, batch_id: int, changes_df: DataFrame) -> None:
        """Upsert a batch with at most one row per key. Rows with ``deleted`` true are tombstones."""
        self.changes.write(batch_id, changes_df)
        if batch_id > 0 and batch_id % self._snapshot_every == 0:
            self._snapshots.write(batch_id, self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        versions_df = self.changes.read()
        if snapshot_ids := self._snapshots.keys():
            versions_df = versions_df.filter(
                col(BATCH_ID) > snapshot_ids[-1]
            ).unionByName(
                self._snapshots.partition(snapshot_ids[-1]), allowMissingColumns=True
            )
        latest_first_window = Window.partitionBy(*self._key).orderBy(
            desc_nulls_last(BATCH_ID)
        )
        return (
            versions_df.withColumn("age", row_number().over(latest_first_window))
            .filter(f"age = 1 AND {DELETED} IS NOT TRUE")
            .select(*self._snapshots.schema.names)
        )
