"""Streaming deduplication of a transaction feed."""

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.operators.postings import TRANSACTION_COLUMNS
from ledgerdock.sources.ledger import LEDGER_SCHEMAS
from ledgerdock.streaming.job import (
    BATCH_ID,
    ROCKSDB_STATE_CONFIG,
    StreamJob,
    drain_batch,
)


class DistinctTransactions(StreamJob):
    """Deduplicates transactions across batches and appends only new rows to the table.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store keeps every
    distinct row on disk. Each batch looks up only its own rows in state and never scans the table.
    """

    settings = ROCKSDB_STATE_CONFIG

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = self.batch_table(
            "transactions", LEDGER_SCHEMAS["ledger_transactions"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*TRANSACTION_COLUMNS).dropDuplicates()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            drain_batch(batch_df)
        self._table.write(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._table.read().drop(BATCH_ID)
