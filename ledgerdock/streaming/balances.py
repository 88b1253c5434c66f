"""Streaming updates to checking balances, loan balances and total assets.

The product tables are static. They are snapshotted when the job is first initialized, so a restart
uses the same opening amounts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ledgerdock.functions.money import total
from ledgerdock.operators.balances import CHECKING, net_by_account, product_openings
from ledgerdock.operators.portfolio import (
    compute_account_weights,
    compute_opening_assets,
)
from ledgerdock.runtime.concurrency import run_jobs_concurrently
from ledgerdock.streaming.job import INITIAL_BATCH, StreamJob
from ledgerdock.streaming.upserts import UpsertTable

_OPENING_DDL = "product string, account_guid string, opening_amount decimal(38,2)"


class AccountBalances(StreamJob):
    """Maintains the current balance of every checking account and loan.

    Spark's state store keeps a running sum per account and emits only the sums that changed in a
    batch. Those accounts are then upserted.
    """

    output_mode = "update"

    def __init__(self, checking: DataFrame, loans: DataFrame, folder: str):
        super().__init__(checking.sparkSession, folder)
        openings_table = self.batch_table("openings", f"{_OPENING_DDL}, copies bigint")
        openings_table.write(INITIAL_BATCH, product_openings(checking, loans))
        self._openings = openings_table.partition(INITIAL_BATCH)
        self.balances = UpsertTable(
            self.spark,
            f"{folder}/balances",
            f"{_OPENING_DDL}, current_amount decimal(38,2)",
            key=["product", "account_guid", "opening_amount"],
        )
        initial_df = self._openings.withColumn("current_amount", col("opening_amount"))
        self.balances.upsert(INITIAL_BATCH, initial_df)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return net_by_account(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        opening = col("opening_amount")
        net_change = col("net") * col("copies")
        is_checking = col("product") == CHECKING
        balance = when(is_checking, opening + net_change).otherwise(
            opening - net_change
        )
        net_df = batch_df.persist()
        try:
            # Materialize the batch: state is only committed once read, and the upsert may skip it.
            net_df.count()
            updates_df = self._openings.join(net_df, "account_guid").withColumn(
                "current_amount", balance
            )
            self.balances.upsert(batch_id, updates_df)
        finally:
            net_df.unpersist()

    def read(self) -> DataFrame:
        return self.balances.read()


class TotalAssets(StreamJob):
    """Appends one row per batch with total assets and the cumulative input row count."""

    def __init__(self, checking: DataFrame, loans: DataFrame, folder: str):
        super().__init__(checking.sparkSession, folder)
        self._weights = self.batch_table(
            "weights", "account_guid string, weight bigint"
        )
        self.figures = self.batch_table(
            "figures", "total_assets decimal(38,2), rows_seen bigint"
        )
        initial_df = compute_opening_assets(checking, loans).withColumn(
            "rows_seen", lit(0)
        )
        run_jobs_concurrently(
            self.spark,
            lambda: self._weights.write(
                INITIAL_BATCH, compute_account_weights(checking, loans)
            ),
            lambda: self.figures.write(INITIAL_BATCH, initial_df),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = (
            batch_df.groupBy("account_guid")
            .agg(
                F.sum("transaction_amount").alias("net"), count("*").alias("rows_seen")
            )
            .join(self._weights.partition(INITIAL_BATCH), "account_guid", "left")
            .selectExpr("net * weight AS total_assets", "rows_seen")
            .union(self.read())
            .agg(
                total("total_assets").alias("total_assets"),
                F.sum("rows_seen").alias("rows_seen"),
            )
        )
        self.figures.write(batch_id, totals_df)

    def read(self) -> DataFrame:
        return self.figures.partition(self.figures.keys()[-1])
