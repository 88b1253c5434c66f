"""Transactions partitioned by month, so that each month can be read or overwritten separately."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, last_day, lit, trunc

from ledgerdock.runtime.storage import Storage, TemporaryFolder
from ledgerdock.sources.ledger import LEDGER_SCHEMAS

UNDATED = "undated"
REPLACED_FOLDER = "_replaced"

_SCHEMA = LEDGER_SCHEMAS["ledger_transactions"]


class MonthlyArchive:
    """A Parquet table at ``folder``, partitioned by ``month`` (its start date, or ``undated``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._storage = Storage(spark, folder)

    def create(self, transactions_df: DataFrame) -> None:
        """Write a new archive. Rebalancing avoids small files and splits up skewed months."""
        month = coalesce(trunc("post_date", "month").cast("string"), lit(UNDATED))
        rebalanced_df = (
            transactions_df.to(_SCHEMA)
            .withColumn("month", month)
            .hint("rebalance", "month")
        )
        rebalanced_df.write.parquet(self._folder, partitionBy="month")

    def months(self) -> list[date]:
        """Return the start date of each archived month, oldest first."""
        folders = self._storage.children(self._folder)
        partition_values = (folder.name.partition("month=")[2] for folder in folders)
        return [
            date.fromisoformat(value)
            for value in partition_values
            if value not in ("", UNDATED)
        ]

    def replace_month(self, month: date, transactions_df: DataFrame) -> None:
        """Overwrite a month's partition with the given transactions posted in that month.

        The new partition is fully staged before it is swapped in. The old one is moved to a backup
        folder hidden from readers, so that the overwrite can be rolled back.
        """
        month_start = month.replace(day=1)
        post_date = col("post_date")
        in_month = post_date.between(month_start, last_day(lit(month_start)))
        partition_path = f"{self._folder}/month={month_start}"
        with TemporaryFolder(self._spark, self._folder, "staging") as staging_path:
            month_df = transactions_df.filter(in_month).to(_SCHEMA)
            month_df.hint("rebalance").write.parquet(f"{staging_path}/new")
            if self._storage.exists(partition_path):
                backup_path = (
                    f"{self._folder}/{REPLACED_FOLDER}/{month_start}-{uuid.uuid4().hex}"
                )
                self._storage.rename(partition_path, backup_path)
            self._storage.rename(f"{staging_path}/new", partition_path)

    def read(self) -> DataFrame:
        return self._spark.read.schema(f"{_SCHEMA.toDDL()}, month string").parquet(
            self._folder
        )

    def read_month(self, month: date) -> DataFrame:
        return self.read().filter(col("month") == str(month.replace(day=1)))
