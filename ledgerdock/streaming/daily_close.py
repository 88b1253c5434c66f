"""Finalize daily totals and record late-arriving transactions as adjustments."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lit, when

from ledgerdock.functions.money import total
from ledgerdock.runtime.concurrency import run_jobs_concurrently
from ledgerdock.sources.ledger import LEDGER_SCHEMAS
from ledgerdock.streaming.job import BATCH_ID, StreamJob

_DAY_DDL = "post_date date, row_count bigint, net_amount decimal(38,2)"


class DailyClose(StreamJob):
    """Closes a day once the stream has seen a date more than ``grace_days`` after it.

    Rows arriving after the close, which a watermark would drop, go to ``adjustments``. Rows with a
    null date go to ``undated``, and ``closed`` holds one row per closed day.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 7):
        super().__init__(spark, folder)
        self._grace_days = grace_days
        self._received = self.batch_table("received", _DAY_DDL)
        self.closed = self.batch_table("closed", _DAY_DDL)
        self.adjustments = self.batch_table(
            "adjustments", LEDGER_SCHEMAS["ledger_transactions"]
        )
        self.undated = self.batch_table(
            "undated", LEDGER_SCHEMAS["ledger_transactions"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        post_date = col("post_date")
        self._received.write(
            batch_id, _aggregate_by_day(batch_df.filter(post_date.isNotNull()))
        )
        was_closed, is_closed = map(_posted_on_or_before, self._closing_days(batch_id))
        run_jobs_concurrently(
            self.spark,
            lambda: self.closed.write(
                batch_id, self._day_totals(is_closed & ~was_closed)
            ),
            lambda: self.adjustments.write(batch_id, batch_df.filter(was_closed)),
            lambda: self.undated.write(batch_id, batch_df.filter(post_date.isNull())),
        )

    def close_remaining(self) -> None:
        """Close all remaining open days. Call this after the stream has ended or been stopped.

        Results are written under negative batch IDs so the stream can still be resumed.
        """
        last_closed_date = self.closed.read().agg(F.max("post_date")).first()[0]
        close_batch_id = min([0, *self.closed.keys()]) - 1
        self.closed.write(
            close_batch_id, self._day_totals(~_posted_on_or_before(last_closed_date))
        )

    def read(self) -> DataFrame:
        """Return totals for each closed or adjusted day, with closed and adjustment subtotals."""
        closed_df = self.closed.read().drop(BATCH_ID).withColumn("closed", lit(True))
        adjusted_df = _aggregate_by_day(self.adjustments.read()).withColumn(
            "closed", lit(False)
        )

        def sum_where(
            condition: Column, count_alias: str, amount_alias: str
        ) -> list[Column]:
            return [
                total(when(condition, col("row_count"))).alias(count_alias),
                total(when(condition, col("net_amount"))).alias(amount_alias),
            ]

        return (
            closed_df.union(adjusted_df)
            .groupBy("post_date")
            .agg(
                *sum_where(lit(True), "row_count", "net_amount"),
                *sum_where(col("closed"), "closed_count", "closed_amount"),
                *sum_where(~col("closed"), "adjustment_count", "adjustment_amount"),
            )
        )

    def _closing_days(self, batch_id: int) -> tuple[date | None, date | None]:
        """Return the inclusive close cutoff dates before and after this batch."""
        due_df = self._received.read().withColumn(
            "day", date_sub("post_date", self._grace_days + 1)
        )
        cutoffs_df = due_df.union(
            self.closed.read().withColumn("day", col("post_date"))
        )
        previous_cutoff = when(col(BATCH_ID) < batch_id, col("day"))
        return tuple(cutoffs_df.agg(F.max(previous_cutoff), F.max("day")).first())

    def _day_totals(self, date_filter: Column) -> DataFrame:
        grouped = self._received.read().filter(date_filter).groupBy("post_date")
        return grouped.agg(
            *[F.sum(name).alias(name) for name in ("row_count", "net_amount")]
        )


def _aggregate_by_day(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.groupBy("post_date").agg(
        count("*").alias("row_count"), total("transaction_amount").alias("net_amount")
    )


def _posted_on_or_before(last_day: date | None) -> Column:
    return lit(False) if last_day is None else col("post_date") <= last_day
