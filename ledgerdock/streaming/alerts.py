"""Overdraft alerts that are corrected when late-arriving transactions change past balances."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, unix_date, xxhash64

from ledgerdock.operators.postings import filter_valid_postings, get_starting_balances
from ledgerdock.streaming import alert_state
from ledgerdock.streaming.job import (
    INITIAL_BATCH,
    ROCKSDB_STATE_CONFIG,
    StreamJob,
    drain_batch,
)
from ledgerdock.streaming.upserts import DELETED, UpsertTable

# Determines the state keys, so changing it breaks compatibility with existing checkpoints.
ACCOUNTS_PER_GROUP = 64

_OPENING_DDL = "account_guid string, starting_balance decimal(38,2)"
_DAY_DDL = "account_guid string, post_date date"
_ALERT_DDL = f"{_DAY_DDL}, balance_before decimal(38,2), balance_after decimal(38,2)"

# Pickle the UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(alert_state)


class OverdraftAlerts(StreamJob):
    """Emits an alert for each day a checking balance goes from non-negative to negative.

    The state store holds daily totals per account. A state lookup costs far more than processing
    one account's totals, so accounts are hashed into small groups that share a key, with the group
    count scaled to the account count. Each batch loads only the groups it touches and emits the
    alerts it inserts, updates or deletes. No watermark is needed, and late data is never dropped.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_CONFIG

    def __init__(self, checking: DataFrame, folder: str):
        super().__init__(checking.sparkSession, folder)
        openings_table = self.batch_table("openings", _OPENING_DDL)
        openings_table.write(INITIAL_BATCH, get_starting_balances(checking))
        self._openings = openings_table.partition(INITIAL_BATCH)
        self._groups = self._openings.count() // ACCOUNTS_PER_GROUP + 1
        self.alerts = UpsertTable(
            self.spark,
            f"{folder}/alerts",
            _ALERT_DDL,
            key=["account_guid", "post_date"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_valid_postings(stream_df)
            .mapInArrow(alert_state.partial_day_sums, f"{_DAY_DDL}, net decimal(38,2)")
            .join(self._openings, "account_guid")
            .select(
                pmod(xxhash64("account_guid"), lit(self._groups)).alias(
                    "account_group"
                ),
                "account_guid",
                # Integers and strings convert to pandas much faster than dates and decimals.
                unix_date("post_date").alias("post_date"),
                col("starting_balance").cast("string"),
                col("net").cast("string"),
            )
            .groupBy("account_group")
            .applyInPandasWithState(
                alert_state.alert_changes,
                f"{_ALERT_DDL}, {DELETED} boolean",
                alert_state.STATE_DDL,
                self.output_mode,
                "NoTimeout",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.alerts.changes.has(batch_id):
            drain_batch(batch_df)
        self.alerts.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.alerts.read()
