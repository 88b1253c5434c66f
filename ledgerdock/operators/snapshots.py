"""Change detection between consecutive delivery snapshots.

``folder_dates`` lists the dates of all deliveries to compare. It is passed explicitly rather than
derived from the rows so that empty deliveries are included.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    equal_null,
    explode,
    expr,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from ledgerdock.functions.money import total
from ledgerdock.operators.merges import MEMBER_DETAIL_COLUMNS, get_latest_delivered_rows
from ledgerdock.operators.postings import TRANSACTION_COLUMNS, cumulative_window
from ledgerdock.runtime.metadata import attach_metadata


def build_member_history(members: DataFrame, folder_dates: Iterable[date]) -> DataFrame:
    """Build an SCD Type 2 member history, merging consecutive snapshots with identical details.

    ``valid_to`` is exclusive, and null for versions present in the latest snapshot.
    """
    versions = get_latest_delivered_rows(
        members, ["member_guid", "folder_date"], MEMBER_DETAIL_COLUMNS
    )
    history_window = Window.partitionBy("member_guid").orderBy("folder_date")
    details = struct(*MEMBER_DETAIL_COLUMNS)
    is_same_version = equal_null(
        lag("next_folder").over(history_window), "folder_date"
    ) & equal_null(lag(details).over(history_window), details)
    return (
        _with_adjacent_folders(versions, folder_dates)
        .withColumn("starts_run", ~is_same_version)
        .withColumn(
            "run_no", count_if("starts_run").over(cumulative_window(history_window))
        )
        .groupBy("member_guid", "run_no", *MEMBER_DETAIL_COLUMNS)
        .agg(
            F.min("folder_date").alias("valid_from"),
            max_by("next_folder", "folder_date").alias("valid_to"),
        )
        .select("member_guid", "valid_from", "valid_to", *MEMBER_DETAIL_COLUMNS)
    )


def detect_ownership_changes(
    accounts: DataFrame, folder_dates: Iterable[date]
) -> DataFrame:
    """Return ownerships that each snapshot adds, removes or gives a new earliest creation date."""
    key = ["account_guid", "member_guid"]
    is_new = col("is_new")
    creation_date = col("creation_date")
    old_date = _min_for_side(~is_new, creation_date)
    new_date = _min_for_side(is_new, creation_date)
    change_kind = _change_type().when(~old_date.eqNullSafe(new_date), "changed")
    return (
        _expand_for_snapshot_diff(accounts.dropna(subset=key), folder_dates)
        .groupBy("folder_date", *key)
        .agg(
            change_kind.alias("change_kind"),
            old_date.alias("old_date"),
            new_date.alias("new_date"),
        )
        .filter("change_kind IS NOT NULL")
    )


def detect_schema_changes(
    declared_columns: DataFrame, folder_dates: Iterable[date]
) -> DataFrame:
    """Return the declared columns that each manifest adds, removes, retypes or moves."""
    side_filters = ~col("is_new"), col("is_new")
    old_type, new_type = (
        _min_for_side(side_filter, col("column_type")) for side_filter in side_filters
    )
    old_position, new_position = (
        _min_for_side(side_filter, col("column_no")) for side_filter in side_filters
    )
    change_kind = (
        _change_type()
        .when(old_type != new_type, "retyped")
        .when(old_position != new_position, "moved")
    )
    return (
        _expand_for_snapshot_diff(declared_columns, folder_dates)
        .groupBy("folder_date", "table_name", "column_name")
        .agg(
            change_kind.alias("change_kind"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
            old_position.alias("old_column_no"),
            new_position.alias("new_column_no"),
        )
        .filter("change_kind IS NOT NULL")
    )


def summarize_posting_timeliness(
    transactions: DataFrame, folder_dates: Iterable[date]
) -> DataFrame:
    """Count the undated, resent, late and current transactions delivered in each folder.

    A row is resent if it appears in an earlier folder, and late if it is dated on or before the
    previous folder's date.
    """
    post_date = col("post_date")
    num_copies = col("count")
    first_delivery_date = F.min("folder_date").over(
        Window.partitionBy(*TRANSACTION_COLUMNS)
    )
    timing = (
        when(post_date.isNull(), "undated")
        .when(first_delivery_date < col("folder_date"), "resent")
        .when(post_date <= col("previous_folder"), "late")
        .otherwise("current")
    )
    return (
        _with_adjacent_folders(
            transactions.groupBy("folder_date", *TRANSACTION_COLUMNS).count(),
            folder_dates,
        )
        .withColumn("timing", timing)
        .groupBy("folder_date", "timing")
        .agg(
            F.sum(num_copies).alias("row_count"),
            total(col("transaction_amount") * num_copies).alias("amount_sum"),
            F.min(post_date).alias("oldest_date"),
        )
    )


def find_rollforward_breaks(
    checking: DataFrame, transactions: DataFrame, folder_dates: Iterable[date]
) -> DataFrame:
    """Return starting balances that differ from the previous snapshot's balance plus transactions."""
    balances = (
        checking.unionByName(transactions, allowMissingColumns=True)
        .groupBy("account_guid", "folder_date")
        .agg(
            F.max("starting_balance").alias("opening"),
            total("transaction_amount").alias("net"),
        )
        .dropna()
    )
    history_window = Window.partitionBy("account_guid").orderBy("folder_date")
    return (
        _with_adjacent_folders(balances, folder_dates)
        .withColumns(
            {
                "last_seen": lag("folder_date").over(history_window),
                "expected_balance": lag(col("opening") + col("net")).over(
                    history_window
                ),
            }
        )
        .filter("last_seen = previous_folder AND opening <> expected_balance")
        .selectExpr(
            "folder_date",
            "account_guid",
            "previous_folder",
            "expected_balance",
            "opening AS stated_balance",
            "opening - expected_balance AS difference",
        )
    )


def compare_refresh_row_counts(
    row_counts: DataFrame, tolerance: float = 1.5
) -> DataFrame:
    """Compare each table's ``row_count`` with the count from its previous refresh.

    A file truncated at a row boundary passes every other check. Here it appears as a row count that
    drops by more than the ``tolerance`` factor, while a file sent twice appears as a spike.
    """
    current_count = col("row_count")
    previous_count = col("previous_row_count")
    effect = (
        when(previous_count.isNull(), "new")
        .when((current_count == 0) & (previous_count > 0), "emptied")
        .when(current_count * tolerance < previous_count, "shrinks")
        .when(
            (previous_count > 0) & (current_count > previous_count * tolerance),
            "swells",
        )
        .when((previous_count == 0) & (current_count > 0), "refilled")
        .otherwise("steady")
    )
    refresh_window = Window.partitionBy("table_name").orderBy("folder_date")
    with_previous_count = row_counts.withColumn(
        "previous_row_count", lag(current_count).over(refresh_window)
    )
    return with_previous_count.withColumn("effect", effect)


def _with_adjacent_folders(df: DataFrame, folder_dates: Iterable[date]) -> DataFrame:
    """Add ``previous_folder`` and ``next_folder`` columns, null where no such folder exists."""
    sorted_dates = sorted(set(folder_dates))
    adjacent_dates = list(
        zip(sorted_dates, [None, *sorted_dates], [*sorted_dates[1:], None])
    )
    schema = "folder_date date, previous_folder date, next_folder date"
    return attach_metadata(df, adjacent_dates, schema)


def _expand_for_snapshot_diff(df: DataFrame, folder_dates: Iterable[date]) -> DataFrame:
    """Emit each row as the new side of its own folder's diff and the old side of the next one.

    This lets a single aggregation replace a full outer self-join of the snapshots.
    """
    return (
        _with_adjacent_folders(df, folder_dates)
        .withColumn("is_new", explode(lit([True, False])))
        .filter("if(is_new, previous_folder, next_folder) IS NOT NULL")
        .withColumn("folder_date", expr("if(is_new, folder_date, next_folder)"))
    )


def _min_for_side(side_filter: Column, value: Column) -> Column:
    return F.min(when(side_filter, value))


def _change_type() -> Column:
    return when(bool_and("is_new"), "added").when(~bool_or("is_new"), "removed")
