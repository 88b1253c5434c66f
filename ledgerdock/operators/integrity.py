"""Integrity checks for key and date constraints that the tables do not enforce."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from ledgerdock.operators.postings import aggregate_activity, get_creation_dates
from ledgerdock.operators.rows import union_by_name


def find_orphan_keys(
    members: DataFrame,
    accounts: DataFrame,
    checking: DataFrame,
    loans: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Return orphaned GUIDs and their row counts for each referential integrity check.

    All six key columns are counted in a single aggregation instead of four anti-joins.
    """
    key_columns = {
        "member": members.select("member_guid"),
        "owner": accounts.select("member_guid"),
        "account": accounts.select("account_guid"),
        "checking": checking.select("account_guid"),
        "loan": loans.select("account_guid"),
        "transaction": transactions.select("account_guid"),
    }
    checks = {
        "checking_without_account": ("checking", ["account"]),
        "loan_without_account": ("loan", ["account"]),
        "account_without_member": ("owner", ["member"]),
        "transaction_without_product": ("transaction", ["checking", "loan"]),
    }
    tagged_keys = [
        keys.toDF("guid").withColumn("origin", lit(source_index))
        for source_index, keys in enumerate(key_columns.values())
    ]
    counts = [
        count_if(col("origin") == i).alias(name) for i, name in enumerate(key_columns)
    ]
    check_results = [
        struct(
            lit(check_name).alias("check_name"),
            col(source).alias("row_count"),
            (col("guid").isNull() | (sum(map(col, targets)) == 0)).alias("dangles"),
        )
        for check_name, (source, targets) in checks.items()
    ]
    return (
        reduce(DataFrame.union, tagged_keys)
        .groupBy("guid")
        .agg(*counts)
        .select("guid", inline(array(*check_results)))
        .filter("dangles AND row_count > 0")
        .select("check_name", "guid", "row_count")
    )


def find_duplicate_keys(
    members: DataFrame, accounts: DataFrame, checking: DataFrame, loans: DataFrame
) -> DataFrame:
    """Find duplicate keys in the master tables. A ``version_count`` above 1 is a conflict."""
    duplicates = [
        _count_duplicate_keys("accounts", accounts, "account_guid", "member_guid"),
        _count_duplicate_keys("members", members, "member_guid"),
        _count_duplicate_keys("checking", checking, "account_guid"),
        _count_duplicate_keys("loans", loans, "account_guid"),
    ]
    return union_by_name(duplicates)


def find_postings_before_opening(
    accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Find accounts with postings dated before their earliest creation date."""
    return (
        aggregate_activity(transactions, "post_date")
        .join(get_creation_dates(accounts), "account_guid")
        .filter("post_date < creation_date")
        .groupBy("account_guid", "creation_date")
        .agg(
            F.sum("posting_count").alias("early_count"),
            F.sum("net_amount").alias("early_amount"),
            F.min("post_date").alias("first_post_date"),
        )
        .withColumn("days_early", datediff("creation_date", "first_post_date"))
    )


def get_latest_custom_fields(
    custom_fields: DataFrame, members: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the latest entry per custom GUID and its owner type: member, account or unknown."""
    latest_entries = (
        custom_fields.filter("custom_guid IS NOT NULL")
        .groupBy("custom_guid")
        .agg(
            F.max(struct("custom_date", "custom_numeric", "custom_text")).alias(
                "entry"
            ),
            count("*").alias("entry_count"),
        )
    )
    owners = (
        members.selectExpr("member_guid AS custom_guid", "true AS is_member")
        .union(accounts.selectExpr("account_guid", "false"))
        .groupBy("custom_guid")
        .agg(
            when(bool_or("is_member"), "member")
            .otherwise("account")
            .alias("owner_kind")
        )
    )
    return latest_entries.join(owners, "custom_guid", "left").select(
        "custom_guid",
        coalesce("owner_kind", lit("unknown")).alias("owner_kind"),
        "entry.custom_date",
        "entry.custom_text",
        "entry.custom_numeric",
        "entry_count",
    )


def _count_duplicate_keys(table_name: str, df: DataFrame, *key_cols: str) -> DataFrame:
    return (
        df.dropna(subset=key_cols)
        .groupBy(*df.columns)
        .count()
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .filter("row_count > 1")
        .select(lit(table_name).alias("table_name"), "*")
    )
