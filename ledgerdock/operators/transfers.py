"""Detection of likely transfers: same-day offsetting postings in accounts that share an owner.

Postings are normally joined on owner, date and amount, so a member with many accounts yields only
pairs that are transfers. This replicates each posting per owner, which is too expensive for a
high-volume account with many owners. These high-fan-out accounts are instead matched from their
partners, the accounts with which they share an owner.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from ledgerdock.functions.money import exact_abs, negate
from ledgerdock.operators.postings import get_ownerships, filter_valid_postings
from ledgerdock.operators.skew import skew_aware_join
from ledgerdock.runtime.workspace import materialize

# Accounts with at most this many owners are never flagged as high fan-out.
OWNER_FANOUT_THRESHOLD = 16


def own_account_transfers(
    accounts: DataFrame,
    loans: DataFrame,
    transactions: DataFrame,
    fanout_threshold: int = OWNER_FANOUT_THRESHOLD,
) -> DataFrame:
    """Return distinct transfers, each with its lowest shared owner GUID and a loan payment flag."""
    ownerships = get_ownerships(accounts)
    multi_account_members = (
        ownerships.groupBy("member_guid").count().filter("count > 1")
    )
    ownerships = materialize(
        skew_aware_join(ownerships, multi_account_members, "member_guid", "left_semi"),
        "ownerships",
    )
    signed_amount, account, other_account = map(
        col, ("transaction_amount", "account_guid", "other_account")
    )
    transfers = (
        _match_transfers(
            filter_valid_postings(transactions), ownerships, fanout_threshold
        )
        .groupBy(
            when(signed_amount < 0, account)
            .otherwise(other_account)
            .alias("from_account"),
            when(signed_amount < 0, other_account)
            .otherwise(account)
            .alias("to_account"),
            "post_date",
            exact_abs(signed_amount).alias("amount"),
        )
        .agg(F.min("member_guid").alias("member_guid"))
    )
    loan_accounts = loans.selectExpr(
        "account_guid AS to_account", "true AS to_loan"
    ).distinct()
    return (
        skew_aware_join(transfers, loan_accounts, "to_account", "left")
        .fillna({"to_loan": False})
        .select(
            "from_account",
            "to_account",
            "post_date",
            "amount",
            "member_guid",
            "to_loan",
        )
    )


def _match_transfers(
    postings: DataFrame, ownerships: DataFrame, fanout_threshold: int
) -> DataFrame:
    """Match postings to offsetting postings in an ``other_account`` of the same ``member_guid``."""
    if (
        ownerships.groupBy("account_guid")
        .count()
        .filter(col("count") > fanout_threshold)
        .isEmpty()
    ):
        return _match_by_owner(postings, ownerships)
    ownerships = materialize(
        _flag_high_fanout_accounts(ownerships, postings, fanout_threshold), "ownerships"
    )
    owner_matches = _match_by_owner(
        postings, ownerships.filter("NOT crowded").drop("crowded")
    )
    return owner_matches.unionByName(_match_by_partner(postings.distinct(), ownerships))


def _flag_high_fanout_accounts(
    ownerships: DataFrame, postings: DataFrame, fanout_threshold: int
) -> DataFrame:
    """Set ``crowded`` on many-owner accounts whose partners have fewer postings to replicate."""
    posting_counts = skew_aware_join(
        ownerships, postings.groupBy("account_guid").count(), "account_guid"
    )
    owner_totals = posting_counts.groupBy("member_guid").agg(
        F.sum("count").alias("of_owner")
    )
    is_high_fanout = expr(
        f"count(*) > {fanout_threshold} AND sum(of_owner - count) < sum(count) AS crowded"
    )
    account_flags = (
        skew_aware_join(posting_counts, owner_totals, "member_guid")
        .groupBy("account_guid")
        .agg(is_high_fanout)
    )
    return skew_aware_join(ownerships, account_flags, "account_guid")


def _match_by_owner(postings: DataFrame, ownerships: DataFrame) -> DataFrame:
    """Join debits to credits on owner, date and amount.

    Deduplicating only the credits is enough to keep duplicates from multiplying in the join.
    """
    debits = postings.filter("transaction_amount < 0").join(ownerships, "account_guid")
    credits = (
        postings.filter("transaction_amount > 0")
        .distinct()
        .join(ownerships, "account_guid")
    )
    join_keys = ["member_guid", "post_date", "transaction_amount"]
    return debits.join(_to_counterpart_postings(credits), join_keys).filter(
        "account_guid <> other_account"
    )


def _match_by_partner(postings: DataFrame, ownerships: DataFrame) -> DataFrame:
    """Match partner postings to a high-fan-out ``other_account``, using a semi join for lookup."""
    partners = (
        ownerships.filter("crowded")
        .selectExpr("account_guid AS other_account", "member_guid")
        .join(ownerships, "member_guid")
        .filter("account_guid <> other_account")
        .groupBy("account_guid", "other_account")
        .agg(F.min("member_guid").alias("member_guid"))
    )
    return (
        postings.filter("transaction_amount <> 0")
        .join(partners, "account_guid")
        .join(
            _to_counterpart_postings(postings),
            ["other_account", "post_date", "transaction_amount"],
            "left_semi",
        )
    )


def _to_counterpart_postings(postings: DataFrame) -> DataFrame:
    """Negate amounts and rename the account column so postings join to a transfer's other side."""
    negated = postings.withColumn(
        "transaction_amount", negate(col("transaction_amount"))
    )
    return negated.withColumnRenamed("account_guid", "other_account")
