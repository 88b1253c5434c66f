"""Graph analysis of members linked directly or transitively through joint accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit

from ledgerdock.operators.checking import current_balances
from ledgerdock.operators.graph import (
    EDGES_PER_TASK,
    connected_components,
    find_nearest_origins,
)
from ledgerdock.operators.postings import get_ownerships
from ledgerdock.operators.skew import skew_aware_join


def assign_households(accounts: DataFrame) -> DataFrame:
    """Assign each owner to a household and include its member and account counts.

    The household ID is its smallest member GUID. Co-owners are linked to the account's first owner
    rather than pairwise, so an account adds fewer edges than it has owners, and none if it has a
    single owner.
    """
    ownerships = get_ownerships(accounts)
    first_owners = ownerships.groupBy("account_guid").agg(
        F.min("member_guid").alias("first_owner")
    )
    joined = skew_aware_join(ownerships, first_owners, "account_guid")
    is_first_owner = col("member_guid") == col("first_owner")
    edges = joined.filter(~is_first_owner).selectExpr(
        "first_owner AS src", "member_guid AS dst"
    )
    components = connected_components(edges.distinct()).toDF("member_guid", "leader")
    members = (
        joined.groupBy("member_guid")
        .agg(count_if(is_first_owner).alias("first_owned"))
        .join(components, "member_guid", "left")
        .withColumn("leader", coalesce("leader", "member_guid"))
    )
    households = members.groupBy("leader").agg(
        F.min("member_guid").alias("household_id"),
        count("*").alias("member_count"),
        F.sum("first_owned").alias("account_count"),
    )
    return skew_aware_join(members, households, "leader").drop("leader", "first_owned")


def compute_overdraft_exposure_hops(
    accounts: DataFrame,
    checking: DataFrame,
    transactions: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Count the joint-account hops from each member to the nearest overdrawn account.

    Members and accounts form a bipartite graph, so one hop is two edges and no pairwise edges
    between co-owners are needed.
    """
    ownerships = get_ownerships(accounts)
    member_node = concat(lit("m"), "member_guid")
    account_node = concat(lit("a"), "account_guid")
    overdrawn_accounts = current_balances(checking, transactions).filter("balance < 0")
    seeds = (
        skew_aware_join(ownerships, overdrawn_accounts, "account_guid", "left_semi")
        .groupBy(member_node.alias("node"))
        .agg(F.min("account_guid").alias("origin"))
    )
    joint_accounts = ownerships.groupBy("account_guid").count().filter("count > 1")
    edges = skew_aware_join(
        ownerships, joint_accounts, "account_guid", "left_semi"
    ).select(member_node.alias("src"), account_node.alias("dst"))
    return (
        find_nearest_origins(edges, seeds, edges_per_task)
        .filter(col("node").startswith("m"))
        .selectExpr(
            "substr(node, 2) AS member_guid",
            "int(distance div 2) AS hops",
            "origin AS nearest_account",
        )
    )
