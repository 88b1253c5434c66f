"""Test finding delivered transactions missing from a stored table, with bounded task sizes."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from ledgerdock.operators import merges, skew
from ledgerdock.operators.merges import find_new_transactions
from tests.support import to_multiset, create_ledger

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)


def transactions(spark, rows):
    return create_ledger(spark, ledger_transactions=rows).transactions


def generate_transactions(spark, row_count, account="id"):
    return spark.range(row_count, numPartitions=4).selectExpr(
        f"string({account}) AS account_guid",
        "1::decimal(38,2) AS transaction_amount",
        "date'2024-01-01' AS post_date",
    )


def with_folder_date(df, folder_date=JANUARY):
    return df.withColumn("folder_date", lit(folder_date))


@pytest.mark.parametrize("rows_per_task", [2, skew.ROWS_PER_TASK])
def test_matching_is_null_safe_and_counts_duplicates_per_folder(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    all_null = (None, None, None)
    null_amount = ("a", None, JANUARY)
    blank = ("", 0, date(1970, 1, 1))
    resent = ("a", 10**35, JANUARY)
    uppercase = ("A", 10**35, JANUARY)
    stored_df = transactions(
        spark, [all_null] * 3 + [null_amount, resent, ("b", 1, None)]
    )
    january_df = transactions(
        spark, [all_null] * 4 + [null_amount] * 2 + [resent, blank]
    )
    february_df = transactions(spark, [all_null] * 5 + [null_amount, resent, uppercase])
    delivered_df = with_folder_date(january_df).union(
        with_folder_date(february_df, FEBRUARY)
    )
    assert to_multiset(find_new_transactions(stored_df, delivered_df)) == to_multiset(
        [
            (*all_null, 3, 5, 2),
            (*null_amount, 1, 2, 1),
            (*blank, 0, 1, 1),
            (*uppercase, 0, 1, 1),
        ]
    )


def test_handles_empty_stored_or_delivered_input(spark):
    populated_df = transactions(spark, [("a", 1, None)] * 2)
    empty_df = transactions(spark, [])
    assert to_multiset(
        find_new_transactions(empty_df, with_folder_date(populated_df))
    ) == to_multiset([("a", 1, None, 0, 2, 2)])
    assert find_new_transactions(populated_df, with_folder_date(empty_df)).isEmpty()


def test_stored_rows_are_not_aggregated_or_sorted_before_join(spark, capsys):
    find_new_transactions(
        generate_transactions(spark, 1000),
        with_folder_date(generate_transactions(spark, 10)),
    ).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "BuildLeft" in plan and "Sort" not in plan
    assert plan.count("Exchange") == 3
    stored_side = plan.rpartition("Exchange")[2]
    assert "Range (0, 1000" in stored_side and "Aggregate" not in stored_side


@pytest.mark.parametrize("row_count", [1000, 3000])
def test_partition_size_stays_bounded_as_deliveries_grow(spark, monkeypatch, row_count):
    monkeypatch.setattr(merges, "DELIVERED_PER_TASK", 100)
    new_df = find_new_transactions(
        generate_transactions(spark, 10),
        with_folder_date(generate_transactions(spark, row_count)),
    )
    partition_sizes = to_multiset(new_df.select(spark_partition_id())).values()
    assert sum(partition_sizes) == row_count - 10 and max(partition_sizes) < 150


def test_hot_rows_are_preaggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    skewed_df = generate_transactions(
        spark, 1000, account="if(id < 200, NULL, id div 2)"
    )
    assert to_multiset(skew.preaggregate_hot_rows(skewed_df).select("count")) == {
        (200,): 1,
        (1,): 800,
    }
