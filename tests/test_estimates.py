"""Check estimates against exact results, within the error bounds that callers rely on."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerdock.operators import estimates
from ledgerdock.plans import inspection, monitoring, quality
from ledgerdock.plans.sql import prepend_ctes
from tests.support import to_multiset, connect_duckdb, create_ledger


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, query, views="ledger"):
    return connect_duckdb(data_dir).sql(prepend_ctes(views, query)).fetchall()


def assert_counts_close(actual, expected):
    """Assert that the last column is within 5% or 2 and that all other columns match exactly."""
    assert sorted(map(tuple, actual)) == [
        (*row[:-1], pytest.approx(row[-1], rel=0.05, abs=2) if row[-1] else 0)
        for row in sorted(expected)
    ]


def test_active_accounts(spark, data_dir):
    query = """
        SELECT grain, label, count(*), count(DISTINCT account_guid)
        FROM (
            SELECT *, unnest(['month', 'year', 'all']) AS grain,
                unnest([strftime(post_date, '%Y-%m'), strftime(post_date, '%Y'), 'all']) AS label
            FROM postings
        )
        GROUP BY ALL
    """
    actual = monitoring.approx_active_accounts(spark, data_dir).collect()
    assert_counts_close(actual, run_reference_query(data_dir, query))


def test_file_cardinality(spark, data_dir):
    query = """
        SELECT file_id, column_name, count(present), count(DISTINCT present)
        FROM first_places LEFT JOIN cells USING (file_id, column_name, role, readable)
        WHERE role = 'data' AND readable GROUP BY ALL
    """
    actual = inspection.approx_file_cardinality(spark, data_dir).collect()
    assert_counts_close(actual, run_reference_query(data_dir, query, "landing"))


def test_amount_quantiles(spark, data_dir):
    query = """
        SELECT date_trunc('month', post_date)::DATE, if(transaction_amount > 0, 'credit', 'debit'),
            list_sort(list(abs(transaction_amount)))
        FROM postings WHERE transaction_amount <> 0 GROUP BY ALL
    """
    groups = {
        (month, direction): amounts
        for month, direction, amounts in run_reference_query(data_dir, query)
    }
    actual = sorted(monitoring.approx_amount_quantiles(spark, data_dir).collect())
    keys = [
        (*group, percentile)
        for group in sorted(groups)
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert [row[:3] for row in actual] == keys
    for month, direction, percentile, row_count, estimate in actual:
        amounts = groups[month, direction]
        min_rank = bisect_left(amounts, estimate) + 1
        max_rank = bisect_right(amounts, estimate)
        tolerance = 0.002 * len(amounts) + 1
        assert row_count == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(amounts) * percentile / 100
            <= max_rank + tolerance
        )


def test_quantile_beyond_double_precision_is_an_exact_input_amount(spark):
    amount = "9" * 36 + ".97"
    ledger = create_ledger(
        spark, ledger_transactions=[("a", f"-{amount}", "2024-01-01")]
    )
    actual = estimates.estimate_amount_quantiles(ledger.transactions).collect()
    assert [row.size_estimate for row in actual] == [Decimal(amount)] * 5


def test_busy_accounts(spark, data_dir):
    query = """
        SELECT account_guid, count(*) AS held, sum(count(*)) OVER () AS total
        FROM ledger_transactions WHERE account_guid IS NOT NULL GROUP BY account_guid
        QUALIFY held * 2000 >= total
    """
    assert to_multiset(monitoring.approx_busy_accounts(spark, data_dir)) == to_multiset(
        run_reference_query(data_dir, query)
    )


def test_key_overlap(spark, data_dir):
    actual = quality.approx_key_overlap(spark, data_dir).collect()
    values = {
        name: set(
            run_reference_query(
                data_dir, f"SELECT DISTINCT {name} FROM {name.split('.')[0]}"
            )
        )
        - {(None,)}
        for name in {row.from_column for row in actual}
    }
    assert len({row[:2] for row in actual}) == len(actual) == 42
    for from_column, to_column, distinct_count, containment in actual:
        overlap = len(values[from_column] & values[to_column])
        assert distinct_count == len(values[from_column])
        assert containment == (
            pytest.approx(overlap / distinct_count) if distinct_count else None
        )


def test_audit_sample_probability_is_proportional_to_amount(spark, data_dir):
    sample = monitoring.audit_sample(spark, data_dir).collect()
    sample_counts = to_multiset(row[:3] for row in sample)
    population = to_multiset(run_reference_query(data_dir, "FROM postings"))
    assert not sample_counts - population
    for row in sample:
        assert row.weight == pytest.approx(
            max(1, 5000 / float(abs(row.transaction_amount)))
        )
    probs_by_month = defaultdict(list)
    for row in population.elements():
        inclusion_prob = min(1, float(abs(row[1])) / 5000)
        assert inclusion_prob < 1 or sample_counts[row] == population[row]
        probs_by_month[row[2].replace(day=1)].append(inclusion_prob)
    for month, probs in probs_by_month.items():
        count = sum(row.post_date.replace(day=1) == month for row in sample)
        assert abs(count - sum(probs)) <= 5 + 5 * math.sqrt(
            sum(p * (1 - p) for p in probs)
        )


def test_duplicates_are_sampled_independently_and_stable_under_repartitioning(spark):
    rows = [("a", 2500, "2024-01-01")] * 30_000 + [
        (f"b{n}", 500, "2024-01-01") for n in range(500)
    ]
    transactions = create_ledger(spark, ledger_transactions=rows).transactions
    sample = to_multiset(estimates.draw_audit_sample(transactions))
    assert 14_500 < sample.most_common(1)[0][1] < 15_500
    assert (
        to_multiset(estimates.draw_audit_sample(transactions.repartition(5))) == sample
    )
    assert to_multiset(estimates.draw_audit_sample(transactions, seed=1)) != sample
