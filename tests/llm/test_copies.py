from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerdock.llm.copies import deduplicate_with_counts
from tests.llm.corpus import documents, edge_case_rows
from tests.support import to_multiset, settings_of


@pytest.mark.parametrize(
    "rows", [[], [(1, "a"), (None, None)], edge_case_rows() + [(None, None)] * 3]
)
def test_deduplication_counts_duplicates_and_is_reversible(spark, rows):
    deduped = deduplicate_with_counts(
        documents(spark, rows).select("doc_id", "text"), "doc_id"
    )
    assert to_multiset(deduped.rows) == to_multiset(
        (*row, count) for row, count in Counter(rows).items()
    )
    assert to_multiset(deduped.unfold(deduped.rows).drop("copy_no")) == to_multiset(
        rows
    )


def test_heavily_duplicated_row_is_expanded_across_partitions(spark):
    deduped = deduplicate_with_counts(
        spark.range(60_000).selectExpr("7L AS doc_id"), "doc_id"
    )
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = dict(
            deduped.unfold(deduped.rows).groupBy(spark_partition_id()).count().collect()
        )
    assert (
        sum(partition_counts.values()) == 60_000
        and max(partition_counts.values()) <= 30_000
    )
