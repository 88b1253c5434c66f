import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit, xxhash64

from ledgerdock.llm import jobs
from ledgerdock.llm.ordering import range_partition_id
from ledgerdock.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.llm.corpus import documents, edge_case_rows, get_query_plan
from tests.support import to_multiset, settings_of


@pytest.mark.parametrize("size", [1, 2, 5, 16, 101, 2050])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=7)
    permuted_df = spark.range(size).withColumn("image", permutation.forward(col("id")))
    rows = permuted_df.withColumn("back", permutation.inverse(col("image"))).collect()
    assert sorted(row.image for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_round_trips_at_trillion_row_scale(spark):
    size = 10**12 + 39
    permutation = FeistelPermutation(size, seed=1)
    permuted_df = spark.range(size - 500, size).withColumn(
        "image", permutation.forward(col("id"))
    )
    rows = permuted_df.withColumn("back", permutation.inverse(col("image"))).collect()
    assert all(0 <= row.image < size and row.back == row.id for row in rows)


def test_shuffle_randomizes_order_and_depends_only_on_rows_and_seed(spark, capsys):
    def get_positions(df, seed):
        return {
            r.doc_id: r.slot * 7 + r.shard for r in assign_shards(df, 7, seed).collect()
        }

    ids_df = spark.range(3000).selectExpr("id * id - 500 AS doc_id")
    baseline = get_positions(ids_df, seed=1)
    with settings_of(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert get_positions(ids_df.repartition(5), seed=1) == baseline
    assert (
        abs(
            np.corrcoef(range(3000), [baseline[doc_id] for doc_id in sorted(baseline)])[
                0, 1
            ]
        )
        < 0.06
    )
    assert len(baseline.items() & get_positions(ids_df, seed=2).items()) < 10
    assert "Python" not in get_query_plan(assign_shards(ids_df, 7), capsys)


def test_edge_case_rows_get_balanced_contiguous_invertible_positions(spark, tmp_path):
    docs = documents(
        spark, [*edge_case_rows(), (2**63 - 1, "last"), (-(2**63), "first")]
    )
    sharded_df = assign_shards(docs, 3)
    recovered_row_number = row_number_at(col("shard"), col("slot"), shards=3, rows=16)
    rows = sharded_df.withColumn("back", recovered_row_number).collect()
    assert sorted(row.slot * 3 + row.shard for row in rows) == list(range(16))
    assert all(row.back == row.row_number for row in rows)
    added_columns = ["row_number", "shard", "slot"]
    assert to_multiset(sharded_df.drop(*added_columns)) == to_multiset(
        docs.drop(*added_columns)
    )
    assert assign_shards(docs.limit(0), 3).count() == 0

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    assert [
        slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()
    ] == list(range(6))


def test_hot_key_is_split_across_range_partitions(spark):
    df = spark.range(6000).selectExpr("if(id % 2 = 0, NULL, id) AS key", "id")
    partition_ids = df.select(
        range_partition_id(df, "key", xxhash64("id"), 12)
    ).collect()
    assert max(Counter(partition_ids).values()) < 1100


def test_heavily_duplicated_row_gets_consecutive_row_numbers(spark):
    df = spark.range(33_000).selectExpr(
        "if(id % 3 = 0, 15000, id) AS doc_id", "map(1, 2) tags"
    )
    sharded_df = assign_shards(df, 7).selectExpr(
        "row_number", "doc_id", "slot * 7 + shard"
    )
    row_numbers, ids, positions = zip(*sorted(sharded_df.collect()))
    assert list(row_numbers) == sorted(positions) == list(range(33_000))
    assert list(ids) == sorted(n if n % 3 else 15_000 for n in range(33_000))


def test_shard_assignments_report_size_checksum_and_position(spark, small_dir):
    texts = dict(
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = jobs.build_shard_assignments(spark, small_dir).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    )
    assert sorted(row.slot * 24 + row.shard for row in rows) == list(range(len(texts)))


def test_sizes_and_checksums_are_computed_from_sharded_texts(
    spark, small_dir, monkeypatch
):
    def assign_and_corrupt(docs, shards):
        # Simulate text corruption during sharding.
        return assign_shards(docs, shards).withColumn("text", concat("text", lit("!")))

    monkeypatch.setattr(jobs, "assign_shards", assign_and_corrupt)
    docs = jobs.read_table(spark, small_dir, "documents").collect()
    corrupted_docs = [(doc.doc_id, f"{doc.text}!".encode()) for doc in docs]
    assert to_multiset(
        row[:3] for row in jobs.build_shard_assignments(spark, small_dir).collect()
    ) == to_multiset(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in corrupted_docs
    )
