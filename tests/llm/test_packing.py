import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import size, xxhash64
from tokenizers import Tokenizer

from ledgerdock.llm.packing import fill_bins, pack_best_fit
from ledgerdock.llm.tokenizing import read_vocabulary, token_ids
from ledgerdock.runtime.metadata import create_metadata_table
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import to_multiset


def create_items_df(spark, rows):
    ddl = "doc_id long, n_tokens long, source string, cluster long"
    return with_conflicting_columns(create_metadata_table(spark, rows, ddl))


def collect_validated_bins(packed_df, capacity):
    """Collect bins, checking each for capacity, contiguous offsets and source or cluster conflicts."""
    bins = defaultdict(list)
    for chunk in packed_df.sort("bin_offset", "n_tokens", "doc_id").collect():
        bins[chunk.bin_id].append(chunk)
    for chunks in bins.values():
        *offsets, total_tokens = accumulate(
            (chunk.n_tokens for chunk in chunks), initial=0
        )
        assert total_tokens <= capacity and offsets == [
            chunk.bin_offset for chunk in chunks
        ]
        for column in ("source", "cluster"):
            values = [chunk[column] for chunk in chunks if chunk[column] is not None]
            assert len(values) == len(set(values))
    return list(bins.values())


def test_single_pool_matches_brute_force_best_fit(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.randint(1, 60), rng.choice("abcdef"), rng.randrange(40))
        for n in range(300)
    ]
    bins = []
    for row in sorted(rows, key=lambda row: -row[1]):
        bins_with_space = [
            chunks
            for chunks in bins
            if sum(other[1] for other in chunks) + row[1] <= 100
        ]
        eligible_bins = [
            chunks
            for chunks in bins_with_space
            if all(c[2] != row[2] and c[3] != row[3] for c in chunks)
        ]
        if eligible_bins:
            max(
                eligible_bins, key=lambda chunks: sum(other[1] for other in chunks)
            ).append(row)
        else:
            bins.append([row])
    actual = collect_validated_bins(
        pack_best_fit(create_items_df(spark, rows), 100), 100
    )
    assert to_multiset([c.doc_id for c in chunks] for chunks in actual) == to_multiset(
        [r[0] for r in b] for b in bins
    )


def test_multiple_pools_keep_high_utilization_with_skewed_source_and_cluster(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.randint(1, 100),
            "hot" if n % 3 == 0 else f"s{n % 50}",
            -1 if n % 3 == 1 else n,
        )
        for n in range(6000)
    ]
    packed_df = pack_best_fit(create_items_df(spark, rows), 100, pieces_per_pool=1000)
    bins = collect_validated_bins(packed_df, 100)
    assert sum(map(len, bins)) == len(rows)
    assert sum(row[1] for row in rows) / (100 * len(bins)) > 0.96
    assert to_multiset(
        pack_best_fit(create_items_df(spark, rows[::-1]).repartition(5), 100, 1000)
    ) == to_multiset(packed_df)


def test_preserves_all_tokens_for_edge_case_rows(spark):
    rows = [(1, 25, "a", 1), (2, 20, None, None), (3, 0, "a", 1), (4, None, None, 2)]
    rows += [(None, 3, None, None), (5, -1, "b", 3), *[(6, 2, None, None)] * 3]
    all_chunks = [
        c
        for chunks in collect_validated_bins(
            pack_best_fit(create_items_df(spark, rows), 10), 10
        )
        for c in chunks
    ]
    assert Counter(
        (c.doc_id, c.copy_no, c.doc_offset, c.n_tokens) for c in all_chunks
    ) == to_multiset(
        [(1, 1, 0, 10), (1, 1, 10, 10), (1, 1, 20, 5), (2, 1, 0, 10), (2, 1, 10, 10)]
        + [(3, 1, 0, 0), (4, 1, 0, 0), (None, 1, 0, 3), (5, 1, 0, 0)]
        + [(6, copy_no, 0, 2) for copy_no in (1, 2, 3)]
    )
    assert pack_best_fit(create_items_df(spark, []), 10).count() == 0


def test_fill_bins_concatenates_chunk_tokens(spark):
    vocabulary = read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    items = (
        documents(spark, edge_case_rows())
        .withColumns({"ids": token_ids(vocabulary), "cluster": xxhash64("text")})
        .withColumn("n_tokens", size("ids"))
    )
    tokens_by_cluster = {
        cluster: tokenizer.encode(text or "", add_special_tokens=False).ids
        for cluster, text in items.select("cluster", "text").collect()
    }
    packed_df = pack_best_fit(items, 500)
    expected = [
        (
            chunks[0].bin_id,
            [
                token
                for c in chunks
                for token in tokens_by_cluster[c.cluster][c.doc_offset :][: c.n_tokens]
            ],
            [c.doc_id for c in chunks],
            list(accumulate(c.n_tokens for c in chunks)),
        )
        for chunks in collect_validated_bins(packed_df, 500)
    ]
    assert sorted(map(tuple, fill_bins(packed_df, items).collect())) == sorted(expected)
    assert fill_bins(packed_df.limit(0), items).isEmpty()
    with pytest.raises(Exception, match="fewer ids than were packed"):
        fill_bins(packed_df, items.limit(0)).collect()
