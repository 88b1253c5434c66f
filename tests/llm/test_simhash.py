import random
import re

import numpy as np
import pytest
import xxhash

from ledgerdock.llm import gray_index, jobs, simhash
from ledgerdock.llm.gray_index import find_bucket_components
from ledgerdock.llm.simhash import (
    find_hamming_edges,
    near_duplicate_groups,
    remove_near_duplicates,
)
from ledgerdock.runtime.metadata import create_metadata_table
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import to_multiset


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(adjacency):
    """Label each node of an adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while (
        (min_neighbor_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_neighbor_labels)
    return labels.tolist()


def brute_force_groups(fingerprints):
    bits = np.array(fingerprints, np.uint64)
    return label_connected_components(np.bitwise_count(bits[:, None] ^ bits) <= 4)


def clustered_fingerprints():
    """Generate chains with up to six bit flips per step, plus a dense cluster (a third of the total)."""
    rng = random.Random(0)
    fingerprints = {0, 2**64 - 1}
    for _ in range(100):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.add(value)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 24)
    fingerprints |= {
        centre ^ sum(1 << b for b in rng.sample(variable_bits, 6)) for _ in range(400)
    }
    return np.array(sorted(fingerprints), np.uint64)


@pytest.mark.parametrize("visits", [8, 1 << 16])
def test_index_matches_all_pairs_comparison(monkeypatch, visits):
    monkeypatch.setattr(gray_index, "_VISITS_AT_ONCE", visits)
    fingerprints = clustered_fingerprints()[: 200 if visits == 8 else None]
    groups = find_bucket_components(np.zeros(len(fingerprints)), fingerprints, 4)
    assert groups.tolist() == brute_force_groups(fingerprints)


@pytest.mark.parametrize(
    ("segment_entries", "bucket_entries"), [(100, 2048), (1 << 18, 0)]
)
def test_edges_preserve_components_regardless_of_partitioning(
    spark, monkeypatch, segment_entries, bucket_entries
):
    monkeypatch.setattr(simhash, "_USUAL_BUCKET_ENTRIES", bucket_entries)
    fingerprints = clustered_fingerprints()
    node_index = {
        value: n for n, value in enumerate(fingerprints.view(np.int64).tolist())
    }
    df = create_metadata_table(spark, zip(node_index), "fingerprint long")
    adjacency = np.zeros((len(node_index), len(node_index)), bool)
    for src, dst in find_hamming_edges(df, 4, segment_entries).collect():
        adjacency[node_index[src], node_index[dst]] = adjacency[
            node_index[dst], node_index[src]
        ] = True
    assert label_connected_components(adjacency) == brute_force_groups(fingerprints)


def test_sample_corpus_near_duplicates_match_brute_force(spark, medium_dir):
    docs = jobs.read_table(spark, medium_dir, "documents").sort("doc_id").collect()
    fingerprints = [reference_simhash(doc.text) for doc in docs]
    assert to_multiset(jobs.find_near_duplicates(spark, medium_dir)) == to_multiset(
        (doc.doc_id, f"{value:016x}", docs[root_index].doc_id)
        for doc, value, root_index in zip(
            docs, fingerprints, brute_force_groups(fingerprints)
        )
    )


def test_deduplicates_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (None, generate_text(5, 40)),
        (9, generate_text(5, 40).upper()),
        (10, "a b\xa0c\x0bd e f"),
    ]
    docs = documents(spark, rows)
    actual = near_duplicate_groups(docs).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64) for row in actual
    ) == to_multiset((doc_id, reference_simhash(text)) for doc_id, text in rows)
    duplicate_pairs = {
        (row.doc_id, row.component_id)
        for row in actual
        if row.doc_id != row.component_id
    }
    assert duplicate_pairs == {(1001, 1000), (1002, 1000), (None, 9)}
    expected_rows = set(rows) - {
        (1001, ""),
        (1002, " \t\n"),
        (None, generate_text(5, 40)),
    }
    assert to_multiset(remove_near_duplicates(docs)) == to_multiset(
        documents(spark, expected_rows)
    )
