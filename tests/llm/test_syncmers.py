import struct

import pytest
import xxhash
from pyspark.sql.functions import col

from ledgerdock.llm.syncmers import (
    aligned_passages,
    format_fingerprint,
    likeness,
    syncmer_anchors,
)
from ledgerdock.runtime.metadata import create_metadata_table
from tests.llm.corpus import EDGE_CASE_TEXTS, get_query_plan, generate_text
from tests.support import evaluate


def chained_hash(values):
    """Reproduce Spark's multi-column xxhash64, where each hash seeds the next."""
    seed = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else struct.pack("<q", value)
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed - (seed >> 63 << 64)


def brute_force_anchors(text, k, s):
    words = text.lower().split()
    for start in range(len(words) - k + 1):
        smer_hashes = [
            chained_hash(words[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            yield start, chained_hash(smer_hashes)


def compare_anchor_pairs(spark, pairs, compare):
    texts_df = create_metadata_table(spark, pairs, "a string, b string")
    anchors_df = texts_df.select(
        [syncmer_anchors(col(name)).alias(name) for name in "ab"]
    )
    return anchors_df.select(compare(col("a"), col("b")).alias("result"))


@pytest.mark.parametrize(("k", "s"), [(8, 2), (5, 1), (4, 3)])
def test_anchors_are_closed_syncmers(spark, k, s):
    texts = [
        generate_text(1, 3000),
        generate_text(2, 13).upper().replace(" ", " \n"),
        "tie " * 20,
    ]
    for text, anchors in evaluate(
        spark, texts, lambda text: syncmer_anchors(text, k, s)
    ).items():
        assert anchors == list(brute_force_anchors(text, k, s))
        assert all(
            b.position - a.position <= k - s for a, b in zip(anchors, anchors[1:])
        )


def test_edge_case_texts_have_defined_fingerprints(spark):
    fingerprints = evaluate(
        spark, EDGE_CASE_TEXTS, lambda text: format_fingerprint(syncmer_anchors(text))
    )
    assert [fingerprints[text] for text in EDGE_CASE_TEXTS[:3]] == ["", "", ""]
    assert len({fingerprints[text] for text in EDGE_CASE_TEXTS[3:]} - {""}) == len(
        EDGE_CASE_TEXTS[3:]
    )


def test_similarity_reflects_text_overlap(spark, capsys):
    shared_text = generate_text(1, 1500)
    text = generate_text(2, 50)
    overlapping_pair = (
        f"{shared_text} {generate_text(3, 500)}",
        f"{shared_text} {generate_text(4, 500)}",
    )
    pairs = [
        (text, text),
        overlapping_pair,
        (text, generate_text(5, 50)),
        (None, ""),
        (text, None),
        ("a", "A"),
    ]
    result = compare_anchor_pairs(spark, pairs, likeness)
    assert [r.result for r in result.collect()] == [
        1,
        pytest.approx(0.6, abs=0.05),
        0,
        1,
        0,
        1,
    ]
    assert "Exchange" not in get_query_plan(result, capsys)


def test_moved_passages_are_located_in_both_texts(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 60)
    pairs = [
        (
            f"{first} {generate_text(3, 40)} {second}",
            f"{generate_text(4, 7)} {second} {first}",
        )
    ]
    pairs += [(first, second), (None, first), ("tie " * 20, "tie " * 20)]
    moved, *unaligned = (
        row.result
        for row in compare_anchor_pairs(spark, pairs, aligned_passages).collect()
    )
    assert [passage.other_position - passage.position for passage in moved] == [
        67,
        -133,
    ]
    assert moved[0].position < 6 and 86 < moved[0].last_position <= 92
    assert unaligned == [[], [], []]
