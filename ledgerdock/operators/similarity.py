"""Fuzzy matching of possible duplicate members with the same birth date and similar names.

Comparing all members with the same birth date would be quadratic, and a placeholder date can cover
much of the table. Names are instead split into segments, following the partition filter of Li,
Deng, Wang and Feng ("Pass-Join", VLDB 2011). Two edits affect at most two segments, so similar
names match exactly once those two are removed. The remaining segments form a blocking key: only
names in the same bucket are compared, with no false negatives.

Many names may share a blocking key, such as a common first name. They differ only in the removed
segments, so those are split recursively until each bucket is small or the unmatched text is so
short that all names in the bucket are similar.

Spark estimates the size of the exploded names from the stored input, which has up to 100 times
fewer rows, and would broadcast them. Joins on names therefore use shuffle join hints.
"""

from functools import reduce
from itertools import combinations, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    substr,
    trim,
    xxhash64,
)

from ledgerdock.operators.skew import estimate_num_partitions
from ledgerdock.runtime.workspace import materialize

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = 6
_LARGE_BUCKET_THRESHOLD = 16

# Indices of the two removed segments, then their length deltas in the longer or equal-length name.
_Gaps = tuple[int, int, int, int]
_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))
_SINGLE_EDIT_LENGTH_DELTAS = [(0, 0), (1, 0), (0, 1), (1, 1), (1, -1), (-1, 1)]
_ORIGINAL_GAPS: list[_Gaps] = [(*pair, 0, 0) for pair in _SEGMENT_PAIRS]
_EDITED_GAPS: list[_Gaps] = [
    *(
        (*pair, *deltas)
        for pair in _SEGMENT_PAIRS
        for deltas in _SINGLE_EDIT_LENGTH_DELTAS
    ),
    *((segment, segment + 1, 2, 0) for segment in range(_NUM_SEGMENTS - 1)),
    (_NUM_SEGMENTS - 2, _NUM_SEGMENTS - 1, 0, 2),
]


def find_similar_members(members: DataFrame) -> DataFrame:
    """Return GUID pairs with the same birth date and lowercased names at most two edits apart."""
    full_name = concat_ws(" ", trim(lower("first_name")), trim(lower("last_name")))
    member_names = (
        members.dropna()
        .select("member_guid", "dob", full_name.alias("name"))
        .distinct()
    )
    # Safe to broadcast: there is at most one row per calendar day.
    shared_dobs = broadcast(member_names.groupBy("dob").count().filter("count > 1"))
    member_names = materialize(
        member_names.join(shared_dobs, "dob", "left_semi"), "people"
    )
    distinct_names = member_names.select("dob", "name").distinct()
    other_members = member_names.withColumnsRenamed(
        {"member_guid": "other_guid", "name": "other_name"}
    )
    return (
        _find_similar_names(distinct_names)
        .join(member_names.hint("merge"), ["dob", "name"])
        .join(other_members.hint("merge"), ["dob", "other_name"])
        .filter("member_guid <> other_guid")
        .groupBy(
            least("member_guid", "other_guid").alias("member_guid"),
            greatest("member_guid", "other_guid").alias("other_guid"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def generate_candidate_pairs(names: DataFrame) -> DataFrame:
    """Return the ``name_id`` and ``other_id`` pairs to compare, possibly with duplicates.

    ``names`` must have ``name_id``, ``dob`` and ``name``. The output size scales with the number
    of names plus the number of matches.
    """
    original = edited = names.selectExpr(
        "name_id", "xxhash64(dob) AS bucket", "name AS rest"
    )
    candidate_dfs = []
    while True:
        num_partitions = estimate_num_partitions(edited, len(_EDITED_GAPS))
        original = _refine_buckets(
            original.repartition(num_partitions, "name_id"), _ORIGINAL_GAPS
        )
        edited = _refine_buckets(
            edited.repartition(num_partitions, "name_id"), _EDITED_GAPS
        )
        splittable_buckets = (
            original.filter(length("rest") > MAX_EDIT_DISTANCE)
            .groupBy("bucket")
            .count()
        )
        large_buckets = materialize(
            splittable_buckets.filter(col("count") > _LARGE_BUCKET_THRESHOLD),
            "crowded-buckets",
        )
        fully_refined = original.join(large_buckets, "bucket", "left_anti")
        other_names = fully_refined.selectExpr(
            "bucket", "name_id AS other_id"
        ).repartition(num_partitions, "bucket")
        pairs = edited.repartition(num_partitions, "bucket").join(
            other_names.hint("shuffle_hash"), "bucket"
        )
        candidate_dfs.append(pairs.select("name_id", "other_id"))
        if large_buckets.isEmpty():
            return reduce(DataFrame.union, candidate_dfs)
        original, edited = (
            materialize(
                side.join(large_buckets, "bucket", "left_semi").distinct(),
                "crowded-names",
            )
            for side in (original, edited)
        )


def _find_similar_names(names: DataFrame) -> DataFrame:
    """Return ``dob``, ``name``, ``other_name`` and ``distance`` for matches, including self-matches.

    Only hashes go through the large shuffle. False candidates from hash collisions are filtered out.
    """
    names = names.withColumn("name_id", xxhash64("dob", "name"))
    other_names = names.withColumnsRenamed(
        {"name": "other_name", "name_id": "other_id"}
    )
    distance = levenshtein("name", "other_name", MAX_EDIT_DISTANCE)
    return (
        generate_candidate_pairs(names)
        .filter("name_id <> other_id")
        .distinct()
        .join(names.hint("merge"), "name_id")
        .join(other_names.hint("merge"), ["dob", "other_id"])
        .select("dob", "name", "other_name", distance.alias("distance"))
        .filter("distance >= 0")
        .union(names.selectExpr("dob", "name", "name", "0"))
    )


def _refine_buckets(names: DataFrame, gaps: list[_Gaps]) -> DataFrame:
    """Emit one row per name for each way of removing two segments from ``rest``.

    The remaining text is hashed into a finer ``bucket``, and the removed segments become ``rest``.
    """
    gap_structs = ", ".join(f"struct{gap_spec}" for gap_spec in gaps)
    exploded = names.selectExpr(
        "*", f"inline(array({gap_structs})) (early, late, early_growth, late_growth)"
    )
    first_segment = col("early")
    second_segment = col("late")
    first_delta = col("early_growth")
    total_delta = first_delta + col("late_growth")
    original_length = length("rest") - total_delta

    def segment_start(segment: Column) -> Column:
        return floor(segment * original_length / _NUM_SEGMENTS).cast("int")

    offsets = [
        lit(0),
        segment_start(first_segment),
        segment_start(first_segment + 1) + first_delta,
        segment_start(second_segment) + first_delta,
        segment_start(second_segment + 1) + total_delta,
        original_length + total_delta,
    ]
    prefix, first_gap, middle, second_gap, suffix = (
        substr("rest", start + 1, end - start) for start, end in pairwise(offsets)
    )
    offsets_in_order = reduce(and_, (start <= end for start, end in pairwise(offsets)))
    return exploded.filter(offsets_in_order).select(
        "name_id",
        xxhash64(
            "bucket",
            original_length,
            first_segment,
            second_segment,
            prefix,
            middle,
            suffix,
        ).alias("bucket"),
        concat(first_gap, second_gap).alias("rest"),
    )
