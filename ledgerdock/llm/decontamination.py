"""Benchmark contamination detection using size-partitioned MinHash containment search.

Containment is the fraction of a benchmark item's distinct shingles that appear in a document.

1. Items are partitioned by shingle count, in powers of two, and each is reduced to a bottom-k
   MinHash sketch. A partition's bounds determine its sketch length, the number of matches required,
   and the minimum size of a document that can contain one of its items.
2. A document's sketch keeps its hashes up to the maximum hash across the partitions whose minimum
   size it meets. The fraction of an item's sketch found there estimates containment regardless of
   document length (Koslicki and Zabeti, "Improving MinHash via the containment index", 2019).
3. Candidates are verified against the shingle text to eliminate false positives. Each document is
   compared only with its own candidates, no matter how many other items share a shingle with it.

A sketch is longer than the number of shingles that can be missing from a leaked item, so there are
no false negatives. Only built-in functions are used, and clean documents' text is not shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from ledgerdock.llm.columns import UNSPACED_SCRIPTS, bind, document_key, shingles
from ledgerdock.operators.skew import broadcast_if_small, skew_aware_join
from ledgerdock.runtime.workspace import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPTS}]]+|[{UNSPACED_SCRIPTS}]"
_TARGET_SKETCH_MATCHES = 3

# Shingles in more items than this are boilerplate and are used in a sketch only as a last resort.
_COMMON_SHINGLE_ITEMS = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``document``, ``item_id`` and exact ``containment`` for pairs meeting the threshold.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``document`` is a struct of ``doc_id``
    and a text hash, so rows with null or duplicate IDs are evaluated on their own text, and
    duplicate rows are reported once.

    Words are case-insensitive sequences of letters and digits. Text shorter than a shingle forms a
    single shingle, so such an item matches only a document with exactly the same words. Null text,
    text without words and empty inputs produce no matches. Other columns are ignored.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("Containment must be above 0 and at most 1.")
    item_shingles = materialize(
        _explode_item_shingles(benchmark, shingle_words), "item-shingles"
    )
    sketches = materialize(
        _build_sketches(item_shingles, min_containment), "item-sketches"
    )
    candidates = materialize(
        _find_candidate_pairs(docs, sketches, shingle_words), "leak-candidates"
    )
    return (
        _count_shared_shingles(docs, candidates, item_shingles, shingle_words)
        .selectExpr("document", "item_id", "shared / size AS containment")
        .filter(col("containment") >= min_containment)
    )


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``containment`` and ``item_ids`` per row of ``docs``.

    ``leaks`` is the output of ``find_leaks``. Clean documents have containment 0 and no item IDs.
    """
    leaks_by_document = leaks.groupBy("document").agg(
        F.max("containment").alias("containment"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    doc_keys = docs.select(document_key().alias("document"))
    return skew_aware_join(doc_keys, leaks_by_document, "document", "left").select(
        "document.doc_id",
        col("containment").isNotNull().alias("contaminated"),
        coalesce("containment", lit(0.0)).alias("containment"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def remove_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents matched by ``find_leaks``, preserving all columns of ``docs``."""
    contaminated_keys = materialize(
        leaks.select("document").distinct(), "leaked-documents"
    )
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "document", "left_anti"
    ).select("row.*")


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD), 0)


def _distinct_shingles(shingle_words: int) -> Column:
    return array_distinct(
        shingles(_words(), shingle_words, lambda *words: concat_ws(" ", *words))
    )


def _explode_item_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    items = benchmark.select("item_id", "text").distinct()
    items = items.select(
        xxhash64("item_id", "text").alias("item"),
        "item_id",
        _distinct_shingles(shingle_words).alias("phrases"),
    )
    exploded = items.select(
        "item",
        "item_id",
        size("phrases").alias("size"),
        explode("phrases").alias("shingle"),
    )
    return exploded.withColumn(
        "hash", shingles(split("shingle", " "), shingle_words, xxhash64)[0]
    )


def _build_sketches(item_shingles: DataFrame, min_containment: float) -> DataFrame:
    """Return one row per item and sketch ``hash``, with the item's size partition thresholds."""
    max_size = F.pow(2, length(F.bin(col("size")))) - 1
    min_size = (max_size + 1) / 2
    max_missing = ceil(max_size * (1 - min_containment))
    min_shingles = greatest(floor(min_size * min_containment), lit(1))
    min_matches = least(min_shingles, lit(_TARGET_SKETCH_MATCHES))
    hash_frequencies = item_shingles.groupBy("hash").agg(count("*").alias("items"))
    bottom_k_window = Window.partitionBy("item").orderBy(
        col("items") > _COMMON_SHINGLE_ITEMS, "hash"
    )
    return (
        skew_aware_join(
            item_shingles.select("item", "size", "hash"), hash_frequencies, "hash"
        )
        .withColumn("rank", row_number().over(bottom_k_window))
        .filter(col("rank") <= max_missing + min_matches)
        .select(
            "hash",
            "item",
            min_shingles.alias("min_shingles"),
            min_matches.alias("min_matches"),
        )
    )


def _find_candidate_pairs(
    docs: DataFrame, sketches: DataFrame, shingle_words: int
) -> DataFrame:
    size_partitions = sketches.groupBy("min_shingles").agg(F.max("hash")).collect()

    def build_doc_sketch(hashes: Column) -> Column:
        cutoffs = (
            when(size(hashes) >= min_shingles, max_hash)
            for min_shingles, max_hash in size_partitions
        )
        max_cutoff = array_max(array(*cutoffs, lit(None).cast("long")))
        return bind(
            max_cutoff, lambda cutoff: F.filter(hashes, lambda value: value <= cutoff)
        )

    hashes = bind(shingles(_words(), shingle_words, xxhash64), build_doc_sketch)
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", explode(hashes).alias("hash"))
        .join(broadcast_if_small(sketches), "hash")
        .groupBy("document", "item", "min_matches")
        .agg(size(collect_set("hash")).alias("matches"))
        .filter("matches >= min_matches")
        .select("document", "item")
    )


def _count_shared_shingles(
    docs: DataFrame, candidates: DataFrame, item_shingles: DataFrame, shingle_words: int
) -> DataFrame:
    """Count the shingles that each candidate document-item pair has in common, as ``shared``.

    The join key is (document, shingle). Joining on the shingle alone would fan out, pairing every
    document that contains a boilerplate shingle with every item that contains it.
    """
    doc_shingles = (
        docs.select(document_key().alias("document"), "text")
        .join(
            broadcast_if_small(candidates.select("document")), "document", "left_semi"
        )
        .select("document", explode(_distinct_shingles(shingle_words)).alias("shingle"))
        .join(
            broadcast_if_small(item_shingles.select("shingle")), "shingle", "left_semi"
        )
        .distinct()
    )
    return (
        candidates.join(broadcast_if_small(item_shingles), "item")
        .join(doc_shingles, ["document", "shingle"], "left_semi")
        .groupBy("document", "item", "item_id", "size")
        .agg(count("*").alias("shared"))
    )
