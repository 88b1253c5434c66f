"""Column expressions shared by multiple operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    get,
    greatest,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    xxhash64,
)

# Kana and Chinese characters are written without spaces, so each counts as a word.
UNSPACED_SCRIPTS = r"\u3040-\u30ff\u3400-\u9fff"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), func)[0]


def sanitize_text(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def shingles(
    words: Column, shingle_words: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``shingle_words`` words.

    Order and duplicates are preserved. Input shorter than the window yields one null-padded
    shingle, and empty input yields none.
    """

    def build_shingles(all_words: Column) -> Column:
        start_words = F.slice(
            all_words, 1, greatest(size(all_words) - (shingle_words - 1), lit(1))
        )
        return transform(
            start_words,
            lambda word, i: combine(
                word, *(get(all_words, i + n) for n in range(1, shingle_words))
            ),
        )

    return bind(words, build_shingles)


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array, sent to Spark as a single literal regardless of length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")
