"""Helpers for unioning DataFrames and joining on all columns."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

ROW_KEY = ["row_hash", "row"]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def encode_row_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` with the null-safe join key :data:`ROW_KEY`.

    A null-safe join on the original columns would reshuffle data that an aggregation has already
    partitioned. The hash makes the key faster to sort.
    """
    key_columns = {"row_hash": xxhash64(*columns), "row": struct(*columns)}
    return df.withColumns(key_columns).drop(*columns)
