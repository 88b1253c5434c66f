"""Validate file headers against manifests and detect schema drift between files.

``headers`` has one row per data file: ``file_id``, ``folder_date``, ``file_name``, ``table_name``
and ``header``, an array that is null if the file has no header. ``manifest`` has one row per
declared column. Names must match exactly, and only the first occurrence of a duplicate is used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
)

_FOLDER_TABLE_KEY = ["folder_date", "table_name"]


def get_expected_columns(manifest: DataFrame) -> DataFrame:
    """Collect column names per folder and table into an ``expected`` array, in manifest order."""
    sorted_columns = sort_array(collect_list(struct("column_no", "column_name")))
    return manifest.groupBy(*_FOLDER_TABLE_KEY).agg(
        sorted_columns["column_name"].alias("expected")
    )


def compute_table_coverage(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Return each declared table's columns and the number of data files received for it."""
    file_counts = files.groupBy(*_FOLDER_TABLE_KEY).count()
    return (
        get_expected_columns(manifest)
        .join(file_counts, _FOLDER_TABLE_KEY, "left")
        .select(
            *_FOLDER_TABLE_KEY,
            array_join("expected", ",").alias("column_names"),
            size("expected").alias("column_count"),
            coalesce("count", lit(0)).alias("file_count"),
        )
    )


def header_verdicts(headers: DataFrame, manifest: DataFrame) -> DataFrame:
    """Validate headers, rejecting files with missing columns but allowing extra or reordered ones."""
    header = col("header")
    expected = col("expected")
    missing = array_except(expected, header)
    extra = array_except(header, expected)
    status = (
        when(header.isNull(), "no_header")
        .when(expected.isNull(), "unknown_table")
        .when(size(missing) > 0, "missing_columns")
        .when(size(extra) > 0, "extra_columns")
        .otherwise("match")
    )
    return headers.join(
        get_expected_columns(manifest), _FOLDER_TABLE_KEY, "left"
    ).select(
        "file_id",
        "table_name",
        status.alias("verdict"),
        status.isin("extra_columns", "match").alias("accepted"),
        array_join(missing, ",").alias("missing"),
        array_join(extra, ",").alias("extra"),
        _is_reordered(header, expected).alias("reordered"),
    )


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Detect columns added, removed or reordered since the previous file for the same table."""
    window = Window.partitionBy("table_name").orderBy("folder_date", "file_name")
    header = col("header")
    previous_header = lag("header").over(window)
    return (
        headers.filter(header.isNotNull())
        .select(
            "file_id",
            "table_name",
            lag("file_id").over(window).alias("previous_file_id"),
            array_join(array_except(header, previous_header), ",").alias("added"),
            array_join(array_except(previous_header, header), ",").alias("removed"),
            _is_reordered(header, previous_header).alias("reordered"),
        )
        .filter("previous_file_id IS NOT NULL")
    )


def _is_reordered(left: Column, right: Column) -> Column:
    """Check whether the shared column names appear in a different order.

    Relies on ``array_intersect`` preserving the order of its first argument.
    """
    return array_intersect(left, right) != array_intersect(right, left)
