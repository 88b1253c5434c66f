"""Suggest mappings for misnamed files and renamed columns, using accepted files as a reference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    concat,
    concat_ws,
    create_map,
    dense_rank,
    desc,
    explode,
    least,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
    xxhash64,
)

from ledgerdock.loading.outcome import FileOutcome, LoadStatus
from ledgerdock.runtime.metadata import create_metadata_table
from ledgerdock.runtime.workspace import materialize
from ledgerdock.sources.csv_scan import CsvScan, FileColumn

# Weight of each similarity signal in the match score, which ranges from 0 to 1.
EVIDENCE_WEIGHTS = {"value": 0.4, "shape": 0.3, "name": 0.3}

# A matching value pattern alone (e.g. any two date columns) scores below this threshold.
MIN_SCORE = 0.35

_SOURCE_KEYS = ["file_id", "column_name"]
_TARGET_KEYS = ["suggested_table", "suggested_column"]


def suggest_mappings(scan: CsvScan, outcomes: Sequence[FileOutcome]) -> DataFrame:
    """Return one row per unmatched column, with its most likely target table and column.

    Unmatched columns are all columns of a file for an unknown table, plus the extra columns of a
    file with missing columns. Each is scored against the declared columns of accepted files by the
    fraction of its values found there, value pattern overlap and column name trigram overlap. The
    suggestion is null if there is no confident match.
    """
    spark = scan.spark
    reference_cols = [
        (o, name) for o in outcomes if o.accepted for name in o.schema.names
    ]
    unmatched_cols = [
        (o, name) for o in outcomes for name in _unmatched_column_names(o)
    ]
    unmatched_df = create_metadata_table(
        spark,
        [
            (
                o.file.file_id,
                name,
                o.file.folder_date,
                o.file.file_name,
                o.file.table_name,
            )
            + (o.missing, len(o.file.places))
            for o, name in unmatched_cols
        ],
        "file_id bigint, column_name string, folder_date date, file_name string, "
        "table_name string, missing array<string>, file_width int",
    )
    scores_df = _score_column_pairs(
        materialize(
            _count_tokens(scan, reference_cols, unmatched_cols), "column-tokens"
        )
    )
    is_candidate = col("missing").isNull() | (
        (col("suggested_table") == col("table_name"))
        & array_contains("missing", col("suggested_column"))
    )
    matches_df = _select_best_assignment(
        scores_df.join(unmatched_df, _SOURCE_KEYS).filter(is_candidate)
    )
    return unmatched_df.join(matches_df, _SOURCE_KEYS, "left").select(
        "file_id", "folder_date", "file_name", "column_name", *_TARGET_KEYS, "score"
    )


def _unmatched_column_names(outcome: FileOutcome) -> Sequence[str]:
    if outcome.status is LoadStatus.UNKNOWN_TABLE:
        return list(outcome.file.places)
    return outcome.extra if outcome.status is LoadStatus.MISSING_COLUMNS else ()


def _count_tokens(
    scan: CsvScan,
    reference_cols: list[tuple[FileOutcome, str]],
    unmatched_cols: list[tuple[FileOutcome, str]],
) -> DataFrame:
    """Count tokens per file for each unmatched column, and across files for each reference column."""
    metadata_df = create_metadata_table(
        scan.spark,
        [(o.file.file_id, name, o.file.table_name) for o, name in reference_cols]
        + [(o.file.file_id, name, None) for o, name in unmatched_cols],
        "file_id bigint, column_name string, known_table string",
    )
    columns = [
        FileColumn(o.file, o.file.places[name])
        for o, name in reference_cols + unmatched_cols
    ]
    value = col("field_text")
    tokens_by_kind = create_map(
        lit("value"), value, lit("shape"), _value_pattern(value)
    )
    value_tokens_df = scan.values(columns).select(
        *_SOURCE_KEYS, explode(tokens_by_kind).alias("kind", "token")
    )
    name_tokens_df = metadata_df.select(
        *_SOURCE_KEYS, lit("name"), explode(_trigrams(col("column_name")))
    )
    return (
        value_tokens_df.union(name_tokens_df)
        .join(broadcast(metadata_df), _SOURCE_KEYS)
        .groupBy(
            when(col("known_table").isNull(), col("file_id")).alias("file_id"),
            "known_table",
            "column_name",
            "kind",
            xxhash64("token").alias("token"),
        )
        .count()
    )


def _score_column_pairs(counts_df: DataFrame) -> DataFrame:
    """Score column pairs that share a token. Tokens are unique per column, avoiding join skew."""
    unmatched_df = counts_df.filter("known_table IS NULL").drop("known_table")
    reference_df = counts_df.filter("known_table IS NOT NULL").drop("file_id")
    reference_df = reference_df.withColumnsRenamed(
        dict(zip(["known_table", "column_name"], _TARGET_KEYS))
    )
    kind, share = col("kind"), col("share")
    overlap = when(kind == "value", share).otherwise(least(share, "known_share"))
    weights = create_map(
        *[lit(item) for pair in EVIDENCE_WEIGHTS.items() for item in pair]
    )
    return (
        _token_frequencies(unmatched_df, _SOURCE_KEYS, "share")
        .join(
            _token_frequencies(reference_df, _TARGET_KEYS, "known_share"),
            ["kind", "token"],
        )
        .groupBy(*_SOURCE_KEYS, *_TARGET_KEYS)
        .agg(F.round(F.sum(overlap * weights[kind]), 6).alias("score"))
    )


def _token_frequencies(
    counts_df: DataFrame, key_cols: list[str], output_col: str
) -> DataFrame:
    """Compute relative token frequencies per column and token kind.

    The totals have only three rows per column, so they are small enough to broadcast.
    """
    totals_df = counts_df.groupBy(*key_cols, "kind").agg(F.sum("count").alias("total"))
    return counts_df.join(broadcast(totals_df), [*key_cols, "kind"]).select(
        *key_cols, "kind", "token", (col("count") / col("total")).alias(output_col)
    )


def _select_best_assignment(scores_df: DataFrame) -> DataFrame:
    """Match columns one-to-one within each table, then keep each file's best-scoring table."""

    def keep_top_ranked(
        df: DataFrame, partition_cols: list[str], *order_by: Column | str
    ) -> DataFrame:
        rank = dense_rank().over(
            Window.partitionBy("file_id", *partition_cols).orderBy(*order_by)
        )
        return df.withColumn("rank", rank).filter("rank = 1").drop("rank")

    pairs_df = scores_df.filter(col("score") >= MIN_SCORE).repartition("file_id")
    pairs_df = keep_top_ranked(
        pairs_df, ["suggested_table", "column_name"], desc("score"), "suggested_column"
    )
    pairs_df = keep_top_ranked(pairs_df, _TARGET_KEYS, desc("score"), "column_name")
    table_score = F.sum("score").over(Window.partitionBy("file_id", "suggested_table"))
    pairs_df = pairs_df.withColumn("fit", F.round(table_score / col("file_width"), 6))
    name_distance = levenshtein(lower("table_name"), lower("suggested_table"))
    return (
        keep_top_ranked(pairs_df, [], desc("fit"), name_distance, "suggested_table")
        .filter(col("missing").isNotNull() | (col("fit") >= MIN_SCORE))
        .select(*_SOURCE_KEYS, *_TARGET_KEYS, "score")
    )


def _value_pattern(value: Column) -> Column:
    """Mask words and numbers as x, and append flags for whether the value has digits or letters."""
    masked_value = regexp_replace(value, r"[\w\p{L}\p{M}]++", "x")
    return concat_ws(" ", masked_value, value.rlike(r"\d"), value.rlike(r"\p{L}"))


def _trigrams(name: Column) -> Column:
    padded_name = concat(
        lit("^"), regexp_replace(lower(name), r"(?U)[\W_]", ""), lit("$")
    )
    return regexp_extract_all(padded_name, lit("(?=(...))"))
