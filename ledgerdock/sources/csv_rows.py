"""Order-dependent operations on a file's lines that avoid processing the whole file in one task.

Spark's CSV reader cannot split a file when fields may contain line breaks. This module partitions
each file into blocks by line position. Blocks are summarized independently, the small summaries are
combined in file order, and the preceding state is then joined back to each block.

Counting quotes cannot find row boundaries, because the quote in ``5"`` closes a field only if one
is open. Each line is therefore parsed from both initial states. ``opens`` means it ends inside quotes
when starting outside them; ``stays_open`` means it does so when starting inside. Blocks have the
same two flags.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    last,
    lit,
    max_by,
    row_number,
    when,
    zeroifnull,
)

from ledgerdock.functions.csv_text import QUOTE, Dialect

# Number of line positions per block.
BLOCK_SPAN = 1 << 20

_BLOCK_KEY = ["file_id", "block"]


def number_lines(
    lines_df: DataFrame, output_col: str, block_span: int = BLOCK_SPAN
) -> DataFrame:
    """Add a 1-based row number within each file as ``output_col``."""
    block_lines_df = _assign_blocks(lines_df, block_span)
    preceding_count = zeroifnull(F.sum(count("*")).over(_preceding_blocks_window()))
    offsets_df = block_lines_df.groupBy(_BLOCK_KEY).agg(
        preceding_count.alias("lines_before")
    )
    block_row_number = row_number().over(
        Window.partitionBy(_BLOCK_KEY).orderBy("line_pos")
    )
    return (
        block_lines_df.withColumn("place", block_row_number)
        .join(offsets_df, _BLOCK_KEY)
        .selectExpr(*lines_df.columns, f"lines_before + place AS {output_col}")
    )


def join_quoted_lines(
    lines_df: DataFrame, dialect: Dialect, block_span: int = BLOCK_SPAN
) -> DataFrame:
    """Reassemble multiline CSV rows, assigning each row the position of its first line.

    Single-line rows bypass the aggregation. An unterminated row can be arbitrarily long, so only
    its first line is kept.
    """
    transitions_df = _assign_blocks(lines_df, block_span).withColumns(
        _quote_state_transitions(dialect)
    )
    # A shuffle hash join avoids sorting the lines, and each task holds only its own block summaries.
    block_state_df = transitions_df.join(
        _compute_block_quote_states(transitions_df).hint("shuffle_hash"), _BLOCK_KEY
    )
    row_positions_df = (
        _with_preceding_quote_state(block_state_df, _preceding_lines_window())
        .filter("cut_off_pos IS NULL OR line_pos <= cut_off_pos")
        .select(*lines_df.columns, _row_position())
    )
    sorted_lines_expr = (
        "sort_array(collect_list(struct(line_pos, line_text))).line_text"
    )
    multiline_rows_df = (
        row_positions_df.filter("row_pos IS NOT NULL")
        .groupBy("file_id", "row_pos")
        .agg(array_join(expr(sorted_lines_expr), "\n"))
    )
    return (
        row_positions_df.filter("row_pos IS NULL")
        .select("file_id", "line_pos", "line_text")
        .union(multiline_rows_df)
    )


def _compute_block_quote_states(transitions_df: DataFrame) -> DataFrame:
    """Return one row per block with nullable ``open_before`` and ``cut_off_pos`` columns.

    ``open_before`` is the start position of a CSV row that continues into the block.
    ``cut_off_pos`` is the start position of the file's unterminated row.
    """
    summaries_df = (
        _with_preceding_quote_state(transitions_df, _preceding_lines_window())
        .groupBy(_BLOCK_KEY)
        .agg(*_block_summary())
    )
    return _with_preceding_quote_state(summaries_df, _preceding_blocks_window()).select(
        *_BLOCK_KEY, *_block_context()
    )


@cache
def _block_summary() -> tuple[Column, ...]:
    outside_quotes = lit(False)
    inside_quotes = lit(True)
    return (
        max_by(_ends_inside_quotes(outside_quotes), "line_pos").alias("opens"),
        max_by(_ends_inside_quotes(inside_quotes), "line_pos").alias("stays_open"),
        F.max(_multiline_row_start(outside_quotes)).alias("last_row_if_outside"),
        F.max(_multiline_row_start(inside_quotes)).alias("last_row_if_inside"),
    )


@cache
def _block_context() -> tuple[Column, ...]:
    outside_quotes = lit(False)
    file_window = Window.partitionBy("file_id")
    begins_in_quotes = _begins_inside_quotes(outside_quotes)
    last_row_start = when(begins_in_quotes, col("last_row_if_inside")).otherwise(
        col("last_row_if_outside")
    )
    is_unterminated = max_by(_ends_inside_quotes(outside_quotes), "block").over(
        file_window
    )
    return (
        when(
            begins_in_quotes, F.max(last_row_start).over(_preceding_blocks_window())
        ).alias("open_before"),
        when(is_unterminated, F.max(last_row_start).over(file_window)).alias(
            "cut_off_pos"
        ),
    )


@cache
def _row_position() -> Column:
    """Return the start position of the row containing each line, or null for a single-line row."""
    open_before = col("open_before")
    new_row_start = _multiline_row_start(open_before.isNotNull())
    continued_row_start = coalesce(
        F.max(new_row_start).over(_preceding_lines_window()), open_before
    )
    row_pos = when(
        _begins_inside_quotes(open_before.isNotNull()), continued_row_start
    ).otherwise(new_row_start)
    return row_pos.alias("row_pos")


def _assign_blocks(lines_df: DataFrame, block_span: int) -> DataFrame:
    return lines_df.withColumn("block", expr(f"line_pos div {block_span}"))


@cache
def _preceding_lines_window() -> WindowSpec:
    return (
        Window.partitionBy(_BLOCK_KEY)
        .orderBy("line_pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@cache
def _preceding_blocks_window() -> WindowSpec:
    return (
        Window.partitionBy("file_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@cache
def _quote_state_transitions(dialect: Dialect) -> dict[str, Column]:
    text = col("line_text")
    opens, stays_open = (
        dialect.ends_in_quotes(dialect.outline(line))
        for line in (text, concat(lit(QUOTE), text))
    )
    return {"opens": opens, "stays_open": ~text.contains(QUOTE) | stays_open}


def _with_preceding_quote_state(
    transitions_df: DataFrame, preceding_window: WindowSpec
) -> DataFrame:
    """Add the cumulative quote state of preceding lines or blocks as ``flipped`` and ``settled``.

    Each transition preserves the state, toggles it, or resets it to a fixed value. ``flipped`` is
    the parity of all preceding toggles. ``settled`` is the base state to XOR with ``flipped``, or
    null if no preceding transition has reset the state.
    """
    toggle_parity = (
        count_if(expr("opens AND NOT stays_open")).over(preceding_window) % 2 == 1
    )
    base_state = expr("if(opens = stays_open, opens <> flipped, NULL)")
    return transitions_df.withColumn("flipped", toggle_parity).withColumn(
        "settled", last(base_state, ignorenulls=True).over(preceding_window)
    )


def _begins_inside_quotes(initial_state: Column) -> Column:
    return coalesce("settled", initial_state) != col("flipped")


def _ends_inside_quotes(initial_state: Column) -> Column:
    return when(_begins_inside_quotes(initial_state), col("stays_open")).otherwise(
        col("opens")
    )


def _multiline_row_start(initial_state: Column) -> Column:
    """Return the line's position if it starts a multiline row, otherwise null."""
    return when(~_begins_inside_quotes(initial_state) & col("opens"), col("line_pos"))
