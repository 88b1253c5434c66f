"""Profile CSV files in a single pass to find each file's header, size and structural errors."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, is_valid_utf8, when

from ledgerdock.functions import csv_text
from ledgerdock.functions.csv_text import Dialect
from ledgerdock.runtime.metadata import attach_metadata, collect_metadata
from ledgerdock.sources.landing import LandingFile

# Per-file aggregates of line statistics, as (partial function, input column, merge function).
# Aggregation runs in two stages, and the first groups the line at position 0 separately. Its text
# is then a grouping key rather than a string aggregate, which would make Spark sort all lines.
_POSITION_AGGREGATES = {
    "header_pos": ("min", "filled_pos", "min"),
    "first_pos": ("min", "line_pos", "min"),
}
_CONTENT_AGGREGATES = {
    "filled_lines": ("count", "filled_pos", "sum"),
    "most_fields": ("max", "field_count", "max"),
    "open_quote_pos": ("min", "open_pos", "min"),
    "last_pos": ("max", "line_pos", "max"),
    "all_utf8": ("every", "is_utf8", "every"),
}
_SUMMARY_EXPRESSIONS = {
    "record_count": "greatest(filled_lines - 1, 0)",
    "most_fields": "most_fields",
    "open_quote_pos": "open_quote_pos",
    "cut_off_pos": "if(open_quote_pos = last_pos, last_pos, NULL)",
    "read_error": "if(all_utf8, NULL, 'the file is not UTF-8')",
}


@dataclass(frozen=True)
class CsvFile(LandingFile):
    """A delivered file and its layout. Positions are values of ``line_pos``.

    Attributes:
        header: Column names from the first row, if that row is complete.
        header_pos: Start position of the first non-blank row.
        first_pos: Position of the file's first line.
        most_fields: Maximum number of fields in any row.
        open_quote_pos: Position of the first line ending inside quotes. If None, each line is a row.
        cut_off_pos: Start position of a final row with an unterminated quoted field.
        storage_failed: Whether ``read_error`` was caused by storage rather than the file's contents.
    """

    header: tuple[str, ...] | None = None
    header_pos: int | None = None
    first_pos: int | None = None
    record_count: int = 0
    most_fields: int = 0
    open_quote_pos: int | None = None
    cut_off_pos: int | None = None
    storage_failed: bool = False

    @cached_property
    def places(self) -> dict[str, int]:
        """The zero-based index of each header column. Duplicate names use the first occurrence."""
        column_indexes: dict[str, int] = {}
        for index, name in enumerate(self.header or ()):
            column_indexes.setdefault(name, index)
        return column_indexes

    @property
    def defect(self) -> str | None:
        """The file-level error that makes the file unreadable, or None if it is readable."""
        if self.read_error:
            return self.read_error
        if self.cut_off_pos is not None or self.open_quote_pos is not None:
            return "the file ends inside a quoted field"
        if self.header is None:
            return "the file has no header"
        if self.most_fields > len(self.header):
            return f"a record has {self.most_fields} fields, but the header has {len(self.header)}"
        return None

    @property
    def readable(self) -> bool:
        return self.defect is None

    def has_columns(self, names: Iterable[str]) -> bool:
        return self.places.keys() >= set(names)


def describe_files(
    files: Sequence[CsvFile],
    read_lines: Callable[[Sequence[CsvFile]], DataFrame],
    dialect: Dialect,
    headers_only: bool = False,
    marked: bool = True,
) -> list[CsvFile]:
    """Populate each file's layout, treating each line as a row. Only the summaries are shuffled.

    Headers at position 0 are read in the same pass; others need a second lookup by position.
    ``cut_off_pos`` is detected here only if the last line is the first to end inside quotes.
    ``marked`` indicates that a file may still start with a byte-order mark.
    """
    profiled_files = _update_file_attributes(
        files, summarize_files(read_lines(files), dialect, headers_only, marked)
    )
    if offset_header_files := [file for file in profiled_files if file.header_pos]:
        positions = [
            (file.file_id, file.header_pos, file.first_pos)
            for file in offset_header_files
        ]
        ddl = "file_id bigint, header_pos bigint, first_pos bigint"
        headers_df = (
            attach_metadata(read_lines(offset_header_files), positions, ddl)
            .filter(
                col("line_pos") <= max(file.header_pos for file in offset_header_files)
            )
            .filter("line_pos = header_pos")
            .withColumnRenamed("line_text", "header_text")
        )
        return _update_file_attributes(
            profiled_files, headers_df.select("file_id", _parse_header(dialect))
        )
    return profiled_files


def summarize_files(
    lines_df: DataFrame,
    dialect: Dialect,
    headers_only: bool = False,
    marked: bool = True,
) -> DataFrame:
    """Return one row of :class:`CsvFile` attributes per file. ``headers_only`` skips record parsing."""
    aggregates, summary_exprs = (
        (_POSITION_AGGREGATES, {})
        if headers_only
        else (_POSITION_AGGREGATES | _CONTENT_AGGREGATES, _SUMMARY_EXPRESSIONS)
    )
    text = col("line_text")
    return (
        lines_df.withColumn(
            "bare_text", csv_text.strip_byte_order_mark(text) if marked else text
        )
        .withColumn("outline", dialect.outline(col("bare_text")))
        .withColumns(_line_stats_columns(dialect))
        .groupBy("file_id", F.expr("if(line_pos = 0, line_text, NULL) AS opening"))
        .agg(
            *[
                F.expr(f"{partial_fn}({input_col}) AS {name}")
                for name, (partial_fn, input_col, _) in aggregates.items()
            ]
        )
        .groupBy("file_id")
        .agg(
            F.expr("get(collect_list(opening), 0) AS header_text"),
            *[
                F.expr(f"{merge_fn}({name}) AS {name}")
                for name, (_, _, merge_fn) in aggregates.items()
            ],
        )
        .select(
            "file_id",
            _parse_header(dialect),
            *_POSITION_AGGREGATES,
            *[F.expr(f"{expr} AS {name}") for name, expr in summary_exprs.items()],
        )
    )


def _update_file_attributes(
    files: Sequence[CsvFile], attributes_df: DataFrame
) -> list[CsvFile]:
    attributes_by_id = {
        row.file_id: row.asDict() | {"header": row.header and tuple(row.header)}
        for row in collect_metadata(attributes_df, "files")
    }
    return [replace(file, **attributes_by_id.get(file.file_id, {})) for file in files]


@cache
def unmarked(text: str, position: str) -> Column:
    """Strip any byte-order mark from the line at ``first_pos``, leaving other lines unchanged."""
    is_first = col(position) == col("first_pos")
    return when(is_first, csv_text.strip_byte_order_mark(col(text))).otherwise(
        col(text)
    )


@cache
def _line_stats_columns(dialect: Dialect) -> dict[str, Column]:
    text = col("line_text")
    position = col("line_pos")
    outline = col("outline")
    return {
        "filled_pos": when(~csv_text.is_blank(text), position),
        "open_pos": when(dialect.ends_in_quotes(outline), position),
        "field_count": csv_text.field_count(outline),
        "is_utf8": is_valid_utf8(text),
    }


@cache
def _parse_header(dialect: Dialect) -> Column:
    first_row = unmarked("header_text", "header_pos")
    outline = dialect.outline(csv_text.strip_byte_order_mark(col("header_text")))
    is_complete = ~dialect.ends_in_quotes(outline) & ~csv_text.is_blank(first_row)
    column_names = dialect.fields(csv_text.strip_carriage_return(first_row))
    return when(is_complete, column_names).alias("header")
