"""Export tables as a delivery: one CSV file per table and a manifest declaring their schemas."""

import csv
import io
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, replace, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    TimestampNTZType,
)

from ledgerdock.functions.conversion import canonical_text
from ledgerdock.functions.csv_text import QUOTE, is_blank
from ledgerdock.functions.file_names import CSV_SUFFIX, MANIFEST_NAME
from ledgerdock.functions.sql_text import column_named
from ledgerdock.runtime.concurrency import map_concurrently
from ledgerdock.runtime.metadata import create_metadata_table
from ledgerdock.runtime.storage import Storage, TemporaryFolder
from ledgerdock.sources.folders import HEADED_PARTS_MARKER, PARTS_MARKER, spark_can_open
from ledgerdock.sources.manifest import MANIFEST_COLUMNS

# The CSV dialect for deliveries. By default Spark would escape with a backslash and trim values.
_WRITER_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "compression": "none",
    "maxRecordsPerFile": 0,
}


def write_headed_parts(table: DataFrame, path: str) -> None:
    """Write part files that each include the header, so that any CSV reader can read them."""
    _cast_to_strings(table).write.options(**_WRITER_OPTIONS).csv(path)
    Storage(table.sparkSession, path).write_text(f"{path}/{HEADED_PARTS_MARKER}", "")


def write_minimally_quoted(table: DataFrame, path: str) -> None:
    """Write part files with minimal quoting. A quote forces quoting only at the start of a field."""
    spark = table.sparkSession
    strings_df = _cast_to_strings(table)
    header_df = create_metadata_table(spark, [(0,)], "line int").select(
        _record(map(lit, table.columns))
    )
    lines_df = header_df.union(
        strings_df.select(_record(map(column_named, table.columns)))
    )
    lines_df.write.option("maxRecordsPerFile", 0).text(
        path, compression="none", lineSep="\n"
    )
    Storage(spark, path).write_text(f"{path}/{PARTS_MARKER}", "")


def write_plain_file(table: DataFrame, path: str) -> None:
    """Write a single CSV file by writing part files in parallel and concatenating them."""
    scratch = TemporaryFolder(table.sparkSession, path.rpartition("/")[0], "export")
    with scratch as folder:
        write_minimally_quoted(table, f"{folder}/parts")
        entries = scratch.children(f"{folder}/parts")
        parts = [
            entry for entry in entries if entry.size and spark_can_open(entry.name)
        ]
        parts.sort(key=lambda part: int(part.name.split("-")[1]))
        scratch.concatenate([part.path for part in parts], f"{folder}/parts/whole")
        scratch.rename(f"{folder}/parts/whole", path)


def export_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    writer: Callable[[DataFrame, str], None] = write_headed_parts,
) -> str:
    """Export the tables to a folder that must not already contain them, and return the manifest path.

    ``writer`` is one of this module's write functions, none of which shuffles. The manifest is
    written last, so an incomplete export cannot be loaded.
    """
    spark = next(iter(tables.values())).sparkSession
    storage = Storage(spark, folder)
    manifest_rows = [
        (table, field.name, _to_manifest_type(field.dataType))
        for table, df in tables.items()
        for field in df.schema
    ]
    if any("\n" in column for _, column, _ in manifest_rows):
        raise ValueError(
            "A column name with a line break cannot be exported. Rename it first."
        )
    map_concurrently(
        spark, lambda t: writer(tables[t], f"{folder}/{t}{CSV_SUFFIX}"), tables
    )
    manifest_path = f"{folder}/{MANIFEST_NAME}"
    storage.write_text(
        manifest_path, _format_csv([list(MANIFEST_COLUMNS), *manifest_rows])
    )
    return manifest_path


def _cast_to_strings(table: DataFrame) -> DataFrame:
    string_cols = [
        canonical_text(column_named(field.name), field.dataType)
        for field in table.schema
    ]
    return table.select(string_cols).toDF(*table.columns)


def _record(string_cols: Iterable[Column]) -> Column:
    """Build a CSV record. A single blank field is quoted, since a blank line would be skipped."""
    fields = (
        when(c.rlike(r'\A"|[,\r\n]'), _quote_field(c)).otherwise(c) for c in string_cols
    )
    record = concat_ws(",", *(coalesce(field, lit("")) for field in fields))
    return when(is_blank(record), _quote_field(record)).otherwise(record).alias("value")


def _quote_field(text: Column) -> Column:
    return concat(lit(QUOTE), replace(text, lit(QUOTE), lit(2 * QUOTE)), lit(QUOTE))


def _to_manifest_type(data_type: DataType) -> str:
    match data_type:
        case DecimalType():
            return f"NUMERIC({data_type.precision},{data_type.scale})"
        case DateType():
            return "DATE"
        case TimestampNTZType():
            return "TIMESTAMP"
        case StringType():
            return "VARCHAR"
    raise TypeError(
        f"A manifest cannot declare {data_type.simpleString()}. Cast the column first."
    )


def _format_csv(rows: Iterable[Sequence[str]]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(rows)
    return buffer.getvalue()
