"""Helpers for building small test inputs and comparing results."""

import random
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import assert_true, col
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerdock.loading import staging
from ledgerdock.sources.ledger import LEDGER_SCHEMAS, Ledger

SCHEMAS = {
    **{table: to_arrow_schema(schema) for table, schema in LEDGER_SCHEMAS.items()},
    "landing_files": pa.schema(
        {
            "file_id": pa.int64(),
            "folder_date": pa.date32(),
            "file_name": pa.string(),
            "arrived_at": pa.timestamp("us"),
        }
    ),
    "landing_lines": pa.schema(
        {"file_id": pa.int64(), "line_pos": pa.int64(), "line_text": pa.string()}
    ),
}


def create_arrow_table(table, rows):
    """Build an Arrow table with the named table's schema.

    Amounts may be given as numbers or strings, and dates as ISO strings.
    """

    def coerce(value, field):
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_date(field.type):
            return date.fromisoformat(value)
        return value

    schema = SCHEMAS[table]
    return pa.Table.from_pylist(
        [
            {field.name: coerce(value, field) for value, field in zip(row, schema)}
            for row in rows
        ],
        schema,
    )


def create_ledger(spark, **tables):
    """Create an in-memory ledger. Omitted tables are empty; short rows are padded with nulls."""
    return Ledger(
        lambda table: spark.createDataFrame(
            create_arrow_table(table, tables.get(table, []))
        )
    )


def write_tables(folder, files=None, **tables):
    """Write all tables to ``folder`` as Parquet and return its path.

    ``files`` maps ``<folder date>/<name>`` to file contents for the landing archive.
    """
    rng = random.Random(1)
    file_rows, line_rows = [], []
    for file_id, (path, text) in enumerate((files or {}).items(), start=1):
        folder_date, _, name = path.partition("/")
        arrived_at = datetime.fromisoformat(folder_date) + timedelta(
            days=rng.choice([1, 1, 200])
        )
        file_rows.append((file_id, folder_date, name, arrived_at))
        position = rng.randrange(-5, 5)
        for line in text.removesuffix("\n").split("\n") if text else []:
            position += rng.choice([1, 1, 2, 7, 1 << 33])
            line_rows.append((file_id, position, line))
    rng.shuffle(line_rows)
    orphan_rows = [(0, 0, "belongs to no file")] if files else []
    tables |= {"landing_files": file_rows, "landing_lines": line_rows + orphan_rows}
    for table in SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def write_files(folder, files):
    """Write a mapping of file names to text or bytes into ``folder`` and return its path."""
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def build_manifest_csv(**tables):
    """Build a manifest CSV from per-table mappings of column name to data type."""
    records = [
        f'{table}, {column}, "{data_type}"\n'
        for table, columns in tables.items()
        for column, data_type in columns.items()
    ]
    return "TABLE_NAME, COLUMN_NAME, DATA_TYPE\n" + "".join(records)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def evaluate(spark, texts, expression):
    """Evaluate a column expression on each text and return the results keyed by text."""
    df = spark.createDataFrame(pa.table({"text": list(texts)}))
    return dict(df.select("text", expression(df.text)).collect())


@contextmanager
def settings_of(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def inject_write_failure(monkeypatch, line):
    """Patch staging so that any task that processes ``line`` fails."""
    original = staging.conformed_records
    fail_on_line = assert_true(col("line_text") != line, "disk full").isNull()
    monkeypatch.setattr(
        staging, "conformed_records", lambda *args: original(*args).filter(fail_on_line)
    )
