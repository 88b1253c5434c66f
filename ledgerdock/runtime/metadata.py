"""Transfer metadata (one row per file or column, never data rows) between the driver and Spark.

A row limit is enforced in both directions, which makes these tables safe to broadcast.
"""

from collections.abc import Iterable, Sequence, Sized
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerdock.errors import ConfigurationError

MAX_METADATA_ROWS = 500_000


def create_metadata_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a local relation that Spark can read without starting a Python worker."""
    schema = _parse_ddl(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    _check_row_limit(records, "files or columns")
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def attach_metadata(df: DataFrame, rows: Sequence[Sequence], ddl: str) -> DataFrame:
    """Add metadata columns, joining on the first column of ``ddl``. Keys must be unique in ``rows``.

    A broadcast join avoids a shuffle, which would send an entire file to one task. If all keys have
    the same values, as with a single file, literal columns replace the join.
    """
    join_key, *fields = _parse_ddl(ddl).fields
    if rows and all(row[1:] == rows[0][1:] for row in rows):
        constants = zip(fields, rows[0][1:], strict=True)
        return df.withColumns(
            {f.name: lit(value).cast(f.dataType) for f, value in constants}
        )
    return df.join(
        broadcast(create_metadata_table(df.sparkSession, rows, ddl)), join_key.name
    )


def collect_metadata(df: DataFrame, description: str) -> list[Row]:
    """Collect a metadata DataFrame to the driver, raising if it exceeds ``MAX_METADATA_ROWS``."""
    rows = df.take(MAX_METADATA_ROWS + 1)
    _check_row_limit(rows, description)
    return rows


def _check_row_limit(rows: Sized, description: str) -> None:
    if len(rows) > MAX_METADATA_ROWS:
        raise ConfigurationError(
            f"More than {MAX_METADATA_ROWS:,} {description}. Split the work into several runs."
        )


@cache
def _parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
