"""Read and write relational database tables over JDBC."""

import logging
import os
import uuid
from collections.abc import Mapping
from urllib.parse import unquote, urlsplit, urlunsplit

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rand, struct, to_json, xxhash64
from pyspark.sql.types import DataType, DecimalType

from ledgerdock.errors import ConfigurationError, NotLoadedError, VerificationError
from ledgerdock.functions.sql_text import column_named
from ledgerdock.runtime.failures import SPARK_FAILURES, get_error_message

log = logging.getLogger(__name__)

URL_SETTING = "spark.ledgerdock.database.url"
URL_VARIABLE = "DATABASE_URL"

# Synthetic JDBC partition column, so that a table without a key can be read in parallel.
SLICE_COLUMN = "LOAD_SLICE"
SLICES = 1024

MAX_WRITE_ATTEMPTS = 3

# Databases whose maximum decimal precision is lower than Spark's 38.
_MAX_DECIMAL_PRECISION = {"derby": 31, "db2": 31}


def get_configured_url(spark: SparkSession) -> str | None:
    """Return the database URL from the Spark config or the environment, if set."""
    return spark.conf.get(URL_SETTING, None) or os.environ.get(URL_VARIABLE)


def create_embedded_database_url(spark: SparkSession) -> str:
    """Return a URL for a new in-memory database in the driver JVM, using Spark's bundled Derby."""
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:ledgerdock_{uuid.uuid4().hex};create=true"


def build_connection_options(url: str | None) -> dict[str, str]:
    """Build Spark options from a JDBC URL or one like ``postgresql://user:password@host/name``."""
    if url and url.startswith("jdbc:"):
        return {"url": url}
    parts = urlsplit(url or "")
    if not parts.hostname:
        raise ConfigurationError(
            "No database to use. Give a JDBC URL, such as jdbc:postgresql://host/name, "
            f"or set {URL_SETTING} or {URL_VARIABLE} to one."
        )
    server = (parts.scheme.partition("+")[0], parts.netloc.rpartition("@")[2])
    credentials = {"user": parts.username, "password": parts.password}
    return {"url": "jdbc:" + urlunsplit((*server, parts.path, parts.query, ""))} | {
        option: unquote(value) for option, value in credentials.items() if value
    }


class Database:
    """A database accessed over JDBC. ``options`` are Spark JDBC options, such as ``user``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str | None,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        connection_options = build_connection_options(url)
        self.spark = spark
        self._decimal_digits = _MAX_DECIMAL_PRECISION.get(
            connection_options["url"].split(":")[1], 38
        )
        self._options = {
            **connection_options,
            "numPartitions": connections,
            "batchsize": 10_000,
            "fetchsize": 10_000,
            "preferTimestampNTZ": True,
            **(options or {}),
        }

    def replace(self, table: str, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, verify the write and return the row count.

        JDBC writes commit per task, so a task retried after its commit inserts duplicates. The
        table is therefore read back. A row count mismatch retries the write, while a checksum
        mismatch alone means that the database altered a value, which fails the job.
        """
        expected = _compute_checksum(rows)
        casts = [
            column_named(f.name).try_cast(self._storable(f.dataType))
            for f in rows.schema
        ]
        cast_df = rows.select(casts).toDF(*rows.columns)
        if cast_df.dtypes != rows.dtypes and _compute_checksum(cast_df) != expected:
            raise VerificationError(
                f"{table} has numbers of more than {self._decimal_digits} digits, "
                "which this database cannot hold."
            )
        output_df = cast_df.withColumn(
            SLICE_COLUMN, (rand(seed=0) * SLICES).cast("int")
        )
        for _ in range(MAX_WRITE_ATTEMPTS):
            writer = output_df.write.format("jdbc").options(
                **self._options, dbtable=_quote_identifier(table)
            )
            writer.mode("overwrite").save()
            actual = _compute_checksum(self.read(table))
            if actual == expected:
                return actual.row_count
            if actual.row_count == expected.row_count:
                raise VerificationError(
                    f"The database did not keep the values of {table} exactly."
                )
            log.warning(
                "%s has %d rows, not %d", table, actual.row_count, expected.row_count
            )
        raise VerificationError(
            f"{table} has the wrong row count after {MAX_WRITE_ATTEMPTS} writes."
        )

    def read(self, table: str) -> DataFrame:
        """Read a table written by :meth:`replace`, using parallel JDBC partitions."""
        reader = self.spark.read.format("jdbc").options(
            **self._options, dbtable=_quote_identifier(table)
        )
        reader = reader.options(
            partitionColumn=SLICE_COLUMN, lowerBound=0, upperBound=SLICES
        )
        try:
            return reader.load().drop(SLICE_COLUMN)
        except SPARK_FAILURES as exc:
            reason = get_error_message(exc)
            if table not in reason:
                raise
            raise NotLoadedError(
                f"Cannot read {table}: {reason} Run the load first."
            ) from exc

    def _storable(self, data_type: DataType) -> DataType:
        """Cap decimal precision but keep the scale: overflow is detectable. Spark would drop cents."""
        if (
            isinstance(data_type, DecimalType)
            and data_type.precision > self._decimal_digits
        ):
            return DecimalType(
                self._decimal_digits, min(data_type.scale, self._decimal_digits)
            )
        return data_type


def _quote_identifier(table: str) -> str:
    return '"' + table.replace('"', '""') + '"'


def _compute_checksum(rows: DataFrame) -> Row:
    """Return the row count and the sum of row hashes as an order-independent checksum."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38,0)")
    hashes_df = rows.select(row_hash.alias("row_hash"))
    return hashes_df.agg(
        count("*").alias("row_count"), F.sum("row_hash").alias("digest")
    ).first()
