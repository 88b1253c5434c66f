"""Verify an export by reloading it."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from ledgerdock.errors import VerificationError
from ledgerdock.loading.loader import refresh
from ledgerdock.runtime.workspace import new_output_path
from ledgerdock.sources.csv_export import export_tables, write_headed_parts
from ledgerdock.sources.warehouse import Warehouse


def round_trip(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    export_dir: str | None = None,
    write: Callable[[DataFrame, str], None] = write_headed_parts,
) -> Warehouse:
    """Export tables as a delivery and load it into a new warehouse using only the exported files.

    Raises ``VerificationError`` if any table's exported and reloaded row counts differ. Rows are
    counted during the export so each table is read only once; ``write`` must consume all of them.
    """
    export_dir = export_dir or new_output_path(spark, "export")
    warehouse = Warehouse.new(spark, "reloaded")
    session = _create_observation_session(spark)
    observations = {name: Observation() for name in tables}
    observed_tables = {
        name: _observe_row_count(session, df, observations[name])
        for name, df in tables.items()
    }
    outcomes = refresh(
        warehouse, export_tables(observed_tables, export_dir, write), export_dir
    )
    exported_counts = {
        name: observation.get["rows"] for name, observation in observations.items()
    }
    reloaded_counts = {
        outcome.file.table_name: outcome.rows_inserted for outcome in outcomes
    }
    if reloaded_counts != exported_counts:
        raise VerificationError(
            f"The tables have the rows {exported_counts}, their export {reloaded_counts}."
        )
    return warehouse


def _create_observation_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with the same configuration for observing metrics.

    Spark 4.1 cannot serialize a session that has used an ``Observation``. Using the caller's
    session would break scoring for MLlib models that retain a training summary.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _observe_row_count(
    session: SparkSession, df: DataFrame, observation: Observation
) -> DataFrame:
    """Bind ``df`` to ``session`` and report its ``rows`` count to ``observation`` when read."""
    # A union inherits the session of its first DataFrame.
    empty_df = (
        session.range(0).select([lit(None).alias(name) for name in df.columns]).limit(0)
    )
    return empty_df.union(df).observe(observation, count("*").alias("rows"))
