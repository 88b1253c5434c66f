from datetime import date
from decimal import Decimal

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, col, udf

from ledgerdock.errors import NotLoadedError, VerificationError
from ledgerdock.loading.round_trip import round_trip
from ledgerdock.reports.standard import build_combined_report
from ledgerdock.sources.csv_export import write_headed_parts, write_plain_file
from ledgerdock.sources.database import (
    Database,
    build_connection_options,
    create_embedded_database_url,
)
from ledgerdock.sources.ledger import Ledger
from ledgerdock.sources.monthly_archive import MonthlyArchive
from tests.support import to_multiset, create_ledger


@pytest.fixture
def database(spark):
    """Return an embedded database running in the test JVM."""
    return Database(spark, create_embedded_database_url(spark))


@pytest.mark.parametrize("write", [write_headed_parts, write_plain_file])
def test_round_trip_reads_each_table_once_and_preserves_edge_case_rows(spark, write):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(_):
        rows_read.add(1)
        return True

    loans = create_ledger(
        spark, loans=[("a", 1), ("a", 1), (None, None), ('b,"\n', 2)]
    ).loans
    tracked_loans = loans.filter(count_read("account_guid"))
    reloaded = round_trip(
        spark, {"LOANS": tracked_loans, "EMPTY": loans.limit(0)}, write=write
    )
    assert to_multiset(reloaded.read("LOANS")) == to_multiset(loans)
    assert (
        reloaded.read("EMPTY").isEmpty()
        and reloaded.read("EMPTY").schema == loans.schema
    )
    assert rows_read.value == 4


def test_round_trip_detects_missing_row_and_leaves_ml_models_usable(spark):
    tables = {"LOANS": create_ledger(spark, loans=[("a", 1), (None, None)]).loans}
    with pytest.raises(
        VerificationError, match="{'LOANS': 2}, their export {'LOANS': 1}"
    ):
        round_trip(
            spark, tables, write=lambda df, path: write_headed_parts(df.dropna(), path)
        )
    label = col("id").cast("double").alias("label")
    training_df = spark.range(2).select(
        label, array_to_vector(array(label)).alias("features")
    )
    scored_df = LogisticRegression(maxIter=1).fit(training_df).transform(training_df)
    assert len(scored_df.select("probability").collect()) == 2


def test_replace_month_changes_only_target_partition_and_backs_up_old_files(
    spark, tmp_path
):
    def create_transactions(*rows):
        return create_ledger(spark, ledger_transactions=rows).transactions

    archive = MonthlyArchive(spark, str(tmp_path / "archive"))
    archive.create(
        create_transactions(
            ("a", 1, "2024-01-31"), ("b", 2, "2024-02-01"), ("c", 3, None)
        )
    )
    original_files = set(tmp_path.rglob("*.parquet"))
    source_df = create_transactions(
        ("x", 4, "2024-01-01"), ("d", 5, "2024-02-29"), ("e", 6, "2024-03-01")
    )
    assert archive.read().count() == 3
    archive.replace_month(date(2024, 2, 15), source_df)
    archive.replace_month(date(2024, 3, 1), source_df)
    assert to_multiset(archive.read().select("account_guid")) == to_multiset("acde")
    assert to_multiset(
        archive.read_month(date(2024, 2, 1)).select("account_guid")
    ) == to_multiset("d")
    (moved_file,) = original_files - set(tmp_path.rglob("*.parquet"))
    assert moved_file.parent.name == "month=2024-02-01"
    assert [path.name for path in tmp_path.glob("archive/_replaced/*/*.parquet")] == [
        moved_file.name
    ]


def test_reports_from_database_match_reports_from_files(spark, database, awkward_dir):
    ledger = Ledger.in_folder(spark, awkward_dir)
    with pytest.raises(NotLoadedError):
        build_combined_report(Ledger.in_store(database))
    source_tables = ["members", "accounts", "checking", "loans", "ledger_transactions"]
    for table, df in ledger.as_delivered(*source_tables).items():
        assert database.replace(table, df) == df.count()
    assert to_multiset(build_combined_report(Ledger.in_store(database))) == to_multiset(
        build_combined_report(ledger)
    )


def test_decimal_overflow_fails_before_table_is_replaced(spark, database):
    max_value = Decimal("9" * 29 + ".99")
    database.replace("LOANS", create_ledger(spark, loans=[("a", max_value)]).loans)
    with pytest.raises(VerificationError, match="more than 31 digits"):
        database.replace("LOANS", create_ledger(spark, loans=[("a", 10**29)]).loans)
    assert database.read("LOANS").collect() == [("a", max_value)]


def test_replace_leaves_no_duplicates_from_task_retries(spark, database, monkeypatch):
    original_save = DataFrameWriter.save

    def save_twice(writer):
        monkeypatch.undo()
        original_save(writer)
        original_save(writer.mode("append"))

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    loans = create_ledger(spark, loans=[("a", 1), ("a", 1), ("", None)]).loans
    database.replace("LOANS", loans)
    assert to_multiset(database.read("LOANS")) == to_multiset(loans)


def test_connection_options_separate_credentials_from_jdbc_url():
    # The host and credentials are fake.
    assert build_connection_options(
        "postgresql+x://ilo:p%40ss@db.example:5432/bank?sslmode=require"
    ) == {
        "url": "jdbc:postgresql://db.example:5432/bank?sslmode=require",
        "user": "ilo",
        "password": "p@ss",
    }
