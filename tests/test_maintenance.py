"""Test table migration and delivery rollback against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest
from ledgerdock.loading import staging
from ledgerdock.loading.conform import conformed_records
from ledgerdock.plans.maintenance import migrate_stored_tables
from tests.support import to_multiset, build_manifest_csv, write_files, write_tables

MANIFEST = "INFORMATION_SCHEMA.csv"
JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
MARCH = date(2024, 3, 31)
COLUMNS = {"CODE": "text", "FEE": "numeric(6,3)"}
JANUARY_ROWS = [("007", Decimal("1.005")), ("007", Decimal("1.005")), (None, None)]
FEBRUARY_ROWS = [("007", Decimal("1.005")), ("1e2", Decimal("-99.995"))]


def write_manifest(folder, **tables):
    return f"{write_files(folder, {MANIFEST: build_manifest_csv(**tables)})}/{MANIFEST}"


def test_migration_reports_column_stats_after_each_delivery(spark, tmp_path):
    files = {
        f"{JANUARY}/{MANIFEST}": build_manifest_csv(T=COLUMNS, EMPTY={"A": "text"}),
        f"{JANUARY}/T.csv": "CODE,FEE\nx,1.005\nx,1.005\n",
        f"{FEBRUARY}/{MANIFEST}": build_manifest_csv(T={"FEE": "numeric(5,2)"}),
        f"{FEBRUARY}/T.csv": "FEE\nnot a number\n",
        "2024-03-01/T.csv": "FEE\n9\n",
        f"{MARCH}/{MANIFEST}": build_manifest_csv(
            T=COLUMNS, EMPTY={"A": "numeric(2,0)"}
        ),
        f"{MARCH}/T.csv": "FEE,CODE\n,y\n",
    }
    assert to_multiset(
        migrate_stored_tables(spark, write_tables(tmp_path, files))
    ) == to_multiset(
        [
            (JANUARY, "T", "CODE", 1, "string", 2, 0, None),
            (JANUARY, "T", "FEE", 2, "decimal(6,3)", 2, 0, Decimal("2.01")),
            (JANUARY, "EMPTY", "A", 1, "string", 0, 0, None),
            (FEBRUARY, "T", "FEE", 1, "decimal(5,2)", 2, 0, Decimal("2.02")),
            (MARCH, "T", "CODE", 1, "string", 3, 2, None),
            (MARCH, "T", "FEE", 2, "decimal(6,3)", 3, 1, Decimal("2.02")),
            (MARCH, "EMPTY", "A", 1, "decimal(2,0)", 0, 0, None),
        ]
    )


def test_migration_returns_no_rows_without_deliveries(spark, empty_dir):
    assert migrate_stored_tables(spark, empty_dir).isEmpty()


def test_running_sums_round_once_and_carry_over_nulls_and_empty_deliveries(
    spark, tmp_path
):
    records_by_day = {1: ",\n,\n", 2: "0.00003,-1\n", 3: "", 4: "0.00003,0.99995\n"}
    manifest = build_manifest_csv(T={"A": "numeric", "B": "numeric(38,30)"})
    files = {}
    for day, text in records_by_day.items():
        files[f"2024-01-0{day}/{MANIFEST}"] = manifest
        files[f"2024-01-0{day}/T.csv"] = f"A,B\n{text}"
    history = migrate_stored_tables(spark, write_tables(tmp_path, files))
    rows = history.orderBy("column_name", "folder_date").collect()
    assert [(row.row_count, row.null_count) for row in rows] == [
        (2, 2),
        (3, 2),
        (3, 2),
        (4, 2),
    ] * 2
    rounding_unit = Decimal("0.0001")
    assert [row.value_sum for row in rows] == [
        None,
        0,
        0,
        rounding_unit,
        None,
        -1,
        -1,
        -rounding_unit,
    ]


def test_staging_does_not_rescan_archive_for_each_small_layout(
    spark, tmp_path, monkeypatch
):
    tables_read_from_archive = []

    def spy_conformed_records(scan, files, *args):
        records = conformed_records(scan, files, *args)
        if any("landing_lines" in path for path in records.inputFiles()):
            tables_read_from_archive.append(files[0].table_name)
        return records

    monkeypatch.setattr(staging, "conformed_records", spy_conformed_records)
    manifest = build_manifest_csv(
        BIG={"Z": "text"}, A={"A": "text"}, B={"B": "date"}, T=COLUMNS
    )
    # The edge-case and malformed records are synthetic.
    files = {
        f"{JANUARY}/{MANIFEST}": manifest,
        f"{JANUARY}/BIG.csv": "Z\n" + "z\n" * 20,
        f"{JANUARY}/A.csv": "\N{BYTE ORDER MARK}A\r\nx\r\n\r\nx\r\nNULL\r\n",
        f"{JANUARY}/B.csv": "B\n2024-01-01\nnot a day\n",
        f"{JANUARY}/T.csv": "\nFEE,CODE\n1\n,\n",
        f"{FEBRUARY}/{MANIFEST}": build_manifest_csv(A={"A": "text"}),
        f"{FEBRUARY}/A.csv": 'A\n"two\nlines"\n',
    }
    history = migrate_stored_tables(spark, write_tables(tmp_path, files))
    assert to_multiset(
        history.select("column_name", "row_count", "null_count")
    ) == to_multiset(
        [
            ("Z", 20, 0),
            ("A", 3, 1),
            ("B", 0, 0),
            ("CODE", 2, 2),
            ("FEE", 2, 1),
            ("A", 4, 1),
        ]
    )
    assert tables_read_from_archive == ["BIG"]
