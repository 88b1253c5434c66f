import pytest
from pyspark.sql.types import DecimalType

from ledgerdock.errors import InvalidManifestError
from ledgerdock.functions.declared_types import column_type
from ledgerdock.functions.file_names import file_role, target_table
from ledgerdock.sources.manifest import read_manifest
from tests.support import evaluate, write_files


def test_declared_types_map_to_spark_types(spark):
    cases = {
        "NUMERIC(38,2)": "decimal(38,2)",
        "\tnumeric(010 , 0) not null": "decimal(10,0)",
        **dict.fromkeys(["numeric", "NUMERIC(10)"], "decimal(38,18)"),
        **dict.fromkeys(["NUMERIC (10,2)", "numeric( 5,2)"], "decimal(38,18)"),
        **dict.fromkeys(["VARCHAR(5)", "NVARCHAR", "TEXT", "date as text"], "string"),
        **dict.fromkeys(["DATE", "DATETIME", "TIMESTAMP ON UPDATE"], "date"),
        **dict.fromkeys(["TIMESTAMP", "timestamptz"], "timestamp_ntz"),
        **dict.fromkeys(
            ["INT", "DECIMAL(10,2)", "BOOLEAN", "x numeric(3,1)", "", None], "string"
        ),
    }
    assert evaluate(spark, cases, column_type) == cases


def test_file_routing(spark):
    data_files = {
        "A.csv": "A",
        "a.2024.CSV": "a.2024",
        "information_schema.csv": "information_schema",
    }
    other_files = {
        "INFORMATION_SCHEMA.csv": "manifest",
        "old/A.csv": "ignored",
        "A.csv.bak": "ignored",
    }
    assert (
        evaluate(spark, data_files | other_files, file_role)
        == dict.fromkeys(data_files, "data") | other_files
    )
    assert evaluate(
        spark, data_files | other_files, target_table
    ) == data_files | dict.fromkeys(other_files)


def test_column_order_follows_manifest_record_order(spark, tmp_path):
    text = (
        "ORDINAL_POSITION, DATA_TYPE, TABLE_NAME, COLUMN_NAME\n"
        '2, "NUMERIC(5,2)", T, B\n1, date, U, X\n9, text, , LOOSE\n1, numeric, T, A\n'
    )
    path = write_files(tmp_path, {"columns.txt": text}) + "/columns.txt"
    manifest = read_manifest(spark, path, bare_numeric=DecimalType(20, 4))
    assert {
        table: schema.simpleString() for table, schema in manifest.tables.items()
    } == {
        "T": "struct<B:decimal(5,2),A:decimal(20,4)>",
        "U": "struct<X:date>",
    }


def test_manifest_reports_all_validation_errors(spark, tmp_path):
    text = 'TABLE_NAME,COLUMN_NAME,DATA_TYPE\nT,A,\nT,a,\nt,NA,"numeric(0,0)"\nT,B,\n'
    manifest = read_manifest(spark, write_files(tmp_path, {"m.csv": text}) + "/m.csv")
    assert not manifest.tables
    assert manifest.problems == (
        (2, "repeated_column"),
        (3, "missing_column_name"),
        (3, "table_case"),
        (3, "bad_decimal"),
        (4, "table_case"),
    )
    with pytest.raises(InvalidManifestError, match="repeated_column in record 2"):
        manifest.require_usable()
