"""Test load recovery from crashes and corrupt files. All corruption is simulated."""

from contextlib import closing
from itertools import islice
from pathlib import Path

import pytest

from ledgerdock.errors import IncompleteLoadError
from ledgerdock.loading.backfill import Backfill
from ledgerdock.loading.quarantine import load_with_quarantine
from ledgerdock.plans import deliveries, inspection
from ledgerdock.runtime.workspace import get_shared_folder
from ledgerdock.sources.folders import LandingFolders
from ledgerdock.sources.ledger import DELIVERED_SCHEMAS
from ledgerdock.sources.write_once import WriteOnceTable
from tests.awkward import CHECKING, LOANS, TRANSACTIONS
from tests.support import to_multiset, inject_write_failure, write_files, write_tables

SCHEMAS = {table: DELIVERED_SCHEMAS[table] for table in ("CHECKING", "LOANS")}


@pytest.mark.parametrize(("crash_after", "unfinished"), [(1, 4), (4, 2)])
def test_resumed_backfill_writes_each_record_exactly_once(
    spark, tmp_path, crash_after, unfinished
):
    files = {
        "2024-01-01/CHECKING.csv": CHECKING + "a,1\na,1\n",
        "2024-01-01/LOANS.csv": LOANS + "b,oops\n",
        "2024-01-02/CHECKING.csv": CHECKING + "a,1\na,1\n",
        "2024-01-02/LOANS.csv": LOANS + "b,2\n",
    }
    landing = LandingFolders.under(spark, write_files(tmp_path / "landing", files))
    state_dir = tmp_path / "state"
    first_run = Backfill(spark, str(state_dir), SCHEMAS, files_per_entry=2)
    with closing(first_run.file_by_file(landing)) as file_iterator:
        list(islice(file_iterator, crash_after))
    written_before_crash = set(state_dir.glob("tables/*/*/*.parquet"))

    resumed = Backfill(spark, str(state_dir), SCHEMAS)
    assert len(resumed.run(landing)) == unfinished
    assert Backfill(spark, str(state_dir), SCHEMAS).run(landing) == []

    assert written_before_crash and all(path.exists() for path in written_before_crash)
    assert to_multiset(resumed.read("CHECKING").drop("file_id")) == to_multiset(
        [("a", 1)] * 4
    )
    assert to_multiset(resumed.read("LOANS").drop("file_id")) == to_multiset([("b", 2)])
    assert to_multiset(resumed.journal().select("status")) == {
        ("loaded",): 3,
        ("invalid_values",): 1,
    }


def test_backfill_retries_file_after_write_failure(spark, tmp_path, monkeypatch):
    files = {
        "2024-01-01/CHECKING.csv": CHECKING + "a,1\n",
        "2024-01-01/LOANS.csv": LOANS + "b,2\n",
    }
    landing = LandingFolders.under(spark, write_files(tmp_path / "landing", files))
    backfill = Backfill(spark, str(tmp_path / "state"), SCHEMAS)
    with monkeypatch.context() as patch:
        inject_write_failure(patch, "b,2")
        with pytest.raises(IncompleteLoadError, match="LOANS.csv was not stored"):
            backfill.run(landing)
    assert [file.table_name for file in backfill.run(landing)] == ["LOANS"]
    assert [backfill.read(table).count() for table in SCHEMAS] == [1, 1]


@pytest.mark.parametrize(
    "job",
    [deliveries.conform_drift, inspection.validate_headers, deliveries.merge_members],
)
def test_corrupt_archive_fails_job_without_writing_output(spark, tmp_path, job):
    tables = (
        "MEMBERS",
        "ACCOUNTS",
        "CHECKING",
        "LOANS",
        "TRANSACTIONS",
        "CUSTOM_FIELDS",
    )
    data_dir = write_tables(
        tmp_path, {f"2024-01-01/{table}.csv": "A\n1\n" for table in tables}
    )
    lines_path = tmp_path / "landing_lines.parquet"
    lines_path.write_bytes(lines_path.read_bytes()[:-20])
    output_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    outputs_before = set(output_dir.glob("[!_]*"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        job(spark, data_dir).collect()
    assert set(output_dir.glob("[!_]*")) == outputs_before


def test_partition_writes_are_atomic_and_write_once(spark, tmp_path):
    table = WriteOnceTable(spark, str(tmp_path), "id bigint", key="batch")
    with pytest.raises(Exception, match="lost"):
        table.write(
            1, spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    assert (table.keys(), table.read().count()) == ([], 0)
    table.write(1, spark.range(2))
    table.write(1, spark.range(5))
    assert to_multiset(table.read()) == to_multiset([(0, 1), (1, 1)])


def test_quarantine_preserves_raw_text_of_invalid_records(spark, tmp_path):
    text = TRANSACTIONS + 'a,1\n"b\nb",x,y\nc,1,y\nd,1,,\ne,"2\n\nf,3\n'
    source = LandingFolders.folder(spark, write_files(tmp_path / "in", {"T.csv": text}))
    schema = DELIVERED_SCHEMAS["TRANSACTIONS"]
    result = load_with_quarantine(source, source.files, schema, str(tmp_path / "out"))
    assert to_multiset(result.stored.drop("file_id")) == to_multiset(
        [(1, "a", 1, None)]
    )
    quarantined_df = result.quarantine.orderBy("line_pos").select(
        "record_no", "reason", "raw_text"
    )
    assert quarantined_df.collect() == [
        (2, "invalid_transaction_amount", '"b\nb",x,y'),
        (3, "invalid_post_date", "c,1,y"),
        (4, "too_many_fields", "d,1,,"),
        (5, "cut_off", 'e,"2'),
        (5, "cut_off", ""),
        (5, "cut_off", "f,3"),
    ]
    assert result.rejected.count() == 4
