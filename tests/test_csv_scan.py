import csv
import io
import random
from collections import defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerdock.runtime import metadata
from ledgerdock.sources import archive, folders
from ledgerdock.sources.archive import LandingArchive
from ledgerdock.sources.csv_rows import BLOCK_SPAN
from ledgerdock.sources.csv_scan import CsvScan, ScanDepth
from ledgerdock.sources.folders import LandingFolders
from tests.awkward import BOM
from tests.support import write_files, write_tables

TINY_BLOCK_SIZE = 3

VALID_CSV_CASES = {
    "quotes": (
        'A\n"he said ""hi"", ok"\n"c:\\"\n',
        [["A"], ['he said "hi", ok'], ["c:\\"]],
    ),
    "breaks": (
        'A,B\n"l1\n\n \nl4","x\r\ny"\r\n1,2\n',
        [["A", "B"], ["l1\n\n \nl4", "x\r\ny"], ["1", "2"]],
    ),
    "lone quotes": ('A\n"\n"\n"""\n"""\n', [["A"], ["\n"], ['"\n"']]),
    "blank lines": ('\n \t\nA\n\n""\n \r\n x\n', [["A"], [""], [" x"]]),
    "mark": (f'{BOM}"A,a",B\n{BOM}1\n{BOM}\n', [["A,a", "B"], [f"{BOM}1"], [BOM]]),
    "later mark": (f'A\n{BOM}"x\ny\n', [["A"], [f'{BOM}"x'], ["y"]]),
    "mark alone": (f"{BOM}\nA\n1\n", [["A"], ["1"]]),
    "broken header": (f'{BOM}"A\na",B\n1,2\n', [["A\na", "B"], ["1", "2"]]),
    "header again": ("A,B\n1,2\nA,B\n", [["A", "B"], ["1", "2"], ["A", "B"]]),
    "inches": ('A,B\n5" disk,x\n7",y\n', [["A", "B"], ['5" disk', "x"], ['7"', "y"]]),
    "inches and breaks": ('A\n5" disk\n"a\nb"\n', [["A"], ['5" disk'], ["a\nb"]]),
    "closing inches": (
        'A,B,C\n"a\nb"\n5",x\n7",y\n',
        [["A", "B", "C"], ["a\nb"], ['5"', "x"], ['7"', "y"]],
    ),
    "unpaired quote": (
        'A,B\n"a\nb"\n5",x\nmore,rows\n',
        [["A", "B"], ["a\nb"], ['5"', "x"], ["more", "rows"]],
    ),
    "inches before a break": (
        'A,B\n5","a\n7"\n7"\n',
        [["A", "B"], ['5"', "a\n7"], ['7"']],
    ),
    "long": ('A\n"' + '""x,' * 30_000 + '"\n', [["A"], ['"x,' * 30_000]]),
}

# These inputs are intentionally malformed.
UNREADABLE = {
    "empty": ("", "no header"),
    "blank": ("\n  \n", "no header"),
    "long first record": ("A,B\n4,5,6\n", "3 fields"),
    "empty surplus field": ("A,B\n1,2\n4,5,\n", "3 fields"),
    "surplus after a break": ('A\n"x\ny",\n', "2 fields"),
    "cut off": ('A,B\n"a\nb",1\n2,"x\ny\nz\n', "ends inside"),
    "cut off header": ('"A\n', "ends inside"),
    "cut off after inches": ('A,B\n5",x\n7","y\nmore,rows\n', "ends inside"),
    "cut off after a mark": (f'A,B\n"a\nb"\n{BOM}"x,"y\nmore,rows\n', "ends inside"),
    "reopened and cut off": ('A,B\n"a\nb","c\n', "ends inside"),
}


def collect_rows_by_file(scan):
    rows = defaultdict(list)
    for record in (
        scan.records(scan.readable_files, numbered=True).orderBy("record_no").collect()
    ):
        rows[record.file_id].append(record.fields)
        assert record.record_no == len(rows[record.file_id])
    assert all(
        file.record_count == len(rows[file.file_id]) for file in scan.readable_files
    )
    return {
        f.file_name: [list(f.header), *rows[f.file_id]] for f in scan.readable_files
    }


def archive_of(spark, folder, texts):
    files = {f"2024-01-01/{name}": text for name, text in texts.items()}
    return LandingArchive(spark, write_tables(folder, files))


def folder_of(spark, folder, texts):
    return LandingFolders.folder(spark, write_files(folder, texts))


@pytest.mark.parametrize("block_span", [BLOCK_SPAN, TINY_BLOCK_SIZE])
@pytest.mark.parametrize("source_of", [archive_of, folder_of])
def test_parses_valid_csv_and_reports_malformed_files(
    spark, tmp_path, source_of, block_span
):
    texts = {name: text for name, (text, _) in (VALID_CSV_CASES | UNREADABLE).items()}
    source = source_of(spark, tmp_path, texts)
    scan = CsvScan(source, source.files, block_span=block_span)
    assert collect_rows_by_file(scan) == {
        name: rows for name, (_, rows) in VALID_CSV_CASES.items()
    }
    defects = {file.file_name: file.defect for file in scan.files}
    for name, (_, reason) in UNREADABLE.items():
        assert reason in defects[name]


FIELD_FRAGMENTS = st.sampled_from(['"', ",", "\n", "\r\n", " ", "\\", "a", "𝒜"])
FIELDS = st.lists(FIELD_FRAGMENTS, max_size=6).map("".join)
TABLES = st.lists(st.lists(FIELDS, min_size=2, max_size=2), min_size=1, max_size=12)


@settings(max_examples=4, deadline=None)
@given(tables=st.lists(TABLES, min_size=10, max_size=10))
def test_csv_writer_output_round_trips_across_block_boundaries(
    spark, tmp_path_factory, tables
):
    texts = {}
    for index, table in enumerate(tables):
        buffer = io.StringIO()
        csv.writer(buffer, "unix" if index % 2 else "excel").writerows(table)
        texts[str(index)] = buffer.getvalue()
    source = archive_of(spark, tmp_path_factory.mktemp("written"), texts)
    scan = CsvScan(source, source.files, block_span=TINY_BLOCK_SIZE)
    assert collect_rows_by_file(scan) == dict(zip(texts, tables))


@pytest.mark.parametrize("block_span", [BLOCK_SPAN, TINY_BLOCK_SIZE])
def test_quote_handling_matches_python_csv_reader(spark, tmp_path, block_span):
    rng = random.Random(3)
    header = ",".join(f"C{n}" for n in range(41))
    bodies = (
        "".join(rng.choices(['"', '"', ",", "\n", "a"], k=40)) for _ in range(200)
    )
    texts = {str(index): f"{header}\n{body}\n" for index, body in enumerate(bodies)}
    expected = {}
    for name, text in texts.items():
        *rows, last_row = filter(None, csv.reader(io.StringIO(text + "END\n")))
        if last_row == ["END"]:
            expected[name] = rows
    assert 50 < len(expected) < len(texts)
    source = archive_of(spark, tmp_path, texts)
    assert (
        collect_rows_by_file(CsvScan(source, source.files, block_span=block_span))
        == expected
    )


def test_multiline_csv_is_read_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "MAX_SPLIT_BYTES", 64)
    records = [[str(n), "\n" * n] for n in (1, 0, 200, 3, 0, 70)]
    text = "N,TEXT\n" + "\n".join(f'{n},"{newlines}"' for n, newlines in records)
    source = folder_of(spark, tmp_path, {"T.csv": "\n" * 100 + text})
    assert source.lines(source.files).rdd.getNumPartitions() > 5
    scan = CsvScan(source, source.files, block_span=16)
    assert collect_rows_by_file(scan) == {"T.csv": [["N", "TEXT"], *records]}


def test_storage_read_failures_are_isolated_per_file(spark, tmp_path):
    # An invalid checksum file makes Hadoop fail to read DAMAGED.csv.
    checksum = b"crc\0" + (512).to_bytes(4) + bytes(4)
    texts = {
        "DAMAGED.csv": "A\n1\n",
        ".DAMAGED.csv.crc": checksum,
        "LATIN.csv": b"A\ncaf\xe9\n",
    }
    source = folder_of(
        spark, tmp_path, texts | {"FINE.csv": "A\n1", "_HIDDEN.csv": "A\n1\n"}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        CsvScan(source, source.files)
    files = CsvScan(source, source.files, isolate_failures=True).files
    assert [file.file_name for file in files if file.storage_failed] == ["DAMAGED.csv"]
    defects = {file.file_name: file.defect for file in files}
    assert defects["FINE.csv"] is None
    assert "FAILED_READ_FILE" in defects["DAMAGED.csv"]
    assert "UTF-8" in defects["LATIN.csv"]
    assert defects["_HIDDEN.csv"] is None


def test_plain_files_with_special_names_are_read_in_place_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "MAX_SPLIT_BYTES", 64)
    names = ["_A.csv", ".B.csv", "[Q4] 09:30 C.csv", "_${d}, 100% é#?.csv", "E.csv"]
    tables = {
        name: [["N"], *([f"{i}-{n}"] for n in range(30))]
        for i, name in enumerate(names)
    }
    texts = {
        name: "".join(f"{value}\n" for (value,) in rows)
        for name, rows in tables.items()
    }
    source = folder_of(spark, tmp_path, texts)
    assert source.lines(source.files).rdd.getNumPartitions() > 2 * len(names)
    assert collect_rows_by_file(CsvScan(source, source.files)) == tables
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == texts


def test_names_that_hadoop_treats_specially_are_listed_and_read(spark, tmp_path):
    names = ["[a]: b.csv", "{a,b}*.csv", "B.csv", ".B.csv.crc", "_a=1 100%.csv"]
    source = archive_of(spark, tmp_path, dict.fromkeys(names, "A\n1\n"))
    restored = source.restored(source.files)
    assert collect_rows_by_file(CsvScan(restored, restored.files)) == dict.fromkeys(
        names, [["A"], ["1"]]
    )


def test_part_count_can_exceed_metadata_row_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(metadata, "MAX_METADATA_ROWS", 10)
    part_numbers = range(99_980, 100_020)
    parts = {f"T.csv/part-{n}-x.csv": f"N\n{n}\n" for n in part_numbers}
    source = folder_of(
        spark, tmp_path, parts | {"T.csv/_HEADED_PARTS": "", "T.csv/part-0": ""}
    )
    expected = [["N"], *([str(n)] for n in part_numbers)]
    assert collect_rows_by_file(CsvScan(source, source.files)) == {"T.csv": expected}


def test_duplicate_part_numbers_are_rejected(spark, tmp_path):
    parts = {"T.csv/_PARTS": "", "T.csv/part-1-a": "N\n", "T.csv/part-1-b": "1\n"}
    source = folder_of(spark, tmp_path, parts)
    assert "number of its own" in CsvScan(source, source.files).files[0].defect


@pytest.mark.parametrize("source_of", [archive_of, folder_of])
def test_header_only_scan_returns_expected_headers(spark, tmp_path, source_of):
    source = source_of(
        spark, tmp_path, {name: text for name, (text, _) in VALID_CSV_CASES.items()}
    )
    scanned_files = CsvScan(source, source.files, depth=ScanDepth.HEADERS).files
    expected_headers = {name: rows[0] for name, (_, rows) in VALID_CSV_CASES.items()}
    assert {
        file.file_name: list(file.header) for file in scanned_files
    } == expected_headers


def test_restored_files_match_archived_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "PART_ALIGNMENT", 1)
    texts = {
        "BIG.csv": "".join(f" {n}\r\n\n" for n in range(300)),
        "a/é %.txt": "x\n",
        "_E": "",
    }
    source = archive_of(spark, tmp_path, texts)
    restored = {
        file.file_name: file for file in source.restored(source.files).stored.values()
    }
    paths = {
        name: Path(file.path.removeprefix("file:")) for name, file in restored.items()
    }
    assert len(list(paths["BIG.csv"].glob("part-*"))) > 1
    for name, text in texts.items():
        parts = sorted(paths[name].glob("part-*")) or [paths[name]]
        assert restored[name].size == len(text.encode())
        assert b"".join(part.read_bytes() for part in parts) == text.encode()


def test_restore_rejects_path_traversal(spark, tmp_path):
    source = archive_of(spark, tmp_path, {"../../escape.csv": "A\n"})
    with pytest.raises(ValueError, match="within its folder"):
        source.restored(source.files)
