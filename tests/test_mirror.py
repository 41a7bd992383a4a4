"""Tests for the CSV mirror: exact output bytes and filenames, and reading arbitrary CSV folders."""

import pytest
from pyarrow import fs

from lotledger import columns as C
from lotledger.plans import mirror
from lotledger.schema import RAW_ROWS
from lotledger.sources import plain_files
from tests.builders import (
    HEADERS,
    make_contract,
    parse_csv_records,
    make_csv_text,
    make_file_rows,
    make_df,
)
from tests.comparison import sort_rows, rows_of
from tests.faults import SimulatedCrash, stop_at

NUMBERED_HEADER = ";".join([C.ROW_NUMBER, *HEADERS])
REPORT_COLUMNS = (C.FILENAME, "status", "data_rows")


def write(spark, folder, rows):
    return rows_of(
        mirror.write_mirror(make_df(spark, rows, RAW_ROWS), str(folder)),
        *REPORT_COLUMNS,
    )


def read_folder_contents(folder) -> dict[str, bytes]:
    files = (path for path in folder.rglob("*") if path.is_file())
    return {path.relative_to(folder).as_posix(): path.read_bytes() for path in files}


def test_preserves_filenames_and_reports_skipped_files(spark, tmp_path):
    valid_names = [
        "año 1.csv",
        "x%20y.csv",
        "x y.csv",
        "_old/_b.csv",
        ".csv",
        "a:b/[c]*{d}\\.csv",
    ]
    skip_reasons = {
        **dict.fromkeys(["notes.txt", "A.CSV", "a.csv\n"], "not_csv"),
        **dict.fromkeys(
            ["../up.csv", "/root.csv", "a//b.csv", "./a.csv"], "unsafe_path"
        ),
        **dict.fromkeys(["ñ" * 130 + ".csv", "a\0.csv"], "illegal_name"),
        "x y.csv/inner.csv": "below_a_file",
    }
    statuses = dict.fromkeys(valid_names, "written") | skip_reasons
    folder = tmp_path / "out 100%"
    report = write(
        spark, folder, [make_file_rows(name, [make_contract()])[0] for name in statuses]
    )
    assert report == sort_rows((name, status, 1) for name, status in statuses.items())
    assert set(read_folder_contents(tmp_path)) == {
        f"{folder.name}/{name}" for name in valid_names
    }
    scan_result = mirror.scan_mirror(spark, str(folder))
    assert rows_of(scan_result.rows, C.FILENAME) == sort_rows(
        (name,) for name in valid_names
    )


def test_output_has_bom_header_and_minimal_quoting(spark, tmp_path):
    fields = {
        C.PUBLICATION_TYPE: " a ",
        C.STATE: 'say "b"',
        C.TITLE: "c;d",
        C.SETTLEMENT: "e\nf",
    }
    write(spark, tmp_path, [{C.FILENAME: "a.csv", C.ROW_NUMBER: 7, **fields}])
    expected = (
        f'\ufeff{NUMBERED_HEADER}\r\n7; a ;"say ""b""";;;;"c;d"{";" * 12}"e\nf"\r\n'
    )
    assert read_folder_contents(tmp_path) == {"a.csv": expected.encode()}


def test_file_written_by_multiple_tasks_is_sorted_and_round_trips_in_splits(
    spark, tmp_path, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    titles = [
        "",
        None,
        " x ",
        '"',
        '";"\r\n',
        "\\",
        '\\"',
        "\r",
        "\n\n",
        "\ufeffñ😀\0",
        "a;b",
    ]
    rows = [
        {
            C.FILENAME: "big.csv",
            C.ROW_NUMBER: 900 - 3 * n,
            C.TITLE: title,
            C.SETTLEMENT: title,
        }
        for n, title in enumerate(titles * 30)
    ]
    assert write(spark, tmp_path, rows) == [("big.csv", "written", 330)]
    _, *records = parse_csv_records(read_folder_contents(tmp_path)["big.csv"].decode())
    assert [int(record[0]) for record in records] == sorted(
        row[C.ROW_NUMBER] for row in rows
    )
    scan_result = mirror.scan_mirror(spark, str(tmp_path), piece_bytes=1000)
    expected = (
        (row[C.ROW_NUMBER], row[C.TITLE] or None, row[C.TITLE] or None) for row in rows
    )
    assert rows_of(scan_result.rows, C.ROW_NUMBER, C.TITLE, C.SETTLEMENT) == sort_rows(
        expected
    )
    assert rows_of(scan_result.files, *REPORT_COLUMNS) == [("big.csv", "loaded", 330)]


def test_crash_preserves_existing_files_and_rerun_overwrites_only_matching_names(
    spark, tmp_path
):
    for name in ("a.csv", "other.csv"):
        (tmp_path / name).write_bytes(b"earlier")
    rows = make_file_rows("a.csv", [make_contract("Nuevo")])
    with stop_at(plain_files, "_publish_segments"), pytest.raises(SimulatedCrash):
        write(spark, tmp_path, rows)
    assert read_folder_contents(tmp_path) == {
        "a.csv": b"earlier",
        "other.csv": b"earlier",
    }
    write(spark, tmp_path, rows)
    contents = read_folder_contents(tmp_path)
    assert b"Nuevo" in contents.pop("a.csv") and contents == {"other.csv": b"earlier"}


def test_move_is_idempotent_on_task_retry(tmp_path):
    (tmp_path / "draft").write_bytes(b"whole")
    for _ in range(2):
        plain_files.move_idempotent(
            fs.LocalFileSystem(), f"{tmp_path}/draft", f"{tmp_path}/p/a.csv"
        )
    assert read_folder_contents(tmp_path) == {"p/a.csv": b"whole"}
    with pytest.raises(OSError):
        plain_files.move_idempotent(
            fs.LocalFileSystem(), f"{tmp_path}/draft", f"{tmp_path}/p/b.csv"
        )


def test_every_csv_in_external_folder_is_loaded_or_reported(spark, tmp_path):
    reordered_header = ";".join([*reversed(HEADERS), "extra", C.ROW_NUMBER])
    files = {
        "reordered.CSV": f"{reordered_header}\n5,00{';' * 19}42\n6,00",
        "zero.csv": "",
        "header.csv": NUMBERED_HEADER,
        "page.csv": "<html>\n</html>",
        "portal.csv": make_csv_text([make_contract()]),
        "notes.txt": "no export",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    scan_result = mirror.scan_mirror(spark, str(tmp_path))
    assert rows_of(scan_result.rows, C.ROW_NUMBER, C.SETTLEMENT) == [
        (42, "5,00"),
        (None, "6,00"),
    ]
    assert rows_of(scan_result.files, *REPORT_COLUMNS) == [
        ("header.csv", "empty", 0),
        ("page.csv", "bad_header", 1),
        ("portal.csv", "unnumbered", 1),
        ("reordered.CSV", "loaded", 2),
        ("zero.csv", "empty", 0),
    ]


def test_empty_table_creates_empty_folder_and_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        mirror.scan_mirror(spark, str(tmp_path / "out"))
    assert write(spark, tmp_path / "out", []) == []
    assert mirror.scan_mirror(spark, str(tmp_path / "out")).rows.isEmpty()
