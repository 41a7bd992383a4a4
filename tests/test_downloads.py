"""Tests for reading and landing downloads. Malformed files and unsafe filenames are synthetic."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from lotledger import columns as C
from lotledger.functions.delimited import split_fields, split_records
from lotledger.plans import inference, landing, transform
from lotledger.plans.extract import extract_backfill
from lotledger.schema import DOWNLOADS, PORTAL_RECORDS, RAW_ROWS
from lotledger.sources.downloads import newest_downloads, extract_raw_rows
from lotledger.sources.named_files import read_csv_folder
from tests.builders import (
    HEADERS,
    make_contract,
    parse_csv_records,
    make_csv_text,
    make_download,
    make_file_rows,
    make_df,
)
from tests.comparison import rows_of

TWO_ROW_CSV = make_csv_text([make_contract('a;"b"\nc'), make_contract("d")])
ERROR_PAGE = "<html>\n500</html>"


def list_relative_paths(directory):
    return sorted(
        str(path.relative_to(directory))
        for path in directory.rglob("*")
        if path.is_file()
    )


def test_csv_parsing_matches_python_csv_reader(spark):
    rng = random.Random(2)
    fragments = ["a", "é ", ";", ";", '"', '"', '""', "\n", "\r\n", "\\"]
    texts = {"".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(3000)}
    texts.add("\ufeff" + ";".join(['"x""y"'] * 20_000) + ';"' + '""a' * 40_000 + '"')
    parsed_df = make_df(spark, ([text] for text in texts), "text string").select(
        "text", F.transform(split_records(col("text")), split_fields)
    )
    assert dict(parsed_df.collect()) == {
        text: parse_csv_records(text) for text in texts
    }


def test_long_file_is_parsed_across_partitions_and_keeps_row_numbers(spark):
    long_csv = make_csv_text(make_contract(f"{n}\n;") for n in range(1, 12_002))
    downloads = [
        make_download(1, "long.csv", long_csv),
        make_download(2, "short.csv", TWO_ROW_CSV),
    ]
    raw_df = extract_raw_rows(make_df(spark, downloads, DOWNLOADS))
    *rows, _, last_row = rows_of(raw_df, *C.ROW_KEY, C.TITLE, spark_partition_id())
    assert [row[:3] for row in rows] == [
        ("long.csv", n, f"{n}\n;") for n in range(1, 12_002)
    ]
    assert len({row[3] for row in rows}) > 1 and last_row[:3] == ("short.csv", 2, "d")


@pytest.mark.parametrize("few_bytes", [0, 2**30])
def test_deduplicates_downloads_by_latest_timestamp_then_highest_id(spark, few_bytes):
    versions = [
        (1, "a", 2),
        (1, "a", 2),
        (9, "a", 1),
        (2, "b", 0),
        (3, "b", 0),
        (4, "c", 0),
    ]
    downloads_df = make_df(
        spark,
        (make_download(n, name, "", hour) for n, name, hour in versions),
        DOWNLOADS,
    )
    latest_df = newest_downloads(downloads_df, few_bytes)
    assert rows_of(latest_df, C.FILENAME, C.DOWNLOAD_ID) == [
        ("a", 1),
        ("b", 3),
        ("c", 4),
    ]


def test_landing_adds_row_numbers_reports_status_and_quarantines_bad_files(
    spark, tmp_path
):
    downloads = [
        make_download(1, "p/a.csv", make_csv_text([make_contract("stale")]), hour=0),
        make_download(0, "p/a.csv", TWO_ROW_CSV, hour=1),
        make_download(2, "p/full.csv", make_csv_text([make_contract()] * 3)),
        make_download(3, "p/bad.csv", ERROR_PAGE),
        make_download(4, "p/empty.csv", ""),
    ]
    report_df = landing.land_downloads(
        make_df(spark, downloads, DOWNLOADS), str(tmp_path), row_cap=3
    )
    assert rows_of(report_df) == [
        ("p/a.csv", 0, 2, "ok", 2),
        ("p/bad.csv", 3, 1, "bad_header", 0),
        ("p/empty.csv", 4, 0, "empty", 0),
        ("p/full.csv", 2, 3, "over_cap", 3),
    ]
    assert list_relative_paths(tmp_path) == [
        "landed/p/a.csv",
        "landed/p/full.csv",
        "set_aside/p/bad.csv",
    ]
    numbered_records = zip(
        ["row_number", "1", "2"], parse_csv_records(TWO_ROW_CSV), strict=True
    )
    landed_csv = (tmp_path / "landed/p/a.csv").read_bytes().decode()
    assert parse_csv_records(landed_csv) == [
        [number, *record] for number, record in numbered_records
    ]
    assert (tmp_path / "set_aside/p/bad.csv").read_text() == ERROR_PAGE


def test_landing_overwrites_existing_files_even_when_new_download_has_no_valid_rows(
    spark, tmp_path
):
    first_batch = [
        make_download(n, name, TWO_ROW_CSV)
        for n, name in enumerate(["a.csv", "b.csv", "c.csv"])
    ]
    second_batch = [
        make_download(7, "a.csv", make_csv_text([make_contract()])),
        make_download(8, "b.csv", ERROR_PAGE),
    ]
    for downloads in (first_batch, second_batch):
        landing.land_downloads(make_df(spark, downloads, DOWNLOADS), str(tmp_path))
    landed_dir = tmp_path / "landed"
    records_by_file = {
        name: parse_csv_records((landed_dir / name).read_text("utf-8"))
        for name in list_relative_paths(landed_dir)
    }
    assert {name: len(records) - 1 for name, records in records_by_file.items()} == {
        "a.csv": 1,
        "b.csv": 0,
        "c.csv": 2,
    }


def test_unsafe_filenames_cause_no_path_traversal_or_data_loss(spark, tmp_path):
    names = [
        "../../up.csv",
        "/root.csv",
        "a//b/",
        ".hidden/_x.csv",
        "ñ +%41:*[1].csv.gz",
    ]
    names += ["ñ" * 45 + ".csv", "_:ñ." * 100]
    downloads_df = make_df(
        spark,
        (make_download(n, name, TWO_ROW_CSV) for n, name in enumerate(names)),
        DOWNLOADS,
    )
    report_df = landing.land_downloads(downloads_df, str(tmp_path / "an output"))
    assert dict(rows_of(report_df, C.FILENAME, "landed_rows")) == dict.fromkeys(
        names, 2
    )
    assert [path[:17] for path in list_relative_paths(tmp_path)] == [
        "an output/landed/"
    ] * len(names)


def test_landing_preserves_accented_names_and_already_numbered_files(spark, tmp_path):
    names = ("año 1.csv", "5%.csv")
    downloads_df = make_df(
        spark, (make_download(1, name, TWO_ROW_CSV) for name in names), DOWNLOADS
    )
    first_dir = tmp_path / "first/landed"
    second_dir = tmp_path / "second/landed"
    landing.land_downloads(downloads_df, str(first_dir.parent))
    landing.land_downloads(
        read_csv_folder(spark, str(first_dir)).downloads, str(second_dir.parent)
    )
    assert (
        list_relative_paths(first_dir)
        == list_relative_paths(second_dir)
        == ["5%25.csv", "año 1.csv"]
    )
    assert (second_dir / "año 1.csv").read_bytes() == (
        first_dir / "año 1.csv"
    ).read_bytes()


def test_every_csv_file_in_mixed_folder_is_loaded_or_reported(
    spark, tmp_path, store, caplog
):
    record = {C.RECORD_ID: 1, C.PUBLISHED: date(2023, 4, 1), **make_contract()}
    input_dir = tmp_path / "in"
    records_df = make_df(spark, [record], PORTAL_RECORDS)
    extract_backfill(records_df, "2023-04-01", "2023-04-01", str(input_dir))
    (input_dir / "_old").mkdir()
    statuses = {
        "x y.csv": "ok",
        "x%20y.csv": "ok",
        "_b.csv": "hidden",
        "_old/c.csv": "hidden",
    }
    for name in statuses:
        (input_dir / name).write_bytes(TWO_ROW_CSV.encode())
    raw_df = transform.load_raw(str(input_dir), store)
    row_counts = dict(raw_df.groupBy(C.FILENAME).count().collect())
    assert row_counts == {"contracts_2023-04.csv": 1, "x y.csv": 2, "x%20y.csv": 2}
    assert (
        dict(rows_of(store.read(transform.LOADED_FILES), C.FILENAME, "status"))
        == statuses
    )
    assert "2 CSV files" in caplog.text


def test_chunked_read_of_large_files_matches_whole_file_read(
    spark, tmp_path, store, monkeypatch
):
    rng = random.Random(3)
    random_text = "".join(
        rng.choices(["a", "é ", ";", '"', '""', "\n", "\r\n", "\r"], k=5000)
    )
    contents = {
        "a.csv": "\ufeff" + TWO_ROW_CSV + random_text,
        "b c.csv": ERROR_PAGE * 99,
    }
    contents["blank.csv"] = "\n" * 999
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content.encode())

    def load_and_collect():
        raw_df = transform.load_raw(str(tmp_path / "in"), store)
        return rows_of(raw_df), rows_of(store.read(transform.LOADED_FILES))

    unchunked_result = load_and_collect()
    monkeypatch.setattr(transform, "PIECE_BYTES", 600)
    assert load_and_collect() == unchunked_result and len(unchunked_result[0]) > 500
    assert (
        read_csv_folder(spark, str(tmp_path / "in"), piece_bytes=600).downloads.count()
        > 30
    )


def test_loads_folder_and_reports_invalid_files(spark, tmp_path, store, caplog):
    contents = {
        "a b.csv": "\ufeff" + TWO_ROW_CSV,
        "p/turned.CSV": make_csv_text(
            [make_contract("e", referencia="007")], HEADERS[::-1]
        ),
        "p/narrow.csv": make_csv_text([make_contract()], HEADERS[:-1]),
        "p/nothing.csv": "",
        "notes.txt": TWO_ROW_CSV,
    }
    (tmp_path / "in/p").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    with caplog.at_level("INFO", "lotledger"):
        raw_df = transform.load_raw(str(tmp_path / "in"), store)
    assert rows_of(raw_df, *C.ROW_KEY, C.TITLE, C.REF_NUMBER) == [
        ("a b.csv", 1, 'a;"b"\nc', None),
        ("a b.csv", 2, "d", None),
        ("p/turned.CSV", 1, "e", "007"),
    ]
    assert rows_of(
        store.read(transform.LOADED_FILES), C.FILENAME, "status", "missing_headers"
    ) == [
        ("a b.csv", "ok", []),
        ("p/narrow.csv", "bad_header", HEADERS[-1:]),
        ("p/nothing.csv", "empty", HEADERS),
        ("p/turned.CSV", "ok", []),
    ]
    assert "holds 3 rows" in caplog.text and "1 files lack a column" in caplog.text


def test_column_types_are_inferred_across_all_files_unless_overridden(spark):
    first_file_rows = make_file_rows(
        "a.csv", [make_contract(amount="7", referencia="007", no_de_ofertas="3")]
    )
    raw_df = make_df(
        spark,
        first_file_rows + make_file_rows("b.csv", [make_contract(amount="1.234")]),
        RAW_ROWS,
    )
    columns = (C.AWARD, C.REF_NUMBER, C.BIDS)
    inferred_df = inference.with_inferred_types(raw_df)
    assert rows_of(inferred_df, *columns) == [(7.0, "007", 3), (1.234, None, None)]
    overridden_df = inference.with_inferred_types(raw_df, {C.BIDS: "string"})
    assert rows_of(overridden_df, *columns) == [(7.0, 7, "3"), (1.234, None, None)]
    with pytest.raises(ValueError, match="unknown columns: nope"):
        inference.infer_schema(raw_df, {"nope": "string"})
