"""Tests for splitting portal records into CSV exports. The edge-case strings are synthetic."""

from datetime import date

import pytest

from lotledger import columns as C
from lotledger.plans import extract
from lotledger.plans.periods import Period
from lotledger.schema import PORTAL_RECORDS
from lotledger.scratch import materialize
from lotledger.sources.exports import read_exports
from tests.builders import HEADERS, parse_csv_records, make_df
from tests.comparison import rows_of

EDGE_CASE_TEXTS = [" x ", "a;b", '"', '""', 'a\\"b', "x\\", "#", "\ufeffñ", "\0"]
LINE_BREAKS = ["a\n\nb", "a\r\nb", "\r"]


def records(spark, dates):
    rows = (
        {C.RECORD_ID: 3 * n, C.PUBLISHED: day, C.TITLE: str(n)}
        for n, day in enumerate(dates)
    )
    return make_df(spark, reversed(list(rows)), PORTAL_RECORDS)


def count_rows_by_slice(exports_df):
    return dict(exports_df.groupBy(C.SLICE).count().collect())


def read_export_files(export_dir, slice_name):
    files = sorted((export_dir / f"slice_name={slice_name}").glob("*.csv"))
    return [parse_csv_records(file.read_bytes().decode()) for file in files]


def test_months_are_split_only_as_needed_for_row_cap(spark, tmp_path, caplog):
    january_dates = [date(2023, 1, n) for n in (1, 3, 3, 3, 4, 30, 31)]
    records_df = records(
        spark, [*january_dates, date(2023, 2, 28), date(2023, 3, 1), None]
    )
    exports_df = extract.extract_backfill(
        records_df, "2023-01-15", "2023-02-02", str(tmp_path), row_cap=3
    )
    assert count_rows_by_slice(exports_df) == {
        "contracts_2023-01-part0": 1,
        "contracts_2023-01-part1-day03": 3,
        "contracts_2023-01-part1-day04": 1,
        "contracts_2023-01-part5": 2,
        "contracts_2023-02": 1,
    }
    assert [record.args[0] for record in caplog.records] == [
        "contracts_2023-01-part1-day03"
    ]
    ((header, *rows),) = read_export_files(tmp_path, "contracts_2023-01-part5")
    assert header == ["row_number", *HEADERS]
    assert [(row[0], row[6]) for row in rows] == [("1", "5"), ("2", "6")]


def test_re_extracting_month_with_different_slices_does_not_duplicate_rows(
    spark, tmp_path
):
    records_df = records(spark, [date(2023, 1, 1), date(2023, 1, 2), date(2023, 2, 1)])
    export_dir = str(tmp_path)
    extract.extract_backfill(records_df, "2023-01-01", "2023-02-01", export_dir)
    for _ in range(2):
        extract.extract_backfill(
            records_df, "2023-01-01", "2023-01-01", export_dir, row_cap=2
        )
    assert count_rows_by_slice(read_exports(spark, export_dir)) == {
        "contracts_2023-01-part0": 1,
        "contracts_2023-01-part1": 1,
        "contracts_2023-02": 1,
    }
    assert spark.read.csv(export_dir, sep=";", header=True).count() == 3
    january_args = "01-01-2023", "31-01-2023", "contracts_2023-01"
    assert extract.export_date_range(records_df, *january_args, export_dir).count() == 2


def test_edge_case_strings_round_trip_through_csv(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *LINE_BREAKS, "", None]
    rows = [
        {
            C.RECORD_ID: n,
            C.PUBLISHED: date(2023, 1, 1),
            C.TITLE: text,
            C.SETTLEMENT: text,
        }
        for n, text in enumerate(texts)
    ]
    records_df = make_df(spark, rows, PORTAL_RECORDS)
    export_df = extract.export_date_range(
        records_df, "01-01-2023", "02-01-2023", "007.CSV", str(tmp_path)
    )
    expected = [
        (n, text or None, text or None) for n, text in enumerate(texts, start=1)
    ]
    assert rows_of(export_df, C.ROW_NUMBER, C.TITLE, C.SETTLEMENT) == expected


def test_large_export_is_written_as_ordered_part_files_and_fully_overwritten(
    spark, tmp_path, many_partitions, caplog
):
    records_df = materialize(
        records(spark, [date(2023, 1, 1)] * 60 + [date(2023, 1, 3)])
    )

    def run_export(start, end):
        limits = {"row_cap": 60, "part_rows": 10}
        return extract.export_date_range(
            records_df, start, end, "all", str(tmp_path), **limits
        )

    assert rows_of(run_export("01-01-2023", "02-01-2023"), "over_cap") == [(True,)] * 60
    parts = read_export_files(tmp_path, "all")
    assert len(parts) > 1 and "at or over the cap" in caplog.text
    written_rows = [(int(row[0]), int(row[6])) for part in parts for row in part[1:]]
    assert written_rows == [(n + 1, n) for n in range(60)]
    assert rows_of(
        run_export("02-01-2023", "03-01-2023"), C.ROW_NUMBER, "over_cap"
    ) == [(1, False)]
    assert run_export("04-01-2023", "05-01-2023").isEmpty()


@pytest.mark.parametrize(
    ("start", "end", "name"),
    [
        ("2023-01-01", "02-01-2023", "a"),
        ("1-1-2023", "02-01-2023", "a"),
        ("01-01-2023", "31-02-2023", "a"),
        ("01-01-2023", "01-01-2023", "a"),
        ("02-01-2023", "01-01-2023", "a"),
        ("01-01-2023", "02-01-2023", "../a"),
        ("01-01-2023", "02-01-2023", ""),
    ],
)
def test_invalid_arguments_are_rejected_before_writing(
    spark, tmp_path, start, end, name
):
    with pytest.raises(ValueError):
        extract.export_date_range(records(spark, []), start, end, name, str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "start", ["2024-03-01", "2023-1-5", "15-01-2023", "2023-02-30"]
)
def test_backfill_rejects_malformed_or_out_of_order_dates(spark, tmp_path, start):
    with pytest.raises(ValueError):
        extract.extract_backfill(records(spark, []), start, "2024-02-02", str(tmp_path))


def test_period_expands_to_whole_months():
    expanded = Period.parse("2023-01-15", "2024-02-02").whole_months()
    assert expanded == Period(date(2023, 1, 1), date(2024, 2, 29))
