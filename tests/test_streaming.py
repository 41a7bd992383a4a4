"""Tests for streaming jobs across multiple micro-batches, restarts and mid-batch crashes."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lotledger import columns as C
from lotledger.plans import incremental, raw_store
from lotledger.sources.store import Store, Table
from lotledger.sources.tables import INPUT_SCHEMAS, stream_files
from lotledger.streaming import downloads, lots, records
from lotledger.streaming.runner import run_available_now
from tests.builders import (
    make_contract,
    make_csv_text,
    make_download,
    lot,
    write_parquet,
)
from tests.comparison import rows_of
from tests.faults import stop_at


class StreamFeeder:
    """Feeds batches to a streaming query, starting it anew for each one to simulate a restart."""

    def __init__(self, spark, folder, table, follow):
        self.folder = folder / "inbox"
        self.layout = INPUT_SCHEMAS[table]
        self.numbers = count()
        self.writer = lambda: follow(stream_files(spark, str(self.folder), table))

    def deliver(self, *rows, stop_at_table=None):
        write_parquet(self.folder / f"{next(self.numbers)}.parquet", rows, self.layout)
        if stop_at_table:
            with stop_at(Store, "_publish", stop_at_table), pytest.raises(
                StreamingQueryException
            ):
                run_available_now(self.writer())
        run_available_now(self.writer())


def make_export(*amounts, kind="Obras"):
    return make_csv_text(
        make_contract(amount=amount, tipo_de_contrato=kind) for amount in amounts
    )


def test_raw_table_keeps_only_latest_download_per_file(spark, tmp_path, store):
    feeder = StreamFeeder(
        spark,
        tmp_path,
        "export_files",
        lambda df: downloads.maintain_raw_table(df, store),
    )
    initial_downloads = [
        make_download(n, f"{name}.csv", make_export("1", "2"), 5)
        for n, name in enumerate("abc")
    ]
    feeder.deliver(
        *initial_downloads,
        make_download(3, "contracts_2023-01.csv", make_export("3")),
        stop_at_table=2,
    )
    feeder.deliver(
        make_download(10, "a.csv", make_export("4"), hour=5),
        make_download(11, "b.csv", make_export("5"), hour=4),
        initial_downloads[2],
        make_download(
            12, "contracts_2023-01.csv", "<html>made-up error page</html>", hour=1
        ),
        stop_at_table=2,
    )
    feeder.deliver(*initial_downloads)
    assert rows_of(raw_store.read_raw(store), C.FILENAME, C.AWARD) == [
        ("a.csv", "4"),
        ("b.csv", "1"),
        ("b.csv", "2"),
        ("c.csv", "1"),
        ("c.csv", "2"),
    ]
    assert rows_of(store.read(downloads.QUARANTINED_DOWNLOADS), C.DOWNLOAD_ID) == [
        (12,)
    ]


def test_spend_mart_retracts_amounts_of_replaced_file(spark, tmp_path, store):
    mart = incremental.YEAR_DIMS
    feeder = StreamFeeder(
        spark,
        tmp_path,
        "export_files",
        lambda df: downloads.maintain_spend_mart(df, mart, store),
    )
    private_download = make_download(1, "a.csv", make_export("1", kind="Privado"))
    feeder.deliver(private_download, make_download(2, "b.csv", make_export("2")))
    feeder.deliver(
        make_download(3, "a.csv", make_export("10", "20")),
        make_download(0, "b.csv", make_export("999")),
        stop_at_table=3,
    )
    assert rows_of(store.read(mart.totals)) == [(2023, None, "Obras", 32, 3)]


def test_late_lots_are_counted_once_and_future_lots_are_ignored(spark, tmp_path, store):
    def build_writer(stream_df):
        return lots.maintain_contracts_by_date(stream_df, date(2026, 1, 1), store)

    old_lot, recent_lot = (
        lot(fecha_del_contrato=day) for day in (date(2021, 1, 1), date(2025, 12, 31))
    )
    feeder = StreamFeeder(spark, tmp_path, "awarded_lots", build_writer)
    feeder.deliver(recent_lot, lot(fecha_del_contrato=date(2204, 1, 1)))
    feeder.deliver(old_lot, recent_lot, stop_at_table=1)
    stored_rows = rows_of(store.read(lots.CONTRACTS_BY_DATE), C.DATE, C.COUNT, C.TOTAL)
    assert stored_rows == [(date(2021, 1, 2), 1, 10), (date(2026, 1, 1), 2, 20)]


def test_company_name_updates_to_most_frequent_spelling(spark, tmp_path, store):
    feeder = StreamFeeder(
        spark, tmp_path, "awarded_lots", lambda df: lots.maintain_companies(df, store)
    )
    feeder.deliver(
        lot(adjudicatario="ALFA"), lot(adjudicatario="BETA"), lot(None), lot("B2")
    )
    assert rows_of(lots.read_companies(store))[0] == ("B1", "ALFA", 20, 2)
    feeder.deliver(
        lot(adjudicatario="BETA"), lot(None, adjudicatario="X"), stop_at_table=2
    )
    expected = [("B1", "BETA", 30, 2), ("B2", None, 10, 1), (None, "X", 20, 2)]
    assert rows_of(lots.read_companies(store)) == expected


def test_replaying_batch_after_compaction_loses_no_rows(spark, store):
    table = Table("changes", partition_by=lots.BATCH)
    for batch_id in (0, 0, 1, 2, 2, 3, 3):
        batch_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS value"
        )
        lots.append_changes(store, table, batch_df, batch_id, "id")
        expected = [(key, min(key, batch_id)) for key in range(batch_id + 2)]
        assert rows_of(lots.get_latest_records(store.read(table), "id")) == expected
    assert store.read(table).select(lots.BATCH).distinct().count() < 4


def test_duplicate_records_count_once_towards_row_cap(spark, tmp_path, store):
    def make_record(record_id, month, day):
        return {C.RECORD_ID: record_id, C.PUBLISHED: date(2023, month, day)}

    feeder = StreamFeeder(
        spark,
        tmp_path,
        "portal_records",
        lambda df: records.maintain_slice_monitor(df, store, 2),
    )
    feeder.deliver(
        make_record(1, 1, 1),
        make_record(2, 2, 1),
        make_record(2, 2, 1),
        {C.RECORD_ID: 9},
    )
    feeder.deliver(make_record(1, 1, 1), make_record(3, 1, 2), make_record(4, 1, 8))
    assert rows_of(store.read(records.SLICE_MONITOR)) == [
        ("contracts_2023-01-part0", 1, 3, "week"),
        ("contracts_2023-01-part1", 2, 3, "day"),
        ("contracts_2023-02-part0", 1, 1, "month"),
    ]
