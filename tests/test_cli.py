"""End-to-end tests for the command-line interface."""

from datetime import date

import pytest

from lotledger import columns as C
from lotledger.cli import main
from lotledger.schema import AWARDED_LOTS, PORTAL_RECORDS, RAW_ROWS, RELOADED_ROWS
from tests.builders import (
    make_contract,
    make_csv_text,
    make_file_rows,
    lot,
    write_parquet,
)

pytestmark = pytest.mark.usefixtures("spark")

PAPER_CONTRACT = make_contract(
    nif_del_adjudicatario="b-1.2",
    adjudicatario="Alfa SL",
    tipo_de_publicacion="Convocatoria",
)


def test_csv_folder_to_company_profile_end_to_end(tmp_path, capsys):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/a.csv").write_bytes(
        make_csv_text([PAPER_CONTRACT, PAPER_CONTRACT]).encode()
    )
    store_dir = str(tmp_path / "store")
    main(["transform", str(tmp_path / "csv"), store_dir, "--correct", "tax_ids"])
    main(["dashboard", store_dir, "--as-of", "2026-01-01"])
    capsys.readouterr()
    main(["search", store_dir, "alfa"])
    assert "/empresa/B12|" in capsys.readouterr().out
    main(["profile", store_dir, "B12"])
    assert capsys.readouterr().out.count(" 20.00|") == 3


def test_chain_can_be_rerun_from_stored_exports(tmp_path, capsys):
    record = {C.RECORD_ID: 1, C.PUBLISHED: date(2023, 4, 1), **PAPER_CONTRACT}
    write_parquet(tmp_path / "one.parquet", [record], PORTAL_RECORDS)
    write_parquet(tmp_path / "none.parquet", [], PORTAL_RECORDS)
    common_args = ["2023-04-10", "2023-04-11", str(tmp_path / "store")]
    main(["chain", str(tmp_path / "one.parquet"), *common_args])
    first_output = capsys.readouterr().out
    assert "2023-03-01" in first_output
    main(
        [
            "chain",
            str(tmp_path / "none.parquet"),
            *common_args,
            "--from-stage",
            "transform",
        ]
    )
    assert capsys.readouterr().out == first_output


def test_extracted_exports_can_be_transformed_and_queried(tmp_path, capsys):
    record = {C.RECORD_ID: 1, C.PUBLISHED: date(2023, 4, 1), **PAPER_CONTRACT}
    write_parquet(tmp_path / "one.parquet", [record], PORTAL_RECORDS)
    exports_dir = str(tmp_path / "exports")
    store_dir = str(tmp_path / "store")
    main(
        [
            "extract",
            str(tmp_path / "one.parquet"),
            "2023-04-10",
            "2023-04-11",
            exports_dir,
        ]
    )
    main(["transform", exports_dir, store_dir])
    statement = (
        "SELECT filename, (SELECT count(*) FROM refined_contracts) FROM raw_contracts"
    )
    main(["sql", store_dir, statement])
    assert "|contracts_2023-04.csv|1|" in capsys.readouterr().out.replace(" ", "")


def test_landed_files_can_be_reloaded_rebuilt_and_quarantined(tmp_path, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    filename = "contracts_2023-03.csv"
    store_dir = tmp_path / "store"
    reloads_path = tmp_path / "again.parquet"
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / filename).write_bytes(make_csv_text([PAPER_CONTRACT]).encode())
    reloaded_rows = make_file_rows(
        filename, [PAPER_CONTRACT | {C.AWARD: "0,00"}], reload_id=1
    )
    write_parquet(reloads_path, reloaded_rows, RELOADED_ROWS)

    assert "|ok|1|" in run_cli("land", tmp_path / "csv", tmp_path)
    run_cli("transform", tmp_path / "landed", store_dir)
    run_cli("backfill", reloads_path, "2023-03-01", "2023-03-01", store_dir)
    assert "|removed|1|" in run_cli("rebuild", store_dir)
    run_cli("upsert", reloads_path, store_dir)
    assert "|zero_total|1|" in run_cli("quarantine", store_dir)


def test_stream_without_as_of_date_counts_all_lots(spark, tmp_path):
    lots = [lot(), lot(fecha_del_contrato=date(2204, 1, 1))]
    write_parquet(tmp_path / "inbox/0.parquet", lots, AWARDED_LOTS)
    main(["follow", "daily", str(tmp_path / "inbox"), str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "live_contracts_by_date")).count() == 2


def test_sql_returns_one_row_per_streamed_company(spark, tmp_path):
    for batch_index in range(2):
        path = tmp_path / "inbox" / f"{batch_index}.parquet"
        write_parquet(path, [lot()], AWARDED_LOTS)
        main(["follow", "companies", str(tmp_path / "inbox"), str(tmp_path / "store")])
    main(["sql", str(tmp_path / "store"), "SELECT * FROM live_companies"])
    assert [row.importe_total for row in spark.table("live_companies").collect()] == [
        20
    ]


def test_query_result_can_be_saved(spark, data_dir, tmp_path):
    main(["query", "company_ranking", data_dir, "--save-in", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "company_ranking")).count() == 50


def test_query_applies_supported_filters_and_rejects_others(tmp_path, capsys):
    lots = [lot("B1", 1), lot("B2", 2), lot("B1", 4, tipo_de_contrato="Servicios")]
    lots.append(lot("B1", 8, fecha_del_contrato=date(2022, 1, 1)))
    write_parquet(tmp_path / "awarded_lots.parquet", lots, AWARDED_LOTS)
    main(
        [
            "query",
            "amounts_by_year",
            str(tmp_path),
            "--year",
            "2023",
            "--contract-type",
            "Obras",
        ]
    )
    main(
        [
            "query",
            "amount_by_type",
            str(tmp_path),
            "--tax-id",
            "B1",
            "--contract-type",
            "Obras",
        ]
    )
    lines = capsys.readouterr().out.replace(" ", "").splitlines()
    assert [line for line in lines if "." in line] == [
        "|2023-01-01|3.0|2|",
        "|B1|Obras|9.0|",
    ]
    with pytest.raises(SystemExit):
        main(["query", "amount_by_type", str(tmp_path), "--year", "2023"])
    assert "takes no years" in capsys.readouterr().err


def test_failed_stage_exits_with_error(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["marts", str(tmp_path)])
    assert exc_info.value.code == 2 and "no complete table" in capsys.readouterr().err


def test_raw_rows_are_mirrored_scanned_published_and_charted(tmp_path, capsys):
    raw_path, csv_dir, store_dir, site_dir = (
        str(tmp_path / name) for name in ("r.parquet", "csv", "db", "site")
    )
    rows = make_file_rows("_a.csv", [PAPER_CONTRACT, PAPER_CONTRACT]) + make_file_rows(
        "notes.txt", [PAPER_CONTRACT]
    )
    write_parquet(tmp_path / "r.parquet", rows, RAW_ROWS)
    main(["mirror", raw_path, csv_dir])
    assert "not_csv" in capsys.readouterr().out
    main(["scan", csv_dir, store_dir])
    main(["publish", store_dir, site_dir, "--as-of", "2026-01-01"])
    assert capsys.readouterr().out.count(" 20.00|") == 7
    main(
        [
            "charts",
            site_dir,
            "--published",
            "--year",
            "2023",
            "--publication-type",
            "Convocatoria",
        ]
    )
    assert capsys.readouterr().out.count(" 20.00|") == 8


def test_history_shows_withdrawn_contract(tmp_path, capsys):
    raw_path = tmp_path / "a.parquet"
    reloads_path = tmp_path / "b.parquet"
    filename = "contracts_2023-03.csv"
    write_parquet(
        raw_path, make_file_rows(filename, [make_contract(no_expediente="1")]), RAW_ROWS
    )
    write_parquet(
        reloads_path,
        make_file_rows(filename, [make_contract(no_expediente="2")], reload_id=1),
        RELOADED_ROWS,
    )
    main(["history", str(raw_path), str(reloads_path), str(tmp_path / "store")])
    assert "|withdrawn|    1|" in capsys.readouterr().out
