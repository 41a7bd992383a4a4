"""Tests that bucketing large tables returns the same rows as shuffling them."""

import re
from pathlib import Path

from lotledger import columns as C
from lotledger import parallel
from lotledger.plans import marts, refine
from lotledger.queries.common import read_lots
from lotledger.schema import RAW_ROWS
from lotledger.scratch import (
    get_application_dir,
    repartition_via_buckets,
    scratch_scope,
)
from tests.builders import make_contract, make_file_rows, make_df
from tests.comparison import rows_of
from tests.plans import get_plan_text, count_shuffles


def test_refine_with_many_blocks_does_not_shuffle_full_rows(spark):
    rows = [make_contract(), make_contract(None), make_contract("Mesa")] * 3
    raw_df = make_df(
        spark,
        [row for n in range(5) for row in make_file_rows(f"{n}.csv", rows)],
        RAW_ROWS,
    )
    lots_df = refine.refine(raw_df, block_rows=10)
    assert count_shuffles(C.AWARDEE, get_plan_text(lots_df)) == 0
    assert rows_of(lots_df) == rows_of(refine.refine(raw_df))


def test_company_dims_mart_of_large_table_does_not_shuffle_tax_ids(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(marts, "SHUFFLED_BYTES", 0)
    lots_df = read_lots(spark, awkward_dir)
    mart_df = marts.build_marts(lots_df)[marts.COMPANY_DIMS]
    assert count_shuffles(C.TAX_ID, get_plan_text(mart_df)) == 0
    assert rows_of(mart_df) == rows_of(marts.dims_per_company(lots_df))


def test_bucketing_cleans_up_tables_config_and_files(spark, awkward_dir, monkeypatch):
    def get_session_state():
        files = set(Path(get_application_dir(spark)).rglob("*.parquet"))
        return (
            spark.catalog.listTables(),
            spark.conf.get(parallel._MIN_SCAN_PARTITIONS_KEY, None),
            files,
        )

    monkeypatch.setattr(parallel, "_SORTABLE_BYTES", 100)
    lots_df = read_lots(spark, awkward_dir)
    initial_state = get_session_state()
    with scratch_scope(spark):
        assert rows_of(repartition_via_buckets(lots_df, 3, [C.TAX_ID])) == rows_of(
            lots_df
        )
    assert get_session_state() == initial_state
