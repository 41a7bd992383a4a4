"""Tests for the table store: partial overwrites, crash recovery and the jobs that rely on both."""

import hashlib
from pathlib import Path

import pytest
from pyspark.errors import ArithmeticException

from lotledger import columns as C
from lotledger import filesystem
from lotledger.plans import incremental, raw_store, transform
from lotledger.schema import RAW_ROWS, RELOADED_ROWS
from lotledger.scratch import materialize, scratch_scope
from lotledger.sources.store import Replacement, Store, Table
from lotledger.streaming import lots
from tests.builders import make_contract, make_file_rows, make_df
from tests.comparison import rows_of
from tests.faults import SimulatedCrash, stop_at
from tests.plans import count_shuffles, written_plans

PRICES = Table("prices", shard_by="name")
STOCK = Table("stock", partition_by="name")
SCHEMA = "name string, value long"
JANUARY = "p/contracts_2023-01.csv"
FEBRUARY = "p/contracts_2023-02.csv"
FIRST_WEEK = "p/contracts_2023-01-part0.csv"
OTHER_PORTAL = "q/contracts_2023-01.csv"


def make_replacement(spark, table, names, rows):
    keys_df = make_df(spark, ([name] for name in names), "name string")
    return Replacement(table, keys_df, make_df(spark, rows, SCHEMA))


def make_raw_df(spark, records_by_file):
    rows = (
        row
        for name, records in records_by_file.items()
        for row in make_file_rows(name, records)
    )
    return make_df(spark, rows, RAW_ROWS)


def reloads(spark, *versions):
    rows = (
        row
        for reload_id, name, records in versions
        for row in make_file_rows(name, records, reload_id=reload_id)
    )
    return make_df(spark, rows, RELOADED_ROWS)


def get_data_file_sizes(store):
    return {
        path: path.stat().st_size for path in Path(store.location).rglob("*.parquet")
    }


def bytes_written_since(sizes_before, store):
    return sum(
        size
        for path, size in get_data_file_sizes(store).items()
        if path not in sizes_before
    )


def test_replace_updates_inserts_and_deletes_rows(spark, store):
    store.write(
        PRICES,
        make_df(spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)], SCHEMA),
    )
    reopened = Store(spark, store.location, shards=50)
    reopened.replace(
        make_replacement(
            spark, PRICES, ["a", "b", "d", None], [("a", 6), ("d", 7), (None, 8)]
        )
    )
    assert rows_of(store.read(PRICES)) == [("a", 6), ("c", 4), ("d", 7), (None, 8)]
    assert rows_of(reopened.look_up(PRICES, "d")) == [("d", 7)]


def test_replace_clears_partition_when_all_its_rows_are_deleted(spark, store):
    store.write(STOCK, make_df(spark, [("a", 1), ("b", 2)], SCHEMA))
    store.replace(make_replacement(spark, STOCK, ["a"], []))
    assert rows_of(store.read(STOCK)) == [("b", 2)]


def test_write_overwrites_whole_table_despite_dynamic_partition_overwrite(
    spark, store, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    store.write(STOCK, make_df(spark, [("a", 1)], SCHEMA))
    result_df = store.write(STOCK, make_df(spark, [], SCHEMA))
    assert result_df.columns == ["name", "value"] and result_df.isEmpty()


def test_interrupted_commit_blocks_reads_until_recovered(spark, store):
    store.write_all(
        dict.fromkeys([PRICES, STOCK], make_df(spark, [("a", 1), ("b", 2)], SCHEMA))
    )
    with stop_at(Store, "_publish", call=2), pytest.raises(SimulatedCrash):
        store.replace(
            *(
                make_replacement(spark, table, ["a"], [("a", 9)])
                for table in (PRICES, STOCK)
            )
        )
    with pytest.raises(RuntimeError, match="unfinished"):
        store.read(STOCK)
    Store(spark, store.location).recover()
    assert (
        rows_of(store.read(PRICES))
        == rows_of(store.read(STOCK))
        == [("a", 9), ("b", 2)]
    )


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    initial_df = make_df(spark, [("a", 1)], SCHEMA)
    store.write_all(dict.fromkeys([PRICES, STOCK], initial_df))
    failing_df = spark.range(2).selectExpr("'b' AS name", "1 DIV id AS value")
    with pytest.raises(ArithmeticException):
        store.write_all({PRICES: make_df(spark, [("b", 2)], SCHEMA), STOCK: failing_df})
    assert rows_of(store.read(PRICES)) == rows_of(store.read(STOCK)) == [("a", 1)]


def test_next_job_recovers_from_crash_between_renames(spark, store):
    store.save(PRICES, make_df(spark, [("a", 1)], SCHEMA))
    with stop_at(filesystem, "move", call=2), pytest.raises(SimulatedCrash):
        store.save(PRICES, make_df(spark, [("a", 2)], SCHEMA))
    Store(spark, store.location).save(STOCK, make_df(spark, [], SCHEMA))
    assert rows_of(store.read(PRICES)) == [("a", 2)]


def test_truncated_journal_does_not_block_rerun(spark, store):
    store.save(PRICES, make_df(spark, [("a", 1)], SCHEMA))
    # Simulate a partial journal write with hand-written, truncated JSON.
    Path(store.path("_journal.json")).write_text('{"staging": "_sta')
    assert rows_of(store.write(PRICES, make_df(spark, [("a", 2)], SCHEMA))) == [
        ("a", 2)
    ]


def test_store_deletes_own_replaced_files_and_retains_those_of_earlier_runs(
    spark, store
):
    for value in (1, 2):
        store.save(STOCK, make_df(spark, [("a", value)], SCHEMA))
    assert len(get_data_file_sizes(store)) == 1
    Store(spark, store.location).replace(
        make_replacement(spark, STOCK, ["a"], [("a", 3)])
    )
    (retained_file,) = Path(store.path("_replaced")).rglob("*.parquet")
    assert rows_of(spark.read.parquet(str(retained_file))) == [(2,)]


def test_shard_count_grows_with_table_size(spark, tmp_path):
    store = Store(spark, str(tmp_path), shard_bytes=20_000)
    large_df = materialize(
        spark.range(10_000).selectExpr("md5(string(id)) AS name", "id AS value")
    )
    store.save(PRICES, make_df(spark, [("a", 1)], SCHEMA))
    store.replace(Replacement(PRICES, large_df.select("name"), large_df))
    store.replace(make_replacement(spark, PRICES, ["a"], [("a", 2)]))
    assert len(get_data_file_sizes(store)) > 10 and store.read(PRICES).count() == 10_001
    assert rows_of(store.look_up(PRICES, "a")) == [("a", 2)]


def test_single_file_upsert_rewrites_small_part_of_month_partition_once(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path), shard_bytes=200)
    records = [make_contract(hashlib.sha256(bytes([n])).hexdigest()) for n in range(20)]
    records_by_file = {f"p{n}/contracts_2023-01.csv": records for n in range(60)}
    raw_store.write_raw(store, make_raw_df(spark, records_by_file))
    sizes_before = get_data_file_sizes(store)
    with written_plans() as plans:
        raw_store.upsert_files(
            store, reloads(spark, (1, "p7/contracts_2023-01.csv", records))
        )
    assert bytes_written_since(sizes_before, store) < sum(sizes_before.values()) / 8
    assert sum(C.TITLE in plan for plan in plans) == 1


def test_small_upserts_append_and_large_ones_compact(spark, store):
    table = Table("latest", partition_by=lots.BATCH)

    def make_batch(size, value):
        name_expr = "md5(string(nullif(id, 0))) AS name"
        return spark.range(size).selectExpr(name_expr, f"{value} AS value")

    def upsert(size, value):
        lots.append_changes(store, table, make_batch(size, value), value, "name")

    def count_by_value():
        return rows_of(
            lots.get_latest_records(store.read(table), "name").groupBy("value").count()
        )

    upsert(15_000, 0)
    sizes_before = get_data_file_sizes(store)
    upsert(200, 1)
    assert bytes_written_since(sizes_before, store) < sum(sizes_before.values()) / 30
    assert count_by_value() == [(0, 14_800), (1, 200)]
    for size, value in ((15_000, 2), (1, 3)):
        upsert(size, value)
    assert len(get_data_file_sizes(store)) == 1
    assert count_by_value() == [(2, 14_999), (3, 1)]


def test_stale_reload_is_ignored(spark, store):
    raw_df = make_raw_df(spark, {JANUARY: [make_contract()]})
    mart = incremental.COMPANY_YEARS
    raw_store.write_raw(store, raw_df)
    mart.load(store, raw_df)
    for version in ((5, JANUARY, [{}]), (2, JANUARY, [make_contract()] * 2)):
        raw_store.upsert_files(store, reloads(spark, version))
        raw_store.backfill_months(
            store, reloads(spark, version), "2023-01-01", "2023-01-01"
        )
        assert rows_of(raw_store.read_raw(store), C.RELOAD_ID) == [(5,)]
        assert mart.merge_reloads(store, reloads(spark, version)).isEmpty()


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError, match="prices"):
        store.read(PRICES)


def test_save_refuses_to_overwrite_unmanaged_directory(spark, store):
    unmanaged_file = Path(store.path("prices/notes.txt"))
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("not a table")
    with pytest.raises(FileExistsError):
        store.save(PRICES, make_df(spark, [], SCHEMA))
    assert unmanaged_file.exists()


def test_upsert_requires_existing_raw_table(spark, store):
    with pytest.raises(FileNotFoundError, match="raw_contracts"):
        raw_store.upsert_files(store, reloads(spark, (1, JANUARY, [make_contract()])))


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file, *_ = materialize(spark.range(3)).inputFiles()
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert outer_df.count() == 3


def test_backfill_overwrites_only_target_months_regardless_of_file_split(spark, store):
    filenames = [JANUARY, FEBRUARY, OTHER_PORTAL, "p/manual.csv"]
    raw_store.write_raw(
        store, make_raw_df(spark, dict.fromkeys(filenames, [make_contract()]))
    )
    february_dir = Path(store.path("raw_contracts/month=2023-02"))
    files_before = set(february_dir.rglob("*.parquet"))
    reloads_df = reloads(
        spark,
        (1, JANUARY, [make_contract()]),
        (2, FIRST_WEEK, [{}]),
        (2, FEBRUARY, [{}]),
    )

    with stop_at(Store, "_publish"), pytest.raises(SimulatedCrash):
        raw_store.backfill_months(store, reloads_df, "2023-01-31", "2023-01-31")
    raw_store.backfill_months(store, reloads_df, "2023-01-31", "2023-01-31")
    reload_id_by_file = dict(
        rows_of(raw_store.read_raw(store), C.FILENAME, C.RELOAD_ID)
    )
    assert reload_id_by_file == {FIRST_WEEK: 2, **dict.fromkeys(filenames[1:])}
    assert files_before and set(february_dir.rglob("*.parquet")) == files_before


def test_incremental_and_combined_upserts_give_same_rows(spark, store):
    raw_store.write_raw(
        store, make_raw_df(spark, {JANUARY: [{}] * 3, OTHER_PORTAL: [{}]})
    )
    versions = [(1, JANUARY, [{}] * 2), (2, JANUARY, [{}]), (2, FIRST_WEEK, [{}])]
    expected = [(FIRST_WEEK, 1, 2), (JANUARY, 1, 2), (OTHER_PORTAL, 1, None)]
    raw_store.upsert_files(store, reloads(spark, versions[0]))
    for batch in (versions[1:], versions):
        raw_store.upsert_files(store, reloads(spark, *batch))
        assert rows_of(raw_store.read_raw(store), *C.ROW_KEY, C.RELOAD_ID) == expected


def test_merge_retried_after_crash_does_not_double_count(spark, store):
    def make_award(tax_id, amount):
        return make_contract(amount=amount, nif_del_adjudicatario=tax_id)

    mart = incremental.COMPANY_YEARS
    january_awards = [
        make_award("GONE", "1"),
        make_award("ZERO", "2"),
        make_award(None, "3"),
    ]
    mart.load(
        store,
        make_raw_df(
            spark, {JANUARY: january_awards, FEBRUARY: [make_award("ZERO", "5")]}
        ),
    )
    reloads_df = reloads(
        spark,
        (
            1,
            JANUARY,
            [make_award("ZERO", "-5"), make_award(None, "4"), make_award("NEW", "6")],
        ),
    )
    with stop_at(Store, "_publish", call=2), pytest.raises(SimulatedCrash):
        mart.merge_reloads(store, reloads_df)
    merged_df = mart.merge_reloads(store, reloads_df)
    assert rows_of(merged_df) == [
        (2023, "NEW", 6, 1),
        (2023, "ZERO", 0, 2),
        (2023, None, 4, 1),
    ]


def test_rebuild_renumbers_lots_of_unchanged_files_and_overwrites_fact_table(
    spark, store
):
    raw_df = make_raw_df(spark, {FEBRUARY: [make_contract(amount="2")]})
    raw_store.write_raw(store, raw_df)
    transform.build_facts(raw_df, store)
    raw_store.upsert_files(
        store, reloads(spark, (1, JANUARY, [make_contract(amount="1")]))
    )
    changes_df = transform.rebuild_facts(store)
    columns = (C.LOT, "change_type", "old_importe_total", "new_importe_total")
    assert rows_of(changes_df, *columns) == [
        (1, "changed", 2, 1),
        (2, "added", None, 2),
    ]
    assert rows_of(store.read(transform.FACTS), C.LOT, C.TOTAL) == [(1, 1), (2, 2)]


@pytest.mark.parametrize(("size", "shuffles"), [(20, 1), (20_000, 0)])
def test_raw_rows_are_shuffled_only_to_avoid_small_files(
    spark, tmp_path, size, shuffles
):
    raw_df = spark.range(size, numPartitions=2).selectExpr(
        f"if(id % 2 = 0, '{JANUARY}', '{FEBRUARY}') AS filename",
        "id AS row_number",
        *(f"string(id) AS {name}" for name in RAW_ROWS.names[2:]),
    )
    store = Store(spark, str(tmp_path))
    with written_plans() as plans:
        raw_store.write_raw(store, raw_df)
    assert sum(count_shuffles(C.TITLE, plan) for plan in plans) == shuffles
    assert rows_of(raw_store.read_raw(store), *raw_df.columns) == rows_of(raw_df)
