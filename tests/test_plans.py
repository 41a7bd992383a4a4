"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from lotledger.operators.joins import null_safe_join
from lotledger.plans import refine, transform
from lotledger.queries import analyses, charts, marts
from lotledger.queries.common import company_directory_mart
from lotledger.reports import search
from lotledger.scratch import materialize
from lotledger.sources.store import Table
from lotledger.sources.tables import read_table
from tests.builders import make_contract, make_csv_text
from tests.plans import assert_scalable, written_plans

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000
SHUFFLE_PATTERN = r"\) Exchange\nInput .*"


def capture_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


def test_marts_use_column_pruning_and_predicate_pushdown(spark, data_dir, capsys):
    plan = capture_plan(marts.contracts_by_date(spark, data_dir), capsys)
    assert "LessThan(fecha_del_contrato,2026-01-01)" in plan
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 4


def test_tax_id_filter_is_pushed_down_to_scan(spark, data_dir, capsys):
    plan = capture_plan(charts.amount_by_type(spark, data_dir, tax_id="B1"), capsys)
    assert "EqualTo(nif_del_adjudicatario,B1)" in plan


def test_lookup_prunes_partitions_to_one_shard(spark, store, capsys):
    table = Table("names", shard_by="name")
    store.write(table, spark.range(20).selectExpr("string(id) AS name"))
    plan = capture_plan(store.look_up(table, "7"), capsys)
    assert re.search(r"PartitionFilters: .*\(shard#\d+ = \d\)", plan)


def test_window_group_limit_applies_before_shuffle(spark, data_dir, capsys):
    for query in (analyses.audit_sample, analyses.top_companies_per_authority):
        assert "row_number(), 5, Partial" in capture_plan(
            query(spark, data_dir), capsys
        )


def test_search_shuffles_only_top_matches_per_partition(
    spark, data_dir, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    searches_df = spark.range(5000).selectExpr("id AS search_id", "hex(id) AS term")
    plan = capture_plan(
        search.search_companies(company_directory_mart(spark, data_dir), searches_df),
        capsys,
    )
    assert "row_number(), 10, Partial" in plan
    assert not [
        columns for columns in re.findall(SHUFFLE_PATTERN, plan) if "gram#" in columns
    ]


def test_downloads_are_parsed_once_and_shuffled_at_most_once(
    spark, data_dir, tmp_path, store
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(make_csv_text([make_contract()]))
    exports_df = read_table(spark, data_dir, "export_files")
    for source, expected_shuffles in ((exports_df, 1), (str(tmp_path / "in"), 0)):
        with written_plans() as plans:
            transform.load_raw(source, store)
        (plan,) = (plan for plan in plans if "content#" in plan)
        assert (
            sum("content#" in columns for columns in re.findall(SHUFFLE_PATTERN, plan))
            == expected_shuffles
        )


def test_plan_check_covers_materialized_stages(spark):
    with written_plans(assert_scalable), pytest.raises(
        AssertionError, match="NestedLoop"
    ):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def test_skew_join_splits_hot_key_when_joining_rows_to_group_aggregate(
    spark, settings, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 50 = 0, id, 1) AS key"
    )
    joined_df = null_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).agg(F.sum("id"), F.max("count"))
    joined_df.collect()
    assert "skew=true" in capture_plan(joined_df, capsys, "simple")


def test_refine_shuffles_full_rows_only_once(spark, data_dir, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = capture_plan(
        refine.refine(read_table(spark, data_dir, "raw_contracts")), capsys
    )
    shuffle_inputs = re.findall(SHUFFLE_PATTERN, plan)
    assert sum("adjudicatario" in columns for columns in shuffle_inputs) == 1


def test_refine_codegen_methods_stay_below_jit_size_limit(
    spark, data_dir, settings, capsys
):
    settings({"spark.sql.adaptive.enabled": False})
    generated_code = capture_plan(
        refine.refine(read_table(spark, data_dir, "raw_contracts")), capsys, "codegen"
    )
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
    ]
    assert method_sizes and max(method_sizes) < MAX_COMPILED_METHOD_BYTES
