"""Test the corpus pipeline on synthetic documents, and invariants shared across operators."""

import re

import numpy as np
import pytest

import corpus_pipeline
from lotledger.llm import fingerprints, licenses, quality, queries
from lotledger.scratch import materialize
from tests.builders import make_df
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_tokens import reference_token_ids
from tests.plans import assert_scalable, get_plan_text, written_plans


def test_each_stage_removes_only_its_target_content(spark, tmp_path, monkeypatch):
    menu = "Home | About | Contact us"
    passage = generate_text(20, 51)
    original = generate_text(21, 300)
    texts_by_id = {
        100: generate_text(22, 80),
        101: "buy now " * 100,
        **{n: f"{menu}\n{generate_text(n, 60)}" for n in (102, 103, 104)},
        105: original,
        106: replace_random_words(original, 1, 2),
        107: f"{generate_text(23, 40)} a{passage}b",
        108: f"c{passage}d {generate_text(24, 40)}",
    }
    docs_df = make_documents_df(spark, [*edge_case_rows(), *texts_by_id.items()])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    stage_inputs = []

    def spy_on_stage(stage):
        def run(spark, input_df, directory):
            assert input_df.dtypes == docs_df.dtypes
            stage_inputs.append(rows_of(input_df, "doc_id", "text"))
            return stage(spark, input_df, directory)

        return run

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with written_plans(assert_scalable):
        packed_df = corpus_pipeline.run(spark, str(tmp_path))

    expected_changes = [
        {101: None},
        {n: generate_text(n, 60) for n in (102, 103)},
        {106: None},
        {107: f"{generate_text(23, 40)} ab", 108: f"cd {generate_text(24, 40)}"},
    ]
    for change, stage_output in zip(expected_changes, stage_inputs[1:], strict=True):
        texts_by_id |= change
        assert {
            doc_id: dict(stage_output).get(doc_id) for doc_id in texts_by_id
        } == texts_by_id
    first_chunks = rows_of(packed_df.where("first_token = 0"), "doc_id", "ids")
    assert sort_rows(
        (doc_id, np.frombuffer(ids, "<u2").tolist()) for doc_id, ids in first_chunks
    ) == sort_rows(
        (doc_id, ids[:2048])
        for doc_id, ids in reference_token_ids(stage_inputs[-1], 49_407)
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.token_file_round_trip,
        queries.bpe_round_trip,
        queries.warc_round_trip,
        queries.license_scan,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pages_df = make_df(spark, [], "page_id long, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert materialize(query(spark, str(tmp_path))).isEmpty()


@pytest.mark.parametrize(
    "operator",
    [
        fingerprints.fingerprint_documents,
        quality.judge_documents,
        licenses.scan_licenses,
    ],
)
def test_native_operators_run_no_python_on_executors(spark, operator):
    with written_plans() as plans:
        result_df = operator(materialize(make_documents_df(spark, [])))
    for plan in [*plans, get_plan_text(result_df)]:
        assert_scalable(plan)
        assert not re.search("Python|Pandas|Arrow|RDD", plan)
    assert result_df.isEmpty()
