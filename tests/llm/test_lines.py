"""Test line deduplication against brute-force and SQL references, and test run compaction."""

import random
from collections import defaultdict
from pathlib import Path

import duckdb
import pytest

from lotledger.llm import line_runs, lines, queries, statements
from lotledger.llm.corpus import WHITESPACE_CHARS
from lotledger.llm.line_runs import LineRunStore
from tests.builders import make_df
from tests.comparison import sort_rows, rows_of
from tests.faults import SimulatedCrash, stop_at
from tests.llm.corpora import ascii_lower, make_documents_df, id_order, edge_case_rows
from tests.plans import written_plans

MENU = "Home | About | Contact us"
FOOTER = "Printed on recycled paper"


def expected_lines(rows):
    split_docs = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, doc_lines in split_docs:
        for line in doc_lines:
            doc_ids_by_line[ascii_lower(line.strip(WHITESPACE_CHARS))].add(doc_id)
    repeated_lines = (
        key for key, ids in doc_ids_by_line.items() if len(key) >= 20 and len(ids) >= 3
    )
    owner_by_line = {
        key: max(doc_ids_by_line[key], key=id_order) for key in repeated_lines
    }
    for doc_id, doc_lines in split_docs:
        kept_lines = [
            line
            for line in doc_lines
            if owner_by_line.get(ascii_lower(line.strip(WHITESPACE_CHARS)), doc_id)
            == doc_id
        ]
        yield doc_id, len(doc_lines), len(doc_lines) - len(kept_lines), "\n".join(
            kept_lines
        )


def hashes(spark, doc_id, hash_values):
    return make_df(
        spark,
        ((bytes([n]), doc_id) for n in hash_values),
        "line_hash binary, doc_id long",
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_dedup_lines_matches_brute_force_for_any_batch_count(spark, batches):
    rng = random.Random(2)
    line_pool = [f"{n:02} " + "ñ" * (16 + n % 2) for n in range(40)] + [
        "",
        "É" * 20,
        "é" * 20,
    ]
    line_pool += [MENU, f"\t{MENU.upper()}\r", f"\u00a0{MENU}"] * 3
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=4))) for n in range(10, 45)
    ] + edge_case_rows()
    deduped_df = lines.dedup_lines(
        make_documents_df(spark, rows), batches=batches
    ).drop("document")
    assert rows_of(deduped_df) == sort_rows(expected_lines(rows))


def test_strip_repeated_lines_changes_only_text_and_length(spark):
    docs_df = make_documents_df(
        spark, [(1, f"{MENU}\nñ"), (2, MENU), (3, f"{MENU}\n{MENU}"), (4, None)]
    )
    stripped_df = lines.strip_repeated_lines(docs_df)
    assert stripped_df.dtypes == docs_df.dtypes
    assert rows_of(stripped_df, "doc_id", "text", "n_chars", "kept_text") == [
        (1, "ñ", 1, "mine"),
        (2, "", 0, "mine"),
        (3, f"{MENU}\n{MENU}", 51, "mine"),
        (4, None, 0, "mine"),
    ]


def test_dedup_batch_drops_previously_seen_lines_and_is_idempotent(spark, tmp_path):
    def run_batch(rows):
        store = LineRunStore(spark, str(tmp_path / "it's here"), buckets=2)
        return rows_of(
            lines.dedup_batch(make_documents_df(spark, rows), store),
            "doc_id",
            "kept_text",
        )

    assert run_batch([(1, MENU)]) == [(1, MENU)]
    second_batch = [(2, f"{MENU}\n{FOOTER}\nshort"), (3, f"{FOOTER}\nshort")]
    with stop_at(line_runs, "write_note"), pytest.raises(SimulatedCrash):
        run_batch(second_batch)
    assert (
        run_batch(second_batch)
        == run_batch(second_batch)
        == [(2, "short"), (3, f"{FOOTER}\nshort")]
    )


def test_runs_are_compacted_by_level_and_joined_without_shuffle(spark, tmp_path):
    store = LineRunStore(spark, str(tmp_path), buckets=3, fanout=2)
    run_counts = []
    for batch in range(4):
        with written_plans() as plans:
            store.add(hashes(spark, batch, range(20 * batch + 20)))
        run_counts.append(store.runs_per_level())
    assert run_counts == [[1], [0, 1], [1, 1], [0, 0, 1]]
    assert plans[0].count("Bucketed: true") == plans[0].count(") SortMergeJoin") == 2
    assert rows_of(store.keepers()) == [(bytes([n]), n // 20) for n in range(80)]
    (run_dir,) = store.current_folders()
    assert len(list(Path(run_dir.removeprefix("file:")).glob("*.parquet"))) == 3
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_line_dedup_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = sort_rows(conn.execute(statements.LINE_DEDUP).fetchall())
    assert rows_of(queries.line_dedup(spark, data_dir)) == expected
