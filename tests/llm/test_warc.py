"""WARC round-trip tests and reader tests against handcrafted files. All pages are synthetic."""

import gzip
import hashlib
import random
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lotledger.llm import queries, statements, warc, warc_format
from lotledger.llm.warc_source import WarcReader, WarcWriter, build_schema
from tests.builders import make_df
from tests.comparison import sort_rows, rows_of
from tests.plans import get_plan_text

PAGES_SCHEMA = "page_id long, url string, html string, digest string"
NESTED_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
RANDOM_BYTES = random.Random(1).randbytes(50_000)


def read(path, columns, *filters, partition_bytes=1 << 20):
    """Read ``path`` with the WARC data source reader and return the rows of each partition."""
    reader = WarcReader(
        str(path), StructType.fromDDL(build_schema(columns)), partition_bytes
    )
    assert not list(reader.pushFilters(list(filters)))
    return [
        [
            tuple(row.values())
            for batch in reader.read(partition)
            for row in batch.to_pylist()
        ]
        for partition in reader.partitions()
    ]


def make_record(kind, block, **headers):
    return warc_format.encode_record({"WARC-Type": kind, **headers}, block)


def test_edge_case_pages_round_trip_with_revisits_for_duplicates_from_1000_bytes(
    spark, tmp_path
):
    large = "ñ" * 500
    small = "x" * 999
    nested = NESTED_RECORD * 40
    pages = [(1, "a", large), (9, "b", large), (9, "b", large), (None, None, large)]
    pages += [
        (2, "c\r\nPage-ID: 7", small),
        (3, "é", small),
        (4, "d", None),
        (5, "e", nested),
    ]
    archive_dir = str(tmp_path / "a b")
    warc.archive_pages(
        make_df(spark, [(*page, "mine") for page in pages], PAGES_SCHEMA), archive_dir
    )

    def make_expected_row(page_id, url, html, refers_to=None):
        body = html.encode()
        record_type, payload = ("revisit", None) if refers_to else ("response", body)
        return (
            page_id,
            url,
            record_type,
            len(body),
            hashlib.sha1(body).hexdigest(),
            payload,
            refers_to,
        )

    assert rows_of(warc.read_pages(spark, archive_dir)) == [
        make_expected_row(1, "a", large, 9),
        make_expected_row(2, "c%0D%0APage-ID: 7", small),
        make_expected_row(3, "é", small),
        make_expected_row(4, "d", ""),
        make_expected_row(5, "e", nested),
        *[make_expected_row(9, "b", large)] * 2,
        make_expected_row(None, "about:blank", large, 9),
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    (target_id,) = set(
        re.findall(rb"WARC-Refers-To: (<urn:uuid:[-\w]{36}>)\r\n", decompressed)
    )
    assert b"WARC-Type: response\r\nWARC-Record-ID: " + target_id in decompressed


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("packing", ["plain", "members", "whole"])
def test_reads_third_party_archives(tmp_path, packing):
    records = [
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nX: a\r\n b\r\nX: c\r\n"
        b"content-length: 0\r\n\r\n\r\n\r\n",
        make_record("resource", RANDOM_BYTES),
        make_record(
            "response",
            b"HTTP/1.0 200 OK\n\nbody",
            **{"Content-Type": "application/http"},
        ),
    ]
    parts = [b"".join(records)] if packing == "whole" else records
    content = b"".join(parts if packing == "plain" else map(gzip.compress, parts))
    (tmp_path / "a.warc.gz").write_bytes(content)
    (tmp_path / "empty.warc").touch()
    is_resource = ds.EqualTo(("record_type",), "resource")
    assert read(
        tmp_path,
        ["record_type", "headers", "http_head", "payload"],
        ds.Not(is_resource),
    ) == [
        [
            ("warcinfo", [("X", "a b, c")], None, b""),
            ("response", [], "HTTP/1.0 200 OK", b"body"),
        ]
    ]
    (tmp_path / "a.warc.gz").write_bytes(content[:-9])
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        read(tmp_path, ["record_type"])


@pytest.mark.usefixtures("spark")
def test_filtered_or_pruned_payloads_are_not_decompressed(tmp_path):
    first, second = (
        warc_format.compress_gzip_member(make_record(kind, RANDOM_BYTES), 1)
        for kind in ("a", "b")
    )
    # Corrupt the first payload on purpose; this is only detectable by decompressing it.
    (tmp_path / "a.warc.gz").write_bytes(first[:-50] + bytes(50) + second)
    assert read(tmp_path, ["payload"], ds.In(("record_type",), ("b", None))) == [
        [(RANDOM_BYTES,)]
    ]
    assert read(tmp_path, ["record_type"]) == [[("a",), ("b",)]]
    with pytest.raises(ValueError, match="damaged"):
        read(tmp_path, ["payload"])


@pytest.mark.usefixtures("spark")
def test_files_roll_over_split_at_record_boundaries_and_are_visible_only_after_commit(
    tmp_path,
):
    writer = WarcWriter(str(tmp_path), file_bytes=300_000, split_bytes=1, level=1)
    batch = pa.record_batch(
        {"record_id": list("0123456789"), "payload": [RANDOM_BYTES] * 10}
    )
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch]))])
    partitions = read(tmp_path, ["record_id", "payload"], partition_bytes=110_000)
    assert (
        len(list(tmp_path.glob("*.warc.gz"))) == 2
        and list(map(len, partitions)) == [2] * 5
    )
    assert sorted(sum(partitions, [])) == [(str(n), RANDOM_BYTES) for n in range(10)]


def test_pushed_filters_follow_sql_null_semantics_and_do_not_leak_between_queries(
    spark, tmp_path
):
    uri_headers = [{"WARC-Target-URI": "http://a"}, {"WARC-Target-URI": "ftp://b"}, {}]
    records = (
        make_record(kind, b"", **uri)
        for kind in ("request", "response")
        for uri in uri_headers
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    filtered_df = warc.read_warc(
        spark, str(tmp_path), ~col("target_uri").startswith("ftp")
    )
    assert "Not(StringStartsWith(target_uri,ftp))" in get_plan_text(filtered_df)
    assert filtered_df.filter("record_type = 'request'").count() == 1
    assert rows_of(filtered_df, "target_uri") == [("http://a",)] * 2


def test_round_trip_query_matches_reference_sql(spark, data_dir, tmp_path):
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    duplicated_df = pages_df.union(pages_df.withColumn("page_id", -1 - col("page_id")))
    duplicated_df.write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
        )
        expected = sort_rows(connection.execute(statements.WARC_ROUND_TRIP).fetchall())
    assert rows_of(queries.warc_round_trip(spark, str(tmp_path))) == expected
