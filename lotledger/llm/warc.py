"""Read and write web pages as WARC archives, deduplicating payloads with revisit records."""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    spark_partition_id,
    struct,
    substring_index,
    to_json,
    when,
)

from lotledger.filesystem import to_arrow_uri
from lotledger.llm import corpus
from lotledger.llm.warc_source import (
    COLUMNS,
    PUSHDOWN_COLUMNS,
    WarcDataSource,
    build_schema,
)
from lotledger.operators.joins import null_safe_join
from lotledger.scratch import freeing_shuffles, materialize, scratch_scope
from lotledger.shipping import ship_package

RESPONSE, REVISIT = "response", "revisit"
MIN_REVISIT_BYTES = 1000
# Custom headers, which the WARC standard allows.
PAGE_ID_HEADER = "Page-ID"
PAYLOAD_LENGTH_HEADER = "Payload-Length"
REFERS_TO_PAGE_ID_HEADER = "Refers-To-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def read_warc(
    spark: SparkSession,
    path: str,
    predicate: Column | None = None,
    columns: Collection[str] = COLUMNS,
) -> DataFrame:
    """Read ``columns`` of the records matching ``predicate`` from a WARC file or folder.

    Filters on header columns are pushed down and evaluated before a block is read. No blocks are
    read unless ``http_head`` or ``payload`` is selected. A corrupt archive fails the job.
    """
    _register_data_source(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    read_columns = (
        name for name in COLUMNS if name in columns or name in PUSHDOWN_COLUMNS
    )
    reader = spark.read.format("warc").schema(build_schema(read_columns))
    records = reader.load(to_arrow_uri(spark, path), partition_bytes=partition_bytes)
    filtered = records if predicate is None else records.filter(predicate)
    # Spark caches the predicates it last pushed down to a Python data source, and would apply them
    # to other queries on the same DataFrame. This always-true filter blocks any further pushdown.
    return filtered.filter(spark_partition_id() >= 0).select(*columns)


def write_warc(records: DataFrame, folder: str, **options: int) -> None:
    """Append the records as new WARC files to a folder on storage shared by the executors."""
    spark = records.sparkSession
    _register_data_source(spark)
    with freeing_shuffles(spark):
        records.write.save(to_arrow_uri(spark, folder), "warc", "append", **options)


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; other columns are ignored.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response, and the others as revisits of it. Rows that tie for that id are all
    responses, and a null id sorts lowest. A null html is written as empty and a null URL as
    ``about:blank``. Record ids are derived from the page and date, so a duplicate row is written
    twice with the same id.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        col("page_id").cast("long"),
        coalesce(make_valid_utf8("url"), lit("about:blank")).alias("url"),
        corpus.text_or_empty("html").cast("binary").alias("body"),
    ).withColumn("digest", corpus.digest(col("body")))
    with scratch_scope(pages.sparkSession):
        # Materialize so Spark knows the size and, if small, broadcasts instead of shuffling pages.
        originals = materialize(
            rows.filter(length("body") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(
                count("*").alias("n"), F.max(struct("page_id", "url")).alias("original")
            )
            .filter("n > 1")
        )
        write_warc(
            _build_warc_records(
                null_safe_join(rows, originals, ["digest"], "left"), date
            ),
            folder,
        )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages written by ``archive_pages``, one row per record.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes``, the SHA-1 ``payload_digest``,
    and the ``payload`` of a response or the page that a revisit ``refers_to``. A response's size
    and digest are computed from the bytes read; a revisit's are taken from its headers.
    """
    is_response = col("record_type") == RESPONSE
    columns = ("record_type", "target_uri", "payload_digest", "headers", "payload")
    records = read_warc(
        spark, folder, col("record_type").isin(RESPONSE, REVISIT), columns
    )
    size = when(is_response, length("payload")).otherwise(
        _number(PAYLOAD_LENGTH_HEADER)
    )
    header_digest = substring_index("payload_digest", ":", -1)
    return records.select(
        _number(PAGE_ID_HEADER).alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
        size.alias("payload_bytes"),
        when(is_response, sha1("payload"))
        .otherwise(header_digest)
        .alias("payload_digest"),
        when(is_response, col("payload")).alias("payload"),
        _number(REFERS_TO_PAGE_ID_HEADER).alias("refers_to"),
    )


def _register_data_source(spark: SparkSession) -> None:
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcDataSource)


def _build_warc_records(pages: DataFrame, date: str) -> DataFrame:
    original = col("original")
    is_revisit = original.isNotNull() & ~col("page_id").eqNullSafe(original["page_id"])
    size = length("body").cast("string")

    def build_record_id(page: Column) -> Column:
        """Build a deterministic, name-based UUID from the page, payload digest and date."""
        name_hash = md5(concat(to_json(page), F.hex("digest"), lit(date)))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.+)"
        return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    headers = {
        PAGE_ID_HEADER: col("page_id").cast("string"),
        PAYLOAD_LENGTH_HEADER: size,
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": when(is_revisit, date),
        REFERS_TO_PAGE_ID_HEADER: when(is_revisit, original["page_id"].cast("string")),
    }
    return pages.select(
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        build_record_id(struct("page_id", "url")).alias("record_id"),
        lit(date).alias("date"),
        col("url").alias("target_uri"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit("sha1:"), sha1("body")).alias("payload_digest"),
        when(is_revisit, build_record_id(original)).alias("refers_to"),
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        concat(lit(_HTTP_HEAD), size).alias("http_head"),
        when(~is_revisit, col("body")).alias("payload"),
    )


def _number(header: str) -> Column:
    return col("headers")[header].try_cast("long")
