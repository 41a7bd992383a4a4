"""The ``warc`` data source: reads and writes directories of web archives as tables of records.

The reader plans partitions from file sizes and parses each record's headers first. Filters on
header columns are pushed down, so a content block is read only if the record passes them and the
schema includes a block column. The writer appends gzipped archives, visible once the job commits.
"""

import io
import json
import operator
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.llm import warc_format
from lotledger.llm.warc_format import WarcRecord

# Headers promoted to top-level columns. All others go in the ``headers`` map.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
BLOCK_COLUMNS = {"http_head": "string", "payload": "binary"}
COLUMNS = {
    "file": "string",
    "offset": "long",
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "headers": "map<string, string>",
    **BLOCK_COLUMNS,
}
_PROMOTED_HEADERS = {
    name.lower() for name in (*HEADER_COLUMNS.values(), "Content-Length")
}
PUSHDOWN_COLUMNS = {"file", "offset", "content_length", *HEADER_COLUMNS}
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, values: value in values or (None if None in values else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 2048

# A row predicate with SQL three-valued logic: ``None`` represents NULL.
Predicate = Callable[[dict[str, Any]], bool | None]


class WarcDataSource(ds.DataSource):
    """Data source for WARC files.

    Read option: ``partition_bytes``. Write options: ``file_bytes``, ``split_bytes``, ``level``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return build_schema(COLUMNS)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"], schema, self._number("partition_bytes", 128 << 20)
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only appended to a folder, never overwritten"
            )
        return WarcWriter(
            self.options["path"],
            self._number("file_bytes", 1 << 30),
            self._number("split_bytes", 8 << 20),
            self._number("level", 4),
        )

    def _number(self, option: str, default: int) -> int:
        return int(self.options.get(option, default))


def build_schema(columns: Iterable[str]) -> str:
    """Return the DDL schema string for the given data source columns."""
    return ", ".join(f"`{name}` {COLUMNS[name]}" for name in columns)


class WarcReader(ds.DataSourceReader):
    """Reads a single archive, or all ``*.warc`` and ``*.warc.gz`` files under a directory."""

    def __init__(self, uri: str, schema: StructType, partition_bytes: int) -> None:
        self._uri = uri
        self._partition_bytes = partition_bytes
        self._schema = to_arrow_schema(schema)
        self._predicates: list[Predicate] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for condition in filters:
            if predicate := _compile_predicate(condition):
                self._predicates.append(predicate)
            else:
                yield condition

    def partitions(self) -> list[ds.InputPartition]:
        """Pack small files into shared partitions and split large ones at recorded offsets."""
        groups, size = [[]], 0
        for path, start, end in self._ranges():
            if groups[-1] and size + end - start > self._partition_bytes:
                groups.append([])
                size = 0
            groups[-1].append((path, start, end))
            size += end - start
        return [ds.InputPartition(group) for group in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        rows, size = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, *split) for split in partition.value
        ):
            rows.append(row)
            size += _ROW_BYTES + len(row.get("payload", b""))
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _ranges(self) -> Iterator[tuple[str, int, int]]:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                info
                for info in listing
                if info.path.lower().endswith((".warc", ".warc.gz"))
            ]
        for archive in sorted(
            (info for info in files if info.size), key=lambda info: info.path
        ):
            splits = []
            index_path = _splits_path(archive.path)
            if (
                archive.size > self._partition_bytes
                and filesystem.get_file_info(index_path).is_file
            ):
                with filesystem.open_input_file(index_path) as file:
                    split_index = json.loads(file.read())
                splits = (
                    split_index["splits"] if split_index["size"] == archive.size else []
                )
            for start, end in pairwise([0, *splits, archive.size]):
                yield archive.path, start, end

    def _rows(
        self, filesystem: fs.FileSystem, path: str, start: int, end: int
    ) -> Iterator[dict]:
        needs_block = any(name in BLOCK_COLUMNS for name in self._schema.names)
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 18) as file:
            try:
                for record in warc_format.scan(file, start, end):
                    row = _extract_header_columns(path, record)
                    if all(predicate(row) for predicate in self._predicates):
                        yield (
                            (row | _extract_block_columns(record))
                            if needs_block
                            else row
                        )
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    paths: list[str]


@dataclass
class WarcWriter(ds.DataSourceArrowWriter):
    """Writes rows in the reader's schema, omitting missing or null columns from the record.

    Tasks write ``.draft`` staging files, which readers ignore, and the commit renames only those
    from successful attempts. Failed or retried tasks therefore add no duplicate records.
    """

    uri: str
    file_bytes: int
    split_bytes: int
    level: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(root)
        chunks = (
            batch.slice(i, 256) for batch in iterator for i in range(0, len(batch), 256)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        members = (
            warc_format.compress_gzip_member(_encode_row(row), self.level)
            for row in rows
        )
        paths = []
        for first_member in members:
            paths.append(f"{root}/{uuid.uuid4().hex}.warc.gz")
            self._fill(filesystem, paths[-1], chain([first_member], members))
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(root)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(f"{path}.draft", path)

    def _fill(
        self, filesystem: fs.FileSystem, path: str, members: Iterable[bytes]
    ) -> None:
        """Write gzip members until ``file_bytes`` is reached; save split offsets to a sidecar."""
        split_offsets, size = [0], 0
        with filesystem.open_output_stream(f"{path}.draft", None, 1 << 20) as file:
            for member in members:
                if size - split_offsets[-1] >= self.split_bytes:
                    split_offsets.append(size)
                size += file.write(member)
                if size >= self.file_bytes:
                    break
        if len(split_offsets) > 1:
            with filesystem.open_output_stream(_splits_path(path), None) as file:
                file.write(
                    json.dumps({"size": size, "splits": split_offsets[1:]}).encode()
                )


def _compile_predicate(condition: ds.Filter) -> Predicate | None:
    """Compile a filter to a header predicate, or return ``None`` if it cannot be pushed down."""
    if isinstance(condition, ds.Not):
        inner = _compile_predicate(condition.child)
        return inner and (
            lambda row: None if (result := inner(row)) is None else not result
        )
    column = ".".join(condition.attribute)
    if column not in PUSHDOWN_COLUMNS:
        return None
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return lambda row: (row[column] is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return lambda row: row[column] == condition.value
    compare = _COMPARISONS.get(type(condition))
    if compare is None or condition.value is None:
        return None
    return lambda row: (
        None if row[column] is None else compare(row[column], condition.value)
    )


def _extract_header_columns(path: str, record: WarcRecord) -> dict[str, Any]:
    extra_headers = [
        pair
        for pair in record.headers.items()
        if pair[0].lower() not in _PROMOTED_HEADERS
    ]
    promoted_headers = {
        column: record.header(name) for column, name in HEADER_COLUMNS.items()
    }
    location = {"file": path, "offset": record.offset, "content_length": record.length}
    return location | promoted_headers | {"headers": extra_headers}


def _extract_block_columns(record: WarcRecord) -> dict[str, Any]:
    http_head, payload = None, record.read_block()
    if (record.header("Content-Type") or "").lower().startswith("application/http"):
        http_head, payload = warc_format.split_http_message(payload)
    return {"http_head": http_head, "payload": payload}


def _encode_row(row: dict[str, Any]) -> bytes:
    promoted_headers = (
        (name, row.get(column)) for column, name in HEADER_COLUMNS.items()
    )
    header_pairs = chain(promoted_headers, row.get("headers") or [])
    block = row.get("payload") or b""
    if row.get("http_head") is not None:
        block = row["http_head"].encode("latin-1", "replace") + b"\r\n\r\n" + block
    headers = {name: value for name, value in header_pairs if value is not None}
    return warc_format.encode_record(headers, block)


def _splits_path(archive_path: str) -> str:
    directory, filename = posixpath.split(archive_path)
    return f"{directory}/.{filename}.splits"
