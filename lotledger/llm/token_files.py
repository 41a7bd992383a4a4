"""Read and write token ids as compact binary files, sorted by ascending ``doc_id``.

Ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one byte, and
the ranks are encoded with Stream VByte. All values are little-endian. A folder contains:

``ids_by_rank.u32``
    The token id for each rank.
``tokens-*.svb``
    Blocks of whole documents; file names sort in document order. A block consists of the CRC-32 of
    its remaining bytes (u32), the document count (u32), the document ids (i64), their token counts
    (u32), a null flag for each id (u8), the control bytes and the data bytes.
``index``
    A Parquet table of the blocks: ``file``, ``offset``, ``size``, and ``start``, the number of
    tokens before the block. It is written last, so its presence marks the folder as complete.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from lotledger.filesystem import to_arrow_uri, list_child_names, read_file, write_file
from lotledger.llm import arrays, corpus, vbyte
from lotledger.llm.arrays import Batches
from lotledger.llm.tokens import DocumentTokenizer
from lotledger.operators.running import running_totals
from lotledger.scratch import materialize, scratch_scope

_RANKS_FILE = "ids_by_rank.u32"
_INDEX_DIR = "index"
_U32 = struct.Struct("<I")
_BLOCK_BYTES = 512 << 10
_TASK_BYTES = 32 << 20


def write_token_files(
    docs: DataFrame, tokenizer: DocumentTokenizer, folder: str
) -> None:
    """Tokenize all documents and write them to a new folder on storage shared by the executors.

    Each row is a document. Null ids sort first, and rows with the same id are ordered by a hash of
    their text. Writes are atomic and idempotent: a file appears only when it is complete, and a
    retried task rewrites the same file.
    """
    spark = docs.sparkSession
    if list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    sort_keys = ("doc_id", xxhash64("text"))
    texts = docs.select(corpus.document_id(), corpus.text_or_empty())
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered = ordered.withColumn("place", monotonically_increasing_id())
    with scratch_scope(spark):
        tokens = materialize(tokenizer.encode(numbered, "place"))
        ids_by_rank = _rank_ids_by_frequency(tokens, tokenizer.n_ids, tokenizer.dtype)
        write_file(spark, f"{folder}/{_RANKS_FILE}", ids_by_rank.tobytes())
        blocks = materialize(
            _write_blocks(tokens, ids_by_rank, tokenizer.dtype, folder)
        )
        cumulative = running_totals(
            blocks, {"end": col("n_tokens")}, order=["file", "offset"]
        )
        start = (col("end") - col("n_tokens")).alias("start")
        cumulative.select("file", "offset", "size", start).write.parquet(
            f"{folder}/{_INDEX_DIR}"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    index = spark.read.parquet(f"{folder}/{_INDEX_DIR}")
    ids_by_rank = np.frombuffer(read_file(spark, f"{folder}/{_RANKS_FILE}"), "<u4")
    uri = to_arrow_uri(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for block in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{block['file']}") as file:
                content = file.read_at(block["size"], block["offset"])
            yield _decode_block(content, ids_by_rank, block["start"])

    total_bytes = index.agg(F.sum("size")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return arrays.map_partitions(
        index.repartition(n_partitions), read_partition, schema
    )


def _rank_ids_by_frequency(
    tokens: DataFrame, n_ids: int, dtype: np.dtype
) -> np.ndarray:
    """Return all token ids, most frequent first.

    The amount of data shuffled and collected is bounded by the vocabulary size.
    """

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(n_ids, np.int64)
        for batch in arrays.split_batches_by_bytes(batches, "ids", _BLOCK_BYTES):
            counts += np.bincount(
                arrays.to_flat_bytes(batch["ids"])[0].view(dtype), minlength=n_ids
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = arrays.map_partitions(
        tokens.select("ids"), count_tokens, "id long, n long"
    )
    totals = np.zeros(n_ids, np.int64)
    for token_id, total in partial_counts.groupBy("id").sum("n").collect():
        totals[token_id] = total
    return np.argsort(-totals, kind="stable").astype("<u4")


def _write_blocks(
    tokens: DataFrame, ids_by_rank: np.ndarray, dtype: np.dtype, folder: str
) -> DataFrame:
    uri = to_arrow_uri(tokens.sparkSession, folder)
    ranks_by_id = np.argsort(ids_by_rank).astype(dtype)

    def write_partition(batches: Batches) -> Batches:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for run_start, blocks in groupby(
            _iter_contiguous_blocks(batches), key=lambda pair: pair[0]
        ):
            file_name = f"tokens-{run_start:019}.svb"
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            index_entries = []
            with filesystem.open_output_stream(temp_path, compression=None) as file:
                for _, documents in blocks:
                    ids = arrays.to_flat_bytes(documents["ids"])[0].view(dtype)
                    block = _encode_block(documents, ranks_by_id.take(ids))
                    index_entries.append((file_name, file.tell(), len(block), len(ids)))
                    file.write(block)
            filesystem.move(temp_path, f"{root}/{file_name}")
            columns = [pa.array(column) for column in zip(*index_entries, strict=True)]
            yield pa.record_batch(columns, ["file", "offset", "size", "n_tokens"])

    schema = "file string, offset long, size long, n_tokens long"
    return arrays.map_partitions(tokens, write_partition, schema)


def _iter_contiguous_blocks(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield blocks of documents, each paired with the first ``place`` of its contiguous run."""
    run_start = next_position = None
    for batch in arrays.split_batches_by_bytes(batches, "ids", _BLOCK_BYTES):
        positions = batch["place"].to_numpy()
        for start, end in pairwise(
            arrays.find_run_offsets(positions - np.arange(len(positions)))
        ):
            if positions[start] != next_position:
                run_start = int(positions[start])
            next_position = positions[end - 1] + 1
            yield run_start, batch.slice(start, end - start)


def _encode_block(documents: pa.RecordBatch, ranks: np.ndarray) -> bytes:
    doc_ids = documents["doc_id"]
    parts = (
        _U32.pack(len(doc_ids)),
        doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
        documents["n_tokens"].to_numpy().astype("<u4").tobytes(),
        doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
        vbyte.encode(ranks),
    )
    body = b"".join(parts)
    return _U32.pack(zlib.crc32(body)) + body


def _decode_block(block: bytes, ids_by_rank: np.ndarray, start: int) -> pa.RecordBatch:
    if block[:4] != _U32.pack(zlib.crc32(block[4:])):
        raise ValueError(f"the block of tokens at {start} is damaged")
    (n_docs,) = _U32.unpack_from(block, 4)
    doc_ids = np.frombuffer(block, "<i8", n_docs, 8)
    lengths = np.frombuffer(block, "<u4", n_docs, 8 + 8 * n_docs)
    is_null = np.frombuffer(block, bool, n_docs, 8 + 12 * n_docs)
    offsets = arrays.lengths_to_offsets(lengths)
    ranks = vbyte.decode(block[8 + 13 * n_docs :], int(offsets[-1]))
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=is_null),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": arrays.to_binary_array(ids_by_rank.take(ranks), offsets),
        }
    )
