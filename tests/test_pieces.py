"""Tests that large CSV files are split on record boundaries and distributed across tasks."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from lotledger import columns as C
from lotledger.functions.delimited import split_records
from lotledger.sources.downloads import ROWS_BEFORE
from lotledger.sources.named_files import read_csv_folder
from lotledger.sources.pieces import read_csv_splits
from lotledger.sources.plain_files import list_files


def test_large_file_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "big.csv").write_bytes(b"a;b\r\n" + b'1;"x\r\ny"\r\n' * 4000)
    folder = str(tmp_path)
    for splits_df in (
        read_csv_splits(list_files(spark, folder), folder, 1000),
        read_csv_folder(spark, folder, piece_bytes=1000).downloads,
    ):
        task_counts_df = (
            splits_df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
        counts = [count for _, count in task_counts_df.collect()]
        assert max(counts) < sum(counts) / 2


@pytest.mark.parametrize("piece_bytes", [1, 7, 50])
def test_splits_yield_same_records_as_whole_file(spark, tmp_path, piece_bytes):
    # Synthetic, deliberately malformed CSV.
    rng = random.Random(piece_bytes)
    tokens = [*'añ;;""\n\r\ufeff', "\r\n", ';"', '"\n']
    texts = ["".join(rng.choices(tokens, k=rng.randrange(120))) for _ in range(60)]
    texts += [
        "",
        "\n" * 60,
        '\ufeff"a\nb"\n1\n2',
        "\ufeff\n\nh\n1\n2",
        'h\n"' + "x\n" * 90,
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    records_col = split_records(col(C.CONTENT))
    splits_df = read_csv_splits(
        list_files(spark, str(tmp_path)), str(tmp_path), piece_bytes
    )
    records_by_file = defaultdict(list)
    for name, row_offset, records in sorted(
        splits_df.select(C.FILENAME, ROWS_BEFORE, records_col).collect()
    ):
        if name in records_by_file:
            assert (
                records[0] == records_by_file[name][0]
                and len(records) > 1
                and row_offset > 0
            )
        assert row_offset == len(records_by_file[name][1:])
        records_by_file[name] += records[1:] if row_offset else records
    files = [(f"{index}.csv", text) for index, text in enumerate(texts)]
    whole_files_df = spark.createDataFrame(files, [C.FILENAME, C.CONTENT])
    assert records_by_file == dict(
        whole_files_df.select(C.FILENAME, records_col).collect()
    )
