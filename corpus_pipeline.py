"""Turn raw documents into training batches in five sequential stages.

Each stage's output is checkpointed as Parquet on the cluster's shared storage, so losing an
executor recomputes at most part of one stage. All stages except the last preserve their input
columns. See each operator's docstring for how it handles nulls, empty texts and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lotledger.llm import lines, near_duplicates, packing, quality, repeats
from lotledger.llm.corpus import read_documents
from lotledger.scratch import scratch_scope
from lotledger.session import build_session

# The size of 50 three-letter words including spaces, so any longer passage is detected.
PASSAGE_BYTES = 200


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return quality.filter_quality_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping each in only one document."""
    return lines.strip_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates (80% overlap in five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and drop documents that end up empty."""
    return repeats.strip_repeats(docs, PASSAGE_BYTES)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their sequences into batches with little padding."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a directory's ``documents`` table and return the packed sequences."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from ``spark-submit``."""
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the packed sequences, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
