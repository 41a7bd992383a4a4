"""Atomic publishing of the fact table and its six marts.

Each run writes all seven tables to a new release directory, then replaces a small pointer file that
names the current release. Only the pointer update is visible to readers and no table is renamed, so
a run can fail safely at any step, and an open release stays readable as newer ones are published.
"""

import uuid
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotledger import columns as C
from lotledger.filesystem import resolve_hadoop_path, read_json_file, write_note
from lotledger.functions.aggregates import row_count, sum_columns
from lotledger.operators.joins import union_all
from lotledger.plans import marts, transform
from lotledger.plans.cleaning import NO_CORRECTIONS, Corrections
from lotledger.scratch import scratch_scope
from lotledger.sources.store import Store, Table

MartBuilder = Callable[[DataFrame, date | None], Mapping[Table, DataFrame]]

TABLES = (transform.FACTS, *marts.MARTS)
_CURRENT_POINTER_FILE = "_current.json"


def publish_release(
    raw: DataFrame,
    as_of: date | None,
    location: str,
    corrections: Corrections = NO_CORRECTIONS,
    build_marts: MartBuilder = marts.build_marts,
) -> Store:
    """Build the fact table and the marts from raw rows, publish them, and return the release.

    On failure, the error propagates and the current release is unchanged. Earlier releases are
    retained in ``location/releases`` because readers may still have them open.
    """
    spark = raw.sparkSession
    release_name = f"releases/{uuid.uuid4().hex}"
    release = Store(spark, f"{location}/{release_name}")
    fs, release_path = resolve_hadoop_path(spark, release.location)
    fs.mkdirs(release_path)
    try:
        with scratch_scope(spark):
            release.write_all(
                build_marts(transform.build_facts(raw, release, corrections), as_of)
            )
    except Exception:
        fs.delete(release_path, True)
        raise
    write_note(spark, f"{location}/{_CURRENT_POINTER_FILE}", release_name)
    return release


def current_release(spark: SparkSession, location: str) -> Store:
    """Return the latest published release, whose tables all come from the same run."""
    release_name = read_json_file(spark, f"{location}/{_CURRENT_POINTER_FILE}")
    if release_name is None:
        raise FileNotFoundError(f"nothing has been published in {location}")
    return Store(spark, f"{location}/{release_name}")


def describe_release(release: Store) -> DataFrame:
    """Return each table's row count and total amount. The total is null for an empty table."""
    aggregates = [row_count("row_count"), *sum_columns(C.TOTAL)]
    return union_all(
        release.read(table).select(lit(table.name).alias("table_name"), *aggregates)
        for table in TABLES
    )
