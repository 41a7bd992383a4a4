"""Queries on a portal's records and on the CSV files downloaded from it."""

from pyspark.sql import DataFrame, SparkSession

from lotledger import columns as C
from lotledger.plans import (
    chains,
    coverage,
    extract,
    inference,
    landing,
    mirror,
    raw_store,
    transform,
)
from lotledger.plans.periods import Period
from lotledger.queries.common import AS_OF, EXTRACT_RANGE, published
from lotledger.schema import ROW_CAP
from lotledger.scratch import materialize, new_scratch_path
from lotledger.sources.downloads import newest_downloads, extract_raw_rows
from lotledger.sources.named_files import read_named_files
from lotledger.sources.store import Store
from lotledger.sources.tables import read_table


def extract_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write numbered CSV exports by month, week or day, and read them back."""
    records = _read_portal_records(spark, data_dir)
    return extract.extract_backfill(records, *EXTRACT_RANGE, new_scratch_path(spark))


def export_date_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "15-12-2023",
    end: str = "15-04-2024",
) -> DataFrame:
    """Write an exact date range as a single export, and read it back."""
    records = _read_portal_records(spark, data_dir)
    export_name = f"contracts_{start}_{end}"
    return extract.export_date_range(
        records, start, end, export_name, new_scratch_path(spark)
    )


def portal_to_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from portal records to monthly statistics."""
    records = _read_portal_records(spark, data_dir)
    store = Store.scratch(spark)
    return published(
        chains.portal_to_statistics(records, *EXTRACT_RANGE, store, as_of=AS_OF)
    )


def calendar_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every month, week and day slice of the extract range, with its record count."""
    return extract.calendar_slices(
        _read_portal_records(spark, data_dir), Period.parse(*EXTRACT_RANGE)
    )


def adaptive_slices(
    spark: SparkSession, data_dir: str, row_caps: tuple[int, ...] = (ROW_CAP, 40)
) -> DataFrame:
    """Return the coarsest date slices that stay under each row cap."""
    return extract.adaptive_slices(_read_portal_records(spark, data_dir), row_caps)


def month_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dated record to its monthly export."""
    return _read_records_with_slices(spark, data_dir, "month")


def week_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dated record to its weekly export."""
    return _read_records_with_slices(spark, data_dir, "week")


def day_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dated record to its daily export."""
    return _read_records_with_slices(spark, data_dir, "day")


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between contract signing and publication, by month."""
    return coverage.publication_delay(_read_portal_records(spark, data_dir))


def overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of downloaded files with overlapping date ranges."""
    return coverage.find_overlapping_exports(_read_downloads(spark, data_dir))


def export_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges not covered by any downloaded file."""
    return coverage.find_coverage_gaps(_read_downloads(spark, data_dir))


def export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's size, header drift and ragged records."""
    return landing.audit_downloads(_read_downloads(spark, data_dir))


def land_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid downloads to the landing folder as numbered files, and report on every file."""
    return landing.land_downloads(
        _read_downloads(spark, data_dir), new_scratch_path(spark)
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the downloads to the landing folder, then read its files as one raw table."""
    output_dir = new_scratch_path(spark)
    landing.land_downloads(_read_downloads(spark, data_dir), output_dir)
    return extract_raw_rows(read_named_files(spark, f"{output_dir}/{landing.LANDED}"))


def mirror_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table as plain CSV files with their original names, and read it back."""
    mirror_dir = new_scratch_path(spark)
    mirror.write_mirror(read_table(spark, data_dir, "raw_contracts"), mirror_dir)
    return mirror.scan_mirror(spark, mirror_dir).rows


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's data type, per file and overall."""
    return inference.infer_schema(_read_latest_raw_rows(spark, data_dir))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the latest downloads, with each column cast to its inferred type."""
    return inference.with_inferred_types(
        materialize(_read_latest_raw_rows(spark, data_dir))
    )


def raw_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table, register it as the view ``loaded_raw_contracts``, and count its rows."""
    store = Store.scratch(spark)
    transform.load_raw(_read_downloads(spark, data_dir), store)
    store.create_views(prefix="loaded_")
    return spark.sql(f"SELECT count(*) AS raw_rows FROM loaded_{raw_store.RAW.name}")


def load_raw_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest downloads into the raw table, and return it."""
    return transform.load_raw(_read_downloads(spark, data_dir), Store.scratch(spark))


def transform_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw and fact tables from the downloads, and return the fact table."""
    return published(
        transform.transform(_read_downloads(spark, data_dir), Store.scratch(spark))
    )


def _read_latest_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_raw_rows(newest_downloads(_read_downloads(spark, data_dir)))


def _read_records_with_slices(
    spark: SparkSession, data_dir: str, grain: str
) -> DataFrame:
    record_dates = _read_portal_records(spark, data_dir).select(
        C.RECORD_ID, C.PUBLISHED
    )
    return extract.with_slices(record_dates, C.PUBLISHED, grain)


def _read_portal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "portal_records")


def _read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")
