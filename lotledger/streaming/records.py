"""Monitor a portal's records as they are published to determine the export granularity needed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from lotledger import columns as C
from lotledger.functions.aggregates import row_count
from lotledger.functions.slices import month_of, choose_slice_grain, slice_name
from lotledger.schema import ROW_CAP
from lotledger.sources.store import Store, Table
from lotledger.streaming.runner import build_store_writer

SLICE_MONITOR = Table("slice_monitor")


def maintain_slice_monitor(
    records: DataFrame, store: Store, row_cap: int = ROW_CAP
) -> DataStreamWriter:
    """Maintain distinct record counts for each weekly slice and its month, and the grain needed."""
    weekly_counts = (
        records.select(C.RECORD_ID, C.PUBLISHED)
        .filter(isnotnull(C.PUBLISHED))
        .dropDuplicates([C.RECORD_ID])
        .groupBy(slice_name(col(C.PUBLISHED), "week").alias(C.SLICE))
        .agg(row_count("week_records"))
    )

    def write_monitor(batch_df: DataFrame) -> None:
        month_records = F.sum("week_records").over(
            Window.partitionBy(month_of(C.SLICE))
        )
        grain = choose_slice_grain(col("month_records"), col("week_records"), row_cap)
        monitor_df = batch_df.withColumn("month_records", month_records)
        store.save(SLICE_MONITOR, monitor_df.withColumn("needed_grain", grain))

    return build_store_writer(
        weekly_counts, store, SLICE_MONITOR.name, write_monitor, output_mode="complete"
    )
