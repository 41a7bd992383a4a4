"""SCD Type 2 history of contracts across reloads: when each was added, amended or withdrawn.

The initial load is the first state of the data, and each reload produces the next by replacing
whole months of a portal. Full snapshots are never built. A lot depends only on its own file, so
each download is refined once, and its lots are valid from their reload until that month's next one.
Refining therefore scales with the rows downloaded rather than rows times reloads, and each window
partition has at most one row per reload.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from lotledger import columns as C
from lotledger.functions.aggregates import row_count, sum_columns
from lotledger.functions.keys import fingerprint
from lotledger.operators.joins import null_safe_join
from lotledger.plans.raw_store import (
    FOLDER,
    MONTH,
    NO_MONTH,
    to_stored_schema,
    with_partition_columns,
)
from lotledger.plans.refine import build_unnumbered_lots
from lotledger.schema import RAW_ROWS, RELOADED_ROWS, require_columns
from lotledger.scratch import materialize, scratch_scope
from lotledger.sources.store import Store, Table

HISTORY = Table("contract_history")
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
TRACKED_COLUMNS = ("lots", "companies", "first_date", C.TOTAL)

# A 128-bit hash of the contract key, which keeps long titles out of most shuffles.
_CONTRACT = "contract"
# ID of the reload that produced a state. Null denotes the initial load and sorts first.
_STATE = "state"


def build_contract_history(raw: DataFrame, reloads: DataFrame) -> DataFrame:
    """Return one row per contract version: consecutive states with equal ``TRACKED_COLUMNS``.

    ``valid_from`` and ``valid_to`` are the reloads that opened and closed the version, and are null
    for the initial load and the current version respectively. ``ended_by`` is ``withdrawn`` if no
    lots remained, else ``amended``. Lots with neither a case number nor a reference cannot be
    tracked and are excluded. As in a backfill, reloaded files without a month in their name
    replace nothing.
    """
    require_columns(raw, RAW_ROWS.names)
    require_columns(reloads, RELOADED_ROWS.names)
    contributions = materialize(_download_contributions(raw, reloads))
    contract_keys = contributions.select(_CONTRACT, *C.CONTRACT_KEY).distinct()
    return contract_keys.join(
        _build_scd2_versions(_facts_by_state(contributions)), _CONTRACT
    ).drop(_CONTRACT)


def write_contract_history(
    raw: DataFrame, reloads: DataFrame, store: Store
) -> DataFrame:
    """Overwrite the ``contract_history`` table and return the stored result."""
    with scratch_scope(store.spark):
        return store.write(HISTORY, build_contract_history(raw, reloads))


def _download_contributions(raw: DataFrame, reloads: DataFrame) -> DataFrame:
    """Aggregate lots by contract, company and monthly download, with their validity interval."""
    monthly_reloads = with_partition_columns(
        reloads.select(*RELOADED_ROWS.names)
    ).filter(col(MONTH) != NO_MONTH)
    all_rows = (
        to_stored_schema(raw)
        .unionByName(monthly_reloads)
        .withColumnRenamed(C.RELOAD_ID, VALID_FROM)
    )
    download_key = [FOLDER, MONTH, VALID_FROM]
    next_reload_id = lead(VALID_FROM).over(
        Window.partitionBy(FOLDER, MONTH).orderBy(VALID_FROM)
    )
    validity_intervals = materialize(
        all_rows.select(*download_key).distinct().withColumn(VALID_TO, next_reload_id)
    )
    # Treat each download of a filename as a separate file, so forward fill never crosses versions.
    versioned_filename = format_string("%s/%s", VALID_FROM, C.FILENAME)
    contributions = (
        build_unnumbered_lots(all_rows.withColumn(C.FILENAME, versioned_filename))
        .filter(isnotnull(C.CASE_NUMBER) | isnotnull(C.REF_NUMBER))
        .groupBy(*C.CONTRACT_KEY, C.TAX_ID, *download_key)
        .agg(
            row_count("lots"), F.min(C.DATE).alias("first_date"), *sum_columns(C.TOTAL)
        )
        .withColumn(_CONTRACT, fingerprint(*C.CONTRACT_KEY))
    )
    return null_safe_join(contributions, validity_intervals, download_key).drop(
        FOLDER, MONTH
    )


def _company_counts_by_state(contributions: DataFrame) -> DataFrame:
    """Count each contract's distinct companies in every state that adds or removes its lots."""
    lot_deltas = (
        f"stack(2, {VALID_FROM}, lots, {VALID_TO}, -lots) AS ({_STATE}, gained)"
    )
    running_lots = F.sum("gained").over(
        Window.partitionBy(_CONTRACT, C.TAX_ID).orderBy(_STATE)
    )
    company_delta = (running_lots > 0).cast("long") - (
        running_lots > col("gained")
    ).cast("long")
    return (
        contributions.selectExpr(_CONTRACT, C.TAX_ID, lot_deltas)
        .filter(f"gained > 0 OR {_STATE} IS NOT NULL")
        .groupBy(_CONTRACT, C.TAX_ID, _STATE)
        .agg(*sum_columns("gained"))
        .withColumn("entered", when(isnotnull(C.TAX_ID), company_delta).otherwise(0))
        .groupBy(_CONTRACT, _STATE)
        .agg(*sum_columns("entered"))
        .select(
            _CONTRACT,
            _STATE,
            F.sum("entered").over(_contract_state_window()).alias("companies"),
        )
    )


def _facts_by_state(contributions: DataFrame) -> DataFrame:
    """Compute a contract's tracked columns per state affecting it; ``lots`` is null if it has none."""
    aggregations = [
        *sum_columns("lots", C.TOTAL),
        F.min("first_date").alias("first_date"),
    ]
    intervals = contributions.groupBy(
        col(_CONTRACT).alias("owner"), VALID_FROM, VALID_TO
    ).agg(*aggregations)
    has_started = isnull(VALID_FROM) | (col(VALID_FROM) <= col(_STATE))
    has_ended = coalesce(col(VALID_TO) <= col(_STATE), lit(False))
    return (
        _company_counts_by_state(contributions)
        .join(
            intervals,
            (col(_CONTRACT) == col("owner")) & has_started & ~has_ended,
            "left",
        )
        .groupBy(_CONTRACT, _STATE, "companies")
        .agg(*aggregations)
    )


def _build_scd2_versions(states: DataFrame) -> DataFrame:
    tracked_values = struct(*TRACKED_COLUMNS)
    window = _contract_state_window()
    end_reason = when(lead("lots").over(window).isNull(), "withdrawn").otherwise(
        "amended"
    )
    return (
        states.withColumn(
            "unchanged", tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter("NOT unchanged")
        .withColumns({VALID_TO: lead(_STATE).over(window), "end": end_reason})
        .filter("lots IS NOT NULL")
        .select(
            _CONTRACT,
            row_number().over(window).cast("long").alias("version"),
            col(_STATE).alias(VALID_FROM),
            VALID_TO,
            when(isnotnull(VALID_TO), col("end")).alias("ended_by"),
            *TRACKED_COLUMNS,
        )
    )


def _contract_state_window() -> WindowSpec:
    return Window.partitionBy(_CONTRACT).orderBy(_STATE)
