"""Multi-stage pipelines. Each stage reads only the persisted output of the previous stage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from lotledger import columns as C
from lotledger.plans import marts
from lotledger.plans.extract import extract_backfill
from lotledger.plans.transform import FACTS, build_facts
from lotledger.reports.rankings import company_ranking
from lotledger.reports.statistics import PERIOD, build_time_series
from lotledger.scratch import materialize
from lotledger.sources.exports import exports_to_raw_rows, read_exports
from lotledger.sources.store import Store

EXPORTS = "exports"
STAGES = ("extract", "transform", "marts", "statistics")


def raw_to_company_ranking(
    raw: DataFrame, years: Sequence[int], store: Store
) -> DataFrame:
    """Write the fact table, company directory and company-year mart, then rank companies from them."""
    mart_dfs = marts.build_marts(build_facts(raw, store))
    required_tables = (marts.COMPANY_YEARS, marts.COMPANIES)
    stored_marts = store.write_all(
        {table: mart_dfs[table] for table in required_tables}
    )
    return company_ranking(
        stored_marts[marts.COMPANY_YEARS], stored_marts[marts.COMPANIES], years
    )


def portal_to_statistics(
    records: DataFrame,
    start: str,
    end: str,
    store: Store,
    *,
    as_of: date | None = None,
    from_stage: str = STAGES[0],
) -> DataFrame:
    """Build the exports, fact table and marts from portal records, and return monthly statistics.

    ``from_stage`` resumes the pipeline at that stage, using the previous stage's persisted output.
    """
    if from_stage not in STAGES:
        raise ValueError(
            f"the stage must be one of {', '.join(STAGES)}, not {from_stage!r}"
        )
    stages = STAGES[STAGES.index(from_stage) :]
    if "extract" in stages:
        extract_backfill(records, start, end, store.path(EXPORTS))
    if "transform" in stages:
        # The transform scans its input more than once, so materialize the parsed CSV first.
        build_facts(
            materialize(
                exports_to_raw_rows(read_exports(store.spark, store.path(EXPORTS)))
            ),
            store,
        )
    if "marts" in stages:
        marts.refresh_marts(store.read(FACTS), as_of, store)
    monthly_stats = build_time_series(
        store.read(marts.BY_DATE), grains=["month"], by=marts.TYPES
    )
    return monthly_stats.select(PERIOD, *marts.TYPES, C.COUNT, C.TOTAL)
