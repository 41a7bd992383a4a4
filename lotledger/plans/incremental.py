"""Update marts incrementally from reloaded files, without reprocessing the full history."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, negative

from lotledger import columns as C
from lotledger.functions.aggregates import sum_columns
from lotledger.operators.joins import union_all
from lotledger.plans import marts
from lotledger.plans.raw_store import MONTH, get_latest_reloads, with_partition_columns
from lotledger.plans.refine import build_unnumbered_lots
from lotledger.schema import RAW_ROWS
from lotledger.scratch import materialize, scratch_scope
from lotledger.sources.store import Replacement, Store, Table


@dataclass(frozen=True)
class IncrementalMart:
    """Spend aggregated by ``keys``, stored alongside each file's contribution to the totals.

    A new version of a file adds its contribution and retracts the stored one. Both tables are
    updated atomically, so reapplying the same file is idempotent.
    """

    totals: Table
    keys: tuple[str, ...]

    @property
    def shares(self) -> Table:
        """Table of per-file contributions to each mart row. A reload touches only its months' shards."""
        return Table(f"{self.totals.name}_by_file", shard_by=MONTH)

    @property
    def reloads(self) -> Table:
        """Table of the reload ID applied to each reloaded file, including files with no lots."""
        return Table(f"{self.totals.name}_reloads", shard_by=MONTH)

    def load(self, store: Store, raw: DataFrame) -> DataFrame:
        """Fully rebuild the mart from raw rows and return the stored result."""
        contributions = materialize(self._shares_of(raw))
        reloads_template = contributions.select(
            C.FILENAME, MONTH, lit(0).cast("long").alias(C.RELOAD_ID)
        )
        tables = {
            self.shares: contributions,
            self.totals: self._summed(contributions),
            self.reloads: reloads_template.limit(0),
        }
        return store.write_all(tables)[self.totals]

    def merge_reloads(self, store: Store, reloads: DataFrame) -> DataFrame:
        """Upsert each file's latest reload over any older version, and return the mart."""
        store.recover()
        file_key = [C.FILENAME, MONTH]
        read_stored = partial(store.matching, self.reloads)
        with scratch_scope(store.spark):
            latest_reloads, rows = get_latest_reloads(
                with_partition_columns(reloads), file_key, read_stored
            )
            reloads_update = Replacement(
                self.reloads, latest_reloads.select(*file_key), latest_reloads
            )
            store.replace(
                *self.replacements(store, latest_reloads, rows.select(*RAW_ROWS.names)),
                reloads_update,
            )
        return store.read(self.totals)

    def replacements(
        self, store: Store, files: DataFrame, raw: DataFrame
    ) -> list[Replacement]:
        """Build the updates that replace the contributions of ``files`` with those from ``raw``."""
        files = with_partition_columns(files).select(C.FILENAME, MONTH)
        contributions = materialize(self._shares_of(raw))
        totals = self._summed(contributions)
        affected_keys = totals.select(*self.keys)
        if store.has(self.shares):
            negated = {name: negative(name) for name in (C.TOTAL, C.COUNT)}
            retractions = store.matching(self.shares, files).withColumns(negated)
            delta = materialize(self._summed(contributions, retractions))
            affected_keys = delta.select(*self.keys)
            merged = self._summed(store.matching(self.totals, affected_keys), delta)
            totals = merged.filter(col(C.COUNT) > 0)
        return [
            Replacement(self.shares, files, contributions),
            Replacement(self.totals, affected_keys, totals),
        ]

    def _shares_of(self, raw: DataFrame) -> DataFrame:
        contributions = marts.aggregate_spend(
            marts.with_year(build_unnumbered_lots(raw)), C.FILENAME, *self.keys
        )
        return with_partition_columns(contributions).select(
            *contributions.columns, MONTH
        )

    def _summed(self, *dfs: DataFrame) -> DataFrame:
        return union_all(dfs).groupBy(*self.keys).agg(*sum_columns(C.TOTAL, C.COUNT))


COMPANY_YEARS = IncrementalMart(
    Table("live_company_years", shard_by=C.TAX_ID), (C.YEAR, C.TAX_ID)
)
YEAR_DIMS = IncrementalMart(
    Table("live_dims_per_year", shard_by=C.YEAR), (C.YEAR, *marts.TYPES)
)
