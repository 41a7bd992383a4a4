"""Order-dependent operations on rows, such as lines read from many files.

A window partitioned by file or key would send a huge file or a hot key to a single task. Instead,
files are split into blocks of bounded size. Windows run within a block, and state from earlier
blocks is passed in as an aggregate.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from lotledger.functions.aggregates import row_count
from lotledger.operators.joins import null_safe_join, with_key_count
from lotledger.operators.running import (
    before,
    running_totals,
    running_totals_in_blocks,
    cumulative_window,
)
from lotledger.parallel import num_partitions_for_rows
from lotledger.scratch import repartition_via_buckets

BLOCK = "_block"
BLOCK_ROWS = 65_536
# Up to this many full blocks, a shuffle is cheaper than a job that materializes the rows.
_SMALL_BLOCK_COUNT = 4


@dataclass(frozen=True)
class RowOrder:
    """A table's row ordering: by ``source``, then by a ``position`` unique within that source.

    Create an instance with ``measure`` and repartition the DataFrame with ``spread`` before calling
    the other methods, which all reuse that partitioning.
    """

    source: str
    position: str
    block_rows: int
    partitions: int
    has_long_sources: bool
    has_many_blocks: bool
    stores_rows: bool = False

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        source: str,
        position: str,
        block_rows: int = BLOCK_ROWS,
        wide: bool = False,
    ) -> "RowOrder":
        """Profile the source and position columns so that query plans can skip unneeded steps.

        Set ``wide`` if full rows of text will be repartitioned. Unless the table is small,
        ``spread`` then writes them to buckets in scratch space instead of shuffling them.
        """
        block_id = _block_id(position, block_rows)
        num_rows, has_long_sources, num_blocks = df.agg(
            count("*"),
            bool_or(block_id != 0),
            approx_count_distinct(xxhash64(source, block_id)),
        ).first()
        num_partitions = num_partitions_for_rows(df.sparkSession, num_rows)
        has_many_blocks = num_blocks > block_rows
        stores_rows = wide and num_rows > _SMALL_BLOCK_COUNT * block_rows
        return cls(
            source,
            position,
            block_rows,
            num_partitions,
            bool(has_long_sources),
            has_many_blocks,
            stores_rows,
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Add the block id and repartition so that each block's rows are co-located."""
        blocked_df = df.withColumn(BLOCK, _block_id(self.position, self.block_rows))
        if self.stores_rows:
            return repartition_via_buckets(
                blocked_df, self.partitions, self._block_keys()
            )
        return self._by_block(blocked_df)

    def flag(self, df: DataFrame, positions_df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column marking rows whose source and position appear in ``positions_df``."""
        row_keys = [self.source, BLOCK, self.position]
        lookup_df = positions_df.withColumn(
            BLOCK, _block_id(self.position, self.block_rows)
        ).select(*row_keys)
        lookup_df = self._by_block(lookup_df).withColumn("_listed", lit(True))
        # Use a union instead of a join to avoid reshuffling the main table.
        return (
            df.unionByName(lookup_df, allowMissingColumns=True)
            .withColumn(name, count("_listed").over(Window.partitionBy(*row_keys)) > 0)
            .filter(isnull("_listed"))
            .drop("_listed")
        )

    def number_groups(self, df: DataFrame, marker: str, name: str) -> DataFrame:
        """Number each source's groups. A non-null ``marker`` starts a group; leading rows get 0."""
        is_group_start = isnotnull(marker).cast("long")
        if not self.has_long_sources:
            return df.withColumn(name, F.sum(is_group_start).over(self._block_so_far()))
        return running_totals_in_blocks(
            df,
            {name: is_group_start},
            by=[self.source],
            block=BLOCK,
            order=[self.position],
        )

    def forward_fill(
        self, df: DataFrame, columns: Sequence[str], marker: str
    ) -> DataFrame:
        """Forward-fill nulls in ``columns`` within each group started by a non-null ``marker``."""
        # A value is valid if it was last seen at or after the latest marker. This lets one pass
        # over a block fill all its groups, without an extra sort by group.
        last_seen_cols = {
            _last_seen_column_name(name): expr(
                f"if(`{name}` IS NULL, NULL, `{self.position}`)"
            )
            for name in (marker, *columns)
        }
        tracked_df = df.withColumns(last_seen_cols)
        filled_df = _forward_fill_with_reset(
            tracked_df, columns, marker, self._block_so_far()
        )
        if self.has_long_sources:
            carryover_df = self._carried_in(
                tracked_df, columns, marker, list(last_seen_cols)
            )
            filled_df = (
                filled_df.join(carryover_df, [self.source, BLOCK], "left")
                .withColumn(
                    "_carried",
                    when(isnull(_last_seen_column_name(marker)), col("_carried")),
                )
                .withColumns(
                    {name: coalesce(name, f"_carried.{name}") for name in columns}
                )
            )
        return filled_df.drop(*last_seen_cols, "_carried")

    def number_within(self, df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
        """Assign row numbers from 1 per ``key``, across sources. Nulls compare as equal."""
        partition_cols = list(dict.fromkeys([self.source, BLOCK, *key]))
        counts_df = df.withColumn(name, lit(1).cast("long"))
        if self.has_long_sources or self.source not in key:
            # Add each key's count from earlier blocks as an offset row, whose null position sorts
            # first. Use a union instead of a join to avoid reshuffling the main table.
            offsets_df = self._earlier_rows(df, key, partition_cols).withColumnRenamed(
                "_earlier", name
            )
            counts_df = counts_df.unionByName(
                self._by_block(offsets_df), allowMissingColumns=True
            )
        # The hash leaves the window partitions unchanged. Sorting on it first avoids most string comparisons.
        window = cumulative_window(
            [xxhash64(*partition_cols), *partition_cols], [self.position]
        )
        return counts_df.withColumn(name, F.sum(name).over(window)).filter(
            isnotnull(self.position)
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.partitions, *self._block_keys())

    def _block_keys(self) -> list[str]:
        # If every source fits in one block, partition by source alone so per-source sums can reuse it.
        return [self.source, BLOCK] if self.has_long_sources else [self.source]

    def _block_so_far(self) -> WindowSpec:
        return cumulative_window([self.source, BLOCK], [self.position])

    def _carried_in(
        self,
        tracked_df: DataFrame,
        columns: Sequence[str],
        marker: str,
        last_seen_cols: list[str],
    ) -> DataFrame:
        """Return the forward-fill values carried into each block of a multi-block source."""
        multi_block_sources = (
            tracked_df.filter(col(BLOCK) != 0).select(self.source).distinct()
        )
        block_end_values = (
            null_safe_join(tracked_df, multi_block_sources, [self.source], "semi")
            .groupBy(self.source, BLOCK)
            .agg(
                *(
                    max_by(name, _last_seen_column_name(name)).alias(name)
                    for name in columns
                ),
                *(F.max(name).alias(name) for name in last_seen_cols),
            )
        )
        block_start_values = _forward_fill_with_reset(
            block_end_values, columns, marker, before([self.source], [BLOCK])
        )
        return block_start_values.select(
            self.source, BLOCK, struct(*columns).alias("_carried")
        )

    def _earlier_rows(
        self, df: DataFrame, key: Sequence[str], partition_cols: list[str]
    ) -> DataFrame:
        """For each block and key, return the key's row count in earlier blocks, if nonzero."""
        counts_df = df.groupBy(*partition_cols).agg(row_count("_rows"))
        order = [self.source, BLOCK]
        if self.has_many_blocks:
            # Most keys occur in only one block. Counting key hashes filters those out before sorting.
            multi_block_keys = with_key_count(
                counts_df.withColumn("_key", xxhash64(*key)), "_key", "_blocks", 2
            )
            counts_df = running_totals(
                multi_block_keys, {"_so_far": col("_rows")}, by=key, order=order
            )
        else:
            if self.stores_rows:
                counts_df = repartition_via_buckets(counts_df, self.partitions, key)
            window = cumulative_window([xxhash64(*key), *key], order)
            counts_df = counts_df.withColumn("_so_far", F.sum("_rows").over(window))
        return counts_df.selectExpr(
            *partition_cols, "_so_far - _rows AS _earlier"
        ).filter("_earlier > 0")


def _block_id(position: str, block_rows: int) -> Column:
    return expr(f"`{position}` div {block_rows}")


def _last_seen_column_name(name: str) -> str:
    return f"_{name}_seen_at"


def _forward_fill_with_reset(
    tracked_df: DataFrame, columns: Sequence[str], marker: str, window: WindowSpec
) -> DataFrame:
    """Forward-fill each column over the window, resetting at every non-null ``marker``."""
    last_values = {name: last(name, ignorenulls=True).over(window) for name in columns}
    last_positions = {
        name: F.max(name).over(window)
        for name in map(_last_seen_column_name, (marker, *columns))
    }
    valid_values = {
        name: expr(
            f"if(`{_last_seen_column_name(name)}` < `{_last_seen_column_name(marker)}`, NULL, `{name}`)"
        )
        for name in columns
    }
    return tracked_df.withColumns(last_values | last_positions).withColumns(
        valid_values
    )
