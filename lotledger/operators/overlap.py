"""Find node pairs that co-occur in multiple groups, without enumerating every group's pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lotledger.functions.aggregates import row_count
from lotledger.operators.graphs import GROUP, NODE
from lotledger.operators.joins import null_safe_join, with_key_count
from lotledger.scratch import materialize

TILE_ROWS = 1000


def find_co_occurring_pairs(
    memberships: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the pairs ``node_a`` < ``node_b`` that have at least two ``shared`` groups.

    ``groups_a`` and ``groups_b`` are each node's total group count. The result is exact. The smaller
    of two shared groups cannot be either node's largest, so candidate generation can skip each
    node's largest group (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). A huge group that
    is the largest for all its members is therefore only probed for candidates found elsewhere.
    """
    memberships = materialize(memberships)
    multi_group_members = materialize(
        with_key_count(memberships, NODE, "groups", at_least=2)
    )
    members_with_size = materialize(
        with_key_count(multi_group_members, GROUP, "size", at_least=2)
    )
    largest_groups = members_with_size.groupBy(NODE).agg(
        F.max(struct("size", GROUP)).alias("largest")
    )
    prefix_members = null_safe_join(members_with_size, largest_groups, [NODE]).filter(
        col(GROUP) != col(f"largest.{GROUP}")
    )
    # A pair may share one more group: the smaller of its two largest, if the other node is a member.
    candidates = (
        tiled_self_join(prefix_members, tile_rows)
        .groupBy(
            *(
                col(f"{side}.{name}").alias(f"{name}_{side}")
                for name in (NODE, "groups")
                for side in "ab"
            ),
            least("a.largest", "b.largest")[GROUP].alias(GROUP),
            expr(f"if(a.largest < b.largest, b.{NODE}, a.{NODE})").alias(NODE),
        )
        .agg(row_count("shared"))
    )
    return (
        candidates.join(
            members_with_size.select(GROUP, NODE, "size"), [GROUP, NODE], "left"
        )
        .withColumn("shared", col("shared") + isnotnull("size").cast("long"))
        .filter("shared >= 2")
        .select("node_a", "node_b", "shared", "groups_a", "groups_b")
    )


def tiled_self_join(members: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Self-join members on ``group`` as ``a`` and ``b``, keeping pairs with ``a.node < b.node``.

    A group whose ``size`` exceeds ``tile_rows`` is split into tiles that separate tasks can join.
    """
    num_tiles = ceil(col("size") / tile_rows)
    tile_id = pmod(xxhash64(NODE), num_tiles)
    all_tile_ids = explode(sequence(lit(0), num_tiles - 1))
    left = (
        members.withColumn("_row", tile_id)
        .withColumn("_column", all_tile_ids)
        .alias("a")
    )
    right = (
        members.withColumn("_column", tile_id)
        .withColumn("_row", all_tile_ids)
        .alias("b")
    )
    return left.join(right, [GROUP, "_row", "_column"]).filter(f"a.{NODE} < b.{NODE}")
