"""Graph algorithms as iterative joins. Intermediate results are checkpointed to truncate lineage.

Some take *memberships*: distinct (``group``, ``node``) rows, where all nodes in a group are
neighbours. These algorithms join through the groups and never enumerate the node pairs.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from lotledger.functions.aggregates import row_count
from lotledger.operators.joins import null_safe_join, union_all, with_key_count
from lotledger.scratch import ScratchTable, materialize, new_scratch_path, scratch_scope

GROUP = "group"
NODE = "node"

_CHECKPOINT_INTERVAL = 5
_POINTER_JUMPS_PER_STEP = 4
# Modularity has converged once this many consecutive sweeps fail to improve it by _MIN_GAIN.
_MAX_SWEEPS_WITHOUT_GAIN = 2
_MIN_GAIN = 1e-7


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``'s representative node.

    In each step, every node points to the highest-priority node among itself and its neighbours,
    and is merged into the node reached by a few pointer jumps. Random priorities shrink any graph
    by a constant factor, so even a long chain takes O(log n) steps (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    directed_edges = edge_list.toDF(NODE, "neighbour")
    edges = ScratchTable(
        _drop_self_loops_and_duplicates(
            directed_edges.union(directed_edges.select("neighbour", NODE))
        )
    )
    merge_maps = []
    while not edges.rows.isEmpty():
        step = len(merge_maps)
        parent = least(
            _node_priority(NODE, step), F.min(_node_priority("neighbour", step))
        )
        pointers = ScratchTable(
            edges.rows.groupBy(NODE).agg(parent[NODE].alias("component"))
        )
        merge_maps.append(
            materialize(
                reduce(
                    _follow_label_pointers, [pointers.rows] * _POINTER_JUMPS_PER_STEP
                )
            )
        )
        pointers.free()
        edges.replace(
            _drop_self_loops_and_duplicates(
                _relabel_and_reverse_edges(
                    _relabel_and_reverse_edges(edges.rows, merge_maps[-1]),
                    merge_maps[-1],
                )
            )
        )
    labels = merge_maps.pop() if merge_maps else edges.rows.toDF(NODE, "component")
    for merge_map in reversed(merge_maps):
        labels = _follow_label_pointers(merge_map, labels)
    return labels


def shortest_path_lengths(memberships: DataFrame, start: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` from the start nodes to each reachable ``node``.

    Uses breadth-first search. Every few hops, completed layers are flushed to the result and their
    groups are pruned from the search table. Later hops therefore read less data, and query plans
    and scratch space do not grow with the number of hops.
    """
    spark = memberships.sparkSession
    unvisited = ScratchTable(
        with_key_count(memberships, GROUP, "size", at_least=2).drop("size")
    )
    layers = [ScratchTable(start.select(NODE, lit(0).cast("long").alias("hops")))]
    result_path = new_scratch_path(spark)
    schema = layers[0].rows.schema

    def get_adjacent_groups(source_layers: list[ScratchTable]) -> DataFrame:
        return (
            null_safe_join(
                unvisited.rows, _union_table_rows(source_layers), [NODE], "semi"
            )
            .select(GROUP)
            .distinct()
        )

    def flush_layers(completed_layers: list[ScratchTable]) -> None:
        _union_table_rows(completed_layers).hint("rebalance").write.parquet(
            result_path, mode="append"
        )
        for layer in completed_layers:
            layer.free()

    hops = 0
    while not layers[-1].rows.isEmpty():
        if len(layers) > _CHECKPOINT_INTERVAL:
            unvisited.replace(
                null_safe_join(
                    unvisited.rows, get_adjacent_groups(layers[:-1]), [GROUP], "anti"
                )
            )
            flush_layers(layers[:-1])
            del layers[:-1]
        hops += 1
        neighbours = null_safe_join(
            unvisited.rows, get_adjacent_groups(layers[-1:]), [GROUP], "semi"
        ).select(NODE)
        # The graph is undirected, so any visited neighbour is in the last two layers.
        frontier = null_safe_join(
            neighbours.distinct(), _union_table_rows(layers[-2:]), [NODE], "anti"
        )
        layers.append(ScratchTable(frontier.withColumn("hops", lit(hops).cast("long"))))
    flush_layers(layers)
    unvisited.free()
    return spark.read.schema(schema).parquet(result_path)


def page_rank(
    nodes: DataFrame, transitions: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return each ``node``'s PageRank ``score`` after exactly ``iterations`` synchronous updates.

    Each row of ``transitions`` passes a ``share`` of the score of ``node`` to ``target``. Every
    node must appear as a target, and its outgoing shares must sum to 1.
    """
    num_nodes = max(nodes.count(), 1)
    incoming_score = F.sum(col("score") * col("share"))
    updated_score = ((1 - damping) / num_nodes + damping * incoming_score).alias(
        "score"
    )
    checkpoint = ScratchTable(nodes.select(NODE, lit(1 / num_nodes).alias("score")))
    scores = checkpoint.rows
    for step in range(1, iterations + 1):
        contributions = null_safe_join(transitions, scores, [NODE])
        scores = contributions.groupBy(col("target").alias(NODE)).agg(updated_score)
        if step % _CHECKPOINT_INTERVAL == 0:
            scores = checkpoint.replace(scores)
    return scores


def detect_communities(memberships: DataFrame) -> DataFrame:
    """Assign a ``community`` to each ``node`` that shares a group, using label propagation.

    ``links`` counts the node's edges to shared groups, and ``inner`` those within its community.

    Groups and nodes alternately adopt the most common label among their neighbours, counting only
    edges beyond those expected by chance for a community of that size. This stops a single hub from
    absorbing the graph (Barber, "Modularity and community detection in bipartite networks", 2007).
    Sweeps continue until modularity converges, and the best labels are returned.
    """
    with scratch_scope(memberships.sparkSession) as keep_result:
        shared_memberships = materialize(
            with_key_count(memberships, GROUP, "group_links", at_least=2)
        )
        edges = materialize(with_key_count(shared_memberships, NODE, "node_links"))
        total = max(edges.count(), 1)
        labels = edges.selectExpr(
            NODE, f"{NODE} AS community", "node_links AS links"
        ).distinct()
        # sweeps[0] is the best sweep so far, followed by those that did not improve on it.
        sweeps, best_modularity = [], -math.inf
        while len(sweeps) <= _MAX_SWEEPS_WITHOUT_GAIN:
            group_labels = ScratchTable(
                _propagate_labels(edges, labels, NODE, GROUP, total)
            )
            sweeps.append(
                ScratchTable(
                    _propagate_labels(edges, group_labels.rows, GROUP, NODE, total)
                )
            )
            labels = sweeps[-1].rows
            modularity = _modularity(labels, group_labels.rows, total)
            group_labels.free()
            if modularity > best_modularity + _MIN_GAIN:
                best_modularity = modularity
                while len(sweeps) > 1:
                    sweeps.pop(0).free()
        return keep_result(sweeps[0].rows.select(NODE, "community", "links", "inner"))


def _modularity(node_labels: DataFrame, group_labels: DataFrame, total: int) -> float:
    """Return the fraction of edges within communities minus the fraction expected by chance."""
    degrees = node_labels.select("community", "inner", "links").unionByName(
        group_labels.select("community", col("links").alias("group_links")),
        allowMissingColumns=True,
    )
    surplus = F.sum("inner") - F.sum("links") * (F.sum("group_links") / total)
    per_community = degrees.groupBy("community").agg(surplus.alias("surplus"))
    return (per_community.agg(F.sum("surplus")).first()[0] or 0) / total


def _propagate_labels(
    edges: DataFrame, labels: DataFrame, src_col: str, dst_col: str, total: int
) -> DataFrame:
    volumes = labels.groupBy("community").agg(F.sum("links").alias("volume"))
    candidate_labels = null_safe_join(
        labels.select(src_col, "community"), volumes, ["community"]
    )
    # Round gains to whole edges and break ties towards the larger community. Fractional gains
    # would always favour the smallest community, so labels would never propagate.
    gain = F.round(col("votes") - col("links") * (col("volume") / total))
    best_candidate = F.max(struct(gain, "volume", "community", "votes"))
    return (
        null_safe_join(edges, candidate_labels, [src_col])
        .groupBy(dst_col, col(f"{dst_col}_links").alias("links"), "community", "volume")
        .agg(row_count("votes"))
        .groupBy(dst_col, "links")
        .agg(
            best_candidate["community"].alias("community"),
            best_candidate["votes"].alias("inner"),
        )
    )


def _node_priority(column: str, step: int) -> Column:
    """Return a sort key: node order in step 0, which contracts stars at once, then random order."""
    order = xxhash64(lit(step), column) if step else lit(0)
    return struct(order.alias("order"), col(column).alias(NODE))


def _follow_label_pointers(labels: DataFrame, onward: DataFrame) -> DataFrame:
    """Replace each label with the label it maps to in ``onward``, if any."""
    joined = null_safe_join(
        labels, onward.toDF("component", "onward"), ["component"], "left"
    )
    return joined.select(NODE, coalesce("onward", "component").alias("component"))


def _relabel_and_reverse_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Replace each edge's source with the node it was merged into, then reverse the edge."""
    return (
        null_safe_join(edges, merge_map, [NODE])
        .select("neighbour", "component")
        .toDF(NODE, "neighbour")
    )


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter(col(NODE) != col("neighbour")).distinct()


def _union_table_rows(tables: list[ScratchTable]) -> DataFrame:
    return union_all(table.rows for table in tables)
