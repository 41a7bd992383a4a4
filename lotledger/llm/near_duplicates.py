"""Near-deduplication with SetSketch: LSH banding, likelihood test, verification and clustering.

Identical texts are first collapsed into one *node*. Nodes that match on a band of registers share a
*bucket*, and overlapping buckets are grouped into *neighbourhoods*, which limits text replication
and avoids comparing a pair again for each band. Large neighbourhoods are split across tasks:

1. The neighbourhood is partitioned into tiles of bounded size. Each tile is linked independently,
   along with a copy of the most central text, which resolves a cluster of near-duplicates of any
   size in linear time.
2. Texts left outside the central text's component (*outliers*) are compared with every tile of the
   neighbourhood, two tiles per task.
3. If there are many outliers, as when short pages share long boilerplate, the neighbourhood is
   first repartitioned by prefix filtering: any two similar texts must share one of their rarest
   shingles.

A pair that shares a bucket is therefore skipped only if it is already in one component or cannot
meet the similarity threshold. Tasks return spanning forest edges, never all pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from lotledger.llm import arrays, corpus, setsketch
from lotledger.llm.linking import SimilarityConfig, link_similar_texts
from lotledger.llm.shingles import build_shingle_sets
from lotledger.operators.graphs import connected_components
from lotledger.operators.joins import null_safe_join, with_key_count
from lotledger.scratch import materialize, scratch_scope

TILE_SHINGLES = 500_000
# Fixed cost added to each text's shingle count, which also bounds the number of texts per tile.
_PER_TEXT_OVERHEAD = 500
# Above this many outlier tiles, replicating each text to all of them costs more than repartitioning.
_MAX_OUTER_TILES = 8
_BATCH_BYTES = 1 << 20


def sketch_documents(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Return each row's ``doc_id``, text ``digest``, ``n_shingles`` and sketch ``registers``."""

    def sketch_batch(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        offsets = np.arange(len(texts) + 1) * setsketch.NUM_REGISTERS
        registers = arrays.to_binary_array(
            setsketch.compute_sketches(shingle_sets).ravel(), offsets
        )
        return [pa.array(np.diff(shingle_sets.offsets)), registers]

    sketch_schema = "n_shingles long, registers binary"
    return arrays.map_column(
        corpus.with_text_digest(docs), "text", sketch_batch, sketch_schema, _BATCH_BYTES
    )


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and the row with that id is
    kept. A null, empty or blank text has no shingles and is never linked. Links depend only on the
    text, so rows that share an id can be in different components, and duplicate rows get identical
    results. A null id is used as the ``component_id`` only if the component has no other id.
    """
    clustered = null_safe_join(
        corpus.with_text_digest(docs),
        _cluster_texts(docs, likeness, tile_shingles),
        ["digest"],
    )
    component_id = when(col("n_shingles") > 0, col("first.doc_id")).otherwise(
        col("doc_id")
    )
    return clustered.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per ``find_near_duplicates`` component, with all its columns.

    Ties on the smallest id are broken by the text digest and then by the other columns.
    """
    representatives = _cluster_texts(docs, likeness, TILE_SHINGLES).filter(
        "digest = first.digest"
    )
    retained_keys = representatives.select(
        col("first").alias("key"), lit(True).alias("wins")
    )
    key = struct(corpus.document_id(), corpus.text_digest()).alias("key")
    tiebreaker = to_json(col("document").dropFields("text"))
    keyed_docs = docs.select(key, struct("*").alias("document"))
    unique_docs = keyed_docs.groupBy("key").agg(
        min_by("document", tiebreaker).alias("document")
    )
    has_no_words = ~corpus.text_or_empty("document.text").rlike(corpus.WORD_PATTERN)
    return (
        unique_docs.join(retained_keys, "key", "left")
        .filter(col("wins") | has_no_words)
        .select("document.*")
    )


def _cluster_texts(
    docs: DataFrame, likeness: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Map each text ``digest`` to ``n_shingles`` and its component's ``first`` id and digest."""
    with scratch_scope(docs.sparkSession) as persist_result:
        nodes = materialize(
            sketch_documents(docs, likeness.shingle_words)
            .groupBy("digest", "n_shingles", "registers")
            .agg(F.min("doc_id").alias("doc_id"))
            .withColumn("node", monotonically_increasing_id())
        )
        assignments = materialize(
            _assign_neighbourhoods(_lsh_band_buckets(nodes, likeness)).join(
                nodes, "node"
            )
        )
        texts = null_safe_join(
            corpus.with_text_digest(docs), assignments, ["digest", "doc_id"]
        )
        members = materialize(
            texts.dropDuplicates(["hood", "node"]).drop("digest", "doc_id")
        )
        labels = _find_connected_components(members, likeness, tile_shingles)

        linked_nodes = materialize(
            nodes.select("node", "doc_id", "digest").join(labels, "node")
        )
        doc_key = struct("doc_id", "digest")
        first_key = min_by(doc_key, struct(isnull("doc_id"), doc_key)).alias("first")
        representatives = null_safe_join(
            linked_nodes,
            linked_nodes.groupBy("component").agg(first_key),
            ["component"],
        )
        return persist_result(
            nodes.join(representatives.select("node", "first"), "node", "left").select(
                "digest", "n_shingles", coalesce("first", doc_key).alias("first")
            )
        )


def _lsh_band_buckets(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    band_bytes = likeness.band_rows * setsketch.DTYPE.itemsize
    band_hashes = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(likeness.bands)
    ]
    return nodes.filter("n_shingles > 0").select(
        "node", explode(array(*band_hashes)).alias("bucket")
    )


def _prefix_filter_buckets(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Bucket each text by its rarest shingles, taking one more than a similar text could lack."""

    def hash_shingles(batch: pa.Array) -> list[pa.Array]:
        shingle_sets = build_shingle_sets(batch, likeness.shingle_words)
        return [
            pa.ListArray.from_arrays(
                shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
            )
        ]

    texts = texts.select("node", "n_shingles", "text")
    hashed_texts = arrays.map_column(
        texts, "text", hash_shingles, "bucket array<long>", _BATCH_BYTES
    )
    shingles = hashed_texts.withColumn("bucket", explode("bucket")).hint("merge")
    shingle_counts = with_key_count(shingles, "bucket", "texts")
    rarity_rank = row_number().over(
        Window.partitionBy("node").orderBy("texts", "bucket")
    )
    in_prefix = expr(f"100 * (place - 1) <= {100 - likeness.percent} * n_shingles")
    return materialize(
        shingle_counts.withColumn("place", rarity_rank)
        .filter(in_prefix)
        .select("node", "bucket")
    )


def _assign_neighbourhoods(buckets: DataFrame) -> DataFrame:
    """Return one row per ``hood`` and ``node``, with its summed bucket sizes there as ``pull``.

    Each bucket is assigned as a whole to the neighbourhood of the largest bucket that contains any
    of its nodes.
    """
    # Spark's size estimates ignore explode, so force a merge join to avoid broadcasting the buckets.
    shared_buckets = materialize(
        with_key_count(buckets.hint("merge"), "bucket", "size", at_least=2)
    )
    # Pack the log-scaled size into the top byte, above the bucket hash. A collision only merges the
    # work of two neighbourhoods.
    hood_id = shiftleft(floor(2 * log2("size")), 56) + shiftrightunsigned("bucket", 8)
    node_hoods = shared_buckets.groupBy("node").agg(F.max(hood_id).alias("hood"))
    bucket_hoods = (
        shared_buckets.join(node_hoods, "node")
        .groupBy("bucket")
        .agg(F.max("hood").alias("hood"))
    )
    assignments = null_safe_join(shared_buckets, bucket_hoods, ["bucket"])
    return assignments.groupBy("hood", "node").agg(F.sum("size").alias("pull"))


def _find_connected_components(
    members: DataFrame, likeness: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return a ``component`` label for each ``node`` that has at least one edge."""
    # Cap a text at half a tile: any two may need comparing, so more tiles would not help the longest.
    tile_fraction = least(
        (col("n_shingles") + _PER_TEXT_OVERHEAD) / tile_shingles, lit(0.5)
    )
    tiled_hoods = materialize(
        members.groupBy("hood")
        .agg(
            ceil(F.sum(tile_fraction)).alias("tiles"),
            max_by("node", "pull").alias("centre"),
        )
        .filter("tiles > 1")
    )
    labels = materialize(
        connected_components(
            _links(_assign_single_tiles(members, tiled_hoods), likeness)
        )
    )
    if tiled_hoods.isEmpty():
        return labels
    tiled_members = null_safe_join(members, tiled_hoods, ["hood"], "semi").join(
        labels, "node", "left"
    )
    tiled_members = materialize(
        tiled_members.withColumn("component", coalesce("component", "node"))
    )
    tile_pairs = _build_tile_pairs(
        *_retile_large_neighbourhoods(tiled_members, tile_fraction, likeness)
    )
    merges = materialize(connected_components(_links(tile_pairs, likeness)))
    labels_with_merges = null_safe_join(
        labels, merges.toDF("component", "merged"), ["component"], "left"
    )
    updated_labels = labels_with_merges.select(
        "node", coalesce("merged", "component").alias("component")
    )
    return updated_labels.unionByName(merges.join(labels, "node", "anti"))


def _assign_single_tiles(members: DataFrame, tiled_hoods: DataFrame) -> DataFrame:
    """Assign each member to one tile of its neighbourhood and replicate the central node to all."""
    num_tiles = coalesce("tiles", lit(1))
    assigned_tile = array(_tile_index(num_tiles))
    cells = when(
        col("node") == col("centre"), sequence(lit(0), num_tiles - 1)
    ).otherwise(assigned_tile)
    return (
        null_safe_join(members, tiled_hoods, ["hood"], "left")
        .withColumn("cell", explode(cells))
        .withColumns({"component": col("node"), "left": lit(True), "right": lit(True)})
    )


def _retile_large_neighbourhoods(
    members: DataFrame, tile_fraction: Column, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Repartition neighbourhoods with too many outliers; return the members and tile counts."""
    tile_counts = _plan_tile_counts(members, tile_fraction)
    oversized_hoods = tile_counts.filter(col("outer") > _MAX_OUTER_TILES).select("hood")
    if oversized_hoods.isEmpty():
        return members, tile_counts
    texts = null_safe_join(members, oversized_hoods, ["hood"], "semi").drop(
        "hood", "pull"
    )
    texts = materialize(texts.dropDuplicates(["node"]))
    reassigned = _assign_neighbourhoods(_prefix_filter_buckets(texts, likeness)).join(
        texts, "node"
    )
    members = materialize(
        null_safe_join(members, oversized_hoods, ["hood"], "anti").unionByName(
            reassigned
        )
    )
    return members, _plan_tile_counts(members, tile_fraction)


def _plan_tile_counts(members: DataFrame, tile_fraction: Column) -> DataFrame:
    """Return the tile counts for each ``hood`` that has multiple components.

    ``main`` is the largest component, ``inner`` is its tile count, and ``outer`` is the tile count
    for the remaining components (the outliers).
    """
    component_sizes = members.groupBy("hood", "component").agg(
        F.sum(tile_fraction).alias("tiles")
    )
    tile_counts = component_sizes.groupBy("hood").agg(
        max_by("component", "tiles").alias("main"),
        ceil(F.max("tiles")).alias("inner"),
        ceil(F.sum("tiles") - F.max("tiles")).alias("outer"),
    )
    return materialize(tile_counts.filter(col("outer") > 0))


def _build_tile_pairs(members: DataFrame, tile_counts: DataFrame) -> DataFrame:
    """Build cells that pair each outlier tile with itself and with every other tile."""
    is_outlier = col("component") != col("main")
    outer = col("outer")
    inner = col("inner")
    tile, partner = col("tile"), col("partner")
    num_partners = when(is_outlier, outer + inner).otherwise(outer)
    return (
        null_safe_join(members, tile_counts, ["hood"])
        .withColumn(
            "tile",
            when(is_outlier, _tile_index(outer)).otherwise(outer + _tile_index(inner)),
        )
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumn(
            "cell", least(tile, partner) * (outer + inner) + greatest(tile, partner)
        )
        .withColumns({"left": tile <= partner, "right": tile >= partner})
    )


def _tile_index(num_tiles: Column) -> Column:
    return pmod(xxhash64("node"), num_tiles)


def _links(cells: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    required_columns = (
        "component",
        "left",
        "right",
        "pull",
        "n_shingles",
        "registers",
        "text",
    )
    grouped = cells.select("hood", "cell", *required_columns).groupBy("hood", "cell")
    return materialize(
        grouped.applyInArrow(
            lambda cell: link_similar_texts(cell, likeness),
            "component long, joins long",
        )
    )
