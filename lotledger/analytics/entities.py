"""Entity resolution for company tax ids. No reference registry is available to look them up."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    struct,
    when,
)

from lotledger import columns as C
from lotledger.functions.aggregates import max_by_weight, row_count, sum_columns
from lotledger.functions.numbers import or_zero
from lotledger.functions.text import bare_tax_id
from lotledger.operators.graphs import GROUP, NODE, connected_components
from lotledger.operators.joins import null_safe_join, union_all, with_key_count
from lotledger.operators.overlap import tiled_self_join
from lotledger.operators.similarity import find_similar_text_pairs
from lotledger.plans import marts
from lotledger.scratch import materialize

# Awardee names that do not identify a specific company.
PLACEHOLDER_NAMES = ("", "VARIOS")


def has_valid_tax_id() -> Column:
    """Return a predicate for tax ids that are not null, empty or all zeros."""
    return col(C.TAX_ID).rlike("[^0]")


def split_tax_ids(lots: DataFrame) -> DataFrame:
    """Map tax ids that differ only in case and separators to the variant with the most lots."""
    variants = (
        marts.aggregate_spend(lots.filter(isnotnull(C.TAX_ID)), C.TAX_ID)
        .withColumn("bare_id", bare_tax_id(col(C.TAX_ID)))
        .withColumnRenamed(C.COUNT, "lots")
    )
    canonical_ids = variants.groupBy("bare_id").agg(
        count_if(col("bare_id") != "").alias("spellings"),
        max_by_weight(C.TAX_ID, "lots").alias("main_id"),
        F.sum(C.TOTAL).alias("merged_total"),
    )
    return null_safe_join(
        variants, canonical_ids.filter("spellings > 1"), ["bare_id"]
    ).select(C.TAX_ID, "bare_id", "main_id", "lots", C.TOTAL, "merged_total")


def fill_missing_tax_ids(lots: DataFrame) -> DataFrame:
    """For each lot missing a tax id, propose the most frequent id for its exact awardee name."""
    proposed_ids = (
        lots.filter((col(C.TAX_ID) != "") & (col(C.AWARDEE) != ""))
        .groupBy(C.AWARDEE, C.TAX_ID)
        .agg(row_count("lots"))
        .groupBy(C.AWARDEE)
        .agg(
            row_count("candidates"),
            max_by_weight(C.TAX_ID, "lots").alias("proposed_id"),
            F.max("lots").alias("supporting_lots"),
        )
    )
    lots_without_id = lots.filter(isnull(C.TAX_ID) | (col(C.TAX_ID) == ""))
    joined = null_safe_join(
        lots_without_id.select(*C.LOT_KEY, C.AWARDEE), proposed_ids, [C.AWARDEE], "left"
    )
    return joined.withColumns(
        {name: or_zero(name) for name in ("candidates", "supporting_lots")}
    )


def find_similar_company_names(lots: DataFrame, min_length: int = 10) -> DataFrame:
    """Find all pairs of tax ids whose most common names are within an edit distance of two."""
    directory = marts.all_companies(lots.filter(isnotnull(C.TAX_ID)))
    long_names = directory.filter(length(C.AWARDEE) >= min_length)
    company_names = materialize(
        long_names.select(C.AWARDEE, C.TAX_ID).toDF(GROUP, NODE)
    )
    company = struct(NODE, GROUP)

    # Pair ids with identical names directly, since fuzzy matching runs on distinct names only.
    duplicate_names = with_key_count(
        company_names, GROUP, "size", at_least=2
    ).withColumn("company", company)
    exact_matches = tiled_self_join(duplicate_names).selectExpr(
        "a.company AS a", "b.company AS b", "0L AS edits"
    )
    fuzzy_matches = find_similar_text_pairs(company_names.select(GROUP).distinct())
    for side in "ab":
        name_lookup = company_names.select(
            col(GROUP).alias(f"text_{side}"), company.alias(side)
        )
        fuzzy_matches = null_safe_join(fuzzy_matches, name_lookup, [f"text_{side}"])

    first = least("a", "b")
    second = greatest("a", "b")
    return exact_matches.unionByName(fuzzy_matches.select("a", "b", "edits")).select(
        first[NODE].alias("nif_a"),
        second[NODE].alias("nif_b"),
        first[GROUP].alias("name_a"),
        second[GROUP].alias("name_b"),
        col("edits").alias("edit_distance"),
    )


def company_entity_groups(lots: DataFrame) -> DataFrame:
    """Group tax ids into connected components by shared name and add each group's totals."""
    name_variants = materialize(
        marts.spend_by_company_name(lots.filter(has_valid_tax_id()))
    )
    components = connected_components(
        _build_edges_by_key(name_variants, _non_placeholder_name())
    )
    companies = name_variants.groupBy(C.TAX_ID).agg(*sum_columns(C.COUNT, C.TOTAL))
    return add_group_totals(companies, components, "group").drop(C.COUNT, C.TOTAL)


def company_master(lots: DataFrame) -> DataFrame:
    """Build a lookup table that maps each stored tax id to a canonical id and name.

    Ids belong to one company if they are transitively linked by a shared name or normalized id
    (letters and digits only). The canonical id and name are each the value with the most lots.
    """
    name_variants = materialize(
        marts.spend_by_company_name(lots.filter(has_valid_tax_id()))
    )
    normalized_id = bare_tax_id(col(C.TAX_ID))
    match_keys = (
        _non_placeholder_name(),
        when(normalized_id.rlike("[^0]"), normalized_id),
    )
    components = connected_components(
        union_all(_build_edges_by_key(name_variants, key) for key in match_keys)
    )
    labeled = null_safe_join(
        name_variants, components.toDF(C.TAX_ID, "label"), [C.TAX_ID], "left"
    )
    members = materialize(labeled.withColumn("label", coalesce("label", C.TAX_ID)))

    master = members.groupBy(C.TAX_ID, "label").agg(
        F.sum(C.COUNT).alias("lots"), *sum_columns(C.TOTAL)
    )
    for column, alias in ((C.TAX_ID, "master_id"), (C.AWARDEE, "master_name")):
        lot_counts = members.groupBy("label", column).agg(*sum_columns(C.COUNT))
        canonical_values = lot_counts.groupBy("label").agg(
            max_by_weight(column, C.COUNT).alias(alias)
        )
        master = null_safe_join(master, canonical_values, ["label"])
    return master.drop("label")


def add_group_totals(companies: DataFrame, labels: DataFrame, prefix: str) -> DataFrame:
    """Add the smallest tax id, size, lot count and total of each company's group to its row.

    ``labels`` maps tax ids to group labels, each of which must be the id of a labeled company.
    Unlabeled companies form singleton groups. The new column names start with ``prefix``.
    """
    labeled = companies.join(labels.toDF(C.TAX_ID, "label"), C.TAX_ID, "left")
    members = materialize(labeled.withColumn("label", coalesce("label", C.TAX_ID)))
    group_totals = members.groupBy("label").agg(
        F.min(C.TAX_ID).alias(f"{prefix}_id"),
        row_count(f"{prefix}_size"),
        F.sum(C.COUNT).alias(f"{prefix}_lots"),
        F.sum(C.TOTAL).alias(f"{prefix}_total"),
    )
    return null_safe_join(members, group_totals, ["label"]).drop("label")


def _non_placeholder_name() -> Column:
    return when(~col(C.AWARDEE).isin(*PLACEHOLDER_NAMES), col(C.AWARDEE))


def _build_edges_by_key(name_variants: DataFrame, match_key: Column) -> DataFrame:
    """Build an edge from each tax id to the smallest id with the same non-null ``match_key``.

    This yields the same connected components as linking all pairs.
    """
    keyed_ids = name_variants.select(C.TAX_ID, match_key.alias("tie")).filter(
        "tie IS NOT NULL"
    )
    hubs = keyed_ids.groupBy("tie").agg(
        F.min(C.TAX_ID).alias("hub"), F.max(C.TAX_ID).alias("last")
    )
    return null_safe_join(keyed_ids, hubs.filter("hub < last"), ["tie"]).select(
        C.TAX_ID, "hub"
    )
