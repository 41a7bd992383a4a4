"""Graph analytics on the company co-award network and the authority-supplier network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, monotonically_increasing_id, struct

from lotledger import columns as C
from lotledger.analytics.contracts import filter_identified_contracts
from lotledger.analytics.entities import has_valid_tax_id, add_group_totals
from lotledger.functions.aggregates import row_count, sum_columns
from lotledger.functions.keys import fingerprint
from lotledger.functions.reshape import explode_labeled_values
from lotledger.operators import graphs
from lotledger.operators.graphs import GROUP, NODE
from lotledger.operators.joins import null_safe_join
from lotledger.operators.overlap import find_co_occurring_pairs
from lotledger.operators.ranking import desc_with_tiebreakers
from lotledger.plans.marts import aggregate_spend
from lotledger.scratch import materialize

NODE_TYPES = {"authority": C.AUTHORITY, "company": C.TAX_ID}


def contract_members(lots: DataFrame) -> DataFrame:
    """Aggregate spend per contract (``group``) and company (``node``)."""
    contract = fingerprint(*C.CONTRACT_KEY).alias(GROUP)
    company = col(C.TAX_ID).alias(NODE)
    return aggregate_spend(filter_identified_contracts(lots), contract, company)


def co_awarded_companies(lots: DataFrame) -> DataFrame:
    """Find pairs of companies that won lots in at least two of the same contracts."""
    members = contract_members(lots.filter(col(C.TAX_ID) != "")).select(GROUP, NODE)
    pairs = find_co_occurring_pairs(members)
    return pairs.toDF(
        "nif_a", "nif_b", "shared_contracts", "contracts_a", "contracts_b"
    )


def co_award_distance(lots: DataFrame) -> DataFrame:
    """Compute each company's shortest-path distance from the company with the most lots.

    Each shared contract is one hop. The distance is null for unreachable companies.
    """
    members = materialize(
        contract_members(lots.filter(has_valid_tax_id())).drop(C.TOTAL)
    )
    companies = members.groupBy(NODE).agg(*sum_columns(C.COUNT))
    source_node = companies.orderBy(*desc_with_tiebreakers(C.COUNT, NODE)).limit(1)
    distances = graphs.shortest_path_lengths(members.select(GROUP, NODE), source_node)
    return (
        companies.select(NODE)
        .join(distances, NODE, "left")
        .withColumnRenamed(NODE, C.TAX_ID)
    )


def co_award_communities(lots: DataFrame) -> DataFrame:
    """Assign each company to a community based on shared contracts.

    A community's id is its smallest tax id. ``inner_contracts`` counts the ``shared_contracts``
    that belong to the company's own community; if the two are close for all members, the community
    has few external links. A company with no shared contracts forms a singleton community.
    """
    valid_lots = lots.filter(has_valid_tax_id())
    communities = graphs.detect_communities(
        contract_members(valid_lots).select(GROUP, NODE)
    )
    count_columns = ["shared_contracts", "inner_contracts"]
    counts = communities.select(NODE, "links", "inner").toDF(C.TAX_ID, *count_columns)
    companies = (
        aggregate_spend(valid_lots, C.TAX_ID)
        .join(counts, C.TAX_ID, "left")
        .fillna(0, count_columns)
    )
    with_totals = add_group_totals(
        companies, communities.select(NODE, "community"), "community"
    )
    return with_totals.withColumnRenamed(C.COUNT, "lots")


def award_network_rank(lots: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank on the undirected authority-company graph, weighted by lot count."""
    valid_lots = lots.filter(isnotnull(C.AUTHORITY) & isnotnull(C.TAX_ID))
    edges = materialize(
        valid_lots.groupBy(C.AUTHORITY, C.TAX_ID).agg(row_count("weight"))
    )
    # Use numeric node ids to avoid shuffling names in each iteration; materialize to keep them stable.
    nodes = materialize(
        edges.select(
            explode_labeled_values(NODE_TYPES).alias("node_type", "name"), "weight"
        )
        .groupBy("node_type", "name")
        .agg(F.sum("weight").alias("lots"))
        .withColumn(NODE, monotonically_increasing_id())
    )
    for node_type, column in NODE_TYPES.items():
        endpoints = nodes.filter(col("node_type") == node_type)
        endpoints = endpoints.select(
            col("name").alias(column), struct(NODE, "lots").alias(node_type)
        )
        edges = null_safe_join(edges, endpoints, [column])
    transitions = edges.selectExpr(f"""stack(2,
            authority.{NODE}, company.{NODE}, weight / authority.lots,
            company.{NODE}, authority.{NODE}, weight / company.lots
        ) AS ({NODE}, target, share)""")
    scores = graphs.page_rank(nodes, materialize(transitions), iterations)
    return nodes.join(scores, NODE).selectExpr(
        "node_type", "name AS node", "lots", "score"
    )
