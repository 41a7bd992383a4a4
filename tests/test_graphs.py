"""Compare graph algorithms and pair searches with brute-force results on synthetic data."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import pytest

from lotledger import columns as C
from lotledger.analytics import networks
from lotledger.operators import graphs
from lotledger.operators.overlap import find_co_occurring_pairs
from lotledger.operators.similarity import find_similar_text_pairs
from lotledger.scratch import ScratchTable, new_scratch_path, scratch_scope
from tests.builders import make_df, lot, make_lots_df
from tests.comparison import sort_rows, rows_of

MEMBERSHIPS_SCHEMA = "group long, node long"


def collect_components(node_labels):
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return {frozenset(nodes) for nodes in nodes_by_label.values()}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = range(400)
    star = range(1000, 1050)
    cycle = [2000, 2003, 2001, 2002, 2000]
    edges = [
        *pairwise(chain),
        *((1025, leaf) for leaf in star),
        *pairwise(cycle),
        (1, 0),
    ]
    node_labels = graphs.connected_components(
        make_df(spark, edges, "a long, b long")
    ).collect()
    assert len(node_labels) == 454
    assert collect_components(node_labels) == {
        frozenset(nodes) for nodes in (chain, star, cycle)
    }


def test_shortest_path_lengths_are_minimal_and_exclude_unreachable_nodes(spark):
    groups = [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5), (0, 6, 7, 3), (8, 9), (5,)]
    memberships_df = make_df(
        spark,
        ((g, n) for g, nodes in enumerate(groups) for n in nodes),
        MEMBERSHIPS_SCHEMA,
    )
    distances_df = graphs.shortest_path_lengths(
        memberships_df, make_df(spark, [(0,)], "node long")
    )
    assert rows_of(distances_df) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
        (5, 3),
        (6, 1),
        (7, 1),
    ]


def test_shortest_paths_on_long_chain_are_exact_prune_memberships_and_clean_up_scratch(
    spark, monkeypatch
):
    row_counts = []
    original_replace = ScratchTable.replace
    monkeypatch.setattr(
        ScratchTable,
        "replace",
        lambda *args: row_counts.append(original_replace(*args).count()),
    )
    memberships_df = make_df(
        spark,
        ((g, g + offset) for g in range(17) for offset in (0, 1)),
        MEMBERSHIPS_SCHEMA,
    )
    with scratch_scope(spark):
        distances_df = graphs.shortest_path_lengths(
            memberships_df, make_df(spark, [(0,)], "node long")
        )
        assert rows_of(distances_df) == [(n, n) for n in range(18)]
        assert len(list(Path(new_scratch_path(spark)).parent.iterdir())) == 1
    assert row_counts == [24, 14, 4]


def test_community_detection_iterates_while_modularity_improves(spark, monkeypatch):
    modularity_scores = iter([0.1, 0.2, 0.2, 0.3, 0.4, 0.4, 0.3])
    monkeypatch.setattr(graphs, "_modularity", lambda *_: next(modularity_scores))
    graphs.detect_communities(make_df(spark, [(0, 0), (0, 1)], MEMBERSHIPS_SCHEMA))
    assert next(modularity_scores, None) is None


def test_network_rank_matches_twenty_pagerank_iterations_in_python(spark):
    rng = random.Random(3)
    authorities = ["X", "Y", "", None]
    companies = ["X", "B", "B", "", None]
    edges = [(rng.choice(authorities), rng.choice(companies)) for _ in range(60)]
    edges.append(("apart", "alone"))
    weights = Counter()
    for authority, company in (edge for edge in edges if None not in edge):
        authority_node = ("authority", authority)
        company_node = ("company", company)
        weights.update([(authority_node, company_node), (company_node, authority_node)])
    degrees = Counter(node for node, _ in weights.elements())
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(20):
        previous_scores = scores
        scores = dict.fromkeys(degrees, 0.15 / len(degrees))
        for (source, target), weight in weights.items():
            scores[target] += 0.85 * previous_scores[source] * weight / degrees[source]

    lots_df = make_lots_df(
        spark, (lot(company, adjudicador=authority) for authority, company in edges)
    )
    ranked_rows = networks.award_network_rank(lots_df).collect()
    assert {row[:2]: row.lots for row in ranked_rows} == degrees
    assert {row[:2]: row.score for row in ranked_rows} == pytest.approx(
        scores, rel=1e-12
    )


def test_detects_planted_communities_despite_shared_hub(spark):
    rng = random.Random(5)
    communities = [
        [f"R{community_index}-{n}" for n in range(6)] for community_index in range(5)
    ]
    awardee_groups = [
        rng.sample(community, 4) + ["HUB"] * (n % 3 == 0)
        for community in communities
        for n in range(12)
    ]
    awardee_groups += [["SOLO"], ["000", None, "R0-0"]]
    lots = (
        lot(tax_id, no_expediente=str(n))
        for n, awardees in enumerate(awardee_groups)
        for tax_id in awardees
    )
    rows = networks.co_award_communities(make_lots_df(spark, lots)).collect()
    node_labels = (
        (row[C.TAX_ID], row.community_id) for row in rows if row[C.TAX_ID] != "HUB"
    )
    assert collect_components(node_labels) == {
        frozenset(community) for community in [*communities, ["SOLO"]]
    }
    cross_community_counts = {
        row[C.TAX_ID]: row.shared_contracts - row.inner_contracts for row in rows
    }
    assert cross_community_counts == dict.fromkeys(cross_community_counts, 0) | {
        "HUB": 16
    }
    assert sum({row.community_id: row.community_size for row in rows}.values()) == len(
        rows
    )


def test_co_occurring_pairs_are_exact_with_large_groups_and_hub(spark):
    rng = random.Random(8)
    groups = [set(range(60)), set(range(40, 90))]
    groups += [{0, *rng.sample(range(90), rng.randint(0, 6))} for _ in range(50)]
    pair_counts = Counter(
        pair for nodes in groups for pair in combinations(sorted(nodes), 2)
    )
    node_counts = Counter(node for nodes in groups for node in nodes)
    memberships_df = make_df(
        spark,
        ((g, n) for g, nodes in enumerate(groups) for n in nodes),
        MEMBERSHIPS_SCHEMA,
    )
    expected = (
        (a, b, count, node_counts[a], node_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    )
    assert rows_of(find_co_occurring_pairs(memberships_df, tile_rows=7)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("crowded_above", [1000, 2])
def test_similar_text_pairs_are_exact_with_and_without_block_splitting(
    spark, crowded_above
):
    rng = random.Random(13)

    def apply_random_edits(text):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "A", "Ñ", "😀"])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    base_texts = ["UNIÓN TEMPORAL DE EMPRESAS", "AAAAAAAAAA", "ABABABABABA", "AB", ""]
    texts = {
        *base_texts,
        *(apply_random_edits(base_text) for base_text in base_texts for _ in range(35)),
    }
    texts |= {f"COMUNIDAD DE BIENES {n}" for n in range(0, 3000, 97)}
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2))
    pairs_df = find_similar_text_pairs(
        make_df(spark, ([text] for text in texts), "text string"), crowded_above
    )
    assert rows_of(pairs_df) == sort_rows(pair for pair in distances if pair[2] <= 2)
