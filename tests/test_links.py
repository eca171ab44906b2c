"""Test the graph queries against Python and SQL reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rowhouse.analytics import queries as analytics
from rowhouse.plain_sql import plain_sql
from rowhouse.schemas import POST_LINKS
from tests.support.compare import assert_rows, run_sql
from tests.support.odd_site import write_site_table
from tests.support.records import stored_rows


@pytest.fixture
def tangled_site(tmp_path) -> str:
    """Build a graph with a long shuffled chain, a cycle with a tail, in/out hubs and a self-loop."""
    chain = random.Random(0).sample(range(1000, 1300), 300)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 3), (3, 1), (4, 1), (5, 4), (9, 9)]
    edges += [(leaf, 500) for leaf in range(400, 480)] + [
        (600, leaf) for leaf in range(440, 500)
    ]
    rows = [
        {"Id": link_id, "PostId": source, "RelatedPostId": target, "LinkTypeId": 3}
        for link_id, (source, target) in enumerate(edges)
    ]
    write_site_table(tmp_path, POST_LINKS, rows)
    return str(tmp_path)


def assert_page_ranks_match(spark, site):
    edges = {
        row[2:4] for row in stored_rows(site, "site_post_links") if row[2] != row[3]
    }
    out_degree = Counter(edge[0] for edge in edges)
    in_degree = Counter(edge[1] for edge in edges)
    nodes = {*out_degree, *in_degree}
    ranks = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(ranks[node] for node in nodes if not out_degree[node])
        contributions = Counter()
        for source, target in edges:
            contributions[target] += ranks[source] / out_degree[source]
        ranks = {
            n: (0.15 + 0.85 * dangling_mass) / len(nodes) + 0.85 * contributions[n]
            for n in nodes
        }

    actual = analytics.post_link_rank(spark, site).collect()
    assert_rows(
        (row[:3] for row in actual),
        ((node, in_degree[node], out_degree[node]) for node in nodes),
    )
    assert {row.post_id: row.rank for row in actual} == pytest.approx(ranks, rel=1e-11)


def test_page_rank_matches_reference(spark, site):
    assert_page_ranks_match(spark, site)


def test_page_rank_matches_reference_when_hubs_are_split(
    spark, tangled_site, as_if_large
):
    assert_page_ranks_match(spark, tangled_site)


@pytest.mark.parametrize(
    "query", [analytics.duplicate_chain_roots, analytics.link_components]
)
def test_graph_queries_handle_long_chains_cycles_and_hubs(
    spark, tangled_site, as_if_large, query
):
    assert_rows(
        query(spark, tangled_site), run_sql(tangled_site, plain_sql(query)).fetchall()
    )
