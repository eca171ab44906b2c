"""Graph analysis of links between posts. Nodes may refer to posts that do not exist."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowhouse.operators import graphs
from rowhouse.operators.frames import summarize
from rowhouse.operators.skew import lookup_join

DUPLICATE_LINK_TYPE_ID = 3


def resolve_duplicate_roots(links: DataFrame) -> DataFrame:
    """Return the latest target and the chain's root for each post marked as a duplicate.

    ``root_id`` and ``n_hops`` are null if the chain contains a cycle.
    """
    duplicate_links = links.where(
        f"link_type_id = {DUPLICATE_LINK_TYPE_ID} AND post_id != related_post_id"
    )
    parent_edges = summarize(
        duplicate_links, ["post_id AS node"], "max_by(related_post_id, id) AS target"
    )
    return graphs.find_roots(parent_edges).toDF(
        "post_id", "target_id", "root_id", "n_hops"
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each linked post's weakly connected component id (its lowest post id) and size."""
    components = graphs.connected_components(_links_to_edges(links)).toDF(
        "post_id", "component_id"
    )
    sizes = summarize(components, ["component_id"], "count(*) AS component_size")
    return lookup_join(components, sizes, "component_id").select(
        *components.columns, "component_size"
    )


def compute_pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each linked post, ignoring duplicate edges and self-loops."""
    edges = _links_to_edges(links).where("source != target").distinct()
    return graphs.page_rank(edges, iterations, damping).withColumnRenamed(
        "node", "post_id"
    )


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("post_id AS source", "related_post_id AS target")
