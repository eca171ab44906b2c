"""Iterative graph algorithms implemented with joins and aggregations.

Iterations are materialized to shared storage, which keeps query plans short and lets the job
survive executor loss. Node degree is unbounded: none of these algorithms collects a node's
neighbours in one place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rowhouse.functions.sql import typed_literal
from rowhouse.operators.frames import summarize, union_all
from rowhouse.operators.skew import SALT, Salting, lookup_join
from rowhouse.storage.workspace import materialize, materialize_measured, scratch_folder

# Number of PageRank iterations per query plan. Each batch reuses one shuffle of the edges.
_ITERATIONS_PER_WRITE = 5


def find_roots(edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``n_hops`` to ``node, target`` edges, which have one target per node.

    The root is the first node on the path that has no target. Both columns are null if the path
    reaches a cycle. Pointer jumping doubles the distance covered in each iteration, so a path of
    a million nodes takes twenty. If an iteration resolves no path, all the rest lead to cycles.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        initial = edges.selectExpr(
            "node", "target", "target reached", "1L n_hops", "false done"
        )
        paths, n_unresolved = materialize_measured(initial, scratch, "count(*)")
        resolved = []
        while n_unresolved:
            all_paths = union_all([paths, *resolved])
            jumps = all_paths.selectExpr(
                "node AS reached", "struct(reached, n_hops, done) AS ahead"
            )
            extended = lookup_join(
                paths.where("NOT done"), jumps, "reached", "left"
            ).selectExpr(
                "node",
                "target",
                "coalesce(ahead.reached, reached) AS reached",
                "n_hops + coalesce(ahead.n_hops, 0) AS n_hops",
                "coalesce(ahead.done, true) AS done",
            )
            prev_n_unresolved = n_unresolved
            resolved.append(paths.where("done"))
            paths, n_unresolved = materialize_measured(
                extended, scratch, "count_if(NOT done)"
            )
            if n_unresolved == prev_n_unresolved:
                break
        root_exprs = [
            "if(done, reached, NULL) AS root",
            "if(done, n_hops, NULL) AS n_hops",
        ]
        return materialize(
            union_all([paths, *resolved]).selectExpr("node", "target", *root_exprs)
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node of the undirected ``source, target`` edges.

    A component is identified by its smallest node. This is the alternating star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): edges are rewired towards
    smaller nodes until each component is a star. The edge count never grows, and even a long path
    takes only logarithmically many iterations.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        oriented = edges.selectExpr(
            "greatest(source, target) AS high", "least(source, target) AS low"
        )
        distinct_edges = oriented.where("high != low").distinct()
        current_edges, n_changed = materialize_measured(
            distinct_edges, scratch, "count(*)"
        )
        while n_changed:
            rewired = _small_star(_large_star(current_edges))
            deduplicated = summarize(rewired, ["high", "low"], "any(moved) AS moved")
            current_edges, n_changed = materialize_measured(
                deduplicated, scratch, "count_if(moved)"
            )
        members = current_edges.select("high", "low").union(
            oriented.selectExpr("low AS high", "low")
        )
        return materialize(
            summarize(members, ["high AS node"], "min(low) AS component")
        )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node, n_in, n_out, rank`` for each node of the distinct ``source, target`` edges.

    Each iteration gives every node an equal teleport share, which includes the rank of dangling
    nodes, and propagates the previous ranks along the edges. The update is linear, so a rank is a
    sum of terms: the teleport share from k iterations ago, times the mass that reaches the node in
    k steps if every node starts with 1. Propagating that mass needs no global sum between
    iterations, and it gets sparser as paths end.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        edges = materialize(edges, scratch)
        endpoints = edges.selectExpr(
            "stack(2, source, 0, 1, target, 1, 0) AS (node, is_in, is_out)"
        )
        degrees = summarize(
            endpoints, ["node"], "sum(is_in) AS n_in", "sum(is_out) AS n_out"
        )
        nodes = materialize(degrees.selectExpr("*", "1D AS amount"), scratch)

        salting = Salting.measure(edges, "source")
        out_degrees = salting.replicate(nodes.selectExpr("node AS source", "n_out"))
        salted_edges = materialize(
            salting.scatter(edges).join(out_degrees, ["source", SALT]), scratch
        )

        def propagate(mass: DataFrame) -> DataFrame:
            source_mass = salting.replicate(mass.selectExpr("node AS source", "amount"))
            contributions = salted_edges.join(source_mass, ["source", SALT])
            mass_expr = f"{damping!r}D * sum(amount / n_out)"
            return summarize(
                contributions, ["target AS node"], f"{mass_expr} AS amount"
            )

        mass, batches = nodes, [nodes.selectExpr("*", "0 AS step")]
        for offset in range(0, iterations, _ITERATIONS_PER_WRITE):
            pending = []
            for step in range(1, min(_ITERATIONS_PER_WRITE, iterations - offset) + 1):
                mass = propagate(mass)
                pending.append(mass.selectExpr("*", f"{step} AS step"))
            batch = materialize(union_all(pending), scratch)
            mass = batch.where(f"step = {len(pending)}")
            batches.append(
                batch.selectExpr("node", "amount", f"step + {offset} AS step")
            )

        all_steps = union_all(batches)
        mass_by_step = dict(summarize(all_steps, ["step"], "sum(amount)").collect())
        shares = typed_literal(
            _compute_teleport_shares(mass_by_step, iterations), "array<double>"
        )
        agg_exprs = (
            "max(n_in) n_in",
            "max(n_out) n_out",
            f"sum(amount * {shares}[step]) rank",
        )
        return materialize(summarize(all_steps, ["node"], *agg_exprs))


def _compute_teleport_shares(
    mass_by_step: Mapping[int, float], iterations: int
) -> list[float]:
    """Return each iteration's teleport share, latest first, such that the ranks sum to 1."""
    shares: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            share * mass_by_step.get(step, 0)
            for step, share in enumerate(shares, start=1)
        )
        shares.insert(0, (1 - propagated) / mass_by_step.get(0, 1))
    return shares


def _large_star(edges: DataFrame) -> DataFrame:
    """Rewire each edge's low endpoint to that node's smallest lower neighbour, if it has one."""
    min_neighbours = summarize(edges, ["high"], "min(low) AS least").toDF(
        "low", "least"
    )
    return lookup_join(
        edges.select("high", "low"), min_neighbours, "low", "left"
    ).selectExpr("high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    min_neighbours = summarize(edges, ["high"], "min(low) AS least")
    return lookup_join(edges, min_neighbours, "high").selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
