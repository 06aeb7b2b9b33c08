"""The artist collaboration graph: connected components and PageRank.

Both are iterative DataFrame jobs.  Inputs are materialized once with a reliable
``checkpoint()`` (into the session's checkpoint directory); each round is one join of
the edge list with the current node values and one grouped aggregate, and lineage is
cut again every few rounds, so a lost executor recomputes at most those rounds and the
plan does not grow without bound.  A very high-degree node is a skewed join key; the
adaptive executor splits such partitions (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.session import checkpoint_root


#: Up to so many edges, a round of star contraction is one task and shuffles nothing.
SMALL_GRAPH = 250_000


def undirected(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Both directions of every edge, as (src, dst)."""
    fwd = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"))
    return fwd.unionByName(fwd.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` of the node's type; self loops and repeated
    edges are ignored.  Output: ``node``, ``component``, one row per distinct node.

    Star contraction: each round first links every larger neighbour of a node to the
    node's smallest neighbour, then does the same among the smaller neighbours.  Edges
    only ever move towards smaller nodes, and the rounds grow with the logarithm of the
    component's size, not with its diameter.  When a round changes nothing, every edge
    joins a node to its component's smallest one.  No round adds edges, so once
    ``SMALL_GRAPH`` or fewer are left the rest of the work is done in one partition: the
    many small shuffles of a round would cost more than the round itself.
    """
    checkpoint_root(edges.sparkSession)
    # High node first: every edge (u, v) has u > v.
    current = (edges.where(F.col("a") != F.col("b"))
               .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
               .distinct().checkpoint())
    state = _edge_state(current)
    while state[0]:
        gather = (lambda rows: rows.coalesce(1)) if state[0] <= SMALL_GRAPH else (lambda rows: rows)
        both = gather(current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v"))))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.join(lowest, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))))
        current = gather(small).distinct().checkpoint()
        before, state = state, _edge_state(current)
        if state == before:
            break
    roots = current.groupBy("u").agg(F.min("v").alias("component"))
    names = nodes.select(F.col(node).alias("node")).distinct()
    return (names.join(roots, names.node == roots.u, "left")
            .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component")))


def _edge_state(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and a checksum that does not depend on their order."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def next_scores(weighted: DataFrame, state: DataFrame, constant: float, damping: float, omega: float) -> DataFrame:
    """One round of PageRank: ``state`` holds each node's ``score`` and the one ``before`` it.

    The scores are merged with the edges where both lie.  Broadcasting them would send all of
    them through the driver in every round."""
    flow = (weighted.join(state.select("node", "score").hint("merge"), F.col("src") == F.col("node"))
            .groupBy("dst").agg(F.sum(F.col("w") * F.col("score")).alias("_in")))
    score = F.lit(constant) + F.lit(damping) * F.col("_in")
    return (flow.join(state.hint("merge"), F.col("dst") == F.col("node"))
            .select("node", (F.lit(omega) * (score - F.col("before")) + F.col("before")).alias("score"), F.col("score").alias("before")))


def pagerank_undirected(nodes: DataFrame, edges: DataFrame, node: str = "node",
                        damping: float = 0.85, tol: float = 1e-10, check_every: int = 4,
                        max_rounds: int = 1000) -> DataFrame:
    """PageRank on an undirected, unweighted graph with uniform teleport and the mass
    of isolated nodes spread uniformly.  Output: ``node``, ``score`` (sum 1).

    Isolated nodes all have the same score, so their total mass has a closed form and
    only nodes with neighbours iterate the affine map
    ``T(s)(v) = c + d * sum(s(u) / deg(u) for u in nbrs(v))``.  Every component's total
    mass at the fixed point is ``|C| * c / (1 - d)``, so starting from ``c / (1 - d)``
    on every node makes those masses exact from the first round.  On an undirected
    graph the linear part has real eigenvalues in ``[-d, d]``, so Chebyshev
    semi-iteration converges at about ``0.56`` per round for ``d = 0.85`` instead of
    ``0.85`` for plain power iteration.  Stops when the largest relative change
    between rounds is below ``tol``.
    """
    checkpoint_root(edges.sparkSession)
    names = nodes.select(F.col(node).alias("node")).distinct().checkpoint()
    adj = undirected(edges).distinct().checkpoint()
    deg = adj.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    n_nodes = names.count()
    if n_nodes == 0:
        return names.select(F.col("node").alias(node), F.lit(0.0).alias("score"))
    n_isolated = n_nodes - deg.count()
    # Mass held by the isolated nodes at the fixed point, then the per-node constant.
    iso_mass = ((1 - damping) * n_isolated / n_nodes) / (1 - damping * n_isolated / n_nodes)
    c = (1 - damping) / n_nodes + damping * iso_mass / n_nodes

    # Each directed edge carries 1/deg(src) of the source's score.
    weighted = adj.join(deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")).checkpoint()

    # Each round needs the scores of the two rounds before it, which stand side by side.
    start = F.lit(c / (1 - damping))
    state = deg.select(F.col("src").alias("node"), start.alias("score"), start.alias("before"))
    state = next_scores(weighted, state.checkpoint(), c, damping, 1.0).checkpoint()
    omega = 1.0
    for rnd in range(2, max_rounds + 1):
        omega = 1.0 / (1.0 - damping * damping * omega / (4.0 if rnd > 2 else 2.0))
        state = next_scores(weighted, state, c, damping, omega).checkpoint()
        if rnd % check_every == 0:
            delta = state.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
            if delta is None or delta < tol:
                break
    else:
        raise RuntimeError("PageRank did not converge")
    cur = state.select("node", "score")
    isolated = names.join(cur, "node", "left_anti").select("node", F.lit(c).alias("score"))
    return cur.unionByName(isolated).select(F.col("node").alias(node), "score")
