"""Graph algorithms over a bipartite membership table, without materializing node pairs.

Communities are linked through the creators they share.  Expanding that into
community pairs costs the square of each creator's community count, so both
algorithms here work on the (member, node) edges directly:

* connected components from each node's links to the smallest node of its members,
* PageRank of the shared-member graph, whose weighted step
  ``sum_u r(u) w(u, v) / W(u)`` equals ``sum over members c of v of (S(c) - x(v))``
  with ``x(u) = r(u) / W(u)`` and ``S(c)`` the sum of ``x`` over c's nodes.
  Members of a single node add nothing and are dropped, and members with the
  same node set are merged into one weighted signature.

Iteration state is written to a fresh shared folder each round (see
:class:`forum_warehouse.session.IterationStore`), so plans stay one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forum_warehouse.operators.relational import BROADCAST_ROW_LIMIT, broadcast_if_small
from forum_warehouse.session import IterationStore

# Iterations between lineage cuts and convergence checks.
CHECK_EVERY = 5


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node named in ``links``; the component is its smallest node.

    Alternating large-star and small-star steps (Kiveris et al., 2014) replace each
    link by links to the smallest neighbour, so paths halve and a chain of n nodes
    takes about log n steps.  Minima are grouped aggregates joined back to the
    links; no node's neighbours are gathered in one row or task.  The steps end when
    every node has one link, to a node that has none.  Null ends link nothing.
    """
    store = IterationStore(links.sparkSession, "components")
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    )
    edges, before = _pinned_edges(store, edges.distinct())
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = store.pin(large.distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, after = _pinned_edges(store, small.union(smallest.select("u", F.col("m").alias("v"))).distinct())
        if after == before:
            break
        before = after
    result = edges.union(edges.select("v", "v")).distinct().toDF("node", "component").checkpoint(eager=True)
    store.close()
    return result


def _pinned_edges(store: IterationStore, edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as a written table, with their count and a fingerprint of them all."""
    edges = store.pin(edges)
    mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1000003)).first()
    return edges, tuple(mark)


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, member: str) -> DataFrame:
    """Each node with the smallest node id reachable through shared members, as ``label``.

    ``nodes`` has one column ``node``; ``edges`` holds distinct (``member``, ``node``)
    pairs.  Linking each node to its members' smallest nodes connects the same nodes
    as all pairs would, with one link per edge.
    """
    smallest = edges.groupBy(member).agg(F.min(node).alias("_first"))
    links = edges.join(smallest, member).select(F.col(node).alias("a"), F.col("_first").alias("b"))
    found = linked_components(links).select(F.col("node").alias(node), "component")
    return nodes.select(node).join(found, node, "left").select(node, F.coalesce("component", node).alias("label"))


def member_signatures(edges: DataFrame, node: str, member: str) -> DataFrame:
    """(sig, weight, k, node) rows: one signature per distinct node set held by two or more
    nodes' members, with the number of members sharing it."""
    per_member = edges.groupBy(member).agg(F.array_sort(F.collect_set(node)).alias("nodes"))
    multi = per_member.where(F.size("nodes") >= 2)
    sigs = multi.groupBy("nodes").agg(F.count(F.lit(1)).alias("weight"))
    return sigs.select(
        F.xxhash64("nodes").alias("sig"),
        F.col("weight").cast("double").alias("weight"),
        F.size("nodes").alias("k"),
        F.explode("nodes").alias(node),
    )


def shared_member_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    node: str,
    member: str,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_iterations: int = 1000,
) -> DataFrame:
    """PageRank of the graph where w(a, b) is the number of members shared by nodes a and b.

    Nodes with no weight spread their rank evenly over all nodes; ranks sum to 1.
    Iterates until the largest change of a rank falls below ``tolerance``.
    The rank vector has one row per node; it is broadcast when the node count,
    counted once, is within the broadcast limit.  Each iteration is one job
    writing the new ranks.
    """
    store = IterationStore(nodes.sparkSession, "pagerank")
    sig_edges = store.pin(member_signatures(edges, node, member))
    total_weight = sig_edges.groupBy(node).agg(F.sum(F.col("weight") * (F.col("k") - 1)).alias("W"))
    node_info = store.pin(
        nodes.select(node).join(total_weight, node, "left").select(node, F.coalesce("W", F.lit(0.0)).alias("W"))
    )
    n = node_info.count()
    small = n <= BROADCAST_ROW_LIMIT

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    base = (1.0 - damping) / n
    ranks = node_info.select(node, F.lit(1.0 / n).alias("r"))
    for i in range(1, max_iterations + 1):
        x = maybe_broadcast(node_info).join(ranks, node).select(
            node, "r", "W", F.when(F.col("W") > 0, F.col("r") / F.col("W")).otherwise(0.0).alias("x")
        )
        xs = maybe_broadcast(x.select(node, "x"))
        per_sig = sig_edges.join(xs, node).groupBy("sig").agg(F.sum("x").alias("S"))
        inflow = (
            sig_edges.join(per_sig, "sig")
            .join(xs, node)
            .groupBy(node)
            .agg(F.sum(F.col("weight") * (F.col("S") - F.col("x"))).alias("inflow"))
        )
        dangling = x.agg(F.sum(F.when(F.col("W") == 0, F.col("r")).otherwise(0.0))).scalar()
        updated = store.pin(
            x.join(inflow, node, "left").select(
                node,
                (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / F.lit(float(n)))).alias("r"),
                F.col("r").alias("prev"),
            )
        )
        ranks = updated.select(node, "r")
        if i % CHECK_EVERY == 0:
            change = updated.agg(F.max(F.abs(F.col("r") - F.col("prev")))).first()[0]
            if change is not None and change < tolerance:
                result = ranks.checkpoint(eager=True)
                store.close()
                return result
    store.close()
    raise RuntimeError(f"ranks did not converge in {max_iterations} iterations")
