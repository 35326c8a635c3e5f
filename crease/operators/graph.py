"""PageRank over the dismissal graph.

Every dismissed batter "votes" for the bowler who got them: an edge
batter -> bowler weighted by the dismissals credited to that bowler. Ranks are
found by power iteration expressed as DataFrame joins and aggregates, so the
graph stays distributed. A round reads the previous ranks twice (the flow along
edges and the mass of nodes without edges), so each round's ranks are written
with a reliable ``checkpoint()``: the plan stays one round deep instead of
doubling every round. Convergence is tested every few rounds (one number per
test reaches the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dismissal_edges(d: DataFrame) -> DataFrame:
    """Weighted edges batter_id -> bowler_id with at least one credited dismissal."""
    e = d.where(F.col("batter_id").isNotNull() & F.col("bowler_id").isNotNull()).groupBy(
        F.col("batter_id").alias("src"), F.col("bowler_id").alias("dst")
    ).agg(F.sum("is_bowler_wicket").cast("double").alias("w"))
    return e.where(F.col("w") > 0)


def player_nodes(d: DataFrame) -> DataFrame:
    """Every non-NULL batter or bowler id, once."""
    ids = d.select(F.col("batter_id").alias("id")).unionByName(d.select(F.col("bowler_id").alias("id")))
    return ids.where(F.col("id").isNotNull()).distinct()


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-8,
    max_iter: int = 500,
    check_every: int = 10,
) -> DataFrame:
    """Weighted PageRank: ranks sum to 1; nodes without out-edges spread their rank
    evenly over all nodes. Iterates until the largest relative change between
    checks is below ``tol``; an error is raised if ``max_iter`` rounds don't suffice."""
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("player_id"), F.lit(None).cast("double").alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("w_out"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")).checkpoint()
    dangling = nodes.join(out_w.select(F.col("src").alias("id")), "id", "left_anti").checkpoint()
    base = (1.0 - damping) / n
    ranks = nodes.select("id", F.lit(1.0 / n).alias("r"))
    done = 0
    while done < max_iter:
        prev = ranks
        for _ in range(check_every):
            contrib = links.join(ranks.select(F.col("id").alias("src"), "r"), "src").groupBy(
                F.col("dst").alias("id")
            ).agg(F.sum(F.col("r") * F.col("p")).alias("c"))
            mass = ranks.join(dangling, "id", "left_semi").agg(F.coalesce(F.sum("r"), F.lit(0.0)).alias("dm"))
            flow = F.coalesce("c", F.lit(0.0)) + F.col("dm") / F.lit(float(n))
            ranks = (
                nodes.join(contrib, "id", "left")
                .crossJoin(F.broadcast(mass))
                .select("id", (F.lit(base) + F.lit(damping) * flow).alias("r"))
                .checkpoint()
            )
            done += 1
        change = (
            ranks.join(prev.select("id", F.col("r").alias("r0")), "id")
            .agg(F.max(F.abs(F.col("r") - F.col("r0")) / F.col("r0")).alias("x"))
            .first()["x"]
        )
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks have not settled after {max_iter} rounds")
    return ranks.select(F.col("id").alias("player_id"), F.col("r").alias("rank"))


def dismissal_graph_rank(d: DataFrame, damping: float = 0.85, tol: float = 1e-8) -> DataFrame:
    """Players ranked by PageRank over the graph of dismissals."""
    return pagerank(player_nodes(d), dismissal_edges(d), damping, tol)
