"""Iterative graph algorithms over edge DataFrames, with the lineage cut every round.

Each round is a join and an aggregation over the whole graph; the round's result is
checkpointed to the session's shared checkpoint folder so plans stay short and a lost executor
recomputes one round, not all of them. The only values brought to Spark's driver are single
numbers deciding whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import cut_lineage, stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)``: the smallest node of each connected component, for every node on
    an edge.

    Every round hangs each node below its smallest neighbour, follows these parents to their
    roots, and replaces the ends of all edges by their roots. Edges inside a tree vanish and the
    others become fewer, until none is left; chains shrink geometrically. Each join reads stored
    tables, so a root that most nodes share is split over many tasks."""
    ends = edges.select(F.col(a).alias("x"), F.col(b).alias("y"))
    labels = stored(
        ends.select(F.col("x").alias("node")).unionByName(ends.select(F.col("y").alias("node"))).distinct()
        .select("node", F.col("node").alias("component"))
    )
    links = stored(_proper(ends))
    while not links.isEmpty():
        roots = _roots(stored(links.groupBy(F.col("y").alias("child")).agg(F.min("x").alias("parent"))))
        labels = stored(_follow(labels, "component", roots))
        links = stored(_proper(_follow(_follow(links, "x", roots), "y", roots)))
    return labels


def _proper(links: DataFrame) -> DataFrame:
    """Distinct links between different nodes, the smaller end first."""
    return links.where(F.col("x") != F.col("y")).select(
        F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")
    ).distinct()


def _follow(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by its parent where it has one."""
    return rows.join(parents, F.col(column) == F.col("child"), "left").withColumn(
        column, F.coalesce("parent", column)
    ).select(*rows.columns)


def _roots(parents: DataFrame) -> DataFrame:
    """Each child with the root of its tree, by doubling the distance looked up."""
    while True:
        above = parents.select(F.col("child").alias("via"), F.col("parent").alias("above"))
        jumped = stored(
            parents.join(above, F.col("parent") == F.col("via"), "left").select(
                "child", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")
            )
        )
        parents = jumped.select("child", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def roots_and_depths(parents: DataFrame) -> DataFrame:
    """``(child, root, depth)`` for every row of ``parents`` (child, parent): the node without a
    parent that its parents lead to, and how many steps away that is.

    Each turn doubles the distance looked up, so a chain of n steps takes about log2 n joins. The joins
    read stored tables, so a parent that many children share is split over many tasks. The parents
    must not form a circle."""
    known = parents.select("child", F.col("parent").alias("root"), F.lit(1).alias("depth"))
    while True:
        known = stored(known)
        above = known.select(F.col("child").alias("via"), F.col("root").alias("above"), F.col("depth").alias("more"))
        further = stored(known.join(above, F.col("root") == F.col("via"), "left"))
        if further.where("above is not null").isEmpty():
            return known
        known = further.select(
            "child", F.coalesce("above", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        )


def pagerank(
    edges: DataFrame,
    a: str = "a",
    b: str = "b",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-10,
    check_every: int = 10,
) -> DataFrame:
    """``(node, score)``: PageRank of the weighted undirected graph, the solution of
    score(w) = (1 - damping) / V + damping * sum over neighbours u of score(u) * weight(u, w) / W(u),
    where W(u) is the total weight at u.

    The plain iteration s <- t + damping * P's converges by a factor of ``damping`` per round. For
    an undirected graph P' is similar to a symmetric matrix, so the spectrum of damping * P' lies
    in [-damping, damping], and Chebyshev semi-iteration (Golub and Varga) converges by about
    (1 - sqrt(1 - damping^2)) / damping per round instead (0.56 rather than 0.85), with
    coefficients known in advance:

        s(k+1) = w(k+1) * (t + damping * P's(k) - s(k-1)) + s(k-1),
        w(1) = 1, w(2) = 2 / (2 - damping^2), w(k+1) = 1 / (1 - damping^2 * w(k) / 4).

    Each round is one join of the transitions with the scores and one aggregation: a self row per
    node carries its current and previous scores through the same join, so a round reads the
    scores once and plans stay linear. The iteration starts from the walk's own stationary shares
    W(u) / sum W. The lineage is cut and progress measured every ``check_every`` rounds;
    iteration stops once the scores moved by less than ``tolerance`` in total over those rounds.
    Where they stop settling before that, an error is raised rather than unfinished scores returned."""
    # The edges feed several setup steps; compute them once.
    edges = cut_lineage(edges.select(a, b, weight))
    both = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"), F.col(weight).alias("w")).unionByName(
        edges.select(F.col(b).alias("src"), F.col(a).alias("dst"), F.col(weight).alias("w"))
    )
    out_weight = cut_lineage(both.groupBy("src").agg(F.sum("w").alias("total")))
    # The transitions, plus one self row per node (self = true) that carries the node's own
    # current and previous scores through the same join, so each round reads the scores once.
    moves = both.join(out_weight, "src").select(
        "src", "dst", (F.col("w") / F.col("total")).alias("p"), F.lit(False).alias("self")
    )
    selves = out_weight.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("self"))
    transitions = cut_lineage(moves.unionByName(selves))
    count, grand = out_weight.agg(F.count(F.lit(1)), F.sum("total")).first()
    teleport = (1.0 - damping) / count
    start = F.col("total") / F.lit(float(grand))
    state = cut_lineage(out_weight.select(F.col("src").alias("node"), start.alias("score"), start.alias("prev")))
    omega = 0.0
    rounds, moved_before = 0, float("inf")
    while True:
        checkpointed = state
        for _ in range(check_every):
            if rounds == 0:
                omega = 1.0
            elif rounds == 1:
                omega = 2.0 / (2.0 - damping**2)
            else:
                omega = 1.0 / (1.0 - damping**2 * omega / 4.0)
            sent = transitions.join(state.withColumnRenamed("node", "src"), "src")
            gathered = sent.groupBy(F.col("dst").alias("node")).agg(
                F.sum(F.when(~F.col("self"), F.col("score") * F.col("p"))).alias("inflow"),
                F.max(F.when(F.col("self"), F.col("score"))).alias("current"),
                F.max(F.when(F.col("self"), F.col("prev"))).alias("before"),
            )
            step = F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))
            updated = F.lit(omega) * (step - F.col("before")) + F.col("before")
            state = gathered.select("node", updated.alias("score"), F.col("current").alias("prev"))
            rounds += 1
        state = cut_lineage(state)
        moved = state.join(checkpointed.select("node", F.col("score").alias("old")), "node").agg(
            F.sum(F.abs(F.col("score") - F.col("old")))
        ).first()[0]
        if moved is None or moved < tolerance:
            return state.select("node", "score")
        if not moved < moved_before:
            raise RuntimeError(f"scores still move by {moved} after {rounds} rounds; tolerance {tolerance} is out of reach")
        moved_before = moved
