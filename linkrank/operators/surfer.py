"""Random-surfer ranks: the textbook rule with restarts and returned dead-end rank.

    r(v) = (1 - d) + d * (sum over link rows (u, v) of r(u) / out(u)  +  D / N)

D is the rank held by the dead ends and N the number of nodes, so ranks add up to N.  The term
(1 - d) + d D / N is the same for every node.  The solution is therefore c y, where y solves

    y(v) = 1 + d * sum over link rows (u, v) of y(u) / out(u)

and c makes the ranks add up to N.  No round needs to know D.

Every round passes on what is still missing from an estimate of y.  After a few rounds the parts passed
on are combined so that as little as possible is left over (the idea of the GMRES solver): slowly fading
patterns, such as rank that circles in closed groups of pages, then cancel out.

If what is missing is at most ``e`` for each node, the estimate differs from y by at most ``e * y`` for
each node, because the rule for y has no negative terms.  That is a proven bound on the relative error,
and the run ends when it is small enough.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.numbers import NodeNumbers
from linkrank.operators.rank import RankGraph
from linkrank.session import short_lived_shuffles

# Rounds between two combinations; each keeps one more number per node.
ROUNDS_TO_COMBINE = 8


def _best_weights(products: np.ndarray) -> np.ndarray:
    """Weights that add up to 1 and make the weighted sum of some vectors shortest, from their inner products."""
    sizes = np.sqrt(np.maximum(np.diag(products), 0))
    sizes[sizes == 0] = 1
    scaled = products / np.outer(sizes, sizes)
    found = np.linalg.pinv(scaled, rcond=1e-14, hermitian=True) @ (1 / sizes) / sizes
    weights = found / found.sum() if found.sum() else found
    last = np.zeros(len(weights))
    last[-1] = 1.0  # the plain rounds, should rounding errors spoil the combination
    good = np.isfinite(weights).all() and abs(weights.sum() - 1) < 1e-9 and weights @ products @ weights <= last @ products @ last
    return weights if good else last


def random_surfer_ranks(edges: DataFrame, damping: float = 0.85, tolerance: float = 4e-5) -> DataFrame:
    """(node, rank) of every endpoint, each within a relative error of about 2 * ``tolerance``.

    Parallel links act as weights and self-links count.  ``damping`` must lie in [0, 1): at 1 there
    are no restarts, and the rule has no single solution.
    """
    if not 0.0 <= damping < 1.0:
        raise ValueError(f"damping must lie in [0, 1), got {damping!r}")
    nodes = NodeNumbers(edges)
    graph = RankGraph.from_edges(nodes.edges)
    # y so far, and what is missing from it.
    state = graph.endpoints().select("node", F.lit(0.0).alias("y"), F.lit(1.0).alias("m0")).checkpoint()
    missing = [f"m{k}" for k in range(ROUNDS_TO_COMBINE + 1)]
    while True:
        # Each round has a table of its own, so that it sends one number per link; a node without a row has 0.
        passed = state.select("node", "m0")
        for last, new in zip(missing, missing[1:]):
            sent = graph.transitions.join(graph.salted(passed), ["src", "salt"])
            sent = sent.select(F.col("dst").alias("node"), (F.col("w") * F.col("share") * F.lit(damping) * F.col(last)).alias(new))
            with short_lived_shuffles(graph.spark):
                passed = sent.groupBy("node").agg(F.sum(new).alias(new)).checkpoint()
            state = state.unionByName(passed, allowMissingColumns=True)
        together = state.groupBy("node").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ["y", *missing]])
        with short_lived_shuffles(graph.spark):
            state = together.checkpoint()
        pairs = [(i, j) for i in range(len(missing)) for j in range(i + 1)]
        sums = state.agg(*[F.sum(F.col(missing[i]) * F.col(missing[j])) for i, j in pairs]).first()
        products = np.zeros((len(missing), len(missing)))
        for (i, j), value in zip(pairs, sums):
            products[i, j] = products[j, i] = value or 0.0
        left = _best_weights(products)
        gained = left[::-1].cumsum()[::-1][1:]

        def combined(weights) -> F.Column:
            return sum((F.col(m) * F.lit(float(x)) for m, x in zip(missing, weights)), F.lit(0.0))

        state = state.select("node", (F.col("y") + combined(gained)).alias("y"), combined(left).alias("m0")).checkpoint()
        total, n, most = state.agg(F.sum("y"), F.count(F.lit(1)), F.max(F.abs("m0"))).first()
        if not n or most <= tolerance:
            break
    graph.release()
    return nodes.named(state.select("node", (F.col("y") * F.lit(n / total if n else 1.0)).alias("rank")))
