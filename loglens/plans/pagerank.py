"""Stationary importance of pages under the in-session transition graph.

Edges are the page steps of :func:`loglens.plans.funnel.page_transitions`
weighted by their counts (self-loops included); nodes are all pages of valid
lines. The score is the damped random-walk fixed point

    score(b) = (1 - d)/N + d * (sum_a score(a) * w(a, b) / W(a) + sum_{dangling} score / N)

computed by power iteration. Each iteration is one distributed join of the
score table with the edge table and one aggregate; nothing but the scalar
convergence measure reaches the driver. Lineage is cut with reliable
tables written to the session's checkpoint folder (one per step), so a lost
executor never replays earlier iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.plans.funnel import page_pair_counts, page_successors
from loglens.session import new_state_dir

DAMPING = 0.85


def transition_graph(pair_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pages, edges)`` from (page, next page, n) counts: pages, and ``src, dst, p = w / W(src)``."""
    pages = pair_counts.select("page_id").distinct()
    weights = pair_counts.filter(F.col("next_page_id").isNotNull()).select(
        F.col("page_id").alias("src"), F.col("next_page_id").alias("dst"), F.col("n").alias("w")
    )
    totals = weights.groupBy("src").agg(F.sum("w").alias("total"))
    edges = weights.join(totals, "src").select("src", "dst", (F.col("w") / F.col("total")).alias("p"))
    return pages, edges


def page_rank(
    actions: DataFrame,
    damping: float = DAMPING,
    relative_error: float = 1e-4,
    steps_per_table: int = 8,
    max_tables: int = 100,
) -> DataFrame:
    """``page_id, score``: the damped PageRank of every page, scores summing to 1.

    The walk starts from the share of lines on each page, which is already
    close to the fixed point. Dangling pages (no outgoing step) hand their score to a virtual hub node,
    which hands it back to every page with weight 1/N one step later. At the
    fixed point the hub holds exactly the dangling mass, so the fixed point is
    the one above, and each step is a plain join + aggregate with no scalar
    sent back to the driver. ``steps_per_table`` steps are chained in one plan
    and written to the shared folder, which cuts the lineage. After each table
    one small aggregate returns the L1 change over those k steps. The k-step
    map contracts by c = d^k, so the remaining error is at most
    change * c / (1 - c); the loop stops once that is below ``relative_error``
    times the smallest possible score, (1 - d) / N, and fails if that takes
    more than ``max_tables`` tables.
    """
    spark = actions.sparkSession
    work = new_state_dir(spark, "page-rank")

    def materialize(df: DataFrame, name: str) -> DataFrame:
        path = f"{work}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    pairs = materialize(page_pair_counts(page_successors(actions)), "pairs")
    pages, edges = transition_graph(pairs)
    pages = materialize(pages, "pages")
    n = pages.count()
    if n == 0:
        return pages.select("page_id", F.lit(0.0).alias("score"))
    hub = F.lit(None).cast("bigint")
    sources = edges.select("src").distinct()
    to_hub = pages.join(sources, pages.page_id == sources.src, "left_anti").select(
        F.col("page_id").alias("src"), hub.alias("dst"), F.lit(1.0).alias("p")
    )
    from_hub = pages.select(hub.alias("src"), F.col("page_id").alias("dst"), F.lit(1.0 / n).alias("p"))
    graph = materialize(edges.unionByName(to_hub).unionByName(from_hub), "graph")
    nodes = pages.select("page_id").unionByName(spark.range(1).select(hub.alias("page_id")))
    nodes = materialize(nodes, "nodes")
    base = (1.0 - damping) / n

    def step(scores: DataFrame) -> DataFrame:
        flow = (
            scores.join(graph, scores.page_id.eqNullSafe(graph.src))
            .groupBy(F.col("dst").alias("_to"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        )
        inflow = F.coalesce(F.col("inflow"), F.lit(0.0))
        score = F.when(nodes.page_id.isNull(), inflow).otherwise(F.lit(base) + F.lit(damping) * inflow)
        return nodes.join(flow, nodes.page_id.eqNullSafe(flow._to), "left").select(nodes.page_id, score.alias("score"))

    visits = pairs.groupBy("page_id").agg(F.sum("n").alias("visits"))
    total = visits.agg(F.sum("visits")).first()[0]
    start = nodes.join(visits, nodes.page_id.eqNullSafe(visits.page_id), "left").select(
        nodes.page_id, (F.coalesce(F.col("visits"), F.lit(0)) / F.lit(float(total))).alias("score")
    )
    scores = start
    contraction = damping**steps_per_table
    bound = relative_error * base * (1.0 - contraction) / contraction
    for table in range(1, max_tables + 1):
        current = scores
        for _ in range(steps_per_table):
            current = step(current)
        current = materialize(current, f"scores-{table}")
        change = (
            current.alias("c")
            .join(scores.alias("s"), F.col("c.page_id").eqNullSafe(F.col("s.page_id")))
            .agg(F.sum(F.abs(F.col("c.score") - F.col("s.score"))))
            .first()[0]
        )
        scores = current
        if change <= bound:
            break
    else:
        raise RuntimeError(f"scores still change by {change:.3g} after {max_tables * steps_per_table} steps")
    return scores.filter(F.col("page_id").isNotNull()).select("page_id", "score")
