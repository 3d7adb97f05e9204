"""Iterative graph algorithms on DataFrames: PageRank and connected components.

Both keep one row per node in a state DataFrame that is hash-partitioned by
node, and the (static) edge table hash-partitioned by source with the same
number of partitions, so the edge/state join needs no shuffle and each
iteration shuffles only the per-target aggregates (with map-side partial
aggregation). Every iteration writes the new state with a reliable
checkpoint into the session's checkpoint folder, which also cuts its lineage
(so a lost executor recomputes at most one iteration and the plan does not
grow), and reads the convergence measure back from the saved state.

No adjacency list is ever collected: a node with a huge degree is just many
edge rows, spread over the tasks of the edge table.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.joins import (
    DEFAULT_ROWS_PER_TASK,
    hot_keys,
    join_salted,
    partitions_for,
    salt_large,
    salt_small,
    skew_join,
)
from revlens.sources import storage

log = logging.getLogger(__name__)


@contextmanager
def fixed_partitions(spark: SparkSession, parts: int) -> Iterator[None]:
    """Plan the session's queries with ``parts`` shuffle partitions and no runtime re-planning.

    Checkpoints written this way keep their partitioning, so that later joins
    on the same key leave them in place. Only tables marked for it are broadcast:
    an iteration would otherwise send a whole table through the driver each time.
    The settings are put back at the end.
    """
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(parts),
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _materialise(df: DataFrame, *metrics) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return it with ``metrics`` aggregated over the
    saved rows (a small job over the checkpoint files)."""
    saved = df.checkpoint(eager=True)
    return saved, saved.agg(*metrics).first().asDict()


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 1000,
) -> DataFrame:
    """PageRank of the directed graph ``edges(src, dst)``.

    Repeated edges count once; a self-link is an edge like any other (it
    counts in the out-degree and returns score to its node). Nodes are all
    sources and targets; the mass of nodes without out-edges is spread evenly over all
    nodes, so the scores sum to 1:
    ``score(v) = (1-d)/N + d * (sum over u->v of score(u)/outdeg(u) + dangling/N)``.
    Iterates until the L1 change of the score vector is below ``tol``.
    Returns ``(node, score)``.
    """
    spark = edges.sparkSession
    storage.ensure_checkpoint_dir(spark)
    links = (
        edges.select("src", "dst")
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
        .checkpoint(eager=True)
    )
    parts = partitions_for(links.count())
    with fixed_partitions(spark, parts):
        return _rank(links, parts, damping, tol, max_iter)


def _rank(links: DataFrame, parts: int, damping: float, tol: float, max_iter: int) -> DataFrame:
    """The iterations of :func:`pagerank` over distinct ``links(src, dst)``."""
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = (
        links.join(outdeg, "src")
        .select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w"))
        .repartition(parts, "src")
        .checkpoint(eager=True)
    )
    nodes = links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct()
    n = nodes.count()
    if n == 0:
        return links.sparkSession.createDataFrame([], "node string, score double")
    dangling_score = F.coalesce(F.sum(F.when(F.col("outdeg") == 0, F.col("score"))), F.lit(0.0))
    state, stats = _materialise(
        nodes.join(outdeg.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.coalesce("outdeg", F.lit(0)).alias("outdeg"), F.lit(1.0 / n).alias("score"))
        .repartition(parts, "node"),
        dangling_score.alias("dangling"),
    )
    dangling = stats["dangling"]
    for i in range(max_iter):
        contrib = (
            weighted.join(state.select(F.col("node").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("w")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = state.join(contrib, "node", "left").select(
            "node",
            "outdeg",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"),
            F.col("score").alias("previous"),
        )
        saved, stats = _materialise(
            new,
            F.sum(F.abs(F.col("score") - F.col("previous"))).alias("delta"),
            dangling_score.alias("dangling"),
        )
        state = saved.drop("previous")
        dangling = stats["dangling"]
        if stats["delta"] < tol:
            log.info("pagerank converged after %d iterations", i + 1)
            break
    else:
        raise RuntimeError(f"pagerank did not reach tol={tol:g} within {max_iter} iterations")
    return state.select("node", "score")


def connected_components(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    jump_after: int | None = 4,
) -> DataFrame:
    """Connected components of the undirected graph ``edges(src, dst)``.

    ``nodes(node)`` may add isolated nodes. Every node is labelled with the
    smallest node id (string order) of its component, by repeatedly taking the
    minimum label over each node's neighbours until no label changes. After
    ``jump_after`` rounds (None: never) each round also replaces a node's
    label by its label's label (pointer jumping), so long chains need about
    log(diameter) further rounds instead of about diameter rounds, while
    small-world graphs, which settle within a few rounds, skip the extra
    join. Returns ``(node, component)``.
    """
    spark = edges.sparkSession
    storage.ensure_checkpoint_dir(spark)
    pairs = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = both.where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    parts = partitions_for(links.count())
    # Nodes with very many links are split over several buckets; the static
    # side of the join is salted and partitioned once, only the labels move.
    hot = hot_keys(links, ["src"], rows_per_task).checkpoint(eager=True)
    salted_links = salt_large(links, ["src"], hot).repartition(parts, "src", "__skew_salt").checkpoint(eager=True)
    all_nodes = links.select(F.col("src").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.union(nodes.select("node").where(F.col("node").isNotNull()))
    labels, _ = _materialise(
        all_nodes.distinct().select("node", F.col("node").alias("component")).repartition(parts, "node"),
        F.count(F.lit(1)).alias("nodes"),
    )
    rounds = 0
    while True:
        rounds += 1
        offers_from = salt_small(labels.select(F.col("node").alias("src"), "component"), ["src"], hot)
        offers = (
            join_salted(salted_links, offers_from, ["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("component").alias("offer"))
        )
        stepped = labels.join(offers, "node", "left").select(
            "node",
            F.least("component", F.coalesce("offer", "component")).alias("component"),
            F.col("component").alias("previous"),
        )
        jump = jump_after is not None and rounds > jump_after
        new = _jump(stepped, rows_per_task) if jump else stepped
        saved, stats = _materialise(new, F.count_if(F.col("component") != F.col("previous")).alias("changed"))
        labels = saved.drop("previous")
        if stats["changed"] == 0:
            return labels


def _jump(labels: DataFrame, rows_per_task: int) -> DataFrame:
    """One pointer-jumping step: ``component := min(component, label of
    component)``. Labels are node ids of the same component, so this never
    leaves the component. Many nodes share a label (a giant component has
    one), so the lookup goes through the salted join."""
    parents = labels.select(F.col("node").alias("component"), F.col("component").alias("grand"))
    return skew_join(labels, parents, "component", "left", rows_per_task=rows_per_task).select(
        "node",
        F.least("component", F.coalesce("grand", "component")).alias("component"),
        "previous",
    )


def with_component_sizes(labels: DataFrame, counted: DataFrame | None = None,
                         rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Add ``size`` (nodes per component) to ``(node, component)`` labels.

    ``counted`` restricts which labelled rows are counted (default: all).
    The size table is joined back with the salted join, so a giant component
    does not land in one task.
    """
    base = labels if counted is None else counted
    sizes = base.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return skew_join(labels, sizes, "component", "inner", rows_per_task=rows_per_task)
