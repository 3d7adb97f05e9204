"""Link-graph analyses of the catalogue and of shared reviewers.

* ``also_buy_rank``: PageRank of the directed also-bought graph.
* ``co_purchase_components``: products connected through also-bought and
  also-viewed links.
* ``co_review_components``: reviewed products connected through shared
  reviewers. The graph is kept bipartite (product - reviewer - product), so
  no product pairs are ever formed: a reviewer of a million products is a
  million edges, not a trillion pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.graph import connected_components, pagerank, with_component_sizes


def _links(product_meta: DataFrame, list_col: str) -> DataFrame:
    return product_meta.select(F.col("asin").alias("src"), F.explode(list_col).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def also_buy_rank(product_meta: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank score of every asin that is a source or target of an
    also-bought link (repeated edges and repeated self-links count once)."""
    ranks = pagerank(_links(product_meta, "also_buy"), damping=damping, tol=tol)
    return ranks.select(F.col("node").alias("asin"), "score")


def co_purchase_components(product_meta: DataFrame) -> DataFrame:
    """Component (smallest asin) and component size of every catalogue asin
    and every asin named in an also-bought or also-viewed list."""
    edges = _links(product_meta, "also_buy").union(_links(product_meta, "also_view"))
    nodes = product_meta.select(F.col("asin").alias("node"))
    labels = connected_components(edges, nodes)
    return with_component_sizes(labels).select(F.col("node").alias("asin"), "component", "size")


# Node-id prefixes that keep product and reviewer ids apart in one graph;
# product ids sort first, so the smallest id of a component is a product.
_PRODUCT = "a:"
_REVIEWER = "r:"


def co_review_components(review_log: DataFrame) -> DataFrame:
    """Component (smallest asin) and size (number of asins) of every reviewed
    asin, two asins being connected when some reviewer reviewed both."""
    pairs = review_log.where(F.col("asin").isNotNull()).select("asin", "reviewerID")
    edges = (
        pairs.where(F.col("reviewerID").isNotNull())
        .select(
            F.concat(F.lit(_PRODUCT), "asin").alias("src"),
            F.concat(F.lit(_REVIEWER), "reviewerID").alias("dst"),
        )
        .distinct()
    )
    nodes = pairs.select(F.concat(F.lit(_PRODUCT), "asin").alias("node"))
    labels = connected_components(edges, nodes)
    products = labels.where(F.col("node").startswith(_PRODUCT))
    sized = with_component_sizes(products)
    strip = len(_PRODUCT) + 1
    return sized.select(
        F.substring("node", strip, 2147483647).alias("asin"),
        F.substring("component", strip, 2147483647).alias("component"),
        "size",
    )
