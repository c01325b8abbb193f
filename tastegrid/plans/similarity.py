"""Jobs that build the similarity graph and find nearest neighbours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    count,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
)

from tastegrid import defaults
from tastegrid.operators import communities, ratings, similarity
from tastegrid.operators.co_ratings import co_ratings
from tastegrid.operators.maintained import SimilarityGraph
from tastegrid.operators.neighbor_search import top_neighbors
from tastegrid.operators.neighbors import approximate_top_neighbors
from tastegrid.operators.similarity import EDGE_KEYS, build_cosine_graph
from tastegrid.plans import inputs
from tastegrid.storage.scratch import materialize, scratch_scope
from tastegrid.storage.versions import OutputFolder

# Below this norm, mean-centred ratings are just floating-point error from constant ratings.
MIN_CENTERED_NORM = 1e-9


def user_cosine(
    spark: SparkSession, data_dir: str, min_common: int = defaults.MIN_COMMON_RATINGS
) -> DataFrame:
    """Build the cosine similarity graph of user pairs with enough co-rated products."""
    return build_cosine_graph(
        inputs.materialize_current_ratings(spark, data_dir), min_common
    )


def symmetric_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similarity graph with every edge in both directions."""
    return similarity.symmetrize_edges(user_cosine(spark, data_dir))


def min_overlap_filter(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (10, 15, 20, 40)
) -> DataFrame:
    """Count the edges and users that remain in the graph at each overlap threshold."""
    edges = similarity.symmetrize_edges(user_cosine(spark, data_dir, min(thresholds)))
    threshold = explode(lit(list(thresholds))).alias("min_common")
    exploded_edges = edges.select("*", threshold)
    degrees = (
        exploded_edges.filter("n_common >= min_common")
        .groupBy("min_common", "user_id")
        .count()
    )
    graph_sizes = degrees.groupBy("min_common").agg(
        expr("sum(count) DIV 2 AS n_edges"), count("*").alias("n_users")
    )
    return (
        spark.range(1)
        .select(threshold)
        .join(graph_sizes, "min_common", "left")
        .fillna(0)
    )


def co_rated_pairs(
    spark: SparkSession, data_dir: str, min_common: int = defaults.MIN_COMMON_RATINGS
) -> DataFrame:
    """Return both users' ratings of their co-rated products as parallel arrays, for each edge."""
    return co_ratings(inputs.materialize_current_ratings(spark, data_dir), min_common)


def top_k_neighbors(
    spark: SparkSession, data_dir: str, k: int = defaults.NUM_NEIGHBORS
) -> DataFrame:
    """Find each user's ``k`` most similar users."""
    return top_neighbors(inputs.materialize_current_ratings(spark, data_dir), k)


def approx_top_k_neighbors(
    spark: SparkSession,
    data_dir: str,
    k: int = defaults.NUM_NEIGHBORS,
    recall: float = defaults.RECALL,
) -> DataFrame:
    """Approximate ``top_k_neighbors`` by pruning pairs that overlap mostly on popular products."""
    neighbors = approximate_top_neighbors(
        inputs.materialize_current_ratings(spark, data_dir), k, recall=recall
    )
    return neighbors.select("user_id", "neighbor_id", "rank", "similarity", "n_common")


def centered_neighbors(
    spark: SparkSession, data_dir: str, k: int = defaults.NUM_NEIGHBORS
) -> DataFrame:
    """Find neighbours by mean-centred cosine, which separates users with raw cosines near 1."""
    centered = materialize(
        ratings.mean_center_ratings(
            inputs.materialize_current_ratings(spark, data_dir)
        ),
        "centered",
    )
    return top_neighbors(centered, k, min_norm=MIN_CENTERED_NORM)


def product_neighbors(
    spark: SparkSession, data_dir: str, k: int = defaults.NUM_NEIGHBORS
) -> DataFrame:
    """Find each product's ``k`` most similar products, by cosine similarity over shared raters."""
    transposed = ratings.transpose_ratings(
        inputs.materialize_current_ratings(spark, data_dir)
    )
    return ratings.transpose_ratings(top_neighbors(transposed, k))


def approx_similarity_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    min_edges: int = similarity.SAMPLE_EDGES,
) -> DataFrame:
    """Estimate percentiles of similarity and overlap across the graph, for threshold tuning.

    Uses a sample of edges drawn across all users, large enough to keep the rank error within 1%.
    """
    edges = similarity.sample_cosine_graph(
        inputs.materialize_current_ratings(spark, data_dir), min_edges
    )
    probabilities = [percent / 100 for percent in percents]
    metric_cols = ("similarity", "n_common")
    percentile_exprs = (
        percentile_approx(name, probabilities, 1_000).alias(name)
        for name in metric_cols
    )
    quantiles = edges.agg(lit(list(percents)).alias("pct"), *percentile_exprs)
    return quantiles.select(inline(arrays_zip("pct", *metric_cols)))


def neighbor_graph_components(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Find user communities as connected components of the mutual k-nearest-neighbour graph."""
    mutual_edges = communities.find_mutual_edges(top_k_neighbors(spark, data_dir, k))
    return communities.connected_components(mutual_edges)


def similarity_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored graph with the new batch and return the affected edges."""
    graph = SimilarityGraph(OutputFolder(spark, output))
    with scratch_scope(spark):
        graph.seed(inputs.load_current_ratings(spark, data_dir))
    previous_edges = graph.read().selectExpr(
        *EDGE_KEYS, "similarity AS previous_similarity"
    )
    with scratch_scope(spark):
        updated_edges = graph.apply(
            inputs.load_current_ratings(spark, data_dir, "new_ratings")
        )
    return updated_edges.join(previous_edges, EDGE_KEYS, "left")
