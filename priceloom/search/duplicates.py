"""Duplicate product detection for the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    sort_array,
    struct,
)

from priceloom.functions.text import tokenize
from priceloom.models.evaluation import pairwise_clustering_metrics
from priceloom.operators.components import connected_components
from priceloom.operators.joins import join_aggregate
from priceloom.operators.parsing import parse_valid_json
from priceloom.operators.similarity import build_similarity_edges

TITLE_EMBEDDING_LENGTH = 32
DUPLICATE_SIMILARITY_THRESHOLD = 0.9


def cluster_duplicates(
    products: DataFrame,
    threshold: float = DUPLICATE_SIMILARITY_THRESHOLD,
    embedding_dim: int = TITLE_EMBEDDING_LENGTH,
) -> DataFrame:
    """Cluster products by the connected components of their title embedding similarity graph.

    Each ``cluster_id`` is the smallest ``product_id`` in the cluster.
    """
    vectors = products.select(
        col("product_id").alias("id"), col("title_embedding").alias("vector")
    )
    members = connected_components(
        build_similarity_edges(vectors, embedding_dim, threshold)
    ).toDF("product_id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    assignments = products.select("product_id").join(members, "product_id", "left")
    assignments = assignments.withColumn(
        "cluster_id", coalesce("cluster_id", "product_id")
    )
    return join_aggregate(assignments, cluster_sizes, ["cluster_id"]).fillna(
        {"cluster_size": 1}
    )


def score_title_matching(products: DataFrame) -> DataFrame:
    """Compute pairwise metrics for matching on title token sets, using brand and model number as ground truth."""
    model = col("record.model")
    with_brand = products.where(col("brand").isNotNull())
    with_model = parse_valid_json(with_brand, "attrs", "model string").where(
        model.isNotNull()
    )
    title_key = array_join(sort_array(array_distinct(tokenize(col("title")))), " ")
    cluster_labels = with_model.select(
        struct("brand", model).alias("article"), title_key.alias("wording")
    )
    return pairwise_clustering_metrics(
        cluster_labels, "article", "wording"
    ).withColumnRenamed("items", "product_count")
