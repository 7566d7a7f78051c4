"""Ancestor lookups and rollups for a category tree of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from priceloom.functions.money import rounded_ratio
from priceloom.operators.hierarchy import find_nearest_ancestor


def resolve_category_roots(categories: DataFrame) -> DataFrame:
    """Return ``root_id`` and ``root_name`` for each ``category_id`` connected to a root."""
    roots = find_nearest_ancestor(
        categories, "category_id", "parent_id", col("parent_id").isNull(), ["name"]
    )
    return roots.withColumnsRenamed({"ancestor_id": "root_id", "name": "root_name"})


def resolve_category_groups(categories: DataFrame, level: int) -> DataFrame:
    """Return each category's nearest ancestor (or itself) at ``level`` as ``group_id`` and ``group_name``."""
    groups = find_nearest_ancestor(
        categories, "category_id", "parent_id", col("level") == level, ["name"]
    )
    return groups.withColumnsRenamed({"ancestor_id": "group_id", "name": "group_name"})


def roll_up_category_tree(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each root's subtree size, leaf count, depth and share of all products that resolve to a root."""
    parents = categories.select(
        col("parent_id").alias("category_id"), lit(True).alias("is_parent")
    ).distinct()
    subtrees = (
        resolve_category_roots(categories)
        .join(categories.select("category_id", "level"), "category_id")
        .join(parents, "category_id", "left")
        .join(products.groupBy("category_id").count(), "category_id", "left")
        .groupBy("root_id", col("root_name").alias("root_category"))
        .agg(
            count("*").alias("subtree_category_count"),
            count_if(col("is_parent").isNull()).alias("leaf_count"),
            F.max("level").alias("max_depth"),
            coalesce(F.sum("count"), lit(0)).alias("product_count"),
        )
    )
    total_products = subtrees.agg(F.sum("product_count")).scalar()
    return subtrees.withColumn(
        "product_share_pct",
        rounded_ratio(col("product_count") * 100, total_products, 5, 2),
    )
