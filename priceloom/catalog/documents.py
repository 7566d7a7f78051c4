"""Queries on product documents: saved filters, title search and summaries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from priceloom.functions.money import ratio, total
from priceloom.functions.text import ascii_lower
from priceloom.operators.joins import join_null_safe
from priceloom.operators.parsing import evaluate_once, with_parsed_json
from priceloom.operators.ranking import top_n_per_group
from priceloom.sources.scratch import stage

RATINGS = range(1, 6)


@dataclass(frozen=True)
class SavedFilter:
    """A product filter: exact string matches on top-level ``attributes`` and a ``condition`` on other columns."""

    attributes: Mapping[str, str] = field(default_factory=dict)
    condition: Column | bool = True

    def matches(self, attributes: Column) -> Column:
        return reduce(
            and_,
            (attributes[key] == value for key, value in self.attributes.items()),
            lit(self.condition),
        )


def match_saved_filters(
    products: DataFrame, filters: Mapping[str, SavedFilter]
) -> DataFrame:
    """Return one row per matching (filter, product) pair, evaluating all filters in a single scan."""
    keys = sorted(
        {key for saved_filter in filters.values() for key in saved_filter.attributes}
    )
    schema = StructType([StructField(key, StringType()) for key in keys])
    parsed = with_parsed_json(products, "attrs", schema.toDDL()) if keys else products
    conditions = {
        name: saved_filter.matches(col("record"))
        for name, saved_filter in filters.items()
    }
    return parsed.select(
        _explode_matching_names(conditions).alias("filter_name"),
        "product_id",
        "title",
        "price",
    )


def search_titles(products: DataFrame, terms: Sequence[str], limit: int) -> DataFrame:
    """Return the ``limit`` cheapest products whose title contains each term, with the term's total match count.

    Matching ignores ASCII case. Terms are passed as literals, never interpolated into a pattern or SQL statement,
    so they need no escaping.
    """
    conditions = {
        term: col("lowered").contains(ascii_lower(lit(term))) for term in terms
    }
    normalized = evaluate_once(products, lowered=ascii_lower(col("title")))
    hits = stage(
        normalized.select(
            _explode_matching_names(conditions).alias("term"),
            "product_id",
            "title",
            "price",
        )
    )
    cheapest = top_n_per_group(hits, ["term"], ["price", "product_id"], limit)
    match_counts = hits.groupBy("term").agg(F.count("*").alias("match_count"))
    return cheapest.select("term", "rank", "product_id", "title", "price").join(
        match_counts, "term"
    )


def summarize_reviews(products: DataFrame, newest: int) -> DataFrame:
    """Return each product's review count, rating histogram, mean rating and ``newest`` reviews, without a shuffle."""
    reviews = col("reviews")
    cleaned = products.select(
        "product_id", array_compact(coalesce(reviews, array())).alias("reviews")
    )
    ratings = reviews["rating"]
    histogram = array(
        *(
            (size(ratings) - size(array_remove(ratings, n))).cast("bigint")
            for n in RATINGS
        )
    )
    sorted_reviews = sort_array(
        arrays_zip(reviews["created_at"].alias("created_at"), ratings.alias("rating")),
        asc=False,
    )
    summary = cleaned.select(
        "product_id",
        size(reviews).cast("bigint").alias("review_count"),
        histogram.alias("rating_counts"),
        F.slice(sorted_reviews, 1, newest).alias("newest"),
    )
    counts = {
        rating: col("rating_counts")[index] for index, rating in enumerate(RATINGS)
    }
    return summary.select(
        "product_id",
        "review_count",
        "rating_counts",
        ratio(
            sum(rating * count for rating, count in counts.items()),
            sum(counts.values()),
        ).alias("avg_rating"),
        arrays_zip(
            *(col("newest")[name].alias(name) for name in ("rating", "created_at"))
        ).alias("newest"),
    )


def compute_category_stats(products: DataFrame, brands: int) -> DataFrame:
    """Compute product, stock and price statistics and the top ``brands`` by product count, per category and overall."""
    group_keys = ["is_total", "category"]
    brand_stats = stage(
        products.groupingSets(
            [["category", "brand"], ["brand"]], "category", "brand"
        ).agg(
            (grouping("category") == 1).alias("is_total"),
            F.count("*").alias("products"),
            count_if("in_stock").alias("in_stock"),
            F.sum("price").alias("price_sum"),
        )
    )
    stats = brand_stats.groupBy(*group_keys).agg(
        F.sum("products").alias("product_count"),
        F.sum("in_stock").alias("in_stock_count"),
        total("price_sum").alias("price_sum"),
        ratio(F.sum("price_sum"), F.sum("products")).alias("avg_price"),
    )
    ranked_brands = sort_array(
        collect_list(struct("rank", struct("brand", "products").alias("entry")))
    )
    top_brands = (
        top_n_per_group(
            brand_stats.dropna(subset="brand"),
            group_keys,
            [desc("products"), "brand"],
            brands,
        )
        .groupBy(*group_keys)
        .agg(ranked_brands["entry"].alias("top_brands"))
    )
    return join_null_safe(stats, top_brands, group_keys, "left").withColumn(
        "top_brands", coalesce("top_brands", array())
    )


def _explode_matching_names(conditions: Mapping[str, Column]) -> Column:
    names = array(
        lit(None).cast("string"),
        *(when(condition, name) for name, condition in conditions.items())
    )
    return explode(array_compact(names))
