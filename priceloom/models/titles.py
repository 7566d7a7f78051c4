"""Category classification and brand extraction from product titles."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    exp,
    explode,
    lit,
    log1p,
    map_from_entries,
    max_by,
    md5,
    min_by,
    posexplode,
    struct,
    unhex,
    when,
)

from priceloom.functions.text import ascii_lower, tokenize
from priceloom.operators.joins import join_aggregate
from priceloom.sources.scratch import stage

MIN_KEYWORD_PRODUCTS = 3
MIN_KEYWORD_PERCENT = 70


class TitleClassifier:
    """Multinomial naive Bayes classifier (one unigram language model per category), linear in a title's words.

    The model is stored as a table of word counts and titles are scored with a join, so vocabulary size is unbounded.
    Only one row per category is collected to the driver.
    """

    def __init__(self, train_df: DataFrame, smoothing: float = 0.1):
        """Fit the vocabulary and weights on the ``title`` and non-null ``category`` of ``train_df``."""
        # Append a null sentinel word to every title to count titles per category in the same pass.
        words = explode(
            array_append(_distinct_words(), lit(None).cast("string"))
        ).alias("word")
        counts = stage(
            train_df.dropna(subset="category")
            .select("category", words)
            .groupBy("word", "category")
            .count()
        )
        is_word = col("word").isNotNull()
        count = col("count")
        log_lifts = map_from_entries(
            collect_list(struct("category", log1p(count / smoothing)))
        )
        self._words = stage(
            counts.where(is_word).groupBy("word").agg(log_lifts.alias("lifts"))
        )
        vocab_size = max(self._words.count(), 1)
        category_totals = counts.groupBy("category").agg(
            *(F.sum(count * mask.cast("int")) for mask in (~is_word, is_word))
        )
        # Per category: the log prior and the log probability of an in-vocabulary word not seen in that category.
        self._categories = {
            name: (
                math.log(title_count),
                math.log(smoothing / (word_count + smoothing * vocab_size)),
            )
            for name, title_count, word_count in sorted(category_totals.collect())
        }

    def predict(self, products: DataFrame) -> DataFrame:
        """Add ``predicted_category``, always one seen in training, and its probability as ``category_confidence``.

        If the training set was empty, the prediction is null with a confidence of 0.
        """
        if not self._categories:
            defaults = {
                "predicted_category": lit(None).cast("string"),
                "category_confidence": lit(0.0),
            }
            return products.withColumns(defaults)
        keyed = products.withColumn(
            "_title_key", unhex(md5(coalesce("title", lit(""))))
        )
        words = (
            keyed.select("_title_key", "title")
            .distinct()
            .withColumn("word", explode(_distinct_words()))
        )
        joint_log_probs = (
            log_prior + F.sum(coalesce(col("lifts")[name], lit(0.0)) + unseen_log_prob)
            for name, (log_prior, unseen_log_prob) in self._categories.items()
        )
        scored = (
            words.join(self._words, "word")
            .groupBy("_title_key")
            .agg(array(*joint_log_probs).alias("_scores"))
        )
        scores = coalesce(
            "_scores", lit([log_prior for log_prior, _ in self._categories.values()])
        )
        max_score = array_max(scores)
        category = element_at(
            lit(list(self._categories)), array_position(scores, max_score).cast("int")
        )
        confidence = 1 / aggregate(
            scores, lit(0.0), lambda acc, score: acc + exp(score - max_score)
        )
        predictions = [
            category.alias("predicted_category"),
            confidence.alias("category_confidence"),
        ]
        return keyed.join(stage(scored), "_title_key", "left").select(
            *products.columns, *predictions
        )


def build_title_dictionary(products: DataFrame) -> DataFrame:
    """Build a lookup table mapping tokens to their dominant category (``keyword_of``), their ``brand``, or both."""
    token_counts = (
        products.where(col("category").isNotNull())
        .select(
            "category", explode(array_distinct(tokenize(col("title")))).alias("token")
        )
        .groupBy("token", "category")
        .count()
    )
    product_count = F.sum("count")
    is_keyword = (product_count >= MIN_KEYWORD_PRODUCTS) & (
        F.max("count") * 100 >= product_count * MIN_KEYWORD_PERCENT
    )
    keywords = token_counts.groupBy("token").agg(
        when(is_keyword, max_by("category", "count")).alias("keyword_of")
    )
    return keywords.dropna().join(build_brand_dictionary(products), "token", "full")


def build_brand_dictionary(products: DataFrame) -> DataFrame:
    """Map each lowercased brand (``token``) to its lexicographically smallest spelling."""
    return (
        products.groupBy(ascii_lower(col("brand")).alias("token"))
        .agg(F.min("brand").alias("brand"))
        .dropna()
    )


def label_with_dictionary(titles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Label each product with the category matching the most title keywords and the first brand in its title."""
    tokens = titles.select(
        "product_id",
        posexplode(array_distinct(tokenize(col("title")))).alias("place", "token"),
    )
    brand_mention = when(col("brand").isNotNull(), struct("place", "brand"))
    labels = (
        join_aggregate(tokens, dictionary, ["token"], "inner")
        .groupBy("product_id", "keyword_of")
        .agg(
            F.count("keyword_of").cast("int").alias("keywords"),
            F.min(brand_mention).alias("mention"),
        )
        .groupBy("product_id")
        .agg(
            min_by("keyword_of", struct(-col("keywords"), "keyword_of")).alias(
                "found_category"
            ),
            F.max("keywords").alias("keyword_count"),
            F.min("mention")["brand"].alias("found_brand"),
        )
    )
    return (
        titles.select("product_id")
        .join(labels, "product_id", "left")
        .fillna({"keyword_count": 0})
    )


def _distinct_words() -> Column:
    return array_distinct(tokenize(coalesce("title", lit(""))))
