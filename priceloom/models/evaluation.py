"""Holdout splitting and model evaluation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    call_function,
    col,
    count,
    explode,
    grouping,
    lit,
    md5,
    var_pop,
    when,
)

from priceloom.functions.money import ratio

# About 20% of MD5 hex digests sort before this value.
HOLDOUT_HASH_THRESHOLD = "3333"


def is_held_out(key_col: str) -> Column:
    """Flag holdout rows by hashing the key, so the split is stable when the data grows or is repartitioned."""
    return md5(col(key_col).cast("string")) < HOLDOUT_HASH_THRESHOLD


def r_squared(actual_col: str, predicted_col: str) -> Column:
    """Return an aggregate expression for the fraction of variance in ``actual_col`` explained by the prediction."""
    return 1 - ratio(
        avg((col(actual_col) - col(predicted_col)) ** 2), var_pop(actual_col)
    )


def classification_metrics(
    df: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Compute precision, recall and F1 per ``label`` in ``actual_col``, and the unweighted mean F1 as ``macro_f1``."""
    confusion_matrix = (
        df.where(col(actual_col).isNotNull()).groupBy(actual_col, predicted_col).count()
    )
    is_actual, is_predicted = (
        col(col_name) == col("label") for col_name in (actual_col, predicted_col)
    )
    support, predicted_positives, true_positives = (
        F.sum(when(condition, col("count")).otherwise(0))
        for condition in (is_actual, is_predicted, is_actual & is_predicted)
    )
    scores = (
        confusion_matrix.withColumn(
            "label", explode(array_distinct(array(actual_col, predicted_col)))
        )
        .groupBy("label")
        .agg(
            support.alias("support"),
            ratio(true_positives, predicted_positives).alias("precision"),
            ratio(true_positives, support).alias("recall"),
            ratio(2 * true_positives, support + predicted_positives).alias("f1"),
        )
        .where(col("support") > 0)
    )
    return scores.withColumn("macro_f1", scores.agg(avg("f1")).scalar())


def pairwise_clustering_metrics(
    df: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Return one row with the pairwise precision, recall and F1 of predicted clusters against actual clusters.

    Pair counts are derived from cluster sizes without materializing the pairs.
    """
    cluster_sizes = df.groupingSets(
        [[actual_col], [predicted_col], [actual_col, predicted_col]],
        actual_col,
        predicted_col,
    ).agg(
        count("*").alias("size"),
        (grouping(actual_col) == 0).alias("by_actual"),
        (grouping(predicted_col) == 0).alias("by_predicted"),
    )
    size = col("size")
    by_actual = col("by_actual")
    by_predicted = col("by_predicted")
    pair_count = call_function("div", size.cast("decimal(19,0)") * (size - 1), lit(2))
    totals = cluster_sizes.agg(
        F.sum(when(~by_predicted, size)).alias("items"),
        F.sum(when(~by_predicted, pair_count)).alias("true_pairs"),
        F.sum(when(~by_actual, pair_count)).alias("predicted_pairs"),
        F.sum(when(by_actual & by_predicted, pair_count)).alias("common_pairs"),
    ).fillna(0)
    true_pairs, predicted_pairs, common_pairs = map(col, totals.columns[1:])
    return totals.withColumns(
        {
            "pair_precision": ratio(common_pairs, predicted_pairs),
            "pair_recall": ratio(common_pairs, true_pairs),
            "pair_f1": 2
            * ratio(common_pairs, true_pairs.cast("double") + predicted_pairs),
        }
    )
