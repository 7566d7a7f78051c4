"""Model jobs that run with default parameters on the tables in a data directory.

Each job writes its predictions along with an evaluation report.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, when

from priceloom.models import enrichment, prices, titles
from priceloom.models.descent import run_gradient_descent
from priceloom.models.evaluation import classification_metrics, is_held_out, r_squared
from priceloom.sources.scratch import new_output_dir
from priceloom.sources.stored import StoredTable, replace_tables
from priceloom.sources.tables import read_table, read_tables


def title_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a title classifier and predict the category of each held-out product."""
    labelled = read_table(spark, data_dir, "products").where(
        col("category").isNotNull()
    )
    held_out = is_held_out("product_id")
    predictions = titles.TitleClassifier(labelled.where(~held_out)).predict(
        labelled.where(held_out)
    )
    return _store_with_report(
        predictions.select("product_id", "category", "predicted_category"),
        lambda df: classification_metrics(df, "category", "predicted_category"),
    )


def dictionary_title_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the category and brand from each title using dictionaries built from the catalog."""
    products = read_table(spark, data_dir, "products")

    def compute_metrics(predictions: DataFrame) -> DataFrame:
        joined = predictions.join(products, "product_id")
        is_correct = when(
            col("brand").isNotNull(), col("brand").eqNullSafe(col("found_brand"))
        )
        accuracy = joined.agg(avg(is_correct.cast("int"))).scalar()
        return classification_metrics(joined, "category", "found_category").withColumn(
            "brand_accuracy", accuracy
        )

    return _store_with_report(
        titles.label_with_dictionary(products, titles.build_title_dictionary(products)),
        compute_metrics,
    )


def price_model_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out log prices using leak-free and leaky product target encodings."""
    predictions = prices.run_target_encoding_experiment(
        read_table(spark, data_dir, "price_snapshots")
    )
    return _store_with_report(
        predictions,
        lambda df: _compare_model_scores(df, "prediction", "leaky_prediction"),
    )


def price_model_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out log prices with engineered features and with a weak baseline."""
    predictions = prices.run_feature_experiment(
        *read_tables(spark, data_dir, "price_snapshots", "products")
    )
    return _store_with_report(
        predictions,
        lambda df: _compare_model_scores(df, "baseline_prediction", "prediction"),
    )


def gradient_descent_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress units sold on discount and seller rating, returning all 200 gradient descent steps."""
    features = {"w_discount": "discount_pct", "w_rating": "seller_rating"}
    return run_gradient_descent(
        read_table(spark, data_dir, "price_snapshots"),
        features,
        "units_sold",
        steps=200,
        learning_rate=0.1,
    )


def catalog_model_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, label, deduplicate and route every scraped product, using a model trained on catalog titles.

    Held-out products are excluded from training, and the stored reports evaluate only those products.
    """
    products, fetches = read_tables(spark, data_dir, "products", "page_fetches")
    labeller = enrichment.make_catalog_labeller(
        products.where(~is_held_out("product_id"))
    )
    output_dir = new_output_dir(spark, "enrichment")
    routed = enrichment.enrich_products(
        fetches, products, labeller, f"{output_dir}/records"
    )
    held_out_df = products.where(is_held_out("product_id"))
    reports = {
        "report": enrichment.routing_report(routed, held_out_df),
        "gate": enrichment.evaluate_quality_gate(routed, held_out_df),
    }
    replace_tables(output_dir, reports)
    return routed


def _compare_model_scores(
    predictions: DataFrame, baseline_col: str, candidate_col: str
) -> DataFrame:
    scores = {
        f"r2_{name}": r_squared("log_price", name)
        for name in (baseline_col, candidate_col)
    }
    gap = scores[f"r2_{candidate_col}"] - scores[f"r2_{baseline_col}"]
    return predictions.agg(
        *(score.alias(name) for name, score in scores.items()), gap.alias("gap")
    )


def _store_with_report(
    predictions: DataFrame, build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    spark = predictions.sparkSession
    output_dir = new_output_dir(spark, "model")
    stored_df = StoredTable(spark, f"{output_dir}/predictions").replace(predictions)
    StoredTable(spark, f"{output_dir}/report").replace(build_report(stored_df))
    return stored_df
