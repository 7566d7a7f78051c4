import hashlib
import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnan, left, lit, pmod, when

from priceloom.models import enrichment, prices, queries
from priceloom.models.descent import run_gradient_descent
from priceloom.models.evaluation import classification_metrics, is_held_out, r_squared
from priceloom.models.titles import TitleClassifier
from priceloom.sources.tables import read_table
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
)

VALID_SNAPSHOTS_CTE = """
    valid AS (SELECT *, ln(price) AS log_price, md5(CAST(snapshot_id AS VARCHAR)) < '3333' AS held_out
              FROM price_snapshots WHERE currency = 'USD' AND price > 0)"""


def test_classification_metrics(frame):
    df = frame(
        [("a", "a"), ("a", "b"), ("b", "b"), ("b", None), ("c", "x"), (None, "a")],
        "truth string, guess string",
    )
    macro_f1 = (2 / 3 + 0.5 + 0) / 3
    expected = [
        ("a", 2, 1.0, 0.5, 2 / 3, macro_f1),
        ("b", 2, 0.5, 0.5, 0.5, macro_f1),
        ("c", 1, None, 0.0, 0.0, macro_f1),
    ]
    assert_rows(classification_metrics(df, "truth", "guess"), expected)


def test_classifier_meets_f1_threshold_on_held_out_products(spark, awkward_dir):
    labelled = (
        connect_duckdb(awkward_dir)
        .sql("SELECT product_id, category FROM products WHERE category IS NOT NULL")
        .fetchall()
    )
    held_out = [
        row
        for row in labelled
        if hashlib.md5(str(row[0]).encode()).hexdigest() < "3333"
    ]
    predictions = queries.title_category_classifier(spark, awkward_dir)
    assert_rows(predictions.drop("predicted_category"), held_out)
    assert (
        classification_metrics(predictions, "category", "predicted_category")
        .first()
        .macro_f1
        >= 0.78
    )


def test_classifier_ignores_case_and_always_predicts_known_category(frame):
    train_df = frame(
        [("red kettle", "kitchen"), ("kettle", "kitchen"), ("red ball", "toys")],
        "title string, category string",
    )
    predictions = TitleClassifier(train_df).predict(
        frame([("BALL",), ("unheard",), ("",)], "title string")
    )
    assert_rows(
        predictions.drop("category_confidence"),
        [("BALL", "toys"), ("unheard", "kitchen"), ("", "kitchen")],
    )


def test_models_without_training_rows_predict_null(spark, frame, data_dir):
    unlabelled = frame([("kettle", None)], "title string, category string")
    assert_rows(
        TitleClassifier(unlabelled).predict(unlabelled), [("kettle", None, None, 0.0)]
    )
    held_out = read_table(spark, data_dir, "price_snapshots").where(
        is_held_out("snapshot_id")
    )
    assert_rows(
        prices.run_target_encoding_experiment(held_out).select("prediction").distinct(),
        [(None,)],
    )


def test_empty_string_is_valid_category(spark, data_dir):
    snapshots = read_table(spark, data_dir, "price_snapshots").withColumn(
        "category", lit("")
    )
    assert (
        prices.run_target_encoding_experiment(snapshots)
        .where(col("prediction").isNull() | isnan("prediction"))
        .isEmpty()
    )


def test_target_encodings(spark, awkward_dir):
    sql = f"""
        WITH {VALID_SNAPSHOTS_CTE}
        SELECT snapshot_id, log_price,
               coalesce(avg(log_price) FILTER (NOT held_out) OVER (PARTITION BY product_id),
                        avg(log_price) FILTER (NOT held_out) OVER ()) AS train_encoding,
               avg(log_price) OVER (PARTITION BY product_id) AS leaky_encoding
        FROM valid QUALIFY held_out"""
    predictions = queries.price_model_target_encoding(spark, awkward_dir)
    assert_matches_sql(
        predictions.drop("prediction", "leaky_prediction"), sql, awkward_dir
    )
    leak_free_r2, leaky_r2 = predictions.agg(
        r_squared("log_price", "prediction"), r_squared("log_price", "leaky_prediction")
    ).first()
    assert 0.15 <= leak_free_r2 < leaky_r2


def test_held_out_prices_do_not_leak_into_train_encoded_model(spark, data_dir):
    snapshots = read_table(spark, data_dir, "price_snapshots")
    perturbed = snapshots.withColumn(
        "price", col("price") * when(is_held_out("snapshot_id"), 50).otherwise(1)
    )
    original_predictions, perturbed_predictions = (
        prices.run_target_encoding_experiment(df).select("snapshot_id", "prediction")
        for df in (snapshots, perturbed)
    )
    assert_rows(perturbed_predictions, collect_sorted_rows(original_predictions))


def test_engineered_features_outperform_baseline(spark, awkward_dir):
    sql = rf"""
        WITH {VALID_SNAPSHOTS_CTE}
        SELECT snapshot_id, log_price, isodow(captured_at) - 1 AS day_of_week, month(captured_at) AS month,
               hour(captured_at) AS hour, isodow(captured_at) > 5 AS is_weekend, length(title) AS title_length,
               len(regexp_extract_all(title, '[^ \t\n\v\f\r]+')) AS title_words,
               len(regexp_extract_all(title, '\d')) AS title_digits
        FROM valid JOIN products USING (product_id) WHERE held_out"""
    predictions = queries.price_model_engineered_features(spark, awkward_dir)
    assert_matches_sql(
        predictions.drop("prediction", "baseline_prediction"), sql, awkward_dir
    )
    engineered_r2, baseline_r2 = predictions.agg(
        r_squared("log_price", "prediction"),
        r_squared("log_price", "baseline_prediction"),
    ).first()
    assert engineered_r2 >= max(0.25, baseline_r2 + 0.15)


def reference_gradient_descent(rows: list[tuple], steps: int) -> list[tuple]:
    data = np.array(rows, dtype=float)
    x_raw, y = data[:, :-1], data[:, -1]
    has_variance = x_raw.min(axis=0) < x_raw.max(axis=0)
    x = np.column_stack(
        [
            has_variance
            * (x_raw - x_raw.mean(axis=0))
            / np.where(has_variance, x_raw.std(axis=0), 1),
            np.ones(len(y)),
        ]
    )
    weights, history = np.zeros(x.shape[1]), []
    for step in range(1, steps + 1):
        errors = x @ weights - y
        weights = weights - 0.1 * 2 * x.T @ errors / len(y)
        history.append((step, np.mean(errors**2), *weights))
    return history


def test_gradient_descent_matches_full_batch_reference(spark, awkward_dir):
    sql = """
        SELECT discount_pct, seller_rating, units_sold FROM price_snapshots
        WHERE isfinite(discount_pct) AND isfinite(seller_rating) AND units_sold IS NOT NULL"""
    expected = reference_gradient_descent(
        connect_duckdb(awkward_dir).sql(sql).fetchall(), 200
    )
    assert_rows(queries.gradient_descent_regression(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "rows", [[(0.1, 1.0, 3.0), (0.1, 2.0, 5.0), (0.1, 4.0, 4.0)], [(1.0, 2.0, 3.0)], []]
)
def test_gradient_descent_handles_constant_features_and_empty_input(frame, rows):
    history = run_gradient_descent(
        frame(rows, "a double, b double, y double"),
        {"w_a": "a", "w_b": "b"},
        "y",
        5,
        0.1,
    )
    assert_rows(history, reference_gradient_descent(rows, 5) if rows else [])


def test_enrichment_accepts_correct_labels_and_quarantines_low_confidence_records(
    spark, data_dir
):
    true_labels = (
        read_table(spark, data_dir, "products")
        .selectExpr("product_id", "category AS true_category")
        .dropna()
    )
    routed = queries.catalog_model_enrichment(spark, data_dir).join(
        true_labels, "product_id"
    )
    accuracy = avg((col("category") == col("true_category")).cast("int"))
    metrics = {
        dest: values
        for dest, *values in routed.groupBy("destination")
        .agg(count("*"), accuracy)
        .collect()
    }
    assert metrics["catalog"][0] > 2 * metrics["quarantine"][0] > 0
    assert metrics["catalog"][1] > max(0.9, metrics["quarantine"][1])
    assert (
        routed.where(is_held_out("product_id"))
        .where("destination = 'catalog'")
        .agg(accuracy)
        .first()[0]
        > 0.9
    )


def test_quality_gate_quarantines_truncated_pages_of_held_out_products(
    spark, data_dir, root
):
    products = read_table(spark, data_dir, "products")
    fetches = read_table(spark, data_dir, "page_fetches")
    # Simulate corruption by truncating a third of the pages at a pseudorandom offset.
    length = F.length("body")
    truncate_at = when(
        col("product_id") % 3 == 0, pmod(F.hash("fetch_id"), length + 1)
    ).otherwise(length)
    labeller = enrichment.make_catalog_labeller(
        products.where(~is_held_out("product_id"))
    )
    routed = enrichment.enrich_products(
        fetches.withColumn("body", left("body", truncate_at)), products, labeller, root
    )
    metrics = enrichment.evaluate_quality_gate(
        routed, products.where(is_held_out("product_id"))
    ).first()
    assert (
        metrics.records >= 20
        and metrics.catalog_precision >= 0.8
        and metrics.quarantine_recall >= 0.7
    )


def test_regression_supports_thousands_of_features(spark):
    examples = spark.range(10_000).select(
        col("id").alias("snapshot_id"),
        (col("id") % 5000).alias("source_id"),
        (col("id") % 10 / 1).alias("log_price"),
        (col("id") >= 5000).alias("held_out"),
    )
    predictions = prices._fit_and_predict_held_out(
        examples, {"prediction": ["source_id"]}, ["source_id"]
    )
    assert predictions.agg(r_squared("log_price", "prediction")).first()[0] > 0.99


def test_classifier_retains_rarest_token_in_large_vocabulary(spark, frame):
    common = spark.range(270).selectExpr(
        "array_join(sequence(id * 1000, id * 1000 + 999)::array<string>, ' ')", "'a'"
    )
    train_df = (
        common.union(common)
        .union(frame([("rare", "b")], "title string, c string"))
        .toDF("title", "category")
    )
    assert (
        TitleClassifier(train_df, smoothing=1e-3)
        .predict(frame([("rare",)], "title string"))
        .first()[1]
        == "b"
    )


def test_routing_report_scores_only_records_with_catalog_labels(frame):
    schema = "product_id bigint, category string, brand string"
    predictions = [(1, "toys", None), (2, "toys", "Acme"), (3, "toys", "Acme")]
    routed = frame(
        [(*row, "catalog", None) for row in predictions],
        f"{schema}, destination string, reason string",
    )
    report = enrichment.routing_report(
        routed, frame([(1, "toys", "Acme"), (2, None, "Acme")], schema)
    )
    assert_rows(report, [("catalog", None, 3, 1.0, 0.5)])


def test_llm_labeller_tolerates_failures_and_rejects_hallucinated_labels(frame):
    # Mock LLM responses.
    responses = {
        "Acme kettle": 'Sure! ```json\n{"category": "kitchen", "brand": "ACME", "confidence": 0.9}\n```',
        "Acme ball": json.dumps(
            {"category": "spheres", "brand": "Other", "confidence": 1}
        ),
        "Acme wok": "I am not sure {",
    }

    def mock_complete(prompt: str) -> str:
        for title, response in responses.items():
            if title in prompt:
                return response
        raise TimeoutError

    records = frame(
        [(title, None) for title in [*responses, "slow"]],
        "title string, description string",
    )
    labelled = enrichment.make_llm_labeller(lambda: mock_complete, ["kitchen", "toys"])(
        records
    ).drop("description")
    unlabelled = [
        (title, None, None, 0.0) for title in ("Acme ball", "Acme wok", "slow")
    ]
    assert_rows(labelled, [("Acme kettle", "kitchen", "ACME", 0.9), *unlabelled])
