"""Log-price regression models, fitted on the training set only and applied to the held-out set."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count_if,
    hour,
    length,
    lit,
    log,
    month,
    regexp_count,
    weekday,
    when,
)

from priceloom.functions.money import ratio
from priceloom.functions.rules import is_finite, is_true
from priceloom.models.evaluation import is_held_out
from priceloom.operators.joins import join_null_safe
from priceloom.pricing.snapshots import filter_valid_snapshots
from priceloom.session import run_concurrently
from priceloom.sources.scratch import stage

# Just enough L2 regularization to handle collinearity between one-hot columns and the intercept.
RIDGE_PENALTY = 1e-3
# L-BFGS, which scales to any number of features, stops when the relative loss improvement falls below this value.
TOLERANCE = 1e-4
SATURDAY = 5


def run_target_encoding_experiment(snapshots: DataFrame) -> DataFrame:
    """Predict log prices using each product's mean log price as a feature, with and without target leakage.

    The leak-free model uses leave-one-out encoding for training rows. Otherwise it would overfit to the
    encoding of rare products.
    """
    examples = _prepare_examples(snapshots)
    target = col("log_price")
    is_train = ~col("held_out")
    product_stats = stage(
        examples.groupBy("product_id").agg(
            F.sum(when(is_train, target)).alias("train_sum"),
            count_if(is_train).alias("train_count"),
            avg(target).alias("leaky_encoding"),
        )
    )
    global_mean = lit(
        product_stats.agg(ratio(F.sum("train_sum"), F.sum("train_count"))).first()[0]
    ).cast("double")
    train_flag = is_train.cast("int")
    features = {
        "train_encoding": coalesce(
            ratio(
                col("train_sum") - train_flag * target, col("train_count") - train_flag
            ),
            global_mean,
        ),
        "day_of_week": weekday("captured_at"),
        **_impute_with_indicator("seller_rating"),
        **_impute_with_indicator("discount_pct"),
    }
    categorical = ["category", "source_id", "day_of_week"]
    base_features = [
        *categorical,
        *_impute_with_indicator("seller_rating"),
        *_impute_with_indicator("discount_pct"),
        "in_stock",
    ]
    feature_sets = {
        "prediction": [*base_features, "train_encoding"],
        "leaky_prediction": [*base_features, "leaky_encoding"],
    }
    encoded = join_null_safe(examples, product_stats, ["product_id"]).withColumns(
        features
    )
    predictions = _fit_and_predict_held_out(encoded, feature_sets, categorical)
    return predictions.select(
        "snapshot_id", "log_price", "train_encoding", "leaky_encoding", *feature_sets
    )


def run_feature_experiment(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Predict log prices from category, source, calendar and title features, and with a raw-column baseline."""
    calendar_features = {
        "day_of_week": weekday("captured_at"),
        "month": month("captured_at"),
        "hour": hour("captured_at"),
        "is_weekend": weekday("captured_at") >= SATURDAY,
    }
    title_features = {
        "title_length": length("title"),
        "title_words": regexp_count("title", lit(r"\S+")),
        "title_digits": regexp_count("title", lit("[0-9]")),
    }
    examples = (
        _prepare_examples(snapshots)
        .join(
            products.withColumns(title_features).select("product_id", *title_features),
            "product_id",
        )
        .withColumns(calendar_features | _impute_with_indicator("seller_rating"))
    )
    feature_sets = {
        "baseline_prediction": [
            *_impute_with_indicator("seller_rating"),
            "in_stock",
            "hour",
        ],
        "prediction": ["category", "source_id", *calendar_features, *title_features],
    }
    predictions = _fit_and_predict_held_out(
        examples,
        feature_sets,
        categorical=["category", "source_id", "day_of_week", "month"],
    )
    return predictions.select(
        "snapshot_id", "log_price", *calendar_features, *title_features, *feature_sets
    )


def _prepare_examples(snapshots: DataFrame) -> DataFrame:
    return filter_valid_snapshots(snapshots).withColumns(
        {"log_price": log("price"), "held_out": is_held_out("snapshot_id")}
    )


def _impute_with_indicator(column: str) -> dict[str, Column]:
    """Impute missing numeric values with 0 and add an indicator so the model can learn the effect of missingness."""
    is_known = is_true(is_finite(col(column)))
    return {
        f"{column}_value": when(is_known, col(column)).otherwise(0.0),
        f"{column}_known": is_known,
    }


def _fit_and_predict_held_out(
    examples: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    categorical: Sequence[str],
) -> DataFrame:
    """Fit a standardized ridge regression for each named feature set and predict the held-out rows.

    Unseen categories are encoded as zeros. Predictions are null if the training set is empty.
    """
    feature_cols = dict.fromkeys(
        name for features in feature_sets.values() for name in features
    )
    examples = stage(
        examples.select("snapshot_id", "log_price", "held_out", *feature_cols)
    )
    # Add a prefix because Spark names each one-hot indicator after its value and rejects empty names.
    labels = {
        f"{name}_label": concat(lit("="), col(name).cast("string"))
        for name in categorical
    }
    examples = examples.withColumns(labels)
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical]
        for suffix in ("index", "indicators")
    )
    is_train = ~col("held_out")
    indexer = StringIndexer(
        inputCols=list(labels), outputCols=index_cols, handleInvalid="keep"
    )
    indexer_model = indexer.fit(examples.where(is_train))
    if not all(indexer_model.labelsArray):
        return examples.where("held_out").withColumns(
            dict.fromkeys(feature_sets, lit(None).cast("double"))
        )
    indexed = indexer_model.transform(examples)
    encoded = (
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
        .fit(indexed.where(is_train))
        .transform(indexed)
    )

    def fit_model(name: str) -> PipelineModel:
        input_cols = [
            f"{feature}_indicators" if feature in categorical else feature
            for feature in feature_sets[name]
        ]
        assembler = VectorAssembler(inputCols=input_cols, outputCol=f"{name}_features")
        column_params = {
            "featuresCol": f"{name}_features",
            "labelCol": "log_price",
            "predictionCol": name,
        }
        regression = LinearRegression(
            solver="l-bfgs", regParam=RIDGE_PENALTY, tol=TOLERANCE, **column_params
        )
        return PipelineModel(
            [assembler, regression.fit(assembler.transform(encoded.where(is_train)))]
        )

    predictions = encoded.where("held_out")
    for model in run_concurrently(
        examples.sparkSession, [partial(fit_model, name) for name in feature_sets]
    ):
        predictions = model.transform(predictions)
    return predictions
