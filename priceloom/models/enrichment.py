"""Build catalog entries from scraped pages: extract, label, deduplicate and validate.

A *labeller* is a function that adds ``category``, ``brand`` and ``label_confidence`` to rows with a title and a
description. Two are provided: one trained on the catalog and one that prompts a user-supplied LLM.
"""

import json
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    format_string,
    lit,
    lower,
    pandas_udf,
    regexp_extract,
    struct,
    to_json,
    when,
    zip_with,
)

from priceloom.crawl.extraction import with_page_fields
from priceloom.crawl.fetches import FETCH_ORDER, filter_successful_fetches
from priceloom.crawl.quality import CURRENCIES
from priceloom.functions.rules import first_failed_rule, is_true
from priceloom.functions.text import non_blank, normalize_whitespace
from priceloom.models.titles import (
    TitleClassifier,
    build_brand_dictionary,
    label_with_dictionary,
)
from priceloom.operators.parsing import with_parsed_json
from priceloom.operators.ranking import latest_per_key
from priceloom.search.duplicates import cluster_duplicates
from priceloom.session import run_concurrently
from priceloom.sources.scratch import stage
from priceloom.sources.stored import StoredTable

Labeller = Callable[[DataFrame], DataFrame]

MIN_LABEL_CONFIDENCE = 0.7
MAX_MODEL_ATTEMPTS = 3
PROMPT_TEMPLATE = (
    "Classify this shop listing. Reply with one JSON object that has the keys category (one of %s), brand"
    " (as written in the title, or null) and confidence (0 to 1).\nListing: %s"
)
REPLY_SCHEMA = "category string, brand string, confidence double"


def enrich_products(
    fetches: DataFrame, embeddings: DataFrame, labeller: Labeller, root: str
) -> DataFrame:
    """Write each scraped product to the ``catalog`` or ``quarantine`` partition and return all records.

    Only the latest page per product is used, and quarantined records include a ``reason``. ``confidence`` is the
    fraction of field checks passed times the label confidence. Products identified as duplicates by their
    ``title_embedding`` share an ``article_id``.
    """
    field_rules = {
        "missing_title": col("title").isNotNull(),
        "unusable_price": col("price") > 0,
        "unknown_currency": col("currency").isin(*CURRENCIES),
        "unknown_stock": col("in_stock").isNotNull(),
    }
    label_rules = {
        "no_category": col("category").isNotNull(),
        "no_brand": col("brand").isNotNull(),
        "uncertain_label": col("label_confidence") >= MIN_LABEL_CONFIDENCE,
    }
    fields = ["product_id", "title", "description", "price", "currency", "in_stock"]
    pages = with_page_fields(
        filter_successful_fetches(fetches, "html").where(col("product_id").isNotNull())
    )
    records = stage(
        latest_per_key(
            pages.select(*fields, *FETCH_ORDER), ["product_id"], FETCH_ORDER
        ).select(*fields)
    )
    labelled, clusters = run_concurrently(
        fetches.sparkSession,
        [
            lambda: labeller(records),
            lambda: cluster_duplicates(
                embeddings.join(records, "product_id", "left_semi")
            ),
        ],
    )
    field_pass_rate = sum(
        is_true(condition).cast("int") for condition in field_rules.values()
    ) / len(field_rules)
    reason = first_failed_rule(field_rules | label_rules)
    routed = labelled.join(clusters, "product_id", "left").select(
        *fields,
        "category",
        "brand",
        coalesce("cluster_id", "product_id").alias("article_id"),
        (field_pass_rate * col("label_confidence")).alias("confidence"),
        reason.alias("reason"),
        when(reason.isNull(), "catalog").otherwise("quarantine").alias("destination"),
    )
    return StoredTable(fetches.sparkSession, root, "destination").replace(routed)


def routing_report(routed: DataFrame, products: DataFrame) -> DataFrame:
    """Report record counts and label accuracy by destination and reason, using ``products`` as ground truth."""
    ground_truth = products.select(
        "product_id", struct("category", "brand").alias("known")
    )

    def accuracy(label_col: str) -> Column:
        expected = col("known")[label_col]
        return avg(
            when(expected.isNotNull(), expected.eqNullSafe(col(label_col)).cast("int"))
        ).alias(f"{label_col}_accuracy")

    return (
        routed.join(ground_truth, "product_id", "left")
        .groupBy("destination", "reason")
        .agg(count("*").alias("records"), accuracy("category"), accuracy("brand"))
    )


def evaluate_quality_gate(routed: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row of quality gate metrics for ``products``, which must be held out from labeller training.

    A record is correct if its price is positive and its title, category and brand match the non-null ground truth.
    ``catalog_precision`` is the fraction of catalog records that are correct, and ``quarantine_recall`` is the
    fraction of incorrect records that were quarantined.
    """
    attributes = array(normalize_whitespace(col("title")), "category", "brand")
    expected_attributes = col("truth")
    ground_truth = products.select("product_id", attributes.alias("truth"))
    attributes_match = array_min(
        zip_with(
            expected_attributes,
            attributes,
            lambda expected, value: expected.isNull() | expected.eqNullSafe(value),
        )
    )
    is_correct = is_true(col("price") > 0) & attributes_match
    is_accepted = col("destination") == "catalog"
    return routed.join(ground_truth, "product_id").agg(
        count("*").alias("records"),
        avg(when(is_accepted, is_correct.cast("int"))).alias("catalog_precision"),
        avg(when(~is_correct, (~is_accepted).cast("int"))).alias("quarantine_recall"),
    )


def make_catalog_labeller(products: DataFrame) -> Labeller:
    """Create a labeller that uses a title classifier and a brand dictionary built from the catalog."""

    def add_labels(records: DataFrame) -> DataFrame:
        dictionary = build_brand_dictionary(products).withColumn(
            "keyword_of", lit(None).cast("string")
        )
        brands = label_with_dictionary(records, dictionary).select(
            "product_id", col("found_brand").alias("brand")
        )
        column_renames = {
            "predicted_category": "category",
            "category_confidence": "label_confidence",
        }
        return (
            TitleClassifier(products)
            .predict(records)
            .withColumnsRenamed(column_renames)
            .join(brands, "product_id")
        )

    return add_labels


def make_llm_labeller(
    client_factory: Callable[[], Callable[[str], str]], categories: Sequence[str]
) -> Labeller:
    """Create a labeller that prompts an LLM.

    ``client_factory`` runs once per task and returns a function from prompt to response. Responses are materialized
    before parsing, so downstream steps never call the model again. A failed call, a response without JSON, an
    unknown category or a brand missing from the title leaves the affected label null without failing the job.
    """

    @pandas_udf("string")
    def call_llm(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        completion_fn = client_factory()
        for prompts in batches:
            yield prompts.map(
                lambda prompt: _complete_with_retries(completion_fn, prompt)
            )

    def add_labels(records: DataFrame) -> DataFrame:
        prompt = format_string(
            PROMPT_TEMPLATE,
            lit(json.dumps(categories)),
            to_json(struct("title", "description")),
        )
        responses = stage(records.withColumn("reply", call_llm(prompt)))
        json_responses = responses.withColumn(
            "reply", regexp_extract("reply", r"(?s)\{.*\}", 0)
        )
        category = non_blank(col("record.category"))
        brand = non_blank(col("record.brand"))
        confidence = col("record.confidence")
        is_valid_category = category.isin(list(categories))
        return with_parsed_json(json_responses, "reply", REPLY_SCHEMA).select(
            *records.columns,
            when(is_valid_category, category).alias("category"),
            when(lower("title").contains(lower(brand)), brand).alias("brand"),
            when(is_valid_category & confidence.between(0, 1), confidence)
            .otherwise(0.0)
            .alias("label_confidence"),
        )

    return add_labels


def _complete_with_retries(
    completion_fn: Callable[[str], str], prompt: str
) -> str | None:
    """Call the model, retrying on timeouts and connection errors (``OSError``), and return None if all attempts fail.

    Any other exception indicates a bug and fails the task.
    """
    for _ in range(MAX_MODEL_ATTEMPTS):
        try:
            return completion_fn(prompt)
        except OSError:
            continue
    return None
