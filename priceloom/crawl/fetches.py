"""Fetch log filters and daily crawler health metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from priceloom.operators.parsing import parse_valid_json
from priceloom.operators.ranking import latest_per_key

FETCH_ORDER = ["fetched_at", "fetch_id"]
PRODUCT_DAY_KEY = ["crawl_day", "product_id"]
HTTP_OK = 200
LATENCY_BOUNDS_MS = (50, 100, 250, 500, 1000, 2500, 10000)


def with_crawl_day(fetches: DataFrame) -> DataFrame:
    return fetches.withColumn("crawl_day", to_date("fetched_at"))


def filter_successful_fetches(fetches: DataFrame, kind: str) -> DataFrame:
    return with_crawl_day(fetches).where(
        (col("kind") == kind) & (col("http_status") == HTTP_OK)
    )


def parse_api_records(fetches: DataFrame, schema: str | None = None) -> DataFrame:
    """Parse the bodies of successful API fetches into ``record``, dropping those that are not JSON objects."""
    return parse_valid_json(filter_successful_fetches(fetches, "api"), "body", schema)


def get_latest_daily_fetches(fetches: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` from the latest fetch per product and day, projecting first to avoid shuffling bodies."""
    product_fetches = fetches.where(col("product_id").isNotNull()).select(
        *PRODUCT_DAY_KEY, *FETCH_ORDER, *columns
    )
    return latest_per_key(product_fetches, PRODUCT_DAY_KEY, FETCH_ORDER).drop(
        *FETCH_ORDER
    )


def compute_fetch_metrics(fetches: DataFrame) -> DataFrame:
    """Compute labelled metrics per day and kind: pages fetched, errors by reason and a cumulative latency histogram."""
    status = col("http_status")
    latency = col("latency_ms")
    error = when(status.isNull(), "timeout").when(
        ~status.between(200, 299), format_string("http_%d", status)
    )

    def build_metric(name: str, label: Column | str, value: Column) -> Column:
        return struct(
            lit(name).alias("metric"), lit(label).alias("label"), value.alias("value")
        )

    metrics = array(
        build_metric("pages_fetched", "", count_if(col("error").isNull())),
        build_metric("fetch_errors", col("error"), count("*")),
        *(
            build_metric("latency_bucket", str(bound), count_if(latency <= bound))
            for bound in LATENCY_BOUNDS_MS
        ),
        build_metric("latency_bucket", "+Inf", count(latency)),
        build_metric("latency_sum_ms", "", coalesce(F.sum(latency), lit(0))),
    )
    return (
        with_crawl_day(fetches)
        .withColumn("error", error)
        .groupBy("crawl_day", "kind", "error")
        .agg(metrics.alias("metrics"))
        .select("crawl_day", "kind", inline("metrics"))
        .where(col("label").isNotNull())
        .groupBy("crawl_day", "kind", "metric", "label")
        .agg(F.sum("value").alias("value"))
    )


def compute_catalog_coverage(fetches: DataFrame, products: DataFrame) -> DataFrame:
    """Count reached, failed and unattempted catalog products per crawl day, plus requested IDs not in the catalog."""
    attempts = (
        with_crawl_day(fetches.where(col("product_id").isNotNull()))
        .groupBy(*PRODUCT_DAY_KEY)
        .agg((count_if(col("http_status") == HTTP_OK) > 0).alias("is_reached"))
        .join(
            products.select("product_id", lit(True).alias("is_listed")),
            "product_id",
            "left",
        )
    )
    return attempts.groupBy("crawl_day").agg(
        count_if(col("is_listed") & col("is_reached")).alias("reached"),
        count_if(col("is_listed") & ~col("is_reached")).alias("failed"),
        (products.agg(count("*")).scalar() - count("is_listed")).alias("not_tried"),
        count_if(col("is_listed").isNull()).alias("unknown"),
    )


def find_unknown_products(fetches: DataFrame, products: DataFrame) -> DataFrame:
    """Return requested product IDs missing from the catalog, with their fetch counts and first fetch time."""
    fetch_stats = (
        fetches.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("fetches"),
            count_if(col("http_status") == HTTP_OK).alias("successes"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
    )
    return fetch_stats.join(products, "product_id", "left_anti")
