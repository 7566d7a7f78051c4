"""Data quality validation and monitoring for scraped product records."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    map_entries,
    struct,
    transform_values,
    when,
)

from priceloom.crawl.extraction import FIELD_SELECTORS, with_page_fields
from priceloom.crawl.fetches import (
    PRODUCT_DAY_KEY,
    parse_api_records,
    get_latest_daily_fetches,
    filter_successful_fetches,
)
from priceloom.functions.json_records import MISTYPED, has_value
from priceloom.functions.json_values import as_string, is_present
from priceloom.functions.money import ratio
from priceloom.functions.rules import all_failed_rules, first_failed_rule, is_true
from priceloom.functions.text import has_content
from priceloom.functions.times import on_days
from priceloom.operators.joins import union_all
from priceloom.operators.parsing import with_parsed_json
from priceloom.session import run_concurrently
from priceloom.sources.formats import JSON_LINES
from priceloom.sources.scratch import stage
from priceloom.sources.stored import StoredTable, replace_tables

CURRENCIES = ("USD", "EUR", "GBP", "CAD")
TRUNCATION_MARK = "[TRNC]"

API_SCHEMA = (
    "id bigint, slug string, url string, title string, category string, brand string, price double, currency string,"
    " in_stock boolean, seller_id bigint, seller_name string, review_count bigint, rating double, description string,"
    " shipping_info struct<free boolean, eta_days int, carrier string>"
)
# Required API fields that have no dedicated validation rule.
REQUIRED_FIELDS = (
    "id",
    "slug",
    "url",
    "category",
    "brand",
    "in_stock",
    "seller_id",
    "review_count",
)

# The cost of fetching a page, and the extra cost of rendering it to get its details.
PAGE_COST = 1.0
RENDER_COST = 7.0


def validate_api_records(fetches: DataFrame, root: str) -> DataFrame:
    """Flatten and validate API records, returning every record with its validation result.

    Writes the ``clean``, ``quarantine`` and ``report`` tables under ``root``.
    """
    is_clean = col("reasons") == ""
    validated = stage(
        _with_failure_reasons(fetches).withColumn("body", when(~is_clean, col("body")))
    )
    outputs = {
        "clean": validated.where(is_clean).drop("reasons", "body"),
        "quarantine": validated.where(~is_clean),
        "report": validated.agg(
            count_if(is_clean).alias("clean"), count_if(~is_clean).alias("quarantined")
        ),
    }
    tables = replace_tables(root, outputs, JSON_LINES)
    results = union_all([tables["clean"], tables["quarantine"]]).fillna({"reasons": ""})
    return results.withColumn("is_clean", is_clean)


def compute_field_completeness(
    fetches: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Compute the daily completeness of each API field and flag fields below their threshold."""
    populated_flags = transform_values(
        "record",
        lambda _, value: coalesce(has_content(as_string(value)), is_present(value)),
    )
    # Sentinels give monitored fields a row even if no record has them. The null key counts each day's records.
    sentinels = array(
        *(
            struct(lit(name).alias("key"), lit(name is None).alias("value"))
            for name in [None, *thresholds]
        )
    )
    counts = stage(
        parse_api_records(fetches)
        .select("crawl_day", inline(concat(map_entries(populated_flags), sentinels)))
        .groupBy("crawl_day", col("key").alias("field"))
        .agg(count_if("value").alias("complete"))
    )
    field = col("field")
    totals = counts.where(field.isNull()).select(
        "crawl_day", col("complete").alias("records")
    )
    completeness = col("complete") / col("records")
    threshold_cases = (
        when(field == name, minimum) for name, minimum in thresholds.items()
    )
    threshold = coalesce(*threshold_cases, lit(None).cast("double"))
    return (
        counts.where(field.isNotNull())
        .join(totals, "crawl_day")
        .select("crawl_day", "field", "records", "complete")
        .withColumns(
            {
                "completeness": completeness,
                "threshold": threshold,
                "alert": is_true(completeness < threshold),
            }
        )
    )


def compute_layout_completeness(fetches: DataFrame, threshold: float) -> DataFrame:
    """Compute extraction completeness per day, page layout and field, and flag values below ``threshold``.

    When a site changes a template, that layout's completeness drops long before overall completeness does.
    """
    return (
        with_page_fields(filter_successful_fetches(fetches, "html"))
        .groupBy("crawl_day", "layout")
        .agg(
            count("*").alias("pages"),
            *(count(name).alias(name) for name in FIELD_SELECTORS),
        )
        .unpivot(
            ["crawl_day", "layout", "pages"],
            list(FIELD_SELECTORS),
            "field",
            "extracted",
        )
        .withColumn("completeness", col("extracted") / col("pages"))
        .withColumn("alert", col("completeness") < threshold)
    )


def compare_render_policies(fetches: DataFrame, target: float) -> DataFrame:
    """Compare the daily cost and completeness of rendering no products, all products, or only those with reviews."""
    products = get_latest_daily_fetches(
        parse_api_records(fetches, "review_count double"), "record.review_count"
    )
    daily_counts = products.groupBy("crawl_day").agg(
        count("*").alias("n_products"),
        count_if(col("review_count") > 0).alias("needed"),
    )
    policies = create_map(
        lit("none"), lit(0), lit("all"), "n_products", lit("routed"), "needed"
    )
    cost = _compute_crawl_cost(col("n_products"), col("n_rendered"))
    completeness = coalesce(
        ratio(least("n_rendered", "needed"), col("needed")), lit(1.0)
    )
    return daily_counts.select(
        "*", explode(policies).alias("policy", "n_rendered")
    ).select(
        "crawl_day",
        "policy",
        "n_products",
        "n_rendered",
        cost.alias("cost"),
        (cost / col("n_products") * 1_000_000).alias("cost_per_million"),
        completeness.alias("completeness"),
        (completeness >= target).alias("meets_target"),
    )


class CrawlRun:
    """Builds daily clean and quarantined records from product pages, enriching only products that have reviews."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.clean, self.quarantine, self.summary = (
            StoredTable(spark, f"{root}/{name}", "crawl_day", JSON_LINES)
            for name in ("clean", "quarantine", "summary")
        )

    def process(self, fetches: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the clean, quarantine and summary partitions for ``days``."""
        records = stage(
            _build_crawl_records(fetches.where(on_days(col("fetched_at"), days)))
        )
        is_clean = col("reason").isNull()
        summary = records.groupBy("crawl_day").agg(
            count_if(is_clean).alias("clean"),
            count_if(~is_clean).alias("quarantined"),
            count_if("rendered").alias("rendered"),
            struct(
                *((count(name) / count("*")).alias(name) for name in FIELD_SELECTORS)
            ).alias("completeness"),
            _compute_crawl_cost(count("*"), count_if("rendered")).alias("cost"),
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.clean.replace_partitions(
                    records.where(is_clean).drop("reason"), days
                ),
                lambda: self.quarantine.replace_partitions(
                    records.where(~is_clean), days
                ),
                lambda: self.summary.replace_partitions(summary, days),
            ],
        )

    def records(self) -> DataFrame:
        """Return all stored records. ``reason`` is null for clean records."""
        return union_all([self.clean.read(), self.quarantine.read()])


def _build_content_rules(has_price: Column) -> dict[str, Column]:
    """Build the validation rules shared by HTML and API records."""
    return {
        "missing_price": has_price,
        "price_na": ~has_price | col("price").isNotNull(),
        "negative_price": col("price").isNull() | (col("price") > 0),
        "bad_currency": col("currency").isin(*CURRENCIES),
        "empty_title": has_content(col("title")),
        "truncated": ~col("description").contains(TRUNCATION_MARK),
    }


def _with_failure_reasons(fetches: DataFrame) -> DataFrame:
    record = col("record")
    shipping_columns = {
        f"shipping_{name}": record["shipping_info"][name]
        for name in ("free", "eta_days", "carrier")
    }
    rules = _build_content_rules(has_value(record, "price")) | {
        "bad_rating": col("rating").isNotNull()
        | (~has_value(record, "rating") & (col("review_count") == 0)),
        "bad_field": least(*map(isnotnull, REQUIRED_FIELDS)),
    }
    reasons = when(record.isNull(), "malformed").otherwise(all_failed_rules(rules))
    flattened = with_parsed_json(
        filter_successful_fetches(fetches, "api"), "body", API_SCHEMA
    ).select("fetch_id", "body", "record", "record.*")
    return flattened.withColumns({**shipping_columns, "reasons": reasons}).drop(
        "record", "shipping_info", MISTYPED
    )


def _build_crawl_records(fetches: DataFrame) -> DataFrame:
    reason = first_failed_rule(_build_content_rules(col("price_text").isNotNull()))
    pages = get_latest_daily_fetches(
        with_page_fields(filter_successful_fetches(fetches, "html")),
        *FIELD_SELECTORS,
        reason.alias("reason"),
    )
    api_records = parse_api_records(
        fetches, "rating double, shipping_info struct<carrier string>"
    )
    details = get_latest_daily_fetches(
        api_records, "record.rating", "record.shipping_info.carrier"
    )
    is_rendered = is_true(col("review_count") > 0)
    detail_columns = {
        name: when(is_rendered, col(name)) for name in ("rating", "carrier")
    }
    return pages.join(details, PRODUCT_DAY_KEY, "left").withColumns(
        {"rendered": is_rendered, **detail_columns}
    )


def _compute_crawl_cost(page_count: Column, rendered_count: Column) -> Column:
    return page_count * PAGE_COST + rendered_count * RENDER_COST
