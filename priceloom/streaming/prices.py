"""Materialized views of the price stream and the queries built on them."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, lit, to_date

from priceloom.functions.money import ratio, total, sum_or_zero, to_integer_cents
from priceloom.functions.times import window_start
from priceloom.operators.joins import join_null_safe, join_aggregate
from priceloom.operators.ranking import latest_per_key
from priceloom.streaming.sinks import View

EVENT_DEDUP_KEYS = ["seq"]
WINDOW_DURATION = timedelta(minutes=15)


def _build_totals_view(
    name: str, keys: list[str], derive_keys: Callable[[], dict[str, Column]] = dict
) -> View:
    """Build a view of counts and price sums per key. ``derive_keys`` returns any computed key columns."""
    return View(
        name,
        lambda events: events.withColumns(
            {**derive_keys(), "cnt": lit(1), "price_sum": col("price")}
        ),
        lambda df: df.groupBy(*keys).agg(
            F.sum("cnt").alias("cnt"), sum_or_zero("price_sum").alias("price_sum")
        ),
    )


def _build_latest_per_product_view(
    name: str, order_cols: list[str], value_cols: list[str]
) -> View:
    return View(
        name,
        lambda events: events.select("product_id", *order_cols, *value_cols),
        lambda df: latest_per_key(df, ["product_id"], order_cols),
    )


def _window() -> dict[str, Column]:
    return {"window_start": window_start(col("event_ts"), WINDOW_DURATION)}


def _to_panes(events: DataFrame) -> DataFrame:
    price_cols = dict.fromkeys(("price_sum", "min_price", "max_price"), col("price"))
    return events.withColumns(
        {
            **_window(),
            "cnt": lit(1),
            "prices": isnotnull("price").cast("int"),
            **price_cols,
        }
    )


def _combine_panes(panes: DataFrame) -> DataFrame:
    return panes.groupBy("window_start", "category", "currency").agg(
        F.sum("cnt").alias("cnt"),
        F.sum("prices").alias("prices"),
        total("price_sum").alias("price_sum"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


CATEGORY_TOTALS = _build_totals_view("category_totals", ["category"])
WINDOW_TOTALS = _build_totals_view(
    "window_totals", ["window_start", "category"], _window
)
DAILY_TOTALS = _build_totals_view(
    "daily_totals", ["day", "category"], lambda: {"day": to_date("captured_at")}
)
PRICE_PANES = View("price_panes", _to_panes, _combine_panes)
LAST_PUBLISHED = _build_latest_per_product_view(
    "last_published", ["seq"], ["price", "currency", "in_stock", "event_ts", "category"]
)
NEWEST_OBSERVED = _build_latest_per_product_view(
    "newest_observed", ["event_ts", "seq"], ["price", "category"]
)
MARTS = (CATEGORY_TOTALS, WINDOW_TOTALS, LAST_PUBLISHED)


def aggregate_sliding_windows(panes: DataFrame, window_size: timedelta) -> DataFrame:
    """Compute price statistics over windows of ``window_size`` that slide by one pane.

    Each event updates a single pane. Only the pre-aggregated panes are exploded into the windows that contain them.
    """
    window_starts = array(
        *(
            col("window_start") - n * WINDOW_DURATION
            for n in range(window_size // WINDOW_DURATION)
        )
    )
    avg_price = ratio(col("price_sum"), col("prices")).alias("avg_price")
    windows = _combine_panes(panes.withColumn("window_start", explode(window_starts)))
    return windows.select(
        "window_start",
        "category",
        "currency",
        "cnt",
        avg_price,
        "min_price",
        "max_price",
    )


def build_category_overview(
    category_totals: DataFrame, window_totals: DataFrame, last_published: DataFrame
) -> DataFrame:
    """Join the three marts by category. Matching ``cnt`` and ``window_cnt`` values indicate that they are in sync."""
    window_counts = window_totals.groupBy("category").agg(
        count("*").alias("window_count"), F.sum("cnt").alias("window_cnt")
    )
    overview = join_null_safe(category_totals, window_counts, ["category"], "left")
    return join_null_safe(
        overview, _aggregate_by_category(last_published, "latest"), ["category"], "left"
    ).fillna(0)


def with_category_totals(products: DataFrame) -> DataFrame:
    """Add the category's current product count and price sum to each product's latest row."""
    return join_aggregate(
        products, _aggregate_by_category(products, "category"), ["category"]
    )


def deduplicate_and_add_cents(stream: DataFrame) -> DataFrame:
    """Deduplicate events and add the price in integer cents."""
    events = stream.select("seq", "product_id", "category", "price").dropDuplicates(
        EVENT_DEDUP_KEYS
    )
    return events.withColumn("price_cents", to_integer_cents(col("price")))


def _aggregate_by_category(products: DataFrame, prefix: str) -> DataFrame:
    return products.groupBy("category").agg(
        count("*").alias(f"{prefix}_products"),
        sum_or_zero("price").alias(f"{prefix}_price_sum"),
    )
