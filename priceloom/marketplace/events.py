"""Extract facts and entity state from the mixed event log. Events are applied by event time, not ingestion time."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from priceloom.operators.history import last_non_null, build_scd2_history
from priceloom.operators.ranking import earliest_per_key, latest_per_key

# The marketplace's fixed accounting exchange rates: amount * rate = USD.
USD_RATES = {"USD": Decimal("1.00"), "EUR": Decimal("1.08"), "GBP": Decimal("1.27")}

EVENT_ORDER = ["event_time", "event_id"]
LISTING_KEY = ["shop_code", "product_code"]
SHOP_ATTRIBUTES = ("shop_name", "country", "tier")
PRODUCT_ATTRIBUTES = ("title", "brand", "category")


def is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def filter_price_events(events: DataFrame) -> DataFrame:
    return events.where(is_event_type("price_observed")).dropna(subset=LISTING_KEY)


def deduplicate_price_events(events: DataFrame) -> DataFrame:
    """Deduplicate price events by listing and event time, keeping the earliest ingested."""
    prices = filter_price_events(events).select(
        *LISTING_KEY, "event_time", "ingested_at", "event_id", "price", "currency"
    )
    return earliest_per_key(
        prices, [*LISTING_KEY, "event_time"], ["ingested_at", "event_id"]
    )


def observations(events: DataFrame) -> DataFrame:
    """Return the output of ``deduplicate_price_events`` with ``price_usd`` added and ``event_id`` dropped."""
    deduplicated = deduplicate_price_events(events).drop("event_id")
    rate = coalesce(
        *(
            when(col("currency") == currency, rate)
            for currency, rate in USD_RATES.items()
        )
    )
    return deduplicated.withColumn(
        "price_usd", (col("price") * rate).cast("decimal(18,4)")
    )


def shop_changes(events: DataFrame) -> DataFrame:
    changes = events.where(
        is_event_type("shop_registered", "shop_renamed", "shop_tier_changed")
    )
    return changes.dropna(subset="shop_code").select(
        "shop_code", "event_type", *EVENT_ORDER, *SHOP_ATTRIBUTES
    )


def product_changes(events: DataFrame) -> DataFrame:
    """Return each product's first discovery event and its attribute updates. Later discoveries are ignored."""
    rows = events.dropna(subset="product_code").select(
        "product_code", "event_type", *EVENT_ORDER, *PRODUCT_ATTRIBUTES
    )
    discoveries = earliest_per_key(
        rows.where(is_event_type("product_discovered")), ["product_code"], EVENT_ORDER
    )
    return discoveries.unionByName(rows.where(is_event_type("product_attrs_changed")))


def listing_changes(events: DataFrame) -> DataFrame:
    changes = events.where(
        is_event_type("product_discovered", "product_relisted", "product_delisted")
    )
    is_active = ~is_event_type("product_delisted")
    return changes.dropna(subset=LISTING_KEY).select(
        *LISTING_KEY, *EVENT_ORDER, is_active.alias("is_active")
    )


def trackings(events: DataFrame) -> DataFrame:
    """Return one row per client and tracked product, with the time tracking began."""
    tracking_key = ["client_code", "product_code"]
    tracking_events = events.where(is_event_type("product_tracked")).dropna(
        subset=tracking_key
    )
    return tracking_events.groupBy(*tracking_key).agg(
        F.min("event_time").alias("tracked_since")
    )


def shop_history(
    events: DataFrame, attributes: tuple[str, ...] = SHOP_ATTRIBUTES
) -> DataFrame:
    return build_scd2_history(
        shop_changes(events), ["shop_code"], *EVENT_ORDER, attributes
    )


def product_history(
    events: DataFrame, attributes: tuple[str, ...] = PRODUCT_ATTRIBUTES
) -> DataFrame:
    return build_scd2_history(
        product_changes(events), ["product_code"], *EVENT_ORDER, attributes
    )


def listing_history(events: DataFrame) -> DataFrame:
    return build_scd2_history(
        listing_changes(events), LISTING_KEY, *EVENT_ORDER, ["is_active"]
    )


def current_shops(events: DataFrame) -> DataFrame:
    return _get_latest_attributes(shop_changes(events), "shop_code", SHOP_ATTRIBUTES)


def current_products(events: DataFrame) -> DataFrame:
    return _get_latest_attributes(
        product_changes(events), "product_code", PRODUCT_ATTRIBUTES
    )


def current_listings(events: DataFrame) -> DataFrame:
    """Return each listing's current state and the ``event_time`` of the latest event that set it."""
    return latest_per_key(listing_changes(events), LISTING_KEY, EVENT_ORDER).drop(
        "event_id"
    )


def _get_latest_attributes(
    changes: DataFrame, key_col: str, attributes: tuple[str, ...]
) -> DataFrame:
    return changes.groupBy(key_col).agg(
        *(last_non_null(name, EVENT_ORDER).alias(name) for name in attributes)
    )
