"""Marketplace reports, most of which use point-in-time attributes as of each observation."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    grouping_id,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    to_date,
    when,
)

from priceloom.functions.money import rounded_mean, share
from priceloom.functions.times import (
    moment,
    month_key,
    month_start,
    quarter_key,
    in_time_range,
)
from priceloom.marketplace import events as log
from priceloom.marketplace.events import EVENT_ORDER, LISTING_KEY, is_event_type
from priceloom.operators.history import asof_join, last_non_null
from priceloom.operators.ranking import latest_per_key, top_n_per_group
from priceloom.sources.scratch import stage


def listing_status_by_shop(events: DataFrame, lost_in: int) -> DataFrame:
    """Return each shop's active listing count and the listings delisted in year ``lost_in`` and never relisted."""
    is_lost = ~col("is_active") & (F.year("event_time") == lost_in)
    lost_listing = when(
        is_lost, struct("product_code", to_date("event_time").alias("delisted_date"))
    )
    return (
        log.current_listings(events)
        .groupBy("shop_code")
        .agg(
            count_if("is_active").alias("active_listings"),
            sort_array(collect_list(lost_listing)).alias("lost_listings"),
        )
    )


def lost_listings(events: DataFrame, lost_in: int) -> DataFrame:
    """Return one row per lost listing, avoiding the unbounded per-shop arrays of ``listing_status_by_shop``."""
    delisted = log.current_listings(events).where(
        ~col("is_active") & (F.year("event_time") == lost_in)
    )
    return delisted.select(*LISTING_KEY, to_date("event_time").alias("delisted_date"))


def get_latest_prices(events: DataFrame) -> DataFrame:
    """Return each listing's latest USD price by event time, regardless of ingestion order."""
    prices = log.observations(events).select(
        "product_code", "shop_code", "event_time", "price_usd"
    )
    return latest_per_key(prices, LISTING_KEY, ["event_time"])


def daily_price_stats(events: DataFrame, start: date, days: int) -> DataFrame:
    """Compute each observed product's daily min, max and mean USD price over ``days`` days, including empty days."""
    end = start + timedelta(days=days)
    price_stats = struct(
        count("*").alias("observation_count"),
        F.min("price_usd").alias("min_price_usd"),
        F.max("price_usd").alias("max_price_usd"),
        rounded_mean("price_usd", 18, 4).alias("avg_price_usd"),
    )
    stats_by_product = (
        _get_observations_between(events, start, end)
        .groupBy("product_code", to_date("event_time").alias("day"))
        .agg(price_stats.alias("band"))
        .groupBy("product_code")
        .agg(map_from_entries(collect_list(struct("day", "band"))).alias("bands"))
    )
    return (
        stats_by_product.withColumn(
            "day", explode(sequence(lit(start), date_sub(lit(end), 1)))
        )
        .withColumn("band", col("bands")[col("day")])
        .select("product_code", "day", "band.*")
        .fillna({"observation_count": 0})
    )


def prices_by_country_and_tier(events: DataFrame, start: date, end: date) -> DataFrame:
    """Compute the mean USD price by shop country and tier as of each observation."""
    shop_attributes = ("country", "tier")
    history = log.shop_history(events, shop_attributes)
    return (
        asof_join(
            _get_observations_between(events, start, end),
            history,
            ["shop_code"],
            "event_time",
            shop_attributes,
        )
        .groupBy(*shop_attributes)
        .agg(
            count("*").alias("observation_count"),
            rounded_mean("price_usd", 18, 4).alias("avg_price_usd"),
        )
    )


def monthly_restatement(events: DataFrame, year: int) -> DataFrame:
    """Compute the mean USD price by month and category, over all data and over data ingested by month end."""
    cutoff = add_months(month_start(col("event_time")), 1).cast("timestamp_ntz")
    is_on_time = col("ingested_at") <= cutoff
    return (
        _get_observations_with_product(events, year, "category")
        .groupBy(month_key(col("event_time")).alias("month"), "category")
        .agg(
            count("*").alias("observation_count"),
            rounded_mean("price_usd", 18, 4).alias("avg_price_usd_all"),
            count_if(is_on_time).alias("count_by_cutoff"),
            rounded_mean(when(is_on_time, col("price_usd")), 18, 4).alias(
                "avg_price_usd_by_cutoff"
            ),
        )
    )


def quarterly_top_brands(events: DataFrame, year: int, limit: int) -> DataFrame:
    """Return each quarter's top brands by observation count, using the product's brand as of each observation."""
    counts = (
        _get_observations_with_product(events, year, "brand")
        .groupBy(quarter_key(col("event_time")).alias("quarter"), "brand")
        .agg(count("brand").alias("observation_count"))
        .where(col("observation_count") > 0)
    )
    ranked = top_n_per_group(
        counts, ["quarter"], [desc("observation_count"), "brand"], limit
    )
    return ranked.select("quarter", "rank", "brand", "observation_count")


def compare_brands_at_dates(
    events: DataFrame, earlier_date: date, later_date: date
) -> DataFrame:
    """Compare each discovered product's brand as of the start of two dates."""
    products = log.product_changes(events).withColumnRenamed("product_code", "code")
    return _compare_attribute_as_of(
        products,
        "brand",
        earlier_date,
        later_date,
        having=is_event_type("product_discovered"),
    )


def shops_renamed_before(events: DataFrame, cutoff: date) -> DataFrame:
    """Compare the name as of ``cutoff`` with the current name for shops renamed before that date."""
    shops = log.shop_changes(events).withColumnRenamed("shop_code", "code")
    is_rename_before_cutoff = is_event_type("shop_renamed") & (
        col("event_time") < moment(cutoff)
    )
    return _compare_attribute_as_of(
        shops, "shop_name", cutoff, None, having=is_rename_before_cutoff
    )


def count_discoveries_in_tier(events: DataFrame, tier: str) -> DataFrame:
    """Count the ``listings`` each shop discovered while in ``tier``, with a grand total row."""
    discovery_events = events.where(is_event_type("product_discovered")).dropna(
        subset=LISTING_KEY
    )
    listings = discovery_events.groupBy(*LISTING_KEY).agg(
        F.min("event_time").alias("event_time")
    )
    counts_by_shop = stage(
        asof_join(
            listings,
            log.shop_history(events, ("tier",)),
            ["shop_code"],
            "event_time",
            ["tier"],
        )
        .groupBy("shop_code")
        .agg(count_if(col("tier") == tier).alias("listings"))
        .where(col("listings") > 0)
    )
    grand_total = counts_by_shop.agg(
        lit(True), lit("TOTAL"), coalesce(F.sum("listings"), lit(0))
    )
    return counts_by_shop.select(lit(False).alias("is_total"), "*").union(grand_total)


def late_arrival_rates(events: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    """Compute the share of observations exceeding ``allowed_lateness`` by month and currency, with all cube totals."""
    is_late = col("ingested_at") > col("event_time") + allowed_lateness
    counts = (
        log.observations(events)
        .groupBy(month_key(col("event_time")).alias("month"), "currency")
        .agg(count("*").alias("observed"), count_if(is_late).alias("late"))
        .cube("month", "currency")
        .agg(
            grouping_id().cast("int").alias("total_level"),
            F.sum("observed").alias("observation_count"),
            F.sum("late").alias("late_count"),
        )
    )
    return counts.select(
        "total_level",
        when(col("total_level") >= 2, "ALL").otherwise(col("month")).alias("month"),
        when(col("total_level").isin(1, 3), "ALL")
        .otherwise(col("currency"))
        .alias("currency"),
        "observation_count",
        "late_count",
        share(col("late_count"), col("observation_count")).alias("late_share"),
    )


def _get_observations_between(events: DataFrame, start: date, end: date) -> DataFrame:
    return log.observations(
        events.where(in_time_range(col("event_time"), start, end))
    ).drop("price", "currency")


def _get_observations_with_product(
    events: DataFrame, year: int, attribute: str
) -> DataFrame:
    observations = _get_observations_between(
        events, date(year, 1, 1), date(year + 1, 1, 1)
    )
    return asof_join(
        observations,
        log.product_history(events, (attribute,)),
        ["product_code"],
        "event_time",
        [attribute],
    )


def _compare_attribute_as_of(
    changes: DataFrame,
    attribute: str,
    earlier_date: date,
    later_date: date | None,
    having: Column,
) -> DataFrame:
    """Compare an attribute as of two dates for codes with an event matching ``having``.

    If ``later_date`` is None, the latest value in the log is used.
    """

    def value_as_of(as_of_date: date | None) -> Column:
        return last_non_null(
            attribute,
            EVENT_ORDER,
            None if as_of_date is None else col("event_time") <= moment(as_of_date),
        )

    return (
        changes.groupBy("code")
        .agg(
            value_as_of(earlier_date).alias("earlier_value"),
            value_as_of(later_date).alias("later_value"),
            bool_or(having).alias("qualifies"),
        )
        .where("qualifies")
        .drop("qualifies")
        .withColumn("differs", ~col("earlier_value").eqNullSafe(col("later_value")))
    )
