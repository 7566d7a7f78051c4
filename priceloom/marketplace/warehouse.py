"""Warehouse models built from the event log: normalized operational tables and a star schema for analytics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    dayofmonth,
    explode,
    md5,
    month,
    sequence,
    to_date,
    unhex,
    year,
)

from priceloom.functions.times import epoch_micros, month_key, quarter_key
from priceloom.marketplace import events as log
from priceloom.operators.history import asof_join
from priceloom.session import run_concurrently
from priceloom.sources.stored import StoredTable, replace_tables


def load_relational(events: DataFrame, root: str) -> dict[str, DataFrame]:
    """Rebuild the five normalized tables under ``root`` and return the stored tables keyed by name."""
    tables = {
        "shops": log.current_shops(events),
        "products": log.current_products(events),
        "listings": log.current_listings(events),
        "observations": log.observations(events),
        "trackings": log.trackings(events),
    }
    return replace_tables(root, tables)


class StarSchema:
    """Price facts keyed to the shop and product versions valid at event time, so readers need no range joins.

    Each surrogate key is a hash of the natural key and ``valid_from``. Keys are stable across rebuilds, so facts
    and dimensions still join if a rebuild is interrupted between table writes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.dim_shop = StoredTable(spark, f"{root}/dim_shop")
        self.dim_product = StoredTable(spark, f"{root}/dim_product")
        self.dim_date = StoredTable(spark, f"{root}/dim_date")
        self.facts = StoredTable(spark, f"{root}/fact_price_observation")

    def rebuild(self, events: DataFrame) -> None:
        shops, products, _ = run_concurrently(
            self.spark,
            [
                lambda: self.dim_shop.replace(
                    _with_surrogate_key(
                        log.shop_history(events), "shop_code", "shop_key"
                    )
                ),
                lambda: self.dim_product.replace(
                    _with_surrogate_key(
                        log.product_history(events), "product_code", "product_key"
                    )
                ),
                lambda: self.dim_date.replace(_build_date_dimension(events)),
            ],
        )
        facts = log.observations(events).withColumn(
            "date_key", _date_key(col("event_time"))
        )
        price_event_keys = log.filter_price_events(events).select(
            *log.LISTING_KEY, "event_time"
        )
        for history, natural_key, surrogate_key in [
            (shops, "shop_code", "shop_key"),
            (products, "product_code", "product_key"),
        ]:
            facts = asof_join(
                facts,
                history,
                [natural_key],
                "event_time",
                [surrogate_key],
                price_event_keys,
                is_stored=True,
            )
        self.facts.replace(facts)

    def observations(self) -> DataFrame:
        """Return all facts with their dimension attributes, joined on surrogate keys only."""
        return (
            self.facts.read()
            .join(
                self.dim_shop.read().select("shop_key", *log.SHOP_ATTRIBUTES),
                "shop_key",
                "left",
            )
            .join(
                self.dim_product.read().select("product_key", "brand", "category"),
                "product_key",
                "left",
            )
            .join(self.dim_date.read(), "date_key", "left")
            .select(
                *log.LISTING_KEY,
                "event_time",
                "price_usd",
                *log.SHOP_ATTRIBUTES,
                "brand",
                "category",
                "month",
                "quarter",
            )
        )


def _with_surrogate_key(
    history: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    version_id = concat_ws("@", natural_key, epoch_micros(col("valid_from")))
    return history.select(unhex(md5(version_id)).alias(surrogate_key), "*")


def _build_date_dimension(events: DataFrame) -> DataFrame:
    date_range = events.agg(
        sequence(to_date(F.min("event_time")), to_date(F.max("event_time"))).alias(
            "days"
        )
    )
    day = col("date")
    return date_range.select(explode("days").alias("date")).select(
        _date_key(day).alias("date_key"),
        day,
        month_key(day).alias("month"),
        quarter_key(day).alias("quarter"),
    )


def _date_key(time_col: Column) -> Column:
    return year(time_col) * 10_000 + month(time_col) * 100 + dayofmonth(time_col)
