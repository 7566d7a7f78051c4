"""Currency conversion to USD using the exchange rate as of each snapshot's date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    least,
    sequence,
    to_date,
)


def forward_fill_daily_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill ``rate_to_usd`` to one row per currency and ``rate_day``, from its first quote to its last."""
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    rate_intervals = rates.withColumn(
        "last_day", coalesce(date_sub(next_rate_date, 1), "rate_date")
    )
    return rate_intervals.select(
        "currency",
        explode(sequence("rate_date", "last_day")).alias("rate_day"),
        "rate_to_usd",
    )


def with_usd_price(snapshots: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the exact ``price_usd``, which is null if the price is null or predates the currency's first quote.

    Forward-filling the rates turns the as-of join into equi-joins whose small side has at most one row per
    currency and day. This avoids sorting the snapshots or joining each one to multiple rates.
    """
    latest_rate_dates = rates.groupBy("currency").agg(
        F.max("rate_date").alias("last_quote")
    )
    return (
        snapshots.join(latest_rate_dates, "currency", "left")
        .withColumn("rate_day", least(to_date("captured_at"), "last_quote"))
        .join(forward_fill_daily_rates(rates), ["currency", "rate_day"], "left")
        .select(
            *snapshots.columns, (col("price") * col("rate_to_usd")).alias("price_usd")
        )
    )
