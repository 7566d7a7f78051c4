"""Materialized order marts built on the staging views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, to_date

from priceloom.functions.money import sum_or_zero
from priceloom.sources.stored import StoredTable

PENDING = "P"


def daily_gmv_by_family(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute gross merchandise value (GMV) by order date and product family, excluding pending orders."""
    non_pending = orders.where(col("status") != PENDING).select(
        "order_id", to_date("created_at").alias("order_date")
    )
    return (
        lines.join(products, "product_id")
        .join(non_pending, "order_id")
        .groupBy("order_date", "category_family")
        .agg(
            sum_or_zero("line_amount").alias("gmv"),
            count_distinct("order_id").alias("order_count"),
            count("*").alias("line_count"),
        )
    )


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's ``line_count`` and ``line_total``, both 0 for orders with no lines."""
    totals = lines.groupBy("order_id").agg(
        count("*").alias("line_count"), sum_or_zero("line_amount").alias("line_total")
    )
    return orders.join(totals, "order_id", "left").fillna(
        {"line_count": 0, "line_total": 0}
    )


class OrderFacts:
    """An incrementally loaded fact table with one row per order."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.table = StoredTable(spark, table_path)

    def last_run(self) -> int:
        """Return the number of the last run that inserted an order, or 0 if there is none."""
        return (
            self.table.exists()
            and self.table.read().agg(F.max("loaded_in_run")).first()[0]
        ) or 0

    def load(self, orders: DataFrame, lines: DataFrame, run: int) -> int:
        """Append orders created after the watermark and return the number of rows loaded by this run.

        The watermark is the table's own maximum ``created_at``, so it cannot get out of sync with the data.
        """
        new_orders = orders.dropna(subset="created_at").select(
            "order_id", "customer_id", "created_at"
        )
        if self.table.exists():
            existing = self.table.read()
            watermark = existing.agg(F.max("created_at").cast("string")).first()[0]
            if watermark:
                after_watermark = new_orders.where(
                    col("created_at") > lit(watermark).cast("timestamp_ntz")
                )
                new_orders = after_watermark.join(existing, "order_id", "left_anti")
                lines = lines.join(after_watermark, "order_id", "left_semi")
        self.table.append(
            with_line_totals(new_orders, lines).withColumn("loaded_in_run", lit(run))
        )
        return self.table.read().where(col("loaded_in_run") == run).count()
