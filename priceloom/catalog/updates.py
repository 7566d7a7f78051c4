"""Update the stored catalog with scraped prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, max_by, struct

from priceloom.pricing.snapshots import CAPTURE_ORDER, filter_valid_snapshots
from priceloom.sources.stored import StoredTable


def refresh_prices(catalog: StoredTable, snapshots: DataFrame) -> DataFrame:
    """Update each product's price from its latest valid snapshot, if any, and return the updated catalog.

    Other columns are unchanged. Readers see the previous version until the write completes.
    """
    latest_price = max_by("price", struct(*CAPTURE_ORDER)).alias("scraped_price")
    prices = filter_valid_snapshots(snapshots).groupBy("product_id").agg(latest_price)
    products = catalog.read()
    updated = products.join(prices, "product_id", "left").withColumn(
        "price", coalesce("scraped_price", "price")
    )
    return catalog.replace(updated.select(*products.columns))
