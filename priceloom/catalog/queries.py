"""Entry points that run the catalog jobs with default parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from priceloom.catalog import documents, paging
from priceloom.catalog.documents import SavedFilter
from priceloom.catalog.tree import roll_up_category_tree
from priceloom.catalog.updates import refresh_prices
from priceloom.sources.scratch import new_output_dir
from priceloom.sources.stored import StoredTable
from priceloom.sources.tables import read_table, read_tables

# One plain word, plus terms containing LIKE wildcards or SQL special characters.
SEARCH_TERMS = ("titanium", "100%", "maker's", "k_t", "' OR 1=1 --")


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, depth and product share of each root category's subtree."""
    return roll_up_category_tree(
        *read_tables(spark, data_dir, "categories", "products")
    )


def catalog_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products matching each of four saved filters on attributes, tags and scalar columns."""
    on_sale = col("in_stock") & array_contains("tags", "sale")
    filters = {
        "black": SavedFilter({"color": "black"}),
        "green_steel": SavedFilter({"color": "green", "material": "steel"}),
        "bamboo_under_150": SavedFilter({"material": "bamboo"}, col("price") < 150),
        "electronics_on_sale": SavedFilter(
            condition=on_sale & (col("category") == "electronics")
        ),
    }
    return documents.match_saved_filters(
        read_table(spark, data_dir, "products"), filters
    )


def catalog_title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 cheapest matches for each search term."""
    return documents.search_titles(
        read_table(spark, data_dir, "products"), SEARCH_TERMS, limit=50
    )


def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics and the ten latest reviews for each product."""
    return documents.summarize_reviews(
        read_table(spark, data_dir, "products"), newest=10
    )


def catalog_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog statistics per category and overall, including the top ten brands by product count."""
    return documents.compute_category_stats(
        read_table(spark, data_dir, "products"), brands=10
    )


def catalog_cursor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the catalog into pages of 100 products with next-page cursors."""
    return paging.build_page_index(
        read_table(spark, data_dir, "products"), paging.PAGE_SIZE
    )


def catalog_ndjson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as JSON Lines sorted by id, then read it back."""
    export_dir = f"{new_output_dir(spark, 'catalog')}/export"
    paging.export_catalog(read_table(spark, data_dir, "products"), export_dir)
    return paging.read_export(spark, export_dir)


def catalog_partial_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest scraped prices into a stored copy of the catalog and flag price changes."""
    products, snapshots = read_tables(spark, data_dir, "products", "price_snapshots")
    catalog = StoredTable(spark, new_output_dir(spark, "catalog"))
    catalog.replace(products)
    original_prices = products.select("product_id", col("price").alias("list_price"))
    price_changed = (col("price") != col("list_price")).alias("price_changed")
    updated = refresh_prices(catalog, snapshots).join(original_prices, "product_id")
    return updated.select(
        "product_id", "price", price_changed, "title", "attrs", "tags", "seller"
    )
