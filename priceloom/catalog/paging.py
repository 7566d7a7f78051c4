"""Catalog pagination (newest first) and sorted export."""

from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    date_format,
    desc,
    element_at,
    from_json,
    sort_array,
    struct,
    when,
)

from priceloom.functions.times import moment
from priceloom.operators.parsing import evaluate_once
from priceloom.operators.series import Series
from priceloom.sources.formats import JSON_LINES
from priceloom.sources.layout import range_partition_and_sort
from priceloom.sources.lines import with_line_numbers, read_lines

PAGE_SIZE = 100
PAGE_ORDER = ["created_at", "product_id"]
EXPORT_SCHEMA = (
    "id bigint, seller_id bigint, category_id bigint, title string, price decimal(12,2), in_stock boolean,"
    " created_at string"
)


class Cursor(NamedTuple):
    """A keyset pagination cursor holding the sort key of the last product on a page."""

    created_at: datetime
    product_id: int

    def __str__(self) -> str:
        return f"{self.created_at.isoformat()}/{self.product_id}"

    @classmethod
    def parse(cls, text: str) -> Self:
        created_at, product_id = text.split("/")
        return cls(datetime.fromisoformat(created_at), int(product_id))


def get_page(
    products: DataFrame,
    page_size: int,
    after: Cursor | None = None,
    offset: int = 0,
    category_id: int | None = None,
) -> DataFrame:
    """Return a page of products. Unlike an offset, a cursor allows predicate pushdown and is stable under inserts."""
    df = _filter_by_category(products, category_id)
    if after:
        created_at = col("created_at")
        cursor_ts = moment(after.created_at)
        df = df.where(
            (created_at < cursor_ts)
            | ((created_at == cursor_ts) & (col("product_id") < after.product_id))
        )
    if offset:
        df = _with_position(df).where(col("position") > offset).drop("position")
    return df.orderBy(*map(desc, PAGE_ORDER)).limit(page_size)


def build_page_index(products: DataFrame, page_size: int) -> DataFrame:
    """Return one row per page with its offset, product ids and next-page cursor (null on the last page)."""
    pages = (
        _with_position(products.select(*PAGE_ORDER))
        .groupBy(ceil(col("position") / page_size).alias("page_no"))
        .agg(sort_array(collect_list(struct("position", *PAGE_ORDER))).alias("entries"))
    )
    last_entry = element_at("entries", -1)
    has_next = last_entry["position"] < products.agg(count("*")).scalar()
    return pages.select(
        "page_no",
        ((col("page_no") - 1) * page_size).alias("row_offset"),
        col("entries.product_id").alias("product_ids"),
        *(
            when(has_next, last_entry[name]).alias(f"next_{name}")
            for name in PAGE_ORDER
        ),
    )


def export_catalog(
    products: DataFrame, output_dir: str, category_id: int | None = None
) -> None:
    """Write products to a new directory as JSON Lines, globally sorted by id when files are read in name order."""
    records = _filter_by_category(products, category_id).select(
        col("product_id").alias("id"),
        "seller.seller_id",
        "category_id",
        "title",
        "price",
        "in_stock",
        date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss").alias("created_at"),
    )
    JSON_LINES.write(range_partition_and_sort(records, "id"), output_dir)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog export, adding each row's 1-based ``position`` across all files."""
    lines = with_line_numbers(read_lines(spark, path), within=[])
    parsed = evaluate_once(lines, row=from_json("line", EXPORT_SCHEMA)).select(
        "line_no", "row.*"
    )
    return parsed.select(
        "id", (col("line_no") + 1).alias("position"), *parsed.columns[2:]
    )


def _with_position(products: DataFrame) -> DataFrame:
    return (
        Series.of(products, [], PAGE_ORDER, descending=True)
        .with_position("position")
        .rows
    )


def _filter_by_category(products: DataFrame, category_id: int | None) -> DataFrame:
    return (
        products
        if category_id is None
        else products.where(col("category_id") == category_id)
    )
