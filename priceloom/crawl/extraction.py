"""Product field extraction from HTML pages of unknown layout."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    lower,
    regexp_extract,
    size,
    to_json,
    transform,
    when,
)

from priceloom.functions import html
from priceloom.functions.binding import let
from priceloom.functions.json_records import parse_object
from priceloom.functions.json_values import as_string, get_member
from priceloom.functions.money import PRICE_TYPE
from priceloom.functions.text import non_blank, parse_plain_decimal
from priceloom.operators.parsing import evaluate_once


class FieldSelectors(NamedTuple):
    """A field's selector for each page layout, ordered from most to least reliable."""

    linked_data: str | None
    data_island: str | None
    itemprop: str
    css_class: str


FIELD_SELECTORS = {
    "title": FieldSelectors("name", None, "name", "title"),
    "price": FieldSelectors("offers.price", "price", "price", "amount"),
    "currency": FieldSelectors(
        "offers.priceCurrency", "currency", "priceCurrency", "currency"
    ),
    "in_stock": FieldSelectors(
        "offers.availability", "in_stock", "availability", "stock"
    ),
    "seller_name": FieldSelectors(None, "seller", "seller", "seller"),
    "review_count": FieldSelectors(None, None, "reviewCount", "reviews"),
    "description": FieldSelectors(None, None, "description", "description"),
}
IN_STOCK_VALUES = ("true", "InStock", "In stock")
OUT_OF_STOCK_VALUES = ("false", "OutOfStock", "Sold out")


def with_page_fields(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with the seven typed product fields, each taken from the first selector that has a value.

    Fields fall back independently, so a page may mix layouts. Missing fields are null. Also adds the raw
    ``price_text`` and the most reliable ``layout`` detected on the page, even if that layout is malformed.
    """
    body = col("body")
    parsed = evaluate_once(
        pages,
        _linked_scripts=html.extract_script_texts(body, "type", "application/ld+json"),
        _island_scripts=html.extract_script_texts(body, "id", "__DATA__"),
        _markup=html.extract_visible_markup(body),
        _has_microdata=lower(body).contains("itemprop"),
    )
    markup = col("_markup")
    selectors = FIELD_SELECTORS.values()
    parsed = evaluate_once(
        parsed,
        _linked=_parse_first_json_object(col("_linked_scripts")),
        _island=_parse_first_json_object(col("_island_scripts")),
        _properties=when(
            col("_has_microdata"),
            html.extract_itemprop_values(markup, [s.itemprop for s in selectors]),
        ),
        _classes=html.extract_class_texts(markup, [s.css_class for s in selectors]),
    )
    raw_fields = evaluate_once(
        parsed, **{name: _extract_field_text(name) for name in FIELD_SELECTORS}
    )
    stock_text = col("in_stock")
    layout = (
        when(size("_linked_scripts") > 0, "linked_data")
        .when(size("_island_scripts") > 0, "data_island")
        .when(col("_has_microdata"), "microdata")
        .otherwise("classes")
    )
    typed_columns = {
        "layout": layout,
        "price_text": col("price"),
        "price": parse_plain_decimal(col("price"), PRICE_TYPE),
        "in_stock": when(stock_text.isin(*IN_STOCK_VALUES), True).when(
            stock_text.isin(*OUT_OF_STOCK_VALUES), False
        ),
        "review_count": regexp_extract("review_count", r"\A[0-9]+", 0).try_cast("int"),
    }
    return raw_fields.withColumns(typed_columns).drop(
        "body", *set(parsed.columns).difference(pages.columns)
    )


def _parse_first_json_object(scripts: Column) -> Column:
    return get(array_compact(transform(scripts, parse_object)), 0)


def _extract_field_text(field: str) -> Column:
    selectors = FIELD_SELECTORS[field]
    field_index = list(FIELD_SELECTORS).index(field)
    json_paths = {"_linked": selectors.linked_data, "_island": selectors.data_island}
    return coalesce(
        *(
            _extract_scalar_text(col(column), path)
            for column, path in json_paths.items()
            if path
        ),
        col("_properties")[field_index],
        col("_classes")[field_index],
    )


def _extract_scalar_text(record: Column, path: str) -> Column:
    """Return the string, number or boolean at a dotted JSON path as text."""
    key, *nested_keys = path.split(".")
    value = record[key]
    for key in nested_keys:
        value = get_member(value, key)
    return let(
        coalesce(as_string(value), regexp_extract(to_json(value), r"\A[-0-9tf].*", 0)),
        non_blank,
    )
