"""Field extraction against a real HTML parser. The hand-written pages, broken ones too, are made up for the tests."""

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

from pyspark.sql.functions import lit, monotonically_increasing_id

from priceloom.crawl import queries
from priceloom.crawl.extraction import FIELD_SELECTORS, with_page_fields
from priceloom.functions.sql import json_number, json_object, json_string
from priceloom.models.queries import catalog_model_enrichment
from priceloom.sources.tables import read_tables
from tests.comparison import assert_rows, connect_duckdb

IN_STOCK_BY_LABEL = {
    "true": True,
    "InStock": True,
    "In stock": True,
    "false": False,
    "OutOfStock": False,
    "Sold out": False,
}

_STRAY_BRACKET_PREFIX = f"<p>fits size <M {'word ' * 50_000}</p>"
STRAY_BRACKET_PAGES = [
    f'{_STRAY_BRACKET_PREFIX}<h1 class="title">Kettle</h1>',
    f'{_STRAY_BRACKET_PREFIX}<h1 itemprop="name" {"a=b " * 50_000}content="Kettle">no</h1>',
]
PAGES = [
    "",
    '<h1 class="subtitle title-bar">no</h1><H1 id=x CLASS=title>Upper</H1>',
    "<p data-class='title'>no</p><p title='class=\"title\"'>no</p><p\nclass = 'a\ttitle b' data-x='>'>yes</p >",
    '<div class="description">a <div>b <div class="title">c</div></div> <br> d</div> e</div>',
    '<b class="amount"><bdi>1</bdi>2.345</b><a class="reviews"><abbr>12</abbr>, or so</a>',
    '<p class="title">&lt;b&gt; &amp;lt; &#x1F600; &#39;&apos; &eacute;&nbsp;</p><p class="seller">a < b & c > d</p>',
    '<p class="title">a<!-- </p> -->b</p><!-- <b class="amount">1</b> --><!-- <i class="currency">USD</i>',
    '<script>let s = \'<p class="title">no</p> <!--\'</script><p class="title">yes</p><style>p {}</style>',
    '<p class="title"> </p><p class="title">second</p><p class="description">cut <b class="description">off</b>',
    '<p itemprop="name">text</p><meta content=" 5 " itemprop="price"/><b class="amount">6</b><p class="title">no</p>',
    "<p itemprop='price' content=''>5</p><b class=\"amount\">-6</b><link itemprop=availability content=InStock>",
    '<meta itemprop="priceCurrency" content="A &amp; B"><p itemprop="price">5,00</p><b class="amount">5</b>',
    '<script type="application/ld+json">{"name":"a &amp; <b>","offers":{"price":100.0,"availability":true}}</script>',
    '<script type="application/ld+json">{"name":" ","offers":[{"price":1}]}</script><p class="title">fallback</p>',
    '<script type="application/ld+json">{"name":"no"</script><script id=__DATA__>{"price":"7","in_stock":1}</script>',
    '<!-- <script id="__DATA__">{"price":1}</script> --><script id="__DATA__">{"price":2}',
    '<p class="stock">in stock</p><a class="reviews">99999999999</a><b class="amount">1e3</b><p class="title"',
    f'<p class="description">{"<i>word</i> " * 20_000}</p><p class="title">after a long text</p>',
    f'<div class="description">{"<DIV>in " * 200}{"</div>" * 200} end</div><p class="title">a<p>never closed</p>',
    "<p class=title data-x=it's>yes</p><a href=/a?b='c class=seller>too</a>",
    '<p class="title">&dollar;&lpar;&check;&AMP;lt; &amp;dollar; &NotEqualTilde; &#150; &copy 5 &zzz; R&D &</p>',
    *STRAY_BRACKET_PAGES,
]


class ReferencePageParser(HTMLParser):
    """Collect every element and its attributes. An element's text is set only when its tag is closed."""

    def __init__(self, body: str):
        super().__init__()
        self.elements = []
        self._open = []
        self.feed(body)

    def handle_starttag(self, tag, attrs):
        self.elements.append(
            {"tag": tag, "attrs": dict(attrs), "pieces": [], "text": None}
        )
        self._open.append(self.elements[-1])

    def handle_data(self, data):
        for element in self._open:
            element["pieces"].append(data)

    def handle_endtag(self, tag):
        for index in reversed(range(len(self._open))):
            if self._open[index]["tag"] == tag:
                closed = self._open.pop(index)
                closed["text"] = "".join(closed["pieces"])
                return

    def value(self, attribute: str, token: str) -> str | None:
        for element in self.elements:
            if token in (element["attrs"].get(attribute) or "").split():
                return (
                    element["attrs"].get("content", element["text"])
                    if attribute == "itemprop"
                    else element["text"]
                )
        return None

    def scripted(self, attribute: str, token: str, json_path: str | None) -> str | None:
        try:
            value = json.loads(self.value(attribute, token))
            for key in json_path.split("."):
                value = value[key]
        except (AttributeError, KeyError, TypeError, ValueError):
            return None
        return json.dumps(value) if isinstance(value, bool | int | float) else value


def extract_page_texts(body: str | None) -> list[str | None]:
    page = ReferencePageParser(body or "")
    candidates = (
        [
            page.scripted("type", "application/ld+json", selectors.linked_data),
            page.scripted("id", "__DATA__", selectors.data_island),
            page.value("itemprop", selectors.itemprop),
            page.value("class", selectors.css_class),
        ]
        for selectors in FIELD_SELECTORS.values()
    )
    return [
        next((text.strip() for text in texts if text and text.strip()), None)
        for texts in candidates
    ]


def extract_page_fields(body: str | None) -> tuple:
    title, price, currency, stock, seller, reviews, description = extract_page_texts(
        body
    )
    is_number = re.fullmatch(r"-?\d+(\.\d+)?", price or "")
    price = (
        Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_UP) if is_number else None
    )
    reviews = re.match(r"\d{1,9}(?!\d)", reviews or "")
    return (
        title,
        price,
        currency,
        IN_STOCK_BY_LABEL.get(stock),
        seller,
        reviews and int(reviews[0]),
        description,
    )


def test_extraction_matches_reference_on_edge_case_pages(frame):
    pages = with_page_fields(
        frame(list(enumerate([*PAGES, None])), "id int, body string")
    ).select("id", *FIELD_SELECTORS)
    assert_rows(
        pages,
        [(n, *extract_page_fields(body)) for n, body in enumerate([*PAGES, None])],
    )


def test_malformed_script_falls_back_to_next_script_and_still_sets_layout(frame):
    opening_tag = '<script type="application/ld+json">'
    bodies = [
        opening_tag + suffix
        for suffix in (
            f'{{"name":</script>{opening_tag}{{"name":"second"}}</script>',
            "{</script>",
            "",
        )
    ]
    pages = with_page_fields(frame(zip(bodies), "body string")).select(
        "title", "layout"
    )
    assert_rows(
        pages, [("second", "linked_data"), (None, "linked_data"), (None, "linked_data")]
    )


def test_queries_tolerate_unescaped_angle_bracket(spark, data_dir, root):
    fetches, products = read_tables(spark, data_dir, "page_fetches", "products")
    pages = (
        fetches.where("kind = 'html' AND http_status = 200")
        .dropDuplicates(["product_id"])
        .limit(2)
    )
    body = lit(STRAY_BRACKET_PAGES)[monotonically_increasing_id().cast("int")]
    pages.withColumn("body", body).write.parquet(f"{root}/page_fetches.parquet")
    products.write.parquet(f"{root}/products.parquet")
    for query in (
        queries.page_field_extraction,
        queries.crawl_quality_run,
        catalog_model_enrichment,
    ):
        assert_rows(query(spark, root).select("title"), [("Kettle",)] * 2)
    assert (
        queries.page_layout_completeness(spark, root)
        .where("field = 'title' AND completeness = 1")
        .count()
        == 2
    )


def test_extraction_matches_reference_on_all_fetched_pages(spark, data_dir):
    statement = "SELECT fetch_id, product_id, body FROM page_fetches WHERE kind = 'html' AND http_status = 200"
    expected = [
        (*ids, *extract_page_fields(body))
        for *ids, body in connect_duckdb(data_dir).sql(statement).fetchall()
    ]
    assert_rows(queries.page_field_extraction(spark, data_dir), expected)


def test_completeness_per_layout(spark, data_dir):
    statement = "SELECT CAST(fetched_at AS DATE), body FROM page_fetches WHERE kind = 'html' AND http_status = 200"
    groups = defaultdict(list)
    for day, body in connect_duckdb(data_dir).sql(statement).fetchall():
        page = ReferencePageParser(body or "")
        layout_flags = {
            "linked_data": any(
                element["attrs"].get("type") == "application/ld+json"
                for element in page.elements
            ),
            "data_island": any(
                element["attrs"].get("id") == "__DATA__" for element in page.elements
            ),
            "microdata": any(
                "itemprop" in element["attrs"] for element in page.elements
            ),
        }
        groups[day, next(filter(layout_flags.get, layout_flags), "classes")].append(
            extract_page_fields(body)
        )
    expected = []
    for group_key, pages in groups.items():
        for index, field in enumerate(FIELD_SELECTORS):
            non_null_count = sum(page[index] is not None for page in pages)
            expected.append(
                (
                    *group_key,
                    len(pages),
                    field,
                    non_null_count,
                    non_null_count / len(pages),
                    non_null_count / len(pages) < 0.9,
                )
            )
    assert_rows(queries.page_layout_completeness(spark, data_dir), expected)


def test_crawl_run_validates_latest_page_per_product_and_day(spark, data_dir):
    statement = f"""
        WITH last AS (
            SELECT *, CAST(fetched_at AS DATE) AS day, {json_object("body")} AS j FROM page_fetches
            WHERE http_status = 200 AND product_id IS NOT NULL AND (kind = 'html' OR j IS NOT NULL)
            QUALIFY row_number() OVER (PARTITION BY day, product_id, kind ORDER BY fetched_at DESC, fetch_id DESC) = 1)
        SELECT day, product_id, page.body, {json_number("api.j", "rating")},
               {json_string("api.j", "shipping_info.carrier")}
        FROM last page LEFT JOIN (FROM last WHERE kind = 'api') api USING (day, product_id) WHERE page.kind = 'html'"""
    expected = []
    for day, product_id, body, *api_fields in (
        connect_duckdb(data_dir).sql(statement).fetchall()
    ):
        title, price, currency, _, _, reviews, description = extract_page_fields(body)
        violations = {
            "missing_price": extract_page_texts(body)[1] is None,
            "price_na": price is None,
            "negative_price": (price or 0) <= 0,
            "bad_currency": currency not in ("USD", "EUR", "GBP", "CAD"),
            "empty_title": title is None,
            "truncated": description is None or "[TRNC]" in description,
        }
        reason = next(filter(violations.get, violations), None)
        rendered_fields = (True, *api_fields) if reviews else (False, None, None)
        expected.append(
            (day, product_id, title, price, currency, reviews, reason, *rendered_fields)
        )
    assert_rows(queries.crawl_quality_run(spark, data_dir), expected)
