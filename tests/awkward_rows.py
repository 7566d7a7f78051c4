"""Edge cases to add to the input tables. All of it, corrupted lines and credentials too, is made up for the tests."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FIRST_ID = 900_000_000


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    for source_path in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(source_path)
        edge_cases = pa.Table.from_pylist(
            EXTRA_ROWS.get(source_path.stem, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / source_path.name
        )


def _rows(id_column: str, defaults: dict, overrides: Iterable[dict]) -> list[dict]:
    return [
        {id_column: FIRST_ID + n, **defaults, **override}
        for n, override in enumerate(overrides)
    ]


def _column_overrides(column: str, *values) -> list[dict]:
    return [{column: value} for value in values]


def _json_variants(record: dict, *overrides: dict) -> list[str]:
    """Return the record as JSON, a variant per override (``...`` removes a key), and malformed or padded variants."""
    valid_json = json.dumps(record)
    variants = [
        {key: value for key, value in (record | override).items() if value is not ...}
        for override in overrides
    ]
    malformed = [
        f"{valid_json} x",
        f"{valid_json}{valid_json}",
        f"{valid_json},{valid_json}",
        f"{valid_json}]",
        f"{valid_json}}}",
        f"[{valid_json}]",
        valid_json[:-1],
    ]
    edge_cases = [
        f" {valid_json}\t",
        valid_json.replace('"', "'"),
        "{}",
        "null",
        "7",
        '"text"',
        " ",
        "",
    ]
    return [
        valid_json,
        *(json.dumps(variant, ensure_ascii=False) for variant in variants),
        *malformed,
        *edge_cases,
    ]


JUNE_START = datetime(2025, 6, 1)
ONE_MICROSECOND = timedelta(microseconds=1)

SNAPSHOTS = _rows(
    "snapshot_id",
    {
        "product_id": FIRST_ID,
        "source_id": 1,
        "captured_at": JUNE_START,
        "category": "toys",
        "price": Decimal(100),
        "currency": "USD",
        "in_stock": False,
        "seller_rating": 3.0,
        "discount_pct": 0.1,
        "units_sold": 2,
    },
    [
        *_column_overrides(
            "price",
            *map(
                Decimal,
                ["100", "30", "100", "29.99", "0.01", "0.10", "1000", "0", "-5"],
            ),
            None,
            None,
        ),
        *_column_overrides(
            "captured_at",
            JUNE_START - ONE_MICROSECOND,
            JUNE_START + timedelta(days=30),
            JUNE_START + timedelta(days=30) + ONE_MICROSECOND,
        ),
        *_column_overrides(
            "captured_at",
            datetime(2024, 12, 30),
            datetime(2025, 10, 31, 23, 59, 59, 999999),
        ),
        {"captured_at": datetime(2026, 7, 31, 12), "currency": "EUR"},
        *_column_overrides(
            "captured_at",
            datetime(2025, 4, 30, 12),
            datetime(2025, 4, 30, 12) - ONE_MICROSECOND,
        ),
        *_column_overrides("source_id", 4, FIRST_ID),
        *_column_overrides("product_id", -1, FIRST_ID + 1, FIRST_ID + 2, FIRST_ID + 3),
        *_column_overrides("category", "alone", "flat", "flat", "flat"),
        *_column_overrides("discount_pct", nan, inf),
        *_column_overrides("seller_rating", nan, -inf),
        *_column_overrides("currency", "usd", ""),
        {"category": "unpriced", "price": None},
    ],
)

CATEGORIES = _rows(
    "category_id",
    {"name": 'Deep, "very"', "level": 7, "vertical": ""},
    [
        {"parent_id": None, "level": 0},
        *({"parent_id": FIRST_ID + n, "level": n + 1} for n in range(40)),
        *_column_overrides(
            "parent_id", FIRST_ID + 42, FIRST_ID + 41, FIRST_ID + 43, -1, FIRST_ID + 44
        ),
        {"parent_id": None, "level": 0},
    ],
)

PRODUCTS = _rows(
    "product_id",
    {
        "title": "TITANIUM k_t",
        "category_id": FIRST_ID + 40,
        "price": Decimal(150),
        "created_at": JUNE_START,
        "attrs": "{}",
    },
    [
        {"created_at": JUNE_START + ONE_MICROSECOND},
        *_column_overrides("category_id", FIRST_ID + 41, FIRST_ID + 45, -1),
        *_column_overrides(
            "title",
            "",
            " \t",
            "kit 100 %",
            "x' or 1=1 -- y",
            "TİTANİUM K_t",
            'a "b"\\\n\r,😀 ',
            "acme ACME",
        ),
        *_column_overrides("brand", "ACME", "Acme", "Two Words", ""),
        *_column_overrides(
            "attrs",
            *_json_variants(
                {"color": "black", "material": "bamboo"},
                {"color": ["black"]},
                {"color": 1},
            ),
        ),
        *_column_overrides(
            "attrs",
            '{"box": {"color": "black"}}',
            '{"Color": "black"}',
            '{"color": "bl\\u0061ck"}',
        ),
        *(
            {"brand": "Acme", "attrs": attrs}
            for attrs in ('{"model": "7"}', '{"model": "7"}', '{"model": 7}')
        ),
        {
            "category": "electronics",
            "in_stock": True,
            "tags": [None, "sale", "sale"],
            "seller": {},
        },
        {
            "reviews": [
                None,
                {},
                {"rating": 9},
                {"rating": 5, "created_at": JUNE_START},
                {"created_at": JUNE_START},
            ]
            * 3
        },
        *_column_overrides(
            "title_embedding",
            [],
            [1.0] * 31,
            [1.0] * 31 + [None],
            [1.0] * 31 + [nan],
            [1.0] * 31 + [-inf],
        ),
        *_column_overrides(
            "title_embedding", [1.0] * 32, [1.0] * 32, [1e-30] * 32, [3e30] * 32
        ),
    ],
)

DUMP_RECORD = {
    "product_id": FIRST_ID,
    "source_id": 1,
    "url": "https://shop.example/1",
    "title": "Kettle",
    "category_id": FIRST_ID,
    "brand": "Acme",
    "price": 99999.5,
    "currency": "USD",
    "in_stock": True,
    "captured_at": "2025-11-30T23:59:59Z",
    "attrs": {"weight_g": 5},
    "scrape_run_id": "run",
    "http_status": 200,
}
DUMP_LINES = _json_variants(
    DUMP_RECORD,
    *_column_overrides("price", 20, 100, 19.99, "12", True, None, ...),
    *_column_overrides("product_id", "7", 7.5, [7], 10**30, ...),
    *_column_overrides("source_id", None, FIRST_ID),
    *_column_overrides("in_stock", "true", 1),
    *_column_overrides("title", "", ' a, "b"\t\\ ', "line\nbreak\r\n😀", 5, "\\N", "#"),
    *_column_overrides(
        "captured_at",
        "2025-12-01T00:00:00Z",
        "2025-02-30T00:00:00Z",
        "2025-12-01 00:00:00",
        "a/b=%1:",
        "",
        5,
        ...,
    ),
    *_column_overrides(
        "attrs",
        {"weight_g": "12.5"},
        {"weight_g": "1e3"},
        {"weight_g": " 5"},
        {"weight_g": True},
        "{}",
        [],
        ...,
    ),
    *_column_overrides("http_status", "200", 503),
    {"unknown": 1},
)

FEED_RECORD = {
    "source_site": "shop.example",
    "product_url": "/products/1",
    "title": "Kettle",
    "category": "grocery",
    "price": 10,
    "currency": "USD",
    "in_stock": True,
    "scraped_at": "2025-06-20T10:00:00Z",
}
FEED_LINES = _json_variants(
    FEED_RECORD,
    *_column_overrides("price", 200, 200.004, 200.005, 0.004, 0, 1e30, True, None, ...),
    *_column_overrides(
        "price",
        "$1,299.00",
        "-£5.00",
        "€12.345",
        "1.299,00 EUR",
        "5 USD",
        "12.50",
        "$",
        "5,00 CHF",
        "$1" + "0" * 12,
    ),
    *_column_overrides("product_url", "/other/1", "", 5, None, ...),
    *_column_overrides("category", "unheard of", 5),
    *_column_overrides("currency", "usd", ["USD"]),
    *_column_overrides(
        "scraped_at",
        "2025-06-19T23:59:59Z",
        "2025-06-20T24:00:00Z",
        "2025-06-20T10:00:00Z\n",
        "2025-06-20",
        1,
    ),
    *_column_overrides("seller_rating", 1, 5.0, 5.01, "4", None),
    *({key: None} for key in ("Title", "dt", "a:b.c", "", "other_keys", "write")),
)

SHOP_EVENTS = _rows(
    "event_id",
    {
        "event_time": JUNE_START,
        "ingested_at": JUNE_START,
        "shop_code": "TOTAL",
        "product_code": "P",
        "currency": "EUR",
    },
    [
        *(
            {"event_type": "price_observed", "price": Decimal(price)}
            for price in ("10", "11")
        ),
        {
            "event_type": "price_observed",
            "event_time": JUNE_START - ONE_MICROSECOND,
            "price": Decimal("12.50"),
        },
        {
            "event_type": "price_observed",
            "event_time": JUNE_START - timedelta(days=1),
            "currency": "ALL",
        },
        {"event_type": "shop_renamed"},
        *(
            {"event_type": "shop_tier_changed", "tier": tier}
            for tier in ("silver", "gold", None)
        ),
        {
            "event_type": "product_attrs_changed",
            "event_time": datetime(2024, 4, 1),
            "brand": "Early",
        },
        *(
            {"event_type": "product_discovered", "brand": brand}
            for brand in ("First", "Second")
        ),
        {"event_type": "product_delisted"},
        {"event_type": "product_tracked", "client_code": "C"},
    ],
)

PRICE_UPDATES = _rows(
    "seq",
    {"log_partition": 99, "product_id": FIRST_ID, "category": "unpriced"},
    [
        {"log_offset": offset, "event_ts": datetime(2025, 7, 1, 1) - lateness}
        for offset, lateness in [
            (0, timedelta()),
            (0, timedelta(hours=2)),
            (1, timedelta(minutes=1)),
            (2, timedelta(minutes=15)),
            (3, timedelta(minutes=15) + ONE_MICROSECOND),
        ]
    ],
)

ENVELOPES = _json_variants(
    {
        "op": "c",
        "ts_ms": 1,
        "after": {"product_id": 1, "price": "BOI=", "discount_pct": "/w=="},
    },
    *_column_overrides("op", "d", "t", "C", 1, ...),
    *_column_overrides("ts_ms", "1", ...),
    *_column_overrides(
        "after",
        None,
        "text",
        {"product_id": "1", "seller": 1, "in_stock": 0, "discount_pct": "AYag"},
    ),
    *(
        {"after": {"price": price}}
        for price in (
            "",
            "!!",
            "BOI",
            "AA==",
            "gA==",
            "AOjUpQ//",
            "AOjUpRAA",
            "f////////w==",
            5,
        )
    ),
)

API_RECORD = {
    "id": 1,
    "slug": "s",
    "url": "/1",
    "title": "Kettle",
    "category": "kitchen",
    "brand": "Acme",
    "price": 5,
    "currency": "CAD",
    "in_stock": False,
    "seller_id": 1,
    "review_count": 0,
    "description": "",
}
API_BODIES = _json_variants(
    API_RECORD,
    *_column_overrides("price", 0, "5", False, None, ...),
    *_column_overrides("title", " 　", 1),
    *_column_overrides("rating", "4", 4),
    *_column_overrides("review_count", 1, 0.5, "0", ...),
    *_column_overrides(
        "shipping_info", [], {"free": 1, "eta_days": 10**12, "carrier": ""}
    ),
    {"rare field": [], "description": None},
)

PRICE_TEXTS = [
    *(
        "$1,234.56",
        "usd 99.999",
        "1.234,56 €",
        "EUR 1 234,56",
        "1,234 CHF",
        "1,23,456 inr",
        "1,2 €",
        "1,234,56 €",
    ),
    *(
        "-$5",
        "$-5",
        "- $5",
        "-5 EUR",
        "$.5",
        "$5.",
        "$,50",
        "$-0.001",
        " $5\n",
        "5€",
        "$ 5 5",
    ),
    *(
        "USD5",
        "5USD",
        "XYZ 5",
        "$5 USD",
        "$",
        "$.",
        "$1.2.3",
        "1,2.3,4 €",
        "1.2,3.4 €",
        "--$5",
        "$5-",
        "$٥",
        "$" + "9" * 17,
    ),
]
LISTING_ENTRY = {
    "sku": "awkward",
    "title": " A  \tb\u0085",
    "url": "　/a b\n",
    "list_price": "$1",
}
LISTINGS = [
    *(
        LISTING_ENTRY | override
        for override in _column_overrides("list_price", *PRICE_TEXTS)
    ),
    *(
        LISTING_ENTRY | override
        for override in _column_overrides(
            "quantity", "a-1 2", "- 1", "007", "9" * 20, "٥ 3", ""
        )
    ),
    LISTING_ENTRY | {"sku": "", "title": " ", "price_cents": -1},
    None,
    {},
]

FETCHES = _rows(
    "fetch_id",
    {
        "fetched_at": datetime(2025, 8, 5),
        "source_id": FIRST_ID,
        "url": "/a",
        "http_status": 200,
        "strategy": "A",
    },
    [
        *(
            {"kind": "api", "body": body, "product_id": FIRST_ID + n}
            for n, body in enumerate([*API_BODIES, None])
        ),
        *(
            {"kind": "listing", "listings": entries}
            for entries in (LISTINGS, [], [None], None)
        ),
        {
            "kind": "other",
            "http_status": 204,
            "latency_ms": 50,
            "listings": [LISTING_ENTRY],
        },
        {"kind": "api", "http_status": None, "fetched_at": datetime(2025, 8, 4)},
    ],
)

LOG_LINE = '1.2.3.4 - - [01/Mar/2025:00:00:00 +0000] "GET /ü?price_usd=price HTTP/1.1" 599 0 "-" "" 7'
CSV_LINE = "1,sku,,1.5,true,2025-13-45T99:00:00Z"
LANDING_LINES = [
    *(
        {"file_name": "a.b.log", "line": line}
        for line in (LOG_LINE, f"{LOG_LINE}.", f" {LOG_LINE}", f"{LOG_LINE}\r", "")
    ),
    *(
        {"file_name": "a.csv", "line": CSV_LINE.replace("1.5", price)}
        for price in ("007", "-0", "1.", "1e3", " 1", "1,5")
    ),
    *(
        {"file_name": "a.csv", "line": line}
        for line in ("9" * 18 + CSV_LINE, f"٥{CSV_LINE}", f"{CSV_LINE}\r", ",,,,,", "")
    ),
    *(
        {"file_name": name, "line": "priceprice"}
        for name in ("README", "a.LOG", "trailing.")
    ),
]

ORDERS = _rows(
    "o_orderkey",
    {
        "o_custkey": 1,
        "o_orderstatus": "O",
        "o_totalprice": 3.69,
        "o_orderdate": datetime(2001, 8, 1, 6),
    },
    [
        {},
        *_column_overrides("o_totalprice", nan, inf, None),
        *_column_overrides("o_custkey", None, FIRST_ID),
        *_column_overrides("o_orderstatus", None, "p"),
        *_column_overrides(
            "o_orderdate", None, datetime(2001, 7, 2, 6), datetime(2000, 1, 1)
        ),
    ],
)
ORDER_LINES = [
    {
        "l_orderkey": FIRST_ID,
        "l_partkey": 1,
        "l_suppkey": 1,
        "l_linenumber": 1,
        "l_returnflag": "R",
    }
    | override
    for override in [
        *_column_overrides("l_extendedprice", 1.005, 2.675, nan, -inf),
        *_column_overrides("l_quantity", nan, 0.0, 1.0, 1.0),
        *_column_overrides("l_partkey", None, FIRST_ID),
        *_column_overrides("l_linenumber", None, None),
        *_column_overrides("l_orderkey", -1, FIRST_ID + 1),
    ]
]

USER_EVENTS = [
    {"event_id": FIRST_ID, "user_id": FIRST_ID, "ts": JUNE_START} | override
    for override in [
        *_column_overrides(
            "ts",
            JUNE_START,
            JUNE_START,
            JUNE_START + timedelta(minutes=30),
            JUNE_START + timedelta(minutes=60) + ONE_MICROSECOND,
            None,
        ),
        {"user_id": None},
    ]
]

FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
TEXTS = [
    *(None, "", " \t\n", "a b\vc\fd"),
    *(" ".join(map(str, range(count))) for count in (200, 201, 360, 361)),
    f"{FAKE_AWS_ACCESS_KEY} {FAKE_AWS_ACCESS_KEY},x{FAKE_AWS_ACCESS_KEY} {FAKE_AWS_ACCESS_KEY}0 _{FAKE_AWS_ACCESS_KEY}é AKIA{'X' * 16}",
    'API_KEY : "made-up-0123456789" token="short" secret="has white space in it" password="ChangeMe-0123456789"',
    "db://user:made-up@host db://user:@host db://:made-up@host db://a:b:c@host",
    "-----BEGIN PRIVATE KEY----- -----BEGIN EC PRIVATE KEY-----"
    " -----BEGIN PUBLIC KEY----- -----BEGIN A B PRIVATE KEY-----",
]

EXTRA_ROWS = {
    "price_snapshots": SNAPSHOTS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "scrape_dump": _rows(
        "line_no",
        {"file_name": "awkward.jsonl"},
        _column_overrides("line", *DUMP_LINES),
    ),
    "daily_feed": [
        *_rows(
            "line_no", {"dt": date(2025, 6, 20)}, _column_overrides("line", *FEED_LINES)
        ),
        {"dt": date(2025, 6, 21), "line_no": 0, "line": "nothing but this"},
    ],
    "shop_events": SHOP_EVENTS,
    "price_updates": PRICE_UPDATES * 2,
    "offer_changes": [
        {
            "offer_id": FIRST_ID + n,
            "log_partition": 99,
            "log_offset": n,
            "envelope": envelope,
        }
        for n, envelope in enumerate(ENVELOPES)
    ],
    "page_fetches": FETCHES,
    "landing_lines": _rows("line_no", {}, LANDING_LINES),
    "orders": ORDERS,
    "lineitem": ORDER_LINES,
    "events": USER_EVENTS,
    "documents": _rows("doc_id", {}, _column_overrides("text", *TEXTS)),
    "embeddings": _rows(
        "vec_id",
        {"label": 77},
        _column_overrides(
            "embedding", *[[0.3] * 64] * 5, [0.0] * 64, [nan] * 64, [1.0], None
        ),
    ),
}
