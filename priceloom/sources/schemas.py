"""Input table schemas. Timestamps are UTC and stored without a time zone.

Explicit schemas save each query a schema inference job over the file footers. They also make a read fail when
column types have changed, rather than silently return different results.
"""

TABLE_SCHEMAS = {
    # One row per scraped price of a product at a source.
    "price_snapshots": """
        snapshot_id bigint, product_id bigint, source_id bigint, captured_at timestamp_ntz, category string,
        price decimal(12,2), currency string, in_stock boolean, seller_rating double, discount_pct double,
        units_sold int""",
    # Product catalog. ``attrs`` is a JSON object with sparse keys; ``price`` is the list price in USD.
    "products": """
        product_id bigint, title string, brand string, category_id bigint, category string, price decimal(12,2),
        in_stock boolean, created_at timestamp_ntz, attrs string, tags array<string>,
        seller struct<seller_id bigint, name string, rating double>,
        reviews array<struct<rating int, created_at timestamp_ntz>>, title_embedding array<float>""",
    # Scraped sites, from tier 1 (major) to 3 (long tail).
    "scrape_sources": """
        source_id bigint, name string, domain string, country string, region string, tier int, currency string""",
    # Category hierarchy of arbitrary depth; roots have no parent.
    "categories": "category_id bigint, name string, parent_id bigint, level int, vertical string",
    # Multiply an amount by its rate to convert it to USD. Dates may be missing.
    "exchange_rates": "currency string, rate_date date, rate_to_usd decimal(12,6)",
    # Raw lines from the scrapers' JSON Lines dumps, the daily feed, and landed logs and CSV exports.
    "scrape_dump": "file_name string, line_no bigint, line string",
    "daily_feed": "dt date, line_no bigint, line string",
    "landing_lines": "file_name string, line_no bigint, line string",
    # Marketplace event log. Columns that do not apply to an event type are null.
    "shop_events": """
        event_id bigint, event_type string, event_time timestamp_ntz, ingested_at timestamp_ntz, shop_code string,
        product_code string, client_code string, shop_name string, country string, tier string, title string,
        brand string, category string, currency string, price decimal(12,2)""",
    # Price update stream as received by a consumer; ``seq`` identifies an event.
    "price_updates": """
        seq bigint, log_partition int, log_offset bigint, product_id bigint, category string, source_site string,
        price decimal(12,2), currency string, in_stock boolean, event_ts timestamp_ntz""",
    # CDC feed of the offers table; a null envelope is a tombstone.
    "offer_changes": "offer_id bigint, log_partition int, log_offset bigint, envelope string",
    # Crawler requests and responses.
    "page_fetches": """
        fetch_id bigint, fetched_at timestamp_ntz, source_id bigint, kind string, url string, product_id bigint,
        strategy string, http_status int, latency_ms int, body string,
        listings array<struct<
            sku string, title string, url string, category string, price_cents bigint, list_price string,
            quantity string, in_stock boolean>>""",
    # SLA terms for each paying client, and reported outage intervals of client feeds.
    "delivery_terms": """
        client_id bigint, client_code string, plan string, freshness_deadline_minutes int,
        availability_target_pct decimal(5,2), penalty_usd_per_breach decimal(12,2), delivery_batch_size int""",
    "delivery_outages": "outage_id bigint, client_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz",
    # Every committed version of the text files in the code repositories; a null text marks a deletion.
    "file_versions": "repo_id bigint, path string, version bigint, text string",
    # The shop's order database.
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_returnflag string""",
    "customer": "c_custkey bigint, c_name string, c_nationkey int",
    "part": "p_partkey bigint, p_name string, p_type string",
    "supplier": "s_suppkey bigint, s_name string",
    "nation": "n_nationkey int, n_name string",
    # User activity on the site.
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint",
    # Corpora for text and vector search.
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    # Search queries: benchmark texts to match against the documents, and shoppers' product questions.
    "benchmark": "item_id bigint, text string",
    "product_questions": "question_id bigint, question string",
}
