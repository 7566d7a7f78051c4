from itertools import product

import pytest

from priceloom.llm import url_filter
from priceloom.llm.queries import URL_RULES, url_verdicts
from priceloom.llm.sql import URL_VERDICTS_SQL
from priceloom.llm.url_filter import apply_url_rules
from priceloom.plans.facts import summarize_plan
from tests.comparison import assert_matches_sql, assert_rows

RULE_SCHEMA = "verdict string, host string, path string"


def test_query_matches_sql(spark, data_dir):
    verdicts = url_verdicts(spark, data_dir)
    assert (
        not summarize_plan(verdicts).uses_python
        and not summarize_plan(verdicts).pairs_all_rows
    )
    assert not any("html" in schema for schema in summarize_plan(verdicts).read_schemas)
    assert_matches_sql(verdicts, URL_VERDICTS_SQL, data_dir)


def test_edge_case_urls_get_expected_verdicts(frame):
    cases = [
        (
            "https://WWW.Example.com/en/a?x",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.example.com/en/#f",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com?u=http://x.net/es/", "example.com", "", None, "other"),
        ("://NET/fr/\n", "net", "/fr/\n", "net/fr/", "block"),
        ("http://Ä.net:80/es/", "Ä.net:80", "/es/", None, "other"),
        (
            f"x://{'a.' * 50_000}net/es{'/' * 50_000}",
            "a." * 50_000 + "net",
            "/es" + "/" * 50_000,
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "other"),
        ("", "", "", None, "other"),
        *[(None, "", "", None, "other")] * 2,
    ]
    pages = frame(
        [(case[0], 1, 2) for case in cases], "url string, host int, Verdict int"
    )
    assert_rows(
        apply_url_rules(pages, frame(URL_RULES, RULE_SCHEMA), default="other"), cases
    )


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_verdicts_match_brute_force_despite_hash_prefix_collisions(
    frame, monkeypatch, prefix_bytes
):
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", prefix_bytes)
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product(["a", "b", "ab"], repeat=depth)
    ]
    host_paths = list(product(hosts, ["", "/", "/x", "/x/", "/xy", "/x/y/"]))
    rules = [("allow", *host_path) for host_path in host_paths[4::5]] + [
        ("block", *host_path) for host_path in host_paths[2::7]
    ]

    def match_rule(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), rule[0], len(rule[1])),
            default=None,
        )
        return (best[1] + best[2], best[0]) if best else (None, "allow")

    pages = frame([(f"x://{host}{path}",) for host, path in host_paths], "url string")
    verdicts = apply_url_rules(pages, frame(rules, RULE_SCHEMA))
    assert_rows(
        verdicts.drop("url"),
        [(*host_path, *match_rule(*host_path)) for host_path in host_paths],
    )


def test_handles_duplicate_or_incomplete_rules_and_empty_tables(frame):
    pages = frame([("x://a.org",)], "url string")
    incomplete = [(None, "a.org", ""), ("allow", None, ""), ("allow", "", "")]
    rules = frame([("block", "ORG", None)] * 2 + incomplete, RULE_SCHEMA)
    assert_rows(
        apply_url_rules(pages, rules).select("rule", "verdict"), [("org", "block")]
    )
    assert_rows(
        apply_url_rules(pages, frame([], RULE_SCHEMA)).select("rule", "verdict"),
        [(None, "allow")],
    )
    assert apply_url_rules(frame([], "url string"), rules).collect() == []
