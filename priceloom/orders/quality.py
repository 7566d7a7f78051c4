"""Data quality tests for the order models."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, isnotnull, isnull, lit

from priceloom.operators import checks
from priceloom.operators.joins import union_all
from priceloom.session import run_concurrently
from priceloom.sources.stored import StoredTable
from priceloom.sources.tables import literal_rows

ORDER_STATUSES = ("P", "F", "O")

# A table's row count and its tests, keyed by name.
Suite = tuple[int, dict[str, Callable[[], DataFrame]]]


def run_model_tests(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Run all tests, write violations to ``output_dir/<test_name>``, and return one summary row per test."""
    spark = orders.sparkSession

    def write_violations(name: str, test: Callable[[], DataFrame]) -> DataFrame:
        return (
            StoredTable(spark, f"{output_dir}/{name}")
            .replace(test())
            .select(lit(True).alias(name))
        )

    def run_suite(build_suite: Callable[[], Suite]) -> list[tuple]:
        rows_checked, tests = build_suite()
        violations = run_concurrently(
            spark,
            [partial(write_violations, name, test) for name, test in tests.items()],
        )
        counts = union_all(violations).agg(*map(F.count, tests)).first()
        return [
            (name, rows_checked, count, count == 0)
            for name, count in zip(tests, counts, strict=True)
        ]

    builders = (
        partial(_build_order_tests, orders, customers),
        partial(_build_line_tests, lines, orders, products),
    )
    order_results, line_results = run_concurrently(
        spark, [partial(run_suite, builder) for builder in builders]
    )
    schema = "test_name string, rows_checked bigint, violations bigint, passed boolean"
    return literal_rows(spark, order_results + line_results, schema)


def _build_order_tests(orders: DataFrame, customers: DataFrame) -> Suite:
    primary_key = ["order_id"]
    is_valid_status = isnull("status") | col("status").isin(*ORDER_STATUSES)
    profile = checks.profile_table(
        orders, primary_key, isnotnull("customer_id") & is_valid_status
    )
    return profile.size, {
        "order_customer_not_null": partial(
            checks.not_null, profile.suspects, "customer_id"
        ),
        "order_key_unique": partial(
            checks.unique, orders, primary_key, profile.hot_keys
        ),
        "order_customer_exists": partial(
            checks.relationship, orders, "customer_id", customers
        ),
        "order_status_accepted": partial(
            checks.accepted_values, profile.suspects, "status", ORDER_STATUSES
        ),
    }


def _build_line_tests(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> Suite:
    primary_key = ["order_id", "line_number"]
    is_valid_quantity = (col("quantity") > 0) & ~isnan("quantity")
    profile = checks.profile_table(
        lines, primary_key, isnotnull("product_id") & is_valid_quantity
    )
    return profile.size, {
        "line_product_not_null": partial(
            checks.not_null, profile.suspects, "product_id"
        ),
        "line_key_unique": partial(checks.unique, lines, primary_key, profile.hot_keys),
        "line_order_exists": partial(checks.relationship, lines, "order_id", orders),
        "line_product_exists": partial(
            checks.relationship, lines, "product_id", products
        ),
        "line_quantity_positive": partial(
            checks.satisfies, profile.suspects, is_valid_quantity
        ),
    }
