import math
import statistics

import numpy as np
import pytest

from priceloom.functions.distributions import student_t_critical
from priceloom.functions.sql import json_number, json_object
from priceloom.stats import queries
from priceloom.stats.comparisons import two_proportion_test
from priceloom.stats.intervals import bootstrap_medians
from tests.comparison import assert_rows, connect_duckdb, collect_sorted_rows


@pytest.fixture(scope="module")
def prices(awkward_dir) -> dict[str, np.ndarray]:
    """Return the sorted positive USD prices for each category."""
    sql = """
        SELECT category, list(CAST(price AS DOUBLE) ORDER BY price) FROM price_snapshots
        WHERE currency = 'USD' AND price > 0 GROUP BY category"""
    return {
        category: np.array(values)
        for category, values in connect_duckdb(awkward_dir).sql(sql).fetchall()
    }


def test_mean_confidence_intervals_match_reference(spark, awkward_dir, prices):
    def compute_interval(values: np.ndarray) -> tuple:
        if len(values) == 1:
            return None, None, None, None
        std_error = values.std(ddof=1) / math.sqrt(len(values))
        t = student_t_critical(len(values) - 1, 0.95)
        return (
            std_error,
            t,
            values.mean() - t * std_error,
            values.mean() + t * std_error,
        )

    expected = [
        (category, len(values), values.mean(), *compute_interval(values))
        for category, values in prices.items()
    ]
    assert_rows(queries.mean_price_confidence_intervals(spark, awkward_dir), expected)


def test_bootstrap_intervals_fall_within_theoretical_rank_bounds(
    spark, awkward_dir, prices
):
    intervals = collect_sorted_rows(
        queries.bootstrap_median_interval(spark, awkward_dir)
    )
    assert len(intervals) == len(prices)
    for category, n, median, low, high in intervals:
        values, sqrt_n = prices[category], math.sqrt(n)
        ranks = np.clip(
            [n / 2 + scale * sqrt_n for scale in (-1.25, -0.75, 0.75, 1.25)]
            + np.array([0, 2, 0, 2]),
            1,
            n,
        )
        bounds = values[ranks.astype(int) - 1]
        assert (n, median) == (len(values), pytest.approx(np.median(values)))
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


@pytest.mark.parametrize("n", [40, 41])
def test_bootstrap_rank_sampling_matches_full_resampling(frame, n):
    df = frame([("a", price) for price in range(n)], "category string, price int")
    intervals = [
        collect_sorted_rows(bootstrap_medians(df.repartition(partitions), 20_000, 0.8))
        for partitions in (1, 3)
    ]
    resampled_medians = np.median(
        np.random.default_rng(0).integers(n, size=(100_000, n)), axis=1
    )
    assert intervals[0] == intervals[1]
    assert intervals[0][0][3:] == pytest.approx(
        np.quantile(resampled_medians, [0.1, 0.9]), abs=0.5
    )


def test_interval_widths_match_brute_force_sampling(spark, awkward_dir, prices):
    rng = np.random.default_rng(0)
    expected = {}
    for category, values in prices.items():
        population = values[values <= 10 * np.median(values)]
        for size in (size for size in queries.SAMPLE_SIZES if size <= len(population)):
            mean_stddev = np.mean(
                [
                    rng.choice(population, size, replace=False).std(ddof=1)
                    for _ in range(1000)
                ]
            )
            width = (
                2 * student_t_critical(size - 1, 0.95) * mean_stddev / math.sqrt(size)
            )
            expected[category, size] = (
                len(population),
                pytest.approx(population.std(ddof=1)),
                pytest.approx(width, rel=0.1),
            )
    widths = collect_sorted_rows(
        queries.confidence_width_by_sample_size(spark, awkward_dir)
    )
    assert {row[:2]: row[2:] for row in widths} == expected


def test_scrape_strategy_ab_test_matches_reference_z_test(spark, awkward_dir):
    sql = f"""
        SELECT count(*), count({json_number(json_object("body"), "price")}) FILTER (http_status = 200)
        FROM page_fetches WHERE kind = 'api' AND strategy IN ('A', 'B') GROUP BY strategy ORDER BY strategy"""
    (n_a, successes_a), (n_b, successes_b) = (
        connect_duckdb(awkward_dir).sql(sql).fetchall()
    )
    p_a = successes_a / n_a
    p_b = successes_b / n_b
    pooled = (successes_a + successes_b) / (n_a + n_b)
    z = (p_b - p_a) / math.sqrt(pooled * (1 - pooled) * (1 / n_a + 1 / n_b))
    p_value = 2 * statistics.NormalDist().cdf(-abs(z))
    margins = [
        1.959964 * math.sqrt(p * (1 - p) / n) for p, n in ((p_a, n_a), (p_b, n_b))
    ]
    expected = (
        n_a,
        n_b,
        p_a,
        p_b,
        p_b - p_a,
        p_b / p_a - 1,
        z,
        p_value,
        p_value < 0.05,
        *margins,
    )
    assert_rows(queries.scrape_strategy_ab_test(spark, awkward_dir), [expected])


def test_ab_test_with_empty_arm_is_not_significant(frame):
    result = two_proportion_test(
        frame([("A", False), (None, True)], "arm string, succeeded boolean"), "A", "B"
    )
    assert_rows(result, [(1, 0, 0.0, None, None, None, None, None, False, 0.0, None)])
