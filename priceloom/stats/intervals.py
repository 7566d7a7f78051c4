"""Confidence intervals for prices by category. Sampling is seeded per category, so results are reproducible."""

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    percentile,
    sqrt,
    stddev_samp,
    try_divide,
)

from priceloom.functions.distributions import t_critical
from priceloom.functions.money import ratio
from priceloom.operators.joins import join_aggregate
from priceloom.operators.quantiles import Distribution
from priceloom.sources.scratch import stage


def compute_mean_intervals(snapshots: DataFrame, confidence: float) -> DataFrame:
    """Compute each category's mean price and its Student's t confidence interval."""
    n, mean = count("price"), col("mean_price")
    means = snapshots.groupBy("category").agg(
        n.alias("n"),
        ratio(F.sum("price"), n).alias("mean_price"),
        try_divide(stddev_samp("price"), sqrt(n)).alias("std_error"),
    )
    margin = col("t_critical") * col("std_error")
    means_with_t = means.withColumn("t_critical", t_critical(col("n") - 1, confidence))
    return means_with_t.withColumns({"ci_low": mean - margin, "ci_high": mean + margin})


def bootstrap_medians(
    snapshots: DataFrame, n_resamples: int, confidence: float, seed: int = 0
) -> DataFrame:
    """Compute each category's median price and its percentile bootstrap confidence interval.

    Resamples are never materialized. The middle order statistic of n uniform draws follows a beta distribution, so
    the ranks of each resample's median can be sampled directly. This gives the exact bootstrap distribution at a
    cost independent of n.
    """

    def sample_median_ranks(rng: np.random.Generator, n: int) -> np.ndarray:
        median_rank = (n + 1) // 2
        lower = rng.beta(median_rank, n - median_rank + 1, n_resamples)
        upper = (
            lower
            if n % 2
            else lower + (1 - lower) * rng.beta(1, n - median_rank, n_resamples)
        )
        return np.minimum((np.column_stack([lower, upper]) * n).astype(np.int64), n - 1)

    prices = Distribution(snapshots, ["category"], "price")
    medians = stage(prices.quantiles({"median_price": 0.5}))
    tail_prob = (1 - confidence) / 2
    intervals = (
        prices.at_ranks(
            _explode_sampled_ranks(
                medians.select("category", "n"), sample_median_ranks, seed
            )
        )
        .groupBy("category", "draw")
        .agg(avg("price").alias("median"))
        .groupBy("category")
        .agg(
            percentile("median", tail_prob).alias("ci_low"),
            percentile("median", 1 - tail_prob).alias("ci_high"),
        )
    )
    return medians.withColumn("median_price", col("median_price").cast("double")).join(
        intervals, "category"
    )


def simulate_interval_widths(
    snapshots: DataFrame,
    sizes: Sequence[int],
    repeats: int,
    confidence: float,
    max_multiple: int,
    seed: int = 0,
) -> DataFrame:
    """Compute the mean t-interval width per category and sample size over ``repeats`` samples without replacement.

    The population is limited to prices of at most ``max_multiple`` times the median. These occupy the lowest ranks,
    so each sample draws ranks and looks up their prices, avoiding a shuffle per sample. ``population_stddev`` uses
    the n - 1 denominator, like the sample standard deviation.
    """

    def sample_ranks(
        rng: np.random.Generator, sample_size: int, population_size: int
    ) -> np.ndarray:
        return np.array(
            [
                rng.choice(population_size, sample_size, replace=False)
                for _ in range(repeats)
            ]
        )

    prices = Distribution(snapshots, ["category"], "price")
    weight = col("occurrences")
    centered_price = (col("price") - col("median")).cast("double")
    sum_of_squares = F.sum(weight * centered_price**2) - F.sum(
        weight * centered_price
    ) ** 2 / F.sum(weight)
    variance = ratio(sum_of_squares, F.sum(weight) - 1)
    experiments = stage(
        join_aggregate(prices.counts, prices.quantiles({"median": 0.5}), ["category"])
        .where(col("price") <= max_multiple * col("median"))
        .groupBy("category")
        .agg(
            F.sum(weight).alias("population_size"),
            sqrt(variance).alias("population_stddev"),
        )
        .select(
            "category",
            explode(lit(list(sizes))).alias("sample_size"),
            "population_size",
            "population_stddev",
        )
        .where(col("sample_size") <= col("population_size"))
    )
    experiment_keys = ["category", "sample_size"]
    mean_stddevs = (
        prices.at_ranks(
            _explode_sampled_ranks(
                experiments.drop("population_stddev"), sample_ranks, seed
            )
        )
        .groupBy(*experiment_keys, "draw")
        .agg(stddev_samp("price").alias("deviation"))
        .groupBy(*experiment_keys)
        .agg(avg("deviation").alias("deviation"))
    )
    width = (
        2
        * t_critical(col("sample_size") - 1, confidence)
        * col("deviation")
        / sqrt("sample_size")
    )
    return (
        experiments.join(mean_stddevs, experiment_keys)
        .withColumn("mean_width", width)
        .drop("deviation")
    )


def _explode_sampled_ranks(
    experiments: DataFrame, rank_sampler: Callable[..., np.ndarray], seed: int
) -> DataFrame:
    """Explode each experiment (a category and integer parameters) into one row per ``draw`` and sampled ``rank``."""
    key_cols = experiments.columns

    def expand(key: tuple, _: pd.DataFrame) -> pd.DataFrame:
        category, *parameters = key
        ranks = rank_sampler(
            np.random.default_rng([seed, zlib.crc32(category.encode()), *parameters]),
            *parameters,
        )
        draw_ids = np.repeat(np.arange(len(ranks)), ranks.shape[1])
        return pd.DataFrame(
            {
                **dict(zip(key_cols, key, strict=True)),
                "draw": draw_ids,
                "rank": ranks.ravel(),
            }
        )

    return experiments.groupBy(*key_cols).applyInPandas(
        expand, f"{experiments.schema.toDDL()}, draw int, rank bigint"
    )
