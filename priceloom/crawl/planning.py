"""Crawl planning from historical data: refresh scheduling, capacity planning and budget allocation."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    inline,
    least,
    lit,
    log,
    octet_length,
    struct,
    when,
)

from priceloom.crawl.fetches import HTTP_OK, with_crawl_day
from priceloom.functions.money import ratio
from priceloom.functions.times import epoch_micros, timedelta_to_micros
from priceloom.operators.joins import join_aggregate
from priceloom.operators.quantiles import Distribution
from priceloom.operators.series import Series
from priceloom.pricing.snapshots import CAPTURE_ORDER, PRODUCT_SOURCE_KEY
from priceloom.sources.scratch import stage

SOURCE_DAY_KEY = ["crawl_day", "source_id"]


class RefreshTier(NamedTuple):
    """A refresh ``interval`` for offers whose change rate exceeds the ``above`` quantile of all change rates."""

    name: str
    interval: timedelta
    above: float = 0.0


def estimate_change_rates(snapshots: DataFrame) -> DataFrame:
    """Compute the scrape count, observed change count and estimated ``changes_per_day`` per product and source.

    A scrape detects at most one change since the previous one, so raw counts underestimate fast-changing offers.
    The Cho and Garcia-Molina (2003) estimator corrects this bias. The rate is null for offers observed at only
    one timestamp.
    """
    observations = snapshots.select(
        *PRODUCT_SOURCE_KEY, *CAPTURE_ORDER, "price", "currency", "in_stock"
    )
    state = struct("price", "currency", "in_stock")
    offer_stats = (
        Series.of(observations, PRODUCT_SOURCE_KEY, CAPTURE_ORDER)
        .with_previous(before=state)
        .rows.groupBy(*PRODUCT_SOURCE_KEY)
        .agg(
            count("*").alias("scrapes"),
            count_if(col("before") != state).alias("changes"),
            F.min("captured_at").alias("first_scraped_at"),
            F.max("captured_at").alias("last_scraped_at"),
        )
    )
    revisits = col("scrapes") - 1
    elapsed_micros = epoch_micros(col("last_scraped_at")) - epoch_micros(
        col("first_scraped_at")
    )
    changes_per_revisit = log((revisits + 0.5) / (revisits - col("changes") + 0.5))
    rate = ratio(
        changes_per_revisit * revisits * timedelta_to_micros(timedelta(days=1)),
        elapsed_micros,
    )
    return offer_stats.withColumn("changes_per_day", rate).drop("first_scraped_at")


def build_refresh_schedule(
    snapshots: DataFrame, tiers: Sequence[RefreshTier]
) -> DataFrame:
    """Assign each product and source a ``refresh_tier`` based on its change rate, and compute ``next_due_at``.

    ``tiers`` must be ordered from most to least frequent. The last is the default, including for unknown rates.
    """
    *frequent_tiers, default_tier = tiers
    rates = stage(estimate_change_rates(snapshots))
    quantiles = Distribution(rates, [], "changes_per_day").quantiles(
        {tier.name: tier.above for tier in tiers}, interpolate=False
    )
    thresholds = quantiles.first() or dict.fromkeys(tier.name for tier in tiers)
    tier_cases = (
        when(col("changes_per_day") > lit(thresholds[tier.name]), tier.name)
        for tier in frequent_tiers
    )
    interval = coalesce(
        *(when(col("refresh_tier") == tier.name, tier.interval) for tier in tiers)
    )
    tiered = rates.withColumn(
        "refresh_tier", coalesce(*tier_cases, lit(default_tier.name))
    )
    return tiered.withColumn("next_due_at", col("last_scraped_at") + interval)


def compute_load_profile(fetches: DataFrame) -> DataFrame:
    """Compute capacity metrics per day and source: request volume, amplification, bytes, peak rate and concurrency.

    ``amplification`` is the number of requests per distinct URL, which increases with retries. A request is in
    flight until its response arrives. Requests without a latency are excluded from ``peak_in_flight``.
    """
    requests = with_crawl_day(fetches)
    volumes = requests.groupBy(*SOURCE_DAY_KEY).agg(
        count("*").alias("requests"),
        count_if(~col("http_status").eqNullSafe(HTTP_OK)).alias("failures"),
        (count("*") / count_distinct("url")).alias("amplification"),
        F.sum(octet_length("body")).alias("body_bytes"),
    )
    peak_rates = (
        requests.groupBy(*SOURCE_DAY_KEY, date_trunc("second", "fetched_at"))
        .count()
        .groupBy(*SOURCE_DAY_KEY)
        .agg(F.max("count").alias("peak_per_second"))
    )
    return (
        volumes.join(peak_rates, SOURCE_DAY_KEY)
        .join(_compute_peak_concurrency(requests), SOURCE_DAY_KEY, "left")
        .fillna(0)
    )


def allocate_fair_shares(
    demands: DataFrame, group_key: str, consumer_key: str
) -> DataFrame:
    """Add each consumer's ``allocation``, its weighted max-min fair share of its group's ``budget``.

    Allocations are capped at ``demand``, and the surplus is redistributed in proportion to ``weight``, which must
    be positive. This gives a common allowance per unit of weight. Fully serving the consumers with the lowest
    demand-to-weight ratios and splitting the remainder gives a lower bound on that allowance. The largest such
    bound is exact, so a single sort replaces iterative redistribution.
    """
    demand, weight = col("demand"), col("weight")
    demands = stage(demands)
    demand_ratios = demands.withColumn("greed", demand / weight)
    by_ratio_desc = Series.of(
        demand_ratios, [group_key], ["greed", consumer_key], descending=True
    )
    running_totals = by_ratio_desc.with_running_sum(
        their_demand=demand, their_weight=weight
    ).rows
    group_totals = demands.groupBy(group_key).agg(F.sum(demand).alias("total_demand"))
    remaining_budget = col("budget") - (col("total_demand") - col("their_demand"))
    allowances = (
        join_aggregate(running_totals, group_totals, [group_key])
        .groupBy(group_key)
        .agg(F.max(remaining_budget / col("their_weight")).alias("allowance"))
    )
    allocation = least(demand, weight * col("allowance")).alias("allocation")
    return join_aggregate(demands, allowances, [group_key]).select(
        *demands.columns, allocation
    )


def allocate_source_budgets(
    fetches: DataFrame,
    sources: DataFrame,
    budget_fraction: float,
    tier_weights: Mapping[int, int],
) -> DataFrame:
    """Allocate ``budget_fraction`` of each day's request volume across sources by weighted max-min fairness.

    Sources are weighted by tier. Unknown sources and tiers missing from ``tier_weights`` default to a weight of 1.
    """
    request_counts = stage(
        with_crawl_day(fetches).groupBy(*SOURCE_DAY_KEY).agg(count("*").alias("demand"))
    )
    budgets = request_counts.groupBy("crawl_day").agg(
        (F.sum("demand") * budget_fraction).alias("budget")
    )
    weight_cases = (
        when(col("tier") == tier, weight) for tier, weight in tier_weights.items()
    )
    demands = (
        request_counts.join(sources, "source_id", "left")
        .join(budgets, "crawl_day")
        .select(
            *SOURCE_DAY_KEY,
            coalesce(*weight_cases, lit(1)).alias("weight"),
            "demand",
            "budget"
        )
    )
    return allocate_fair_shares(demands, *SOURCE_DAY_KEY)


def _compute_peak_concurrency(requests: DataFrame) -> DataFrame:
    """Compute peak in-flight requests as the maximum running sum of start (+1) and end (-1) events."""
    start = epoch_micros(col("fetched_at"))
    event_pair = array(
        struct(start.alias("at"), lit(1).alias("step")),
        struct(
            (start + col("latency_ms").cast("bigint") * 1000).alias("at"),
            lit(-1).alias("step"),
        ),
    )
    events = requests.where(col("latency_ms") > 0).select(
        *SOURCE_DAY_KEY, inline(event_pair)
    )
    net_deltas = events.groupBy(*SOURCE_DAY_KEY, "at").agg(F.sum("step").alias("step"))
    return (
        Series.of(net_deltas, SOURCE_DAY_KEY, ["at"], like=events)
        .with_running_sum(in_flight=col("step"))
        .rows.groupBy(*SOURCE_DAY_KEY)
        .agg(F.max("in_flight").alias("peak_in_flight"))
    )
