"""Rate limiting and deduplication policies, simulated by replaying the fetch log."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, size, when

from priceloom.functions.times import epoch_micros, timedelta_to_micros
from priceloom.operators.admission import apply_rate_limit, assign_fixed_windows
from priceloom.sources.scratch import stage

MICROS_PER_SECOND = 1_000_000


class RateAndQuotaLimiter(NamedTuple):
    """Applies a burst limit, then a longer-term quota. Each fixed window starts at a request and is never extended."""

    burst: int
    burst_window: timedelta
    quota: int
    quota_window: timedelta

    def decide(self, requests: DataFrame, key: str) -> DataFrame:
        bursts = stage(
            assign_fixed_windows(
                requests,
                [key],
                "at",
                "fetch_id",
                timedelta_to_micros(self.burst_window),
            )
        )
        within_burst_limit = col("place") < self.burst
        quotas = assign_fixed_windows(
            bursts.where(within_burst_limit),
            [key],
            "at",
            "fetch_id",
            timedelta_to_micros(self.quota_window),
        )
        rate_limited = bursts.where(~within_burst_limit).select(
            "fetch_id", key, *_build_decision_columns(self.burst, "rate_limited")
        )
        return rate_limited.union(
            quotas.select(
                "fetch_id", key, *_build_decision_columns(self.quota, "quota_exceeded")
            )
        )


class SlidingLogLimiter(NamedTuple):
    """Admits at most ``limit`` requests in any sliding ``window``. Rejected requests do not count toward the limit."""

    limit: int
    window: timedelta

    def decide(self, requests: DataFrame, key: str) -> DataFrame:
        replayed = apply_rate_limit(
            requests,
            [key],
            "at",
            "fetch_id",
            self.limit,
            timedelta_to_micros(self.window),
        )
        recent_count = size("recent")
        return replayed.select(
            "fetch_id",
            key,
            (recent_count < self.limit).alias("admitted"),
            recent_count.alias("in_window"),
        )


class TtlDedupFilter(NamedTuple):
    """A deduplication filter whose entries expire ``lifetime`` after insertion. Hits do not refresh the TTL."""

    lifetime: timedelta

    def decide(self, requests: DataFrame, key: str) -> DataFrame:
        windowed = assign_fixed_windows(
            requests, [key], "at", "fetch_id", timedelta_to_micros(self.lifetime)
        )
        return windowed.select(
            "fetch_id", key, "is_first", (col("place") > 0).alias("seen_recently")
        )


def replay_fetches(
    fetches: DataFrame,
    key: str,
    policy: RateAndQuotaLimiter | SlidingLogLimiter | TtlDedupFilter,
) -> DataFrame:
    """Return the decision for each fetch, applying ``policy`` independently to each value of ``key``."""
    return policy.decide(
        fetches.select("fetch_id", key, epoch_micros(col("fetched_at")).alias("at")),
        key,
    )


def _build_decision_columns(limit: int, rejection_reason: str) -> list[Column]:
    is_rejected = col("place") >= limit
    retry_after_seconds = ceil(
        (col("window_end") - col("at")) / MICROS_PER_SECOND
    ).cast("int")
    decision = when(is_rejected, rejection_reason).otherwise("allowed")
    return [
        decision.alias("decision"),
        when(is_rejected, retry_after_seconds).alias("retry_after"),
    ]
