"""Scale tests for replaying a key with very large slices. They run in seconds; quadratic work would take minutes."""

import threading
from collections.abc import Iterator
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    spark_partition_id,
    timestamp_millis,
    timestamp_seconds,
)

from priceloom.crawl.policies import (
    RateAndQuotaLimiter,
    SlidingLogLimiter,
    replay_fetches,
)
from priceloom.operators.slicing import MIN_SLICE_ROWS_SETTING
from priceloom.session import get_shuffle_partitions
from tests.comparison import assert_rows

SECOND = timedelta(seconds=1)
REQUESTS = 600_000
DEADLINE_SECONDS = 120


@pytest.fixture
def bursts(spark, request) -> Iterator[DataFrame]:
    """Yield a log with 40 requests at the start of each minute, 10 per second. Cancel jobs that exceed the deadline."""
    sc = spark.sparkContext
    job_tag = request.node.name
    cancel_timer = threading.Timer(DEADLINE_SECONDS, sc.cancelJobsWithTag, [job_tag])
    spark.conf.set(MIN_SLICE_ROWS_SETTING, 250_000)
    sc.addJobTag(job_tag)
    cancel_timer.start()
    ts = timestamp_millis(expr("id div 40 * 60000 + id % 40 * 100")).cast(
        "timestamp_ntz"
    )
    yield spark.range(REQUESTS).select(
        col("id").alias("fetch_id"), lit(1).alias("key"), ts.alias("fetched_at")
    )
    cancel_timer.cancel()
    sc.removeJobTag(job_tag)
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def one_shuffle_partition(spark) -> Iterator[None]:
    """Use a single shuffle partition to simulate a log too large for the session's shuffle partition count."""
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_sliding_log_limiter_scales_to_large_slices(bursts):
    decisions = replay_fetches(bursts, "key", SlidingLogLimiter(3, SECOND))
    decision_counts = decisions.groupBy(col("fetch_id") % 40, "admitted").count()
    assert_rows(
        decision_counts,
        [(position, position % 10 < 3, REQUESTS // 40) for position in range(40)],
    )


def test_rate_and_quota_limiter_scales_to_large_slices(bursts):
    decisions = replay_fetches(
        bursts, "key", RateAndQuotaLimiter(10, 2 * SECOND, 15, 20 * SECOND)
    )
    burst = (
        ["allowed"] * 10
        + ["rate_limited"] * 10
        + ["allowed"] * 5
        + ["quota_exceeded"] * 5
        + ["rate_limited"] * 10
    )
    decision_counts = decisions.groupBy(col("fetch_id") % 40, "decision").count()
    assert_rows(
        decision_counts,
        [
            (position, decision, REQUESTS // 40)
            for position, decision in enumerate(burst)
        ],
    )


@pytest.mark.parametrize("keys", [1, 100])
def test_replay_parallelism_scales_with_log_size(spark, one_shuffle_partition, keys):
    # Each key sends one request per second, so every key hits the quota, which allows 15 of every 20 requests.
    key = col("id") % keys
    ts = timestamp_seconds(expr(f"id div {keys}")).cast("timestamp_ntz")
    fetches = spark.range(REQUESTS, numPartitions=4).withColumns(
        {"key": key, "fetched_at": ts}
    )
    policy = RateAndQuotaLimiter(10, 2 * SECOND, 15, 20 * SECOND)
    decisions = replay_fetches(
        fetches.withColumnRenamed("id", "fetch_id"), "key", policy
    )
    is_correct = expr(
        f"decision = if(fetch_id div {keys} % 20 < 15, 'allowed', 'quota_exceeded')"
    )
    by_task = decisions.withColumn("task", spark_partition_id()).groupBy("task")
    task_counts = by_task.agg(
        count("*").alias("decided"), count_if(is_correct).alias("right")
    ).collect()
    assert (
        sum(task.decided for task in task_counts)
        == sum(task.right for task in task_counts)
        == REQUESTS
    )
    assert max(task.decided for task in task_counts) <= 0.6 * REQUESTS
