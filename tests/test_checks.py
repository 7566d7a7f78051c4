"""Tests that data quality checks return every violating row and avoid unnecessary shuffles of full rows."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from priceloom.operators import checks
from priceloom.plans.facts import summarize_plan
from tests.comparison import assert_rows


def test_relationship_check_finds_orphans_without_shuffling_rows(spark, frame):
    # Two million keys are too many to broadcast.
    parents = spark.range(2_000_000).toDF("parent")
    children = frame(
        [("a", 1), ("b", None), ("c", -1), ("c", -1), ("d", -2)],
        "note string, parent bigint",
    )
    orphans = checks.relationship(children, "parent", parents)
    assert summarize_plan(orphans).shuffles == 0
    assert_rows(orphans, [("c", -1), ("c", -1), ("d", -2)])


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_unique_check_reports_all_duplicates_for_any_sample_fraction(
    frame, monkeypatch, share
):
    monkeypatch.setattr(checks, "HOT_KEY_SAMPLE", share)
    duplicates = [("a", 1, 1), ("b", 1, 1), *[("c", 2, 1)] * 40]
    df = frame(
        [*duplicates, ("d", 1, 2), ("e", 3, None), ("e", 3, None)],
        "note string, id bigint, line int",
    )
    assert_rows(checks.unique(df, ["id", "line"]), duplicates)


def test_unique_check_keeps_hot_key_rows_spread_across_partitions(spark):
    duplicates = checks.unique(
        spark.range(0, 80_000, numPartitions=4).withColumn("key", col("id") % 2),
        ["key"],
    )
    assert_rows(
        duplicates.groupBy(spark_partition_id()).count().select("count"),
        [(20_000,)] * 4,
    )


def test_unique_check_skips_extra_scan_without_hot_keys(spark, metered, monkeypatch):
    monkeypatch.setattr(checks, "HOT_KEY_SAMPLE", 1.0)
    df, rows_read = metered(spark.range(100).withColumn("key", col("id") % 50))
    assert checks.unique(df, ["key"]).count() == 100
    assert rows_read.value == 2 * 100
