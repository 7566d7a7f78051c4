"""Space-efficient URL deduplication with a Bloom filter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from priceloom.crawl.fetches import FETCH_ORDER
from priceloom.functions.money import ratio
from priceloom.functions.times import on_days
from priceloom.operators.batches import collect_distinct_dates
from priceloom.operators.bloom import BloomFilter
from priceloom.operators.joins import union_all
from priceloom.operators.ranking import earliest_per_key
from priceloom.sources.scratch import stage
from priceloom.sources.stored import StoredTable


def evaluate_url_bloom_filter(
    fetches: DataFrame, root: str, error_rate: float
) -> DataFrame:
    """Replay the fetch log through a Bloom filter in daily batches.

    Returns each fetch's ``reported_new`` prediction and ``is_first`` ground truth. Writes the ``filter``, the
    ``verdicts`` and a ``report`` of the filter's size and observed false positive rate under ``root``.
    """
    spark = fetches.sparkSession
    first_fetches = stage(
        earliest_per_key(
            fetches.select("url", *FETCH_ORDER), ["url"], FETCH_ORDER
        ).select("fetch_id")
    )
    bloom_filter = BloomFilter(
        StoredTable(spark, f"{root}/filter"), first_fetches.count(), error_rate
    )
    days = collect_distinct_dates(fetches, col("fetched_at"))
    daily_batches = [
        fetches.where(on_days(col("fetched_at"), [day])) for day in days
    ] or [fetches]
    reported_new = union_all(
        [bloom_filter.add(batch, "url", FETCH_ORDER) for batch in daily_batches]
    )
    results = StoredTable(spark, f"{root}/verdicts").replace(
        fetches.select("fetch_id")
        .join(first_fetches.withColumn("is_first", lit(True)), "fetch_id", "left")
        .join(
            reported_new.select("fetch_id", lit(True).alias("reported_new")),
            "fetch_id",
            "left",
        )
        .fillna(False)
    )
    false_positives = count_if(col("is_first") & ~col("reported_new"))
    report = results.agg(
        lit(bloom_filter.size_bytes).cast("bigint").alias("filter_bytes"),
        ratio(false_positives, count_if("is_first")).alias("observed_error_rate"),
    )
    StoredTable(spark, f"{root}/report").replace(report)
    return results
