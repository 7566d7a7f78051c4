"""Entry points that run the CDC jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.cdc.replica import OfferReplica, build_change_log
from priceloom.sources.scratch import new_output_dir
from priceloom.sources.tables import read_table
from priceloom.streaming.log import replay_table


def cdc_replica_converge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full CDC feed, restarting the stream after each segment, and return the offers replica."""
    replica = OfferReplica(spark, new_output_dir(spark, "replica"))
    for stream in replay_table(read_table(spark, data_dir, "offer_changes")):
        replica.catch_up(stream)
    return replica.offers()


def cdc_decoded_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated changes with decoded prices and the total count for each operation type."""
    return build_change_log(
        read_table(spark, data_dir, "offer_changes"),
        new_output_dir(spark, "change-log"),
    )
