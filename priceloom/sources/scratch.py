"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from priceloom.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_FOLDER_SETTING = "spark.priceloom.outputDir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="priceloom-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted on application exit."""
    scratch_dir = Folder(
        spark,
        f"{shared_folder(spark).rstrip('/')}/priceloom-{label}-{uuid.uuid4().hex}",
    )
    scratch_dir.create_temporary()
    return scratch_dir.location


def new_output_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path for the output tables of one query run.

    Output persists under ``spark.priceloom.outputDir`` if that is set; otherwise it goes to a scratch directory.
    """
    output_root = spark.conf.get(OUTPUT_FOLDER_SETTING, None)
    if not output_root:
        return f"{create_scratch_dir(spark, label)}/output"
    return f"{output_root.rstrip('/')}/{label}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table and read it back.

    This truncates the lineage, lets multiple consumers reuse the result, and gives the optimizer its actual size.
    """
    spark = df.sparkSession
    location = f"{create_scratch_dir(spark, 'stage')}/rows"
    df.write.parquet(location, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(location)
