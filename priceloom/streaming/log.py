"""A file-based event log that any number of streams can replay from the beginning."""

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from priceloom.sources.files import Folder
from priceloom.sources.formats import PARQUET, FileFormat
from priceloom.sources.scratch import create_scratch_dir


class EventLog:
    """An append-only log of atomically published segments. Segments are retained after they are read."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.root = root
        self._schema = schema
        self._format = file_format

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        reader = self.spark.readStream.options(**self._format.read_options)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.load(f"{self.root}/segment-*", self._format.name, self._schema)

    def publish(self, df: DataFrame) -> None:
        self._release(self._write(df))

    def publish_gradually(
        self, df: DataFrame, position: Column, segments: int
    ) -> Iterator[DataFrame]:
        """Publish rows in consecutive ranges of a non-negative ``position``, yielding the stream after each range."""
        segment_size = (df.agg(F.max(position)).first()[0] or 0) // segments + 1
        staging_dir = self._write(
            df.withColumn("segment", floor(position / segment_size)), "segment"
        )
        partition_dirs = Folder(self.spark, f"{self.root}/{staging_dir}").names()
        for partition_dir in sorted(
            partition_dirs, key=lambda name: int(name.partition("=")[2])
        ):
            self._release(f"{staging_dir}/{partition_dir}")
            yield self.stream()
        if not partition_dirs:
            self.publish(df)
            yield self.stream()

    def _write(self, df: DataFrame, partition_by: str | None = None) -> str:
        staging_dir = f"pending-{uuid.uuid4().hex}"
        self._format.write(df, f"{self.root}/{staging_dir}", partition_by)
        return staging_dir

    def _release(self, staging_dir: str) -> None:
        Folder(self.spark, self.root).rename(staging_dir, f"segment-{uuid.uuid4().hex}")


def replay_table(
    df: DataFrame, segments: int = 3, file_format: FileFormat = PARQUET
) -> Iterator[DataFrame]:
    """Replay the selected columns of a Parquet table as an event log, in file row order.

    Yields the stream after each segment is published.
    """
    spark = df.sparkSession
    log = EventLog(spark, create_scratch_dir(spark, "log"), df.schema, file_format)
    return log.publish_gradually(df, col("_metadata.row_index"), segments)
