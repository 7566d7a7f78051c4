"""An append-only table that supports time travel to any commit.

Each commit is a ``commit_version=n`` directory of plain Parquet, published with a single rename once complete.
Reading a version is therefore a partition filter, using the schema of that commit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from priceloom.functions.money import total
from priceloom.operators.joins import union_all
from priceloom.sources.files import Folder
from priceloom.sources.formats import PARQUET
from priceloom.sources.layout import rebalance_by_partition
from priceloom.sources.stored import StoredTable, partition_value

VERSION_COLUMN = "commit_version"


class VersionedLake:
    def __init__(self, spark: SparkSession, root: str, partition_by: str):
        self.spark = spark
        self.root = root
        self.partition_by = partition_by

    def versions(self) -> list[int]:
        return sorted(
            int(partition_value(name)) for name in Folder(self.spark, self.root).names()
        )

    def commit(self, df: DataFrame) -> None:
        """Append ``df`` as the next version, even if it is empty. New columns are merged into the schema."""
        versions = self.versions()
        if versions:
            existing_df = self.read(versions[-1])
            if mismatched_columns := [
                name
                for name, dtype in df.dtypes
                if dict(existing_df.dtypes).get(name, dtype) != dtype
            ]:
                raise TypeError(
                    f"these columns cannot change their type: {mismatched_columns}"
                )
            df = union_all([existing_df.limit(0), df])
        self._commit(len(versions)).replace(
            rebalance_by_partition(df, self.partition_by)
        )

    def add_column(self, name: str, data_type: str) -> None:
        """Add a column through an empty commit. No files are rewritten; the column is null for existing rows."""
        self.commit(self.spark.range(0).select(lit(None).cast(data_type).alias(name)))

    def read(self, version: int) -> DataFrame:
        schema = self._commit(version).schema().add(VERSION_COLUMN, "integer")
        df = PARQUET.read(self.spark, self.root, schema)
        return df.where(col(VERSION_COLUMN) <= version).select(*schema.names[:-1])

    def _commit(self, version: int) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.root}/{VERSION_COLUMN}={version}", self.partition_by
        )


def summarize_snapshot_history(lake: VersionedLake, column: str) -> DataFrame:
    """Summarize a snapshot lake as of each version, including whether its schema contains ``column``."""

    def summarize_version(version: int) -> DataFrame:
        df = lake.read(version)
        return df.agg(
            lit(version).alias("version"),
            count("*").alias("row_count"),
            total("price").alias("price_sum"),
            F.max("captured_at").alias("max_captured_at"),
            lit(column in df.columns).alias(f"has_{column}"),
        )

    return union_all(map(summarize_version, lake.versions()))
