"""File formats with read and write options for lossless round trips."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAX_ROWS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(
        self, df: DataFrame, location: str, partition_by: str | list[str] | None = None
    ) -> None:
        """Write ``df`` with a limit on records per file. ``location`` must not already exist."""
        options = {"maxRecordsPerFile": MAX_ROWS_PER_FILE, **self.write_options}
        df.write.save(location, self.name, partitionBy=partition_by, **options)

    def read(
        self,
        spark: SparkSession,
        location: str | list[str],
        schema: StructType | str,
        **options,
    ) -> DataFrame:
        return spark.read.load(
            location, self.name, schema, **self.read_options, **options
        )


def parquet(
    codec: str = "snappy", level: int | None = None, row_group_rows: int | None = None
) -> FileFormat:
    """Build a Parquet format with the given compression codec. ``level`` applies only to zstd."""
    options = {
        "compression": codec,
        "parquet.compression.codec.zstd.level": level,
        "parquet.block.row.count.limit": row_group_rows,
    }
    return FileFormat(
        "parquet", {name: str(value) for name, value in options.items() if value}
    )


PARQUET = parquet()

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
JSON_LINES = FileFormat(
    "json", {**_JSON_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
)

_CSV_DIALECT = {"header": "true", "escape": '"'}
CSV = FileFormat(
    "csv",
    {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    # Empty fields are always read as null. A custom nullValue keeps quoted empty strings from becoming null too.
    {**_CSV_DIALECT, "multiLine": "true", "enforceSchema": "false", "nullValue": "\0"},
)
