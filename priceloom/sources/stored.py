"""Output tables with rename-based commits, stored as plain directories that any Parquet or JSON reader can open.

Spark writes new rows to a hidden staging directory next to the table. Only after the write completes are outdated
directories moved out of the table and new ones moved in. A job that fails mid-write leaves the table unchanged, and an
interrupted swap is completed the next time the table is opened. Outdated data is archived and never deleted.

    <parent>/<table>/<partition column>=<value>/part-*.parquet
    <parent>/.<table>.work/{writing,ready,superseded}/<commit id>/
"""

import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from priceloom.session import run_concurrently
from priceloom.sources.files import Folder
from priceloom.sources.formats import PARQUET, FileFormat
from priceloom.sources.layout import rebalance_by_partition

# JSON Lines files and empty tables carry no schema. This file also marks a directory as a job's output.
SCHEMA_FILE = "_schema.json"
BATCH_COLUMN = "batch_id"


class StoredTable:
    """A job's output table. An application needs exclusive access to the table while modifying it."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.root = root
        self.partition_by = partition_by
        self._format = file_format
        self._parent, self._name = Folder(spark, root).split()
        self._work = f".{self._name}.work"
        self._swap_lock = threading.Lock()

    def exists(self) -> bool:
        self._finish_swaps()
        return self._parent.has(f"{self._name}/{SCHEMA_FILE}")

    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        return StructType.fromJson(
            json.loads(self._parent.read_text(f"{self._name}/{SCHEMA_FILE}"))
        )

    def read(
        self,
        partitions: Iterable[object] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the table, or only the given ``partitions``. The result is valid until that data is overwritten."""
        schema = schema or self.schema()
        paths = (
            [self.root]
            if partitions is None
            else [f"{self.root}/{name}" for name in self._folders(partitions)]
        )
        return self._format.read(self.spark, paths, schema, basePath=self.root).select(
            *schema.names
        )

    def partitions(self) -> list[str]:
        """Return the sorted values of all non-empty partitions, as strings."""
        return (
            sorted(map(partition_value, self._parent.names(self._name)))
            if self.exists()
            else []
        )

    def has_applied(self, batch: str) -> bool:
        return self.exists() and self._parent.has(
            f"{self._name}/{_batch_marker_path(batch)}"
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and read it back."""
        self._swap_in(
            self._write(df), df.schema, outdated=[self._name] if self.exists() else []
        )
        return self.read(schema=df.schema)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append ``df``, skipping the write if the given ``batch`` has already been applied."""
        if batch is None or not self.has_applied(batch):
            self._require_schema(df.schema)
            commit_dir = self._write(df)
            if batch is not None:
                self._parent.write_text(
                    f"{commit_dir}/new/{_batch_marker_path(batch)}", batch
                )
            self._swap_in(commit_dir, df.schema, outdated=[])

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[object], rebalance: bool = True
    ) -> None:
        """Overwrite the given ``partitions`` with ``df``. Any of them with no rows in ``df`` is emptied.

        Disable ``rebalance`` if ``df`` is already partitioned for the desired file layout.
        """
        path = self.folder_beside()
        self._format.write(
            rebalance_by_partition(df, self.partition_by) if rebalance else df,
            path,
            self.partition_by,
        )
        self.adopt_partitions(path, df.schema, partitions)

    def drop_partitions(self, partitions: Iterable[object]) -> None:
        if self.exists():
            self.adopt_partitions(self.folder_beside(), self.schema(), partitions)

    def folder_beside(self) -> str:
        """Return a unique staging path from which directories can be renamed into this table or a sibling table."""
        return f"{self._parent.location}/{self._new_change()}"

    def adopt_partitions(
        self, folder: str, schema: StructType, partitions: Iterable[object]
    ) -> None:
        """Like ``replace_partitions``, but commit the data, if any, already staged under a ``folder_beside`` path."""
        self._require_schema(schema)
        targets = set(map(str, partitions))
        staged = Folder(self.spark, folder)
        commit_dir = self._new_change()
        if unexpected := set(map(partition_value, staged.names())) - targets:
            raise ValueError(
                f"rows fall outside the partitions being replaced: {sorted(unexpected)}"
            )
        if staged.exists():
            self._parent.rename(folder, f"{commit_dir}/new")
        self._swap_in(
            commit_dir,
            schema,
            outdated=[f"{self._name}/{name}" for name in self._folders(targets)],
        )

    def _folders(self, partitions: Iterable[object]) -> list[str]:
        if not self.partition_by:
            raise ValueError(f"{self.root} was opened without a partition column")
        targets = set(map(str, partitions))
        return [
            name
            for name in self._parent.names(self._name)
            if partition_value(name) in targets
        ]

    def _require_schema(self, schema: StructType) -> None:
        if self.exists():
            stored, given = (
                {field.simpleString() for field in struct}
                for struct in (self.schema(), schema)
            )
            if stored != given:
                raise TypeError(
                    f"the table has {sorted(stored - given)} where the rows have {sorted(given - stored)}"
                )

    def _new_change(self) -> str:
        return f"{self._work}/writing/{uuid.uuid4().hex}"

    def _write(self, df: DataFrame) -> str:
        commit_dir = self._new_change()
        self._format.write(
            df, f"{self._parent.location}/{commit_dir}/new", self.partition_by
        )
        return commit_dir

    def _swap_in(
        self, commit_dir: str, schema: StructType, outdated: Sequence[str]
    ) -> None:
        """Commit a staged write. Once it is renamed into ``ready``, it takes effect even if the job fails."""
        has_content = bool(self._parent.names(self._name))
        if not self.exists() and has_content:
            raise FileExistsError(
                f"{self.root} holds files that no job of this library wrote"
            )
        self._parent.write_text(f"{commit_dir}/new/{SCHEMA_FILE}", schema.json())
        if outdated:
            self._parent.write_text(f"{commit_dir}/outdated", json.dumps(outdated))
        self._parent.rename(
            commit_dir, f"{self._work}/ready/{commit_dir.rpartition('/')[2]}"
        )
        self._finish_swaps()

    def _finish_swaps(self) -> None:
        """Apply pending commits. Each step is a rename with a detectable result, so this can resume after any crash."""
        parent = self._parent
        with self._swap_lock:
            for commit_id in parent.names(f"{self._work}/ready"):
                commit_dir = f"{self._work}/ready/{commit_id}"
                if parent.has(f"{commit_dir}/outdated"):
                    for entry in filter(
                        parent.has,
                        json.loads(parent.read_text(f"{commit_dir}/outdated")),
                    ):
                        parent.rename(entry, f"{commit_dir}/old/{entry}")
                    parent.rename(f"{commit_dir}/outdated", f"{commit_dir}/set_aside")
                if parent.has(f"{commit_dir}/new"):
                    parent.merge(f"{commit_dir}/new", self._name)
                parent.rename(commit_dir, f"{self._work}/superseded/{commit_id}")


class MergeOnReadTable:
    """A keyed table whose upsert cost scales with the batch size rather than the table size.

    ``combine`` must reduce to one row per key, preserve the schema, and give the same result however rows are batched
    (e.g. sum, min/max or latest record). Each batch is reduced into a ``batch_id=`` partition, and reads reduce across
    partitions. Above ``max_pending`` partitions, the small ones are compacted into one. A large partition is skipped
    until the others add up to its size, so a row is rewritten only as often as the table doubles.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        combine: Callable[[DataFrame], DataFrame],
        max_pending: int = 16,
    ):
        self.stored = StoredTable(spark, root, BATCH_COLUMN)
        self._combine = combine
        self._max_pending = max_pending

    def merge(self, df: DataFrame, batch: str | None = None) -> None:
        self.stored.append(self._as_batch(df, batch), batch)
        if len(self.stored.partitions()) > self._max_pending:
            self._fold()

    def read(self) -> DataFrame:
        return self._combine(self.stored.read().drop(BATCH_COLUMN))

    def _as_batch(self, df: DataFrame, batch: str | None) -> DataFrame:
        return self._combine(df).withColumn(
            BATCH_COLUMN, lit(batch or uuid.uuid4().hex)
        )

    def _fold(self) -> None:
        table_dir = Folder(self.stored.spark, self.stored.root)
        sizes, names = zip(
            *sorted((table_dir.size_bytes(name), name) for name in table_dir.names())
        )
        cutoff = max(
            (i for i, total in enumerate(accumulate(sizes)) if total >= 2 * sizes[i]),
            default=1,
        )
        small_batches = list(map(partition_value, names[: cutoff + 1]))
        compacted_batch = f"folded-{uuid.uuid4().hex}"
        compacted_df = self._as_batch(
            self.stored.read(small_batches).drop(BATCH_COLUMN), compacted_batch
        )
        self.stored.replace_partitions(
            compacted_df, [*small_batches, compacted_batch], rebalance=False
        )


def replace_tables(
    root: str, tables: Mapping[str, DataFrame], file_format: FileFormat = PARQUET
) -> dict[str, DataFrame]:
    """Overwrite the given tables under ``root`` concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    targets = (
        StoredTable(spark, f"{root}/{name}", file_format=file_format) for name in tables
    )
    writes = [
        partial(target.replace, df)
        for target, df in zip(targets, tables.values(), strict=True)
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))


def partition_value(folder: str) -> str:
    return unquote(folder.partition("=")[2])


def _batch_marker_path(batch: str) -> str:
    return f"_applied/{hashlib.sha256(batch.encode()).hexdigest()}"
