from datetime import datetime
from decimal import Decimal
from functools import partial
from itertools import count
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, substring_index, when

from priceloom.lake.commits import VersionedLake
from priceloom.session import run_concurrently, configure
from priceloom.sources.files import Folder, to_arrow_uri
from priceloom.sources.formats import CSV, JSON_LINES
from priceloom.sources.layout import list_data_files, count_matching_row_groups
from priceloom.sources.lines import with_line_numbers, read_lines
from priceloom.sources.scratch import shared_folder, stage
from priceloom.sources.stored import MergeOnReadTable, StoredTable
from tests.comparison import assert_rows, collect_sorted_rows

SCHEMA = "part string, value int"


def test_time_travel_reads_each_version_with_its_own_schema(spark, frame, root):
    table = VersionedLake(spark, root, "part")
    table.commit(frame([("a", 1)], SCHEMA))
    table.commit(frame([], SCHEMA))
    table.add_column("note", "string")
    table.commit(frame([("a/b=c", 2, "x"), (None, 3, None)], f"{SCHEMA}, note string"))
    with pytest.raises(TypeError, match="value"):
        table.commit(frame([("z", "text")], "part string, value string"))

    assert table.versions() == [0, 1, 2, 3]
    assert_rows(table.read(1), [("a", 1)])
    assert_rows(table.read(3), [("a", 1, None), ("a/b=c", 2, "x"), (None, 3, None)])
    assert_rows(
        spark.read.parquet(root).select("value", "commit_version"),
        [(1, 0), (2, 3), (3, 3)],
    )


def test_failed_write_leaves_table_unchanged(spark, frame, root):
    table = StoredTable(spark, root)
    table.replace(frame([(7,)], "id bigint"))
    failing_df = spark.range(0, 100, 1, 4).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert_rows(table.read(), [(7,)])


def test_partition_overwrite_removes_stale_rows_and_preserves_other_partitions(
    spark, frame, root
):
    table = StoredTable(spark, root, "part")
    table.append(frame([("a", 1), ("b", 2), ("c", 3)], SCHEMA))
    table.replace_partitions(frame([("a", 10)], SCHEMA), ["a", "b"])
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(frame([("c", 30)], SCHEMA), ["a"])
    with pytest.raises(TypeError, match="value:int"):
        table.append(frame([("c", "text")], "part string, value string"))
    assert_rows(table.read(), [("a", 10), ("c", 3)])


def test_concurrent_appends_preserve_all_rows(spark, frame, root):
    table = StoredTable(spark, root)
    run_concurrently(
        spark, [partial(table.append, frame([("a", n)], SCHEMA)) for n in range(6)]
    )
    assert_rows(spark.read.parquet(root), [("a", n) for n in range(6)])


def test_overwrite_archives_superseded_files_outside_table_directory(
    spark, frame, tmp_path
):
    table = StoredTable(spark, str(tmp_path / "table"), "part")
    table.replace(frame([("a", 1), ("b", 2)], SCHEMA))
    table.replace(frame([("a", 3)], SCHEMA))
    assert pq.read_table(tmp_path / "table").to_pylist() == [{"value": 3, "part": "a"}]
    assert len(list(tmp_path.glob(".table.work/superseded/**/*.parquet"))) == 2


def test_overwrite_rejects_directory_with_unmanaged_files(spark, frame, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="no job"):
        StoredTable(spark, str(tmp_path)).replace(frame([("a", 1)], SCHEMA))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.parametrize("renames_before_stop", range(7))
def test_interrupted_swap_does_not_lose_or_duplicate_rows(
    spark, frame, root, monkeypatch, renames_before_stop
):
    before = [("a", 1), ("b", 2), ("c", 3)]
    after = [("a", 10), ("c", 3)]
    StoredTable(spark, root, "part").replace(frame(before, SCHEMA))
    original_rename = Folder.rename
    call_counter = count()

    def failing_rename(folder, name, new_name):
        if next(call_counter) >= renames_before_stop:
            raise ConnectionError
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "rename", failing_rename)
        StoredTable(spark, root, "part").replace_partitions(
            frame(after[:1], SCHEMA), ["a", "b"]
        )
    assert collect_sorted_rows(StoredTable(spark, root, "part").read()) in (
        before,
        after,
    )
    assert collect_sorted_rows(spark.read.parquet(root).select("part", "value")) in (
        before,
        after,
    )


@pytest.mark.parametrize(
    ("hadoop", "arrow"),
    [
        ("s3a://bucket/a%20b", "s3://bucket/a%20b"),
        ("file:/a", "file:///a"),
        ("hdfs://host/a", "hdfs://host/a"),
    ],
)
def test_converts_hadoop_uris_to_arrow_uris(hadoop, arrow):
    assert to_arrow_uri(hadoop) == arrow


def test_reads_parquet_footers_from_paths_that_need_escaping(spark, frame, root):
    frame([("a:b", 1), ("100% c", 9)], SCHEMA).write.parquet(
        f"{root}/a b", partitionBy="part"
    )
    assert_rows(
        count_matching_row_groups(
            list_data_files(spark, [f"{root}/a b"]), {"value": (0, 5)}
        ),
        [(2, 1)],
    )


def test_reader_sees_commits_made_after_first_access(spark, frame, root):
    reader = StoredTable(spark, root)
    writer = StoredTable(spark, root)
    assert not reader.exists()
    for value in (1, 2):
        writer.append(frame([("a", value)], SCHEMA))
    assert_rows(reader.read(), [("a", 1), ("a", 2)])


def test_merge_on_read_skips_replayed_batches_even_after_compaction(spark, frame, root):
    table = MergeOnReadTable(
        spark,
        root,
        lambda df: df.groupBy("part").agg(F.sum("value").alias("value")),
        max_pending=2,
    )
    for batch_id in (0, 1, 1, 2, 3, 2):
        table.merge(frame([("a", 1), ("a", 1)], SCHEMA), str(batch_id))
    assert_rows(table.read(), [("a", 8)])
    assert len(table.stored.partitions()) == 2


@pytest.mark.parametrize(
    "file_format", [CSV, JSON_LINES], ids=lambda file_format: file_format.name
)
def test_text_formats_round_trip_edge_case_strings(spark, frame, root, file_format):
    texts = [
        None,
        "",
        " ",
        ' a,"b" ',
        '""',
        "\\",
        "\\N",
        "#",
        "tab\t",
        "line\nbreak",
        "cr\r\nlf\r",
        "😀é",
    ]
    df = frame([(value, n) for n, value in enumerate(texts)], "text string, n int")
    file_format.write(df, f"{root}/out")
    assert_rows(file_format.read(spark, f"{root}/out", df.schema), df.collect())


def test_json_lines_preserve_timestamp_and_decimal_precision(spark, frame, root):
    df = frame(
        [(datetime(2025, 7, 1, 1, 2, 3, 456789), Decimal("9999999999.99"))],
        "t timestamp_ntz, p decimal(12,2)",
    )
    assert_rows(
        StoredTable(spark, root, file_format=JSON_LINES).replace(df), df.collect()
    )


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    files = {
        "a.txt": [f"a{n}" * (n % 7) for n in range(900)],
        "b.txt": ["b", "", "b\r"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode() + b"\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    numbered = with_line_numbers(read_lines(session, str(tmp_path)))
    assert_rows(
        numbered.select(substring_index("file_name", "/", -1), "line_no", "line"),
        [
            (name, line_no, line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines)
        ],
    )


def test_configure_preserves_user_tuning_but_forces_utc(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    config_keys = (
        "session.timeZone",
        "parquet.outputTimestampType",
        "adaptive.forceOptimizeSkewedJoin",
    )
    assert [configure(session).conf.get(f"spark.sql.{key}") for key in config_keys] == [
        "UTC",
        "INT96",
        "true",
    ]


def test_intermediate_tables_are_staged_in_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in stage(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
