import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from priceloom.operators.history import MAX_BROADCAST_BYTES_SETTING
from priceloom.operators.slicing import MIN_SLICE_ROWS_SETTING
from priceloom.session import build_session
from priceloom.sources.tables import literal_rows
from tests.awkward_rows import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    """Return a directory containing the ``data_dir`` tables with hand-written edge cases appended."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def frame(spark) -> Callable[[list, str], DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(literal_rows, spark)


@pytest.fixture
def metered(spark) -> Callable[[DataFrame], tuple[DataFrame, Accumulator]]:
    """Return a function that instruments a DataFrame with an accumulator counting the rows read."""

    def track_rows_read(df: DataFrame) -> tuple[DataFrame, Accumulator]:
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches: Iterator) -> Iterator:
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return track_rows_read


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-input code paths on small inputs: slice keys and disable size-based broadcasts."""
    settings = {
        MIN_SLICE_ROWS_SETTING: 1,
        MAX_BROADCAST_BYTES_SETTING: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "large"])
def at_any_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
