"""Corpus table schemas, and helpers for the intermediate tables of jobs that shuffle full texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, xxhash64

from priceloom.session import configure
from priceloom.sources.scratch import stage

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        configure(spark)
        .read.schema(CORPUS_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stage_and_release(df: DataFrame) -> DataFrame:
    """Stage ``df`` and have Spark clean up its shuffle files immediately instead of waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def content_hash(df: DataFrame) -> Column:
    """Hash all columns into a tie-breaker that is independent of partitioning. The string cast makes maps hashable."""
    return xxhash64(F.struct(*map(quoted, df.columns)).cast("string"))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Keep the row with the maximum ``order_by`` values for each ``key``, breaking ties by ``content_hash``.

    All rows with a null key are retained. If there are no duplicates, only the key column is shuffled.
    """
    duplicate_keys = (
        df.select(key).dropna().groupBy(key).count().where("count > 1").select(key)
    )
    if duplicate_keys.count() == 0:
        return df
    duplicate_keys = stage(duplicate_keys)
    max_row = max_by(
        F.struct(*map(quoted, df.columns)), F.struct(*order_by, content_hash(df))
    ).alias("row")
    deduplicated = (
        df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return deduplicated.unionByName(df.join(duplicate_keys, key, "left_anti"))
