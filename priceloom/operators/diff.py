"""Row-level comparison of two tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from priceloom.functions.rules import all_failed_rules


def diff_tables(
    source: DataFrame, replica: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two tables with the same schema, comparing values null-safely.

    ``difference`` is ``missing`` (only in the source), ``extra`` (only in the replica) or ``changed``, in which case
    ``changed_columns`` lists the differing columns. The ``source`` and ``replica`` structs hold each side's values.
    """
    value_cols = [name for name in source.columns if name not in keys]
    source_row = col("source")
    replica_row = col("replica")
    joined = source.select(*keys, struct(*value_cols).alias("source")).join(
        replica.select(*keys, struct(*value_cols).alias("replica")), list(keys), "full"
    )
    difference = (
        when(replica_row.isNull(), "missing")
        .when(source_row.isNull(), "extra")
        .otherwise("changed")
    )
    changed_cols = all_failed_rules(
        {name: source_row[name].eqNullSafe(replica_row[name]) for name in value_cols}
    )
    return joined.where(~source_row.eqNullSafe(replica_row)).select(
        *keys,
        difference.alias("difference"),
        when(difference == "changed", changed_cols).alias("changed_columns"),
        source_row,
        replica_row,
    )
