"""A/B significance tests and stratified correlation analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    grouping,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from priceloom.crawl.fetches import HTTP_OK
from priceloom.functions.distributions import normal_two_sided_p
from priceloom.functions.money import ratio
from priceloom.functions.rules import is_finite, is_true
from priceloom.operators.parsing import with_parsed_json
from priceloom.sources.scratch import stage

SIGNIFICANCE_LEVEL = 0.05
Z_95 = 1.959964
POOLED_LABEL = "all"


def get_extraction_attempts(fetches: DataFrame) -> DataFrame:
    """Return each API fetch's crawl strategy as ``arm`` and whether it ``succeeded`` in extracting a numeric price."""
    parsed = with_parsed_json(
        fetches.where(col("kind") == "api"), "body", "price double"
    )
    succeeded = (col("http_status") == HTTP_OK) & col("record.price").isNotNull()
    return parsed.select(
        col("strategy").alias("arm"), is_true(succeeded).alias("succeeded")
    )


def two_proportion_test(attempts: DataFrame, arm_a: str, arm_b: str) -> DataFrame:
    """Return one row with each arm's success rate and 95% margin of error, and a pooled z-test of the difference."""
    arm_filters = {"a": col("arm") == arm_a, "b": col("arm") == arm_b}
    counts = attempts.agg(
        *(count_if(in_arm).alias(f"n_{arm}") for arm, in_arm in arm_filters.items()),
        *(
            count_if(in_arm & col("succeeded")).alias(f"hits_{arm}")
            for arm, in_arm in arm_filters.items()
        ),
    )
    n_a, n_b, successes_a, successes_b = map(col, counts.columns)
    p_a = ratio(successes_a, n_a)
    p_b = ratio(successes_b, n_b)
    p_pooled = ratio(successes_a + successes_b, n_a + n_b)
    variance = p_pooled * (1 - p_pooled)
    z = ratio(p_b - p_a, sqrt(ratio(variance, n_a) + ratio(variance, n_b)))
    return counts.withColumn("p_value", normal_two_sided_p(z)).select(
        n_a,
        n_b,
        p_a.alias("p_a"),
        p_b.alias("p_b"),
        (p_b - p_a).alias("diff"),
        ratio(p_b - p_a, p_a).alias("relative_lift"),
        z.alias("z"),
        "p_value",
        is_true(col("p_value") < SIGNIFICANCE_LEVEL).alias("significant"),
        (Z_95 * sqrt(ratio(p_a * (1 - p_a), n_a))).alias("margin_a"),
        (Z_95 * sqrt(ratio(p_b * (1 - p_b), n_b))).alias("margin_b"),
    )


def stratified_correlation(
    df: DataFrame, x: str, y: str, stratifiers: Sequence[str]
) -> DataFrame:
    """Compute the correlation and regression line of ``y`` on ``x``, pooled and per stratum, in a single scan.

    The stratifier with the weakest within-stratum correlation explains the most of the pooled correlation and is
    flagged as the confounder.
    """
    x_varies, y_varies = (F.min(name) < F.max(name) for name in (x, y))
    slope = when(x_varies, try_divide(covar_pop(x, y), var_pop(x)))
    stratifier = coalesce(
        *(when(grouping(name) == 0, name) for name in stratifiers), lit(POOLED_LABEL)
    )
    strata = stage(
        df.where(is_finite(col(x)) & is_finite(col(y)))
        .groupingSets([[], *([name] for name in stratifiers)], *stratifiers)
        .agg(
            stratifier.alias("stratifier"),
            count("*").alias("n"),
            when(y_varies, slope * sqrt(try_divide(var_pop(x), var_pop(y)))).alias("r"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
        )
    )
    n = col("n")
    r = col("r")
    is_pooled = col("stratifier") == POOLED_LABEL
    within_r = strata.groupBy("stratifier").agg(
        ratio(F.sum(n * r), F.sum(when(r.isNotNull(), n))).alias("within_r")
    )
    candidates = within_r.where(~is_pooled & col("within_r").isNotNull())
    confounder = candidates.agg(
        min_by("stratifier", struct(F.abs("within_r"), "stratifier"))
    ).scalar()
    stratum = coalesce(
        when(is_pooled, POOLED_LABEL),
        *(col(name).cast("string") for name in stratifiers),
    )
    return (
        strata.join(within_r, "stratifier")
        .select(
            "stratifier",
            stratum.alias("stratum"),
            n,
            r,
            "slope",
            "intercept",
            "within_r",
        )
        .withColumn("is_confounder", col("stratifier").eqNullSafe(confounder))
    )
