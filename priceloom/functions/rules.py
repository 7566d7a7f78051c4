"""Validation rules as column expressions. A rule is a named condition that valid rows meet; null counts as a failure."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, when


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first failed rule, or null for a valid row."""
    return coalesce(
        *(_name_if_failed(name, condition) for name, condition in rules.items())
    )


def all_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of all failed rules, or an empty string for a valid row."""
    return concat_ws(
        ",", *(_name_if_failed(name, rules[name]) for name in sorted(rules))
    )


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def _name_if_failed(name: str, condition: Column) -> Column:
    return when(~is_true(condition), name)
