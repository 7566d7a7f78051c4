"""Let-binding for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression in every conditional branch that references it. That is cheap for
    arithmetic, but expensive for a parser or a regular expression over a whole page.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]
