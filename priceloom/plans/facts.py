"""Extract the physical plan properties that determine whether a query scales."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class PlanSummary:
    """Parsed ``explain("formatted")`` output for use in test assertions. Each list has one entry per scan."""

    operators: Counter[str]
    read_schemas: list[str]
    pushed_filters: list[str]
    partition_filters: list[str]

    @property
    def shuffles(self) -> int:
        return self.operators["Exchange"]

    @property
    def pairs_all_rows(self) -> bool:
        return bool(
            self.operators["CartesianProduct"]
            or self.operators["BroadcastNestedLoopJoin"]
        )

    @property
    def uses_python(self) -> bool:
        return any(re.search("Python|Pandas|Arrow", name) for name in self.operators)


def summarize_plan(df: DataFrame) -> PlanSummary:
    """Summarize the physical plan of an unexecuted query. The plan excludes upstream work that is already staged."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")

    def find_matches(pattern: str) -> list[str]:
        return re.findall(pattern, output.getvalue(), re.MULTILINE)

    scan_details = (
        find_matches(f"^{name}: (.*)$")
        for name in ("ReadSchema", "PushedFilters", "PartitionFilters")
    )
    return PlanSummary(Counter(find_matches(r"^\(\d+\) (\w+)")), *scan_details)
