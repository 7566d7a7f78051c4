import random
from itertools import pairwise

import pytest

from priceloom.llm import components
from tests.comparison import assert_rows
from tests.llm.corpus import reference_connected_components


@pytest.mark.parametrize("task_edges", [1000, 40])
def test_components_match_reference_with_single_and_multiple_partitions(
    frame, monkeypatch, task_edges
):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    edges = [
        *pairwise(random.Random(0).sample(range(30), 30)),
        *[(199, n) for n in range(100, 150)] * 2,
        (77, 77),
    ]
    expected = [
        (node, root)
        for node, root in reference_connected_components(range(200), edges).items()
        if node != root
    ]
    assert_rows(
        components.components(frame(edges, "a bigint, b bigint").repartition(6)),
        expected,
    )
