from priceloom.llm.tables import deduplicate_by_key
from tests.comparison import assert_rows

SCHEMA = "doc_id bigint, text string, source string"


def test_keeps_max_row_per_key_and_all_null_key_rows(frame):
    expected = [(1, "b", "x"), (2, None, "x"), (None, "a", "x"), (None, "a", "x")]
    assert_rows(
        deduplicate_by_key(
            frame([(1, "a", "y"), (1, None, "z"), *expected], SCHEMA), "doc_id", "text"
        ),
        expected,
    )


def test_tie_breaking_is_independent_of_row_order(frame):
    rows = [(1, "same", f"source {n}") for n in range(20)]
    forward, backward = (
        deduplicate_by_key(frame(ordering, SCHEMA), "doc_id", "text").collect()
        for ordering in (rows, rows[::-1])
    )
    assert forward == backward and len(forward) == 1
