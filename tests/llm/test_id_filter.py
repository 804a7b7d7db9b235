"""Test that the ID filter respects its size limit and has no false negatives."""

import pytest

from holdfast.llm.id_filter import IdFilter

LISTED_IDS = range(-3000, 3000, 10)
SCHEMA = "key int, word string, bits string"


@pytest.mark.parametrize(
    ("words", "most_passed"), [(1, 6002), (75, 1000), (100_000, 605)]
)
def test_split_returns_each_row_once_at_any_filter_saturation(
    frame, words, most_passed
):
    rows = [(key, "a", None) for key in (*range(-3000, 3000), 0, None)]
    id_filter = IdFilter(
        frame([(key,) for key in LISTED_IDS], "key long"), "key", words
    )
    candidates = id_filter.maybe_listed(frame(rows, SCHEMA)).collect()
    unmatched = id_filter.surely_unlisted(frame(rows, SCHEMA)).collect()
    assert {row.key for row in candidates} >= set(LISTED_IDS) and len(
        candidates
    ) <= most_passed
    assert sorted(map(tuple, candidates + unmatched), key=repr) == sorted(
        rows, key=repr
    )


def test_empty_filter_matches_no_rows(frame):
    id_filter = IdFilter(frame([], "key long"), "key")
    df = frame([(1, "a", "b")], SCHEMA)
    assert (
        id_filter.maybe_listed(df).isEmpty()
        and id_filter.surely_unlisted(df).count() == 1
    )
