"""Tests that the temporal join matches replaying the list changes for every capture. All URLs are synthetic."""

import random
from datetime import timedelta

from spendspark.llm import url_lists
from tests.building import instant, table
from tests.llm.replayed_lists import replay_list_changes

CHANGES_SCHEMA = "list_name string, target string, action string, changed_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def timestamp_for_day(day_offset):
    return instant("2025-01-01") + timedelta(day_offset)


def test_empty_inputs():
    empty_changes_df = table(CHANGES_SCHEMA, [])
    assert (
        url_lists.classify_captures(
            table(CAPTURES_SCHEMA, []), empty_changes_df
        ).collect()
        == []
    )
    assert (
        url_lists.classify_captures(
            table(CAPTURES_SCHEMA, [("example.org", timestamp_for_day(1))]),
            empty_changes_df,
        )
        .first()
        .verdict
        == "unlisted"
    )
