"""Tests for files published at fixed paths: sorting and formatting in Spark, versioned replacement and chunked reads."""

import json
import re

import pytest
from spendspark.plans.publishing import (
    publish_dashboards,
    publish_site,
    summarize_published_files,
)
from spendspark.schemas import SPEND_KEY
from spendspark.sinks.dashboard import read_dashboards
from spendspark.sources import pieces
from tests.building import day, instant, table


def test_reading_malformed_dashboard_raises(spark, mounted):
    with pytest.raises(Exception, match="MALFORMED"):
        read_dashboards(
            spark,
            mounted.filled(
                {"1/dashboard.json": '{"asOf": "2026-01-01", "providers": ['}
            ),
        ).collect()


def test_snapshot_truncates_week_spanning_two_months(store, mounted):
    daily_amounts = {
        "2026-02-27": 1,
        "2026-02-28": 2,
        "2026-03-01": 4,
        "2026-03-31": 8,
        "2026-04-01": 16,
        "2026-04-03": 32,
    }
    store.spend.upsert(
        table(
            "spend",
            [
                (1, "aws", date, "", amount, "USD")
                for date, amount in daily_amounts.items()
            ],
        ),
        SPEND_KEY,
    )
    publish_dashboards(store, day("2026-04-02"), instant("2026-04-02"), mounted.path)
    entries = [
        snapshot["providers"][0]
        for snapshot in json.loads(mounted.contents()["1/dashboard.json"])["snapshots"]
    ]
    assert "weeklySeries" not in entries[0]
    assert [
        [tuple(week.values()) for week in entry["weeklySeries"]]
        for entry in entries[1:]
    ] == [
        [("2026-02-27", 1, 1), ("2026-03-06", 2, 3)],
        [("2026-02-27", 1, 1), ("2026-03-06", 6, 7), ("2026-04-03", 8, 15)],
        [("2026-02-27", 1, 1), ("2026-03-06", 6, 7), ("2026-04-03", 24, 31)],
    ]
