"""Tests for collecting saved API responses. All response bodies are synthetic."""

import pytest

from spendspark.plans.collection import collect_runs
from tests.building import day, response, table


def read_stored_spend(store):
    return store.spend.read().select("spend_date", "service", "amount")


def test_rejects_provider_without_collector(store):
    with pytest.raises(ValueError, match="providers must be"):
        collect_runs(store, table("collector_runs", []), ["azure"])
