"""Tests for restatement and the outputs of the daily update."""

import csv
import json

import pytest

from spendspark.operators.providers import standard_providers
from spendspark.plans import daily
from spendspark.plans.restatement import collect_gcp_month
from spendspark.sinks.dashboard import write_dashboards
from tests.building import day, instant, table


@pytest.mark.parametrize("period", [None, "", "July"])
def test_collect_gcp_month_requires_valid_period(store, period):
    with pytest.raises(ValueError, match="YYYY-MM"):
        collect_gcp_month(store, table("gcp_billing_export", []), period)


def test_writes_one_complete_dashboard_for_thousands_of_services(spark, tmp_path):
    rows = [(1, "aws", "2026-01-01", f"] service {n} [", n, "USD") for n in range(5001)]
    rows.append((1, "gcp", "2026-01-01", "", 1, ""))
    inputs = table("spend", rows), table("budgets", []), standard_providers(spark)
    write_dashboards(*inputs, day("2026-01-31"), instant("2026-02-01"), str(tmp_path))
    (file,) = tmp_path.glob("[!_]*/*")
    gcp, aws = json.loads(file.read_text())["providers"]
    assert gcp["topServices"] == [{"service": "(unspecified)", "ytd": 1, "month": 1}]
    assert [service["ytd"] for service in aws["topServices"]] == list(
        range(5000, -1, -1)
    )
    assert aws["ytd"] == sum(range(5001))
