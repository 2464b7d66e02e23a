"""Example-based tests for spend metrics, time series and budget checks."""

import pytest
from pytest import approx

from spendspark.operators import budgets, metrics, series
from spendspark.operators.providers import standard_providers
from tests.building import day, days, table


@pytest.fixture(scope="module")
def providers(spark):
    return standard_providers(spark)


@pytest.fixture(scope="module")
def rising_spend():
    daily_rates = [
        ("2026-01-01", "2026-03-31", 10),
        ("2026-04-01", "2026-04-30", 30),
        ("2026-05-01", "2026-05-10", 100),
    ]
    return table(
        "spend",
        [
            (1, "aws", d, "", amount, "USD")
            for *span, amount in daily_rates
            for d in days(*span)
        ],
    )


@pytest.fixture(scope="module")
def invoices():
    amounts = {"2026-05-01": 921.97, "2026-06-01": 543.41, "2026-07-01": 200.39}
    return table(
        "spend",
        [(1, "digitalocean", d, "", amount, "USD") for d, amount in amounts.items()],
    )


def test_budget_outlook_for_daily_billed_provider(rising_spend, providers):
    budget_df = table("budgets", [(1, "aws", 2026, 6000, "USD", 0.9)])
    outlook = budgets.budget_outlook(
        rising_spend, budget_df, providers, day("2026-05-10")
    ).first()
    expected = {
        "monthly_spend": 1000,
        "last_month_avg_daily": 30,
        "current_month_avg_daily": 100,
        "monthly_projected": 3100,
        "yearly_based_on_this_month": 37200,
        "ytd": 2800,
        "daily_avg_over_one_year": 1.0605,
        "burn_rate_31_dec": 7861.5385,
        "budget_utilization": 1.3103,
        "remaining": -1861.5385,
        "months_until_budget_exhausted": 4.8812,
        "days_until_budget_exhausted": 148.5714,
    }
    assert {name: float(outlook[name]) for name in expected} == approx(
        expected, abs=1e-4
    )
    assert (outlook.budget_alert, outlook.budget_exhausted_date, outlook.status) == (
        True,
        day("2026-10-05"),
        "at_risk",
    )


def test_monthly_forecast_sums_to_year_end_projection(rising_spend, providers):
    metrics_df = metrics.provider_metrics(rising_spend, providers, day("2026-05-10"))
    months = series.monthly_forecast(metrics_df).orderBy("month_no").collect()
    assert [month.is_forecast for month in months] == [False] * 4 + [True] * 8
    assert (months[4].amount, months[11].cumulative) == approx(
        (1452.3077, 7861.5385), abs=1e-4
    )


@pytest.mark.parametrize(("overflow", "average"), [(False, 30), (True, 1000 / 31)])
def test_last_month_average_as_of_the_31st(rising_spend, providers, overflow, average):
    metrics_df = metrics.provider_metrics(
        rising_spend, providers, day("2026-05-31"), overflow_last_month=overflow
    )
    assert metrics_df.first().last_month_avg_daily == approx(average)


def test_invoice_is_not_projected_as_daily_spend(invoices, providers):
    row = metrics.provider_metrics(invoices, providers, day("2026-07-01")).first()
    assert (row.monthly_projected, row.days_elapsed_in_month, row.partial_month) == (
        200.39,
        31,
        False,
    )
    assert (row.current_month_avg_daily, row.last_month_avg_daily) == approx(
        (200.39 / 31, 543.41 / 30)
    )


def test_amortized_weekly_spend_ends_at_reporting_date(invoices, providers):
    weeks = (
        series.amortized_weekly_spend(invoices, providers, day("2026-07-01"))
        .orderBy("week_end")
        .collect()
    )
    assert weeks[-1].cumulative == approx(1471.8442, abs=1e-4)


def test_provider_with_only_historical_spend_reports_zeros(providers):
    spend_df = table("spend", [(1, "gcp", "2024-03-01", "", 5, "EUR")])
    row = metrics.provider_metrics(spend_df, providers, day("2026-05-10")).first()
    assert (row.ytd, row.burn_rate_31_dec, row.days_elapsed_in_month, row.currency) == (
        0,
        0,
        10,
        "EUR",
    )


def test_metrics_in_january_of_leap_year(providers):
    spend_df = table(
        "spend",
        [
            (1, "gcp", "2027-12-31", "", 62, "USD"),
            (1, "gcp", "2028-01-01", "", 10, "USD"),
        ],
    )
    (row,) = metrics.provider_metrics(
        spend_df, providers, day("2028-01-10"), snapshots=True
    ).collect()
    assert (row.last_month_avg_daily, row.ytd, row.burn_rate_31_dec) == (2, 10, 366)


def test_non_usd_units_trigger_alerts_but_are_excluded_from_usd_totals(providers):
    spend_df = table(
        "spend",
        [
            (1, "fastly", "2026-01-01", "", 900, "GB"),
            (1, "gcp", "2026-01-01", "", 7, ""),
        ],
    )
    budget_df = table("budgets", [(1, "fastly", 2026, 1000, "GB", 0.9)])
    totals = metrics.portfolio_totals(
        budgets.budget_outlook(spend_df, budget_df, providers, day("2026-12-31"))
    ).first()
    assert (totals.ytd, totals.annual_budget, totals.alert_count) == (7, 0, 1)
