"""Tests for the ML models, using exact reference implementations or accuracy on held-out data."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import mean

import numpy as np
import pytest
from spendspark.models import nowcast, overrun_risk
from spendspark.operators.providers import standard_providers
from spendspark.queries import models
from tests.building import day, days, instant, table


def reference_segments(points: list[tuple]) -> list[list[tuple]]:
    def squared_error(segment: list[int]) -> Fraction:
        return sum(value * value for value in segment) - Fraction(
            sum(segment) ** 2, len(segment)
        )

    values = [int(amount * 10**10) for _, amount in points]
    splits = [
        (squared_error(values[:i]) + squared_error(values[i:]), i)
        for i in range(14, len(values) - 13)
    ]
    if not splits or min(splits)[0] >= squared_error(values) * Fraction(9, 10):
        return [points]
    return reference_segments(points[: min(splits)[1]]) + reference_segments(
        points[min(splits)[1] :]
    )


def test_overrun_risk_beats_run_rate_baseline_on_year_end_actuals(spark):
    rng, as_of = random.Random(0), day("2026-08-17")
    spend_rows, budget_rows, actual_overruns, baseline_predictions = [], [], {}, {}
    for org_id in range(300):
        level, amounts = 100.0, {}
        for date in days("2025-07-01", "2026-12-31")[::3]:
            level *= rng.lognormvariate(0, 0.05)
            amounts[date] = round(level, 2)
        spend_rows += [
            (org_id, "gcp", date, "", amount, "USD") for date, amount in amounts.items()
        ]
        projected = (
            sum(amounts.get(date, 0) for date in days("2026-01-01", f"{as_of}"))
            * 365
            / 229
        )
        budget = round(projected * rng.uniform(0.8, 1.2))
        budget_rows.append((org_id, "gcp", 2026, budget, "USD", 0.9))
        actual_overruns[org_id] = (
            sum(amount for date, amount in amounts.items() if date.year == 2026)
            > budget
        )
        baseline_predictions[org_id] = projected > budget

    def predict_risks(rows: list[tuple]) -> dict[int, float]:
        inputs = (
            table("spend", rows),
            table("budgets", budget_rows),
            standard_providers(spark),
        )
        return dict(
            overrun_risk.estimate_overrun_risk(*inputs, as_of)
            .select("org_id", "overrun_probability")
            .collect()
        )

    def brier_score(predictions: dict) -> float:
        return mean(
            (predictions[org_id] - outcome) ** 2
            for org_id, outcome in actual_overruns.items()
        )

    model_risks = predict_risks(spend_rows)
    assert model_risks == predict_risks([row for row in spend_rows if row[2] <= as_of])
    assert brier_score(model_risks) < 0.6 * brier_score(baseline_predictions)
    assert brier_score(model_risks) < brier_score(
        {org_id: round(risk) for org_id, risk in model_risks.items()}
    )


def most_common_job(jobs) -> str | None:
    counts = Counter(jobs)
    return min(counts, key=lambda job: (-counts[job], job), default=None)


def get_training_jobs_by_cluster(clusters: dict[tuple, tuple]) -> dict[int, list[str]]:
    jobs = defaultdict(list)
    for (org_id, _), (split, _, job) in clusters.items():
        if split == "training":
            jobs[org_id].append(job)
    return jobs


def distances_to_group_centroids(
    vectors: dict[tuple, np.ndarray], rows: list
) -> list[dict[int, float]]:
    groups = {row.mix_group for row in rows}
    centroids = {
        group: np.mean(
            [vectors[row[:2]] for row in rows if row.mix_group == group], axis=0
        )
        for group in groups
    }
    return [
        {
            group: float(((vectors[row[:2]] - centroid) ** 2).sum())
            for group, centroid in centroids.items()
        }
        for row in rows
    ]


def assert_grouped_with_peers(vectors: dict, rows: list) -> None:
    distances = distances_to_group_centroids(vectors, rows)
    assigned_distances = [
        by_group[row.mix_group] for row, by_group in zip(rows, distances, strict=True)
    ]
    assert sorted(row[:2] for row in rows) == sorted(vectors)
    assert {row.mix_group for row in rows} <= set(range(1, 7))
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (
        mean(
            distance <= min(by_group.values())
            for distance, by_group in zip(assigned_distances, distances, strict=True)
        )
        >= 0.95
    )
    assert (
        sum(assigned_distances)
        <= np.var(list(vectors.values()), axis=0).sum() * len(vectors) / 2
    )


def test_steep_growth_in_old_history_increases_overrun_risk(spark):
    def predict_risk(amount_fn) -> float:
        spend_rows = [
            (1, "gcp", date, "", amount_fn(date), "USD")
            for date in days("2022-01-01", "2026-08-17")
        ]
        inputs = table("spend", spend_rows), table(
            "budgets", [(1, "gcp", 2026, 229_000 + 20 * 136_000, "USD", 0.9)]
        )
        risk_df = overrun_risk.estimate_overrun_risk(
            *inputs, standard_providers(spark), day("2026-08-17")
        )
        return risk_df.first().overrun_probability

    assert (
        predict_risk(lambda date: 1000)
        == 0
        < predict_risk(lambda date: 1 if date.year == 2022 else 1000)
    )
