"""Example-based tests for workload compaction, JSON documents and refreshes."""

import json

import pytest

from spendspark import DayRange
from spendspark.operators import workloads
from spendspark.plans.publishing import publish_workloads
from spendspark.plans.workload_refresh import (
    DerivedView,
    WorkloadSources,
    refresh_workloads,
)
from spendspark.sinks.workload_document import write_workload_documents
from tests.building import (
    make_gcp_charge,
    day,
    instant,
    make_labels,
    make_aws_line_item,
    table,
)

NOW = instant("2026-08-17 06:00")


def make_workload_df(*rows):
    return table("workload_rows", [(1, "gcp", *row) for row in rows])


@pytest.fixture(scope="module")
def two_jobs():
    return make_workload_df(
        ("2026-07-01", "job-a", "cpu", 100, 150),
        ("2026-07-01", "job-a", "ram", 50, 60),
        ("2026-07-03", "job-a", "cpu", 120, 170),
        ("2026-07-04", "job-a", "disk", 1, 1),
        ("2026-08-02", "job-b", "cpu", 40, None),
    )


@pytest.fixture(scope="module")
def sources():
    charges = [
        make_gcp_charge(
            f"2026-0{month}-15", month, project="scale", labels=make_labels(run="Soak")
        )
        for month in (6, 7)
    ]
    return WorkloadSources(
        table("gcp_billing_export", charges),
        table("aws_line_items", [make_aws_line_item("2026-07-15", 3)]),
        table("workload_accounts", [("007", 1, None)]),
        label_key="run",
        job_keywords=["soak"],
    )


def read_published_json(site_dir):
    (file,) = site_dir.glob("[!_]*/*")
    assert file == site_dir / "1/scale.json"
    return json.loads(file.read_text())


def test_writes_expected_document_for_two_jobs(two_jobs, tmp_path):
    write_workload_documents(workloads.monthly_summaries(two_jobs), NOW, str(tmp_path))
    document = read_published_json(tmp_path)
    (cloud,) = document.pop("clouds")
    assert document == {
        "org_id": 1,
        "generatedAt": "2026-08-17T06:00:00Z",
        "start": "2026-07-01",
        "end": "2026-08-02",
    }
    assert (
        cloud["cloud"],
        cloud["groupKind"],
        cloud["total"],
        cloud["totalGross"],
    ) == ("gcp", "job", 311, 421)
    assert cloud["monthly"] == [
        {"month": "2026-07", "cost": 271, "gross": 381},
        {"month": "2026-08", "cost": 40, "gross": 40},
    ]
    assert len(cloud["daily"]) == 4
    assert cloud["groups"][0] == {
        "name": "job-a",
        "cost": 271,
        "gross": 381,
        "activeDays": 2,
        "costPerActiveDay": 135.5,
        "breakdown": [
            {"name": "cpu", "cost": 220},
            {"name": "ram", "cost": 50},
            {"name": "disk", "cost": 1},
        ],
        "daily": [
            {"date": f"2026-07-0{day}", "cost": cost}
            for day, cost in ((1, 150), (3, 120), (4, 1))
        ],
    }


def test_writes_one_complete_document_for_over_a_thousand_groups(tmp_path):
    workload_df = make_workload_df(
        *(("2026-07-01", f"job {cost}", "cpu", cost, None) for cost in range(1001))
    )
    write_workload_documents(
        workloads.monthly_summaries(workload_df), NOW, str(tmp_path)
    )
    (cloud,) = read_published_json(tmp_path)["clouds"]
    assert [group["cost"] for group in cloud["groups"]] == list(range(1000, -1, -1))
    assert cloud["total"] == sum(range(1001))


def test_custom_view_is_published_but_not_treated_as_standard_view(
    store, two_jobs, tmp_path
):
    custom_sources = WorkloadSources(
        own_views=[DerivedView("lab", two_jobs.replace("gcp", "lab"), two_jobs, "rack")]
    )
    refresh_workloads(
        store,
        custom_sources,
        DayRange.month("2026-07"),
        NOW,
        str(tmp_path / "documents"),
    )
    (cloud,) = read_published_json(tmp_path / "documents")["clouds"]
    assert (cloud["cloud"], cloud["groupKind"], cloud["total"]) == ("lab", "rack", 271)
    with pytest.raises(ValueError, match="no workload rows"):
        publish_workloads(store, NOW, str(tmp_path / "documents"))


def test_publishing_from_empty_store_raises(store, tmp_path):
    with pytest.raises(ValueError, match="no workload rows"):
        publish_workloads(store, NOW, str(tmp_path / "documents"))
