"""Tests for the options of ad-hoc cost queries over raw billing data."""

from pathlib import Path

import pytest

from spendspark import DayRange
from spendspark.operators import aws, breakdowns, gcp, gcp_labels
from spendspark.operators.aws import AwsFilter
from spendspark.operators.gcp import GcpFilter
from spendspark.plans.cost_questions import export_aws_costs, export_gcp_costs
from spendspark.sinks.editions import get_current_version
from tests.building import (
    make_gcp_charge,
    day,
    instant,
    make_labels,
    make_aws_line_item,
    table,
)

JULY = DayRange.month("2026-07")


@pytest.fixture(scope="module")
def export():
    credits = [
        {"type": "DISCOUNT", "amount": -10.0},
        {"type": "PROMOTION", "amount": -50.0},
    ]
    soak_labels = make_labels(ci_job="soak", **{"example.com/team": "db"})
    return table(
        "gcp_billing_export",
        [
            make_gcp_charge(
                "2026-07-01 03:00", 100, credits=credits, labels=soak_labels
            ),
            make_gcp_charge(
                "2026-07-02 12:00",
                7,
                project="scale-1",
                labels=make_labels(ci_job="lint"),
            ),
            make_gcp_charge(
                "2026-08-01 03:00",
                1,
                project="scale-2",
                system_labels=make_labels(spot="true"),
            ),
        ],
    )


@pytest.fixture(scope="module")
def items():
    return table(
        "aws_line_items",
        [
            make_aws_line_item(
                "2026-07-01 00:30",
                1,
                tags={"team": "db", "Team": "DB"},
                region="north-1",
            ),
            make_aws_line_item(
                "2026-07-31 23:00", 2, tags={"team": "web"}, region="north-2"
            ),
            make_aws_line_item(
                "2026-07-05", -3, record_type="Credit", tags={"team": "web"}
            ),
            make_aws_line_item("2026-08-01", 4),
        ],
    )


def read_exported_lines(spark, root: Path) -> list[str]:
    (file,) = Path(get_current_version(spark, str(root)).folder).glob("*.csv")
    return file.read_text().splitlines()


def test_period_overrides_start_and_end():
    date_range = DayRange.resolve("2026-12", day("2020-01-01"), day("2020-01-02"))
    assert date_range == DayRange(day("2026-12-01"), day("2027-01-01"))


@pytest.mark.parametrize(
    ("where", "costs"),
    [
        (GcpFilter("ci_job"), [7, 100]),
        (GcpFilter("ci_job", "lint", "resource"), [7]),
        (GcpFilter("spot", label_source="system"), [1]),
        (GcpFilter(projects=["web", "scale-2"], project_like="scale-_"), [1]),
    ],
)
def test_gcp_filters(export, where, costs):
    assert (
        sorted(
            row.gross
            for row in gcp.cost_breakdown(export, None, [], where).rows.collect()
        )
        == costs
    )


def test_aws_export_groups_by_case_sensitive_tag_keys(spark, items, tmp_path):
    export_aws_costs(
        items,
        str(tmp_path),
        period="2026-07",
        group_by=["TAG:team", "TAG:Team"],
        granularity="monthly",
    )
    assert read_exported_lines(spark, tmp_path) == [
        "org_id,date,TAG:team,TAG:Team,amount,unit",
        "1,2026-07-01,db,DB,1.000000,USD",
        '1,2026-07-01,web,"",2.000000,USD',
    ]


@pytest.mark.parametrize(("include", "amount"), [(False, 2), (True, -1)])
def test_credits_are_included_only_when_requested(items, include, amount):
    where = AwsFilter(tags={"team": ["web"]}, include_refunds_and_credits=include)
    assert (
        aws.cost_breakdown(items, JULY, granularity="MONTHLY", where=where)
        .rows.first()
        .amount
        == amount
    )


def test_shares_stay_meaningful_when_credits_offset_charges():
    costs = {"Usage": 18388.14, "Support": 748.44, "Credit": -19136.58}
    items = table(
        "aws_line_items",
        [
            make_aws_line_item("2026-07-01", cost, record_type=kind)
            for kind, cost in costs.items()
        ],
    )
    shares_df = breakdowns.compute_shares(
        aws.cost_breakdown(items, JULY, ["RECORD_TYPE"], where=aws.ALL_ITEMS_FILTER)
    )
    assert [
        round(row.share_pct, 1) for row in shares_df.orderBy("total_rank").collect()
    ] == [48.0, 2.0, -50.0]


@pytest.mark.parametrize(
    ("ask", "complaint"),
    [
        (
            lambda export, _: export_gcp_costs(
                export, "unused", start=day("2026-07-01")
            ),
            "a window is needed",
        ),
        (lambda _, items: export_aws_costs(items, "unused"), "a window is needed"),
        (
            lambda _, items: export_aws_costs(items, "unused", period="2026-7"),
            "YYYY-MM",
        ),
        (
            lambda export, _: gcp.cost_breakdown(export, JULY, ["zone"]),
            "unknown group key",
        ),
        (
            lambda export, _: gcp_labels.rank_keys(export, ["tags"]),
            "unknown label source",
        ),
        (lambda export, _: GcpFilter(label_source="tags"), "unknown label source"),
        (
            lambda export, _: gcp_labels.with_label_columns(export, {"job": "ci job"}),
            "a label key is",
        ),
        (
            lambda export, _: gcp_labels.with_label_columns(export, {"job": "j" * 129}),
            "a label key is",
        ),
        (
            lambda _, items: aws.cost_breakdown(items, JULY, ["COLOUR"]),
            "unknown dimension",
        ),
        (
            lambda _, items: aws.cost_breakdown(items, JULY, metric="Cost"),
            "unknown metric",
        ),
        (
            lambda _, items: aws.cost_breakdown(items, JULY, granularity="WEEKLY"),
            "unknown granularity",
        ),
    ],
)
def test_rejects_invalid_query_options(export, items, ask, complaint):
    with pytest.raises(ValueError, match=complaint):
        ask(export, items)
