"""Small input tables in which most rows exercise an edge case.

All data is synthetic, including the malformed CSV and JSON. Values are sampled from short lists so that ties,
duplicates, nulls and boundary cases often occur together. The data is skewed: organisation 1 has half the rows.
"""

import dataclasses
import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from spendspark.operators.providers import STANDARD_PROVIDERS
from tests.by_hand.csv_files import BOM

NBSP = "\N{NO-BREAK SPACE}"
EDGE_CASE_NAMES = [
    "Disk",
    "disk",
    " Disk ",
    'a,"b"',
    "line\nbreak",
    "cr\r\nlf",
    "é\\",
    "\N{FULLWIDTH TILDE}",
    "😀",
    "Other",
    "",
]
EXTENDED_NAMES = [
    *EDGE_CASE_NAMES,
    "(unspecified)",
    "(none)",
    *(f"item {index}" for index in range(8)),
]
PROVIDERS = [provider.provider for provider in STANDARD_PROVIDERS]
AMOUNTS = [
    Decimal(text)
    for text in "0 5 5 100 -5 -100 0.00005 -0.00004 0.0000005 12.3456789012 2500.5".split()
]
DAYS = [
    date.fromisoformat(text)
    for text in """2024-02-29 2025-07-01 2025-11-02 2025-12-31 2026-01-01 2026-02-01 2026-03-08 2026-05-31 2026-06-01
    2026-06-30 2026-07-01 2026-07-03 2026-07-31 2026-08-01 2026-08-14 2026-08-17 2026-08-18""".split()
]
MONTHS = ["2026-05", "2026-06", "2026-07", "2026-08", "2026-01"]


class _RowFactory(random.Random):
    """Random row generator. Each table has a method of the same name that returns one row."""

    def pick(self, *values):
        return self.choice(values)

    def mostly(self, typical, *edge_cases):
        return typical if self.random() < 0.93 else self.choice(edge_cases or [None])

    def some(self, make_item, max_size: int = 4) -> list | None:
        return self.mostly(
            [self.mostly(make_item()) for _ in range(self.randint(0, max_size))]
        )

    def fields(self, **values) -> dict:
        """Return ``values`` as a dict, with fields occasionally omitted or set to null."""
        return {
            name: self.mostly(value, value, None)
            for name, value in values.items()
            if self.random() < 0.97
        }

    def org(self) -> int:
        return self.pick(1, 1, 1, 2, 3, self.randint(4, 60))

    def instant(self) -> datetime:
        midnight = datetime.combine(
            self.choice(DAYS), datetime.min.time(), timezone.utc
        )
        return midnight + timedelta(
            hours=self.pick(0, 5, 6, 7, 8, 23), minutes=self.mostly(0, 1, 59)
        )

    def arrival(self, used_at: datetime) -> datetime:
        return used_at + timedelta(
            hours=self.pick(-30, 0, 1, 6, 24, 30 * 24, 2000),
            microseconds=self.mostly(0, -1),
        )

    def label(self) -> dict:
        values_by_key = {
            "ci_job": ["Scale-a", "x-performance", "lint", "scale-b"],
            "cluster": ["c1", "c2", "c3", "c4"],
            "instance": [f"vm-{index}" for index in range(9)],
            "node_role": ["control", "worker"],
            "env": ["prod", "Prod"],
            "host/preemptible": ["true", "false"],
        }
        key = self.pick("ci_job", *values_by_key)
        return {
            "key": self.mostly(key, None, "", "CI_JOB"),
            "value": self.mostly(self.choice(values_by_key[key]), None, ""),
        }

    def credit(self) -> dict:
        credit_type = self.pick(
            "DISCOUNT", "COMMITTED_USAGE_DISCOUNT", "PROMOTION", "discount", None
        )
        return {"type": credit_type, "amount": self.pick(-5.0, -0.000001, 0.1, None)}

    def gcp_billing_export(self, _: int) -> dict:
        used_at = self.instant()
        project = self.pick("p-scale", "scale", "Scale", "web", "", None)
        return {
            "org_id": self.org(),
            "export_time": self.arrival(used_at),
            "usage_start_time": self.mostly(used_at),
            "service": self.mostly(
                {"description": self.mostly(self.choice(EDGE_CASE_NAMES))}
            ),
            "sku": self.mostly(
                {"description": self.mostly(self.choice(EXTENDED_NAMES))}
            ),
            "project": self.mostly({"id": project, "labels": self.some(self.label)}),
            "location": self.mostly({"region": self.pick("north-1", "", None)}),
            "labels": self.some(self.label, 7),
            "system_labels": self.some(self.label),
            "cost": self.pick(
                0.0, 5.0, 5.0, 100.0, -5.0, 0.00005, 0.3, 1234567.891011, None
            ),
            "cost_type": self.mostly("regular", "tax", "adjustment", "Tax", None),
            "credits": self.some(self.credit, 2),
        }

    def aws_line_items(self, _: int) -> dict:
        used_at, org_id = self.instant(), self.org()
        tags = self.fields(
            team=self.pick("platform", "Platform", ""),
            environment=self.pick("prod", "dev"),
        )
        metrics = (
            "blended_cost",
            "amortized_cost",
            "net_unblended_cost",
            "net_amortized_cost",
            "usage_quantity",
        )
        return {
            "org_id": org_id,
            "posted_at": self.arrival(used_at),
            "usage_start_time": used_at,
            "linked_account": f"0{self.mostly(org_id, 1)}{self.randint(0, 3)}",
            "service": self.mostly(self.choice(EDGE_CASE_NAMES)),
            "usage_type": self.mostly(self.choice(EXTENDED_NAMES)),
            "record_type": self.pick(
                "Usage", "Usage", "Tax", "Credit", "Refund", "credit"
            ),
            "region": self.pick("north-1", "coast-1", "isle-1", None),
            "instance_type": self.pick("k7.small", "", None),
            "tags": self.mostly(tags, None, {}, {"Team": self.choice(EDGE_CASE_NAMES)}),
            "cost_categories": self.mostly(self.fields(Division=self.pick("A", "a"))),
            "unblended_cost": self.choice(AMOUNTS),
            **{metric: self.mostly(self.choice(AMOUNTS)) for metric in metrics},
            "currency": self.pick("USD", "USD", "EUR", "", None),
            "usage_unit": self.pick("Hrs", "GB", None),
        }

    def spend(self, row_index: int) -> dict:
        is_baseline = row_index % 3 == 0
        day = (
            date(2026, 4, 1) + timedelta(self.randrange(140))
            if is_baseline
            else self.choice(DAYS)
        )
        return {
            "org_id": 1 if is_baseline else self.org(),
            "provider": (
                self.pick("gcp", "aws")
                if is_baseline
                else self.mostly(self.choice(PROVIDERS), "AWS", "gcp ")
            ),
            "spend_date": day,
            "service": self.pick("", self.choice(EXTENDED_NAMES)),
            "amount": (
                Decimal(day.month * self.mostly(self.randint(9, 11), 40))
                if is_baseline
                else self.choice(AMOUNTS)
            ),
            "currency": self.pick("USD", "USD", "USD", "GB", ""),
        }

    def workload_rows(self, _: int) -> dict:
        return {
            "org_id": self.org(),
            "view_name": self.pick("gcp", "gcp", "gcp", "gcp-projects", "aws", "GCP"),
            "usage_date": self.pick(
                DAYS[-2], self.choice(DAYS), date(2025, self.randint(1, 12), 15)
            ),
            "group_name": self.pick("job", "job", "", "(unlabelled)", "😀"),
            "item": self.choice(EXTENDED_NAMES),
            "cost": self.choice(AMOUNTS),
            "gross": self.pick(None, self.choice(AMOUNTS)),
        }

    def budgets(self, row_index: int) -> dict:
        return {
            "org_id": 1 + row_index // 12,
            "provider": PROVIDERS[row_index // 2 % 7],
            "budget_year": 2025 + row_index % 2,
            "annual_budget": Decimal(
                self.pick("0", "-1", "2.5", "100", "3333.5", "20000", "1e15")
            ),
            "currency": self.pick("USD", "EUR", ""),
            "alert_threshold": self.pick(0.0, 0.05, 0.9, 1.0),
        }

    def budget_requests(self, row_index: int) -> dict:
        return {
            "request_id": -row_index,
            "org_id": self.org(),
            "requested_at": datetime(2026, 1, 1, tzinfo=timezone.utc)
            - timedelta(hours=self.randint(-1, 1)),
            "provider": self.pick("gcp", "aws", "AWS", None),
            "budget_year": self.pick(2025, 2027, None),
            "amount": self.mostly(self.choice(AMOUNTS)),
            "currency": self.pick("EUR", "", None),
            "alert_threshold": self.pick(0.0, 0.5, None),
        }

    def credit_grants(self, row_index: int) -> dict:
        return {
            "grant_id": row_index,
            "org_id": self.randint(1, 6),
            "provider": self.mostly(self.choice(PROVIDERS), "AWS"),
            "granted_on": self.choice(DAYS),
            "expires_on": self.pick(None, self.choice(DAYS), date(2026, 9, 1)),
            "amount": self.mostly(self.pick(Decimal(500), self.choice(AMOUNTS))),
            "currency": self.pick("USD", "USD", "GB", "", None),
        }

    def workload_accounts(self, row_index: int) -> dict:
        org_id = 1 + row_index // 3
        account = row_index % 3
        return {
            "linked_account": f"0{org_id}{account}",
            "org_id": org_id,
            "account_name": self.pick("e2e", "", None),
        }

    def csv_line(self, cells: list[str]) -> str:
        def format_cell(cell: str) -> str:
            return (
                '"' + cell.replace('"', '""') + '"'
                if set(cell) & set(',"\n') or self.random() < 0.2
                else cell
            )

        return ",".join(map(format_cell, cells))

    def csv_cell(self, header: str) -> str:
        if "da" in header.lower():
            day = self.choice(DAYS[-6:])
            edge_case_dates = [
                f"{day.month}/{day.day}/2026",
                f"{day:%m/%d/%Y}",
                "2026-02-30",
                "2026-7-1",
                "",
            ]
            return self.mostly(
                self.pick(f"{day}", f" {day}T23:30:00-08:00", f"{day} 00:00"),
                f"{day:%Y/%m/%d}",
                *edge_case_dates,
            )
        if header.strip().lower() in ("cost", "amount", "total"):
            valid_amounts = [
                "5",
                "$1,234.56",
                "(€12.50)",
                "(-5)",
                "1,5",
                "1e3",
                "+.5",
                "7.",
                f"{NBSP}1 000\t",
                "0.00000000005",
            ]
            return self.choice(
                [
                    *valid_amounts,
                    "1e-999999",
                    "0e50",
                    "1e18",
                    "n/a",
                    "NaN",
                    "Infinity",
                    "1d",
                    "(5",
                    "()",
                    "",
                ]
            )
        return (
            self.pick("eur", " USD ", "")
            if "cur" in header.lower()
            else self.choice(EDGE_CASE_NAMES)
        )

    def csv_files(self, row_index: int) -> dict:
        base_columns = [
            self.pick("Date", " DATE\t"),
            self.pick("Cost", "amount"),
            "Service",
            "Product",
            "Currency",
        ]
        header = [name for name in base_columns if self.random() < 0.93] + self.pick(
            [], ["Total"], ["COST"], ["x,\ny"]
        )
        self.shuffle(header)
        lines = [self.csv_line(header)]
        for _ in range(self.randint(0, 6)):
            cells = [self.csv_cell(name) for name in header]
            lines.append(
                self.csv_line(
                    self.mostly(
                        cells, cells[:2], [*cells, "extra"], [], [" ", NBSP], ['"']
                    )
                )
            )
        line_end = self.pick("\n", "\r\n")
        content = (
            self.pick("", BOM, line_end)
            + line_end.join(lines)
            + self.pick("", line_end)
        )
        malformed = [
            content + '\n"cut off',
            content + '\n5" disk,"x"',
            content + '\n"a"b',
            "",
            "\r\n\n",
            "  ",
        ]
        return {
            "file_id": -row_index,
            "org_id": self.org(),
            "folder": self.mostly(
                self.pick("aws", "gcp", "azure", "digitalocean"), "fastly", "Azure"
            ),
            "file_name": self.mostly(
                self.pick("a.csv", "B.CSV", "é.csv"), "a.csv.bak", "csv"
            ),
            "dropped_at": datetime(2026, 8, self.randint(1, 3), tzinfo=timezone.utc),
            "period_month": self.pick(None, None, "2026-07"),
            "content": self.mostly(self.mostly(content, *malformed), *malformed),
        }

    def json_text(self, value) -> str:
        text = json.dumps(value, ensure_ascii=self.random() < 0.5)
        malformed = [
            text[:-1],
            text + "}",
            text + " x",
            text.replace('"', "'"),
            "",
            "null",
            "[]",
            "7",
        ]
        return self.mostly(text, *malformed)

    def response(self, endpoint: str, key: str | None, **body) -> dict:
        status = self.mostly(200, 200, 404, 500, None)
        text = self.json_text(self.fields(**body))
        return {
            "endpoint": endpoint,
            "request_key": key,
            "status": status,
            "body": self.mostly(text, text, text, None),
        }

    def aws_responses(self) -> list[dict]:
        def make_metrics() -> dict:
            amount = self.mostly(
                self.pick("5", "-1.5e-3", "0.12345678905"), "", "", "n/a"
            )
            return {
                self.mostly("UnblendedCost", "BlendedCost"): self.fields(
                    Amount=amount, Unit=self.pick("EUR", "")
                )
            }

        def make_period() -> dict:
            groups = self.some(
                lambda: self.fields(
                    Keys=self.some(lambda: self.choice(EDGE_CASE_NAMES)),
                    Metrics=make_metrics(),
                ),
                3,
            )
            time_period = self.fields(
                Start=f"{self.choice(DAYS[-8:])}", End=self.pick("2026-08-20", "soon")
            )
            return self.fields(
                TimePeriod=time_period, Total=make_metrics(), Groups=groups
            )

        return [
            self.response("cost_and_usage", None, ResultsByTime=self.some(make_period))
            for _ in range(self.pick(1, 2))
        ]

    def ibm_responses(self) -> list[dict]:
        def make_resource() -> dict:
            name = self.pick(" Disk", "Disk", NBSP)
            cost = self.pick(5, -5, 0.1, 0.2, 1e-7, 0)
            return self.fields(
                resource_id=self.pick(" id ", ""),
                resource_name=name,
                billable_cost=cost,
            )

        months = [self.mostly(self.choice(MONTHS), "2026-7", None) for _ in range(3)]
        return [
            self.response("usage", month, resources=self.some(make_resource))
            for month in months
        ]

    def fastly_responses(self) -> list[dict]:
        def make_data_point() -> dict:
            return self.fields(
                start_time=int(self.instant().timestamp()),
                bandwidth=self.pick(0, 0.25, 2**60 + 1),
            )

        return [
            self.response("stats", None, data=self.some(make_data_point, 8))
            for _ in range(self.pick(1, 2))
        ]

    def digitalocean_responses(self) -> list[dict]:
        def make_amount() -> str:
            return self.pick("5", "5.005", "5.006", "-5", " 10 ", "0", "$5")

        def make_invoice() -> dict:
            period = self.mostly(self.choice(MONTHS), " 2026-03 ", "", "03/2026")
            uuid = self.mostly(self.pick("a", "b", ""), "c")
            return self.fields(
                invoice_uuid=uuid, amount=make_amount(), invoice_period=period
            )

        def make_item() -> dict:
            return self.fields(
                name=self.pick("Disk", " Disk", NBSP, "Overages", "(other)"),
                amount=make_amount(),
            )

        def make_summary(uuid: str) -> dict:
            charges = self.fields(amount=make_amount(), items=self.some(make_item, 2))
            overages = self.pick(None, self.fields(amount=make_amount()))
            return self.response(
                "invoice_summary", uuid, product_charges=charges, overages=overages
            )

        def make_page() -> dict:
            return self.response(
                "invoices",
                None,
                invoices=self.some(make_invoice, 2),
                invoice_preview=make_invoice(),
            )

        return [
            make_page(),
            make_page(),
            make_summary("a"),
            make_summary("b"),
            make_summary("a"),
        ]

    def collector_runs(self, row_index: int) -> dict:
        provider = self.pick("aws", "digitalocean", "ibm-power", "ibm-z", "fastly")
        responses = getattr(self, f"{provider.partition('-')[0]}_responses")()
        start = self.choice(DAYS[-9:])
        return {
            "run_id": -row_index,
            "org_id": self.pick(self.org(), self.randint(4, 60)),
            "provider": self.mostly(provider, "AWS", "gcp"),
            "started_at": datetime(2026, 8, self.randint(1, 3), tzinfo=timezone.utc),
            "window_start": self.mostly(start),
            "window_end": self.mostly(
                start + timedelta(self.pick(-1, 0, 1, 17, 31, 50, 50))
            ),
            "responses": self.mostly(responses, [*responses, None], responses[-1:]),
        }

    def store_files(self, row_index: int) -> dict:
        def make_amount():
            return self.mostly(
                self.pick(5, -0.00005, 1.5e-7, 1e3, 0.12345678905), 0, "5", True, [1]
            )

        def make_date():
            return self.mostly(
                f"{self.choice(DAYS)}",
                "2026-01-01",
                "2026-02-30",
                "2026-01-01T00:00",
                20260101,
            )

        def make_name():
            return self.mostly(self.choice(EDGE_CASE_NAMES), "x", 7)

        def make_spend_record() -> dict:
            return self.fields(
                date=make_date(),
                amount=make_amount(),
                currency="USD",
                service=make_name(),
            )

        def make_budget_record() -> dict:
            year = self.mostly(self.pick(2026, 2025), "2026", 2026.5)
            return self.fields(
                year=year,
                annualBudget=make_amount(),
                currency=make_name(),
                alertThreshold=self.pick(0.9, 1),
            )

        def make_workload_line() -> str:
            fields = [
                make_date(),
                make_name(),
                make_name(),
                make_amount(),
                self.pick(None, make_amount()),
                {"more": 1},
            ]
            return self.mostly(
                self.json_text(fields[: self.mostly(self.randint(4, 6), 3)]), "", " \r"
            )

        files = [
            (
                "spend/aws.json",
                self.json_text(
                    self.mostly(self.some(make_spend_record), make_spend_record())
                ),
            ),
            (
                "budgets/ibm-z.json",
                self.json_text(
                    self.pick(make_budget_record(), self.some(make_budget_record))
                ),
            ),
            (
                "scale/gcp-projects.jsonl",
                self.pick("\n", "\r\n").join(
                    make_workload_line() for _ in range(self.randint(0, 3))
                ),
            ),
            (
                self.pick("spend/aws.jsonl", "old/spend/aws.json", "spend/aws-json"),
                json.dumps([make_spend_record()]),
            ),
        ]
        return dict(
            zip(
                ("org_id", "file_path", "content"),
                (row_index // 4, *files[row_index % 4]),
                strict=True,
            )
        )


ROW_COUNTS = {
    "gcp_billing_export": 4000,
    "aws_line_items": 1500,
    "spend": 1800,
    "workload_rows": 1200,
    "budgets": 300,
    "budget_requests": 120,
    "workload_accounts": 12,
    "csv_files": 400,
    "collector_runs": 500,
    "store_files": 400,
}
TABLES_WITH_DUPLICATES = (
    "gcp_billing_export",
    "aws_line_items",
    "spend",
    "workload_rows",
    "budget_requests",
)


def _make_near_valid_rows() -> dict[str, list[dict]]:
    """Build rows with trailing content after a JSON value, or whitespace before a quoted CSV cell."""
    created_at = datetime(2026, 8, 9, tzinfo=timezone.utc)
    window = {"window_start": date(2026, 4, 1), "window_end": DAYS[-1]}
    page = {
        "endpoint": "cost_and_usage",
        "status": 200,
        "body": '{"NextPageToken":"a"},"ResultsByTime":[]',
    }
    files = {
        "spend/aws.json": '[{"date":"2026-01-01","amount":1}],"x":1',
        "budgets/aws.json": '{"year":2025,"annualBudget":1},{"year":2026,"annualBudget":2}',
        "scale/aws.jsonl": '["2026-01-01","a","b",1],"closed":true}',
    }
    padded_csv = f'date, "cost",\t"service"\n "2026-01-01",{NBSP}"1,000", " b,""c"""\r\n "" , \n "", ""'
    csv_contents = [padded_csv, padded_csv.replace('"" ,', '"",')]
    file_metadata = {
        "org_id": 1,
        "folder": "aws",
        "file_name": "padded.csv",
        "dropped_at": created_at,
    }
    return {
        "collector_runs": [
            {
                "run_id": 1,
                "org_id": 1,
                "provider": "aws",
                "started_at": created_at,
                **window,
                "responses": [page],
            }
        ],
        "store_files": [
            {"org_id": 1000, "file_path": path, "content": content}
            for path, content in files.items()
        ],
        "csv_files": [
            file_metadata | {"file_id": file_id, "content": content}
            for file_id, content in enumerate(csv_contents, 1)
        ],
    }
