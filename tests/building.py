"""Helpers for building small test tables from inline rows."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendspark.schemas import INPUT_TABLES


def day(text: str) -> date:
    return date.fromisoformat(text)


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def days(first: str, last: str) -> list[date]:
    return [
        day(first) + timedelta(offset)
        for offset in range((day(last) - day(first)).days + 1)
    ]


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return day(value) if pa.types.is_date(data_type) else instant(value)
    return value


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts, given a DDL schema or an input table name. Dates may be ISO strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(
        [
            {f.name: _coerce_value(row.get(f.name), f.type) for f in arrow_schema}
            for row in row_dicts
        ],
        arrow_schema,
    )


def table(schema: str, rows: list) -> DataFrame:
    """Create a DataFrame in the active session from the result of ``make_arrow_table``."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


class StorageLocation(NamedTuple):
    """A test directory, as the local ``folder`` used by the test and the ``path`` passed to the library."""

    folder: Path
    path: str

    def filled(self, contents: dict[str, str]) -> str:
        for name, text in contents.items():
            (self.folder / name).parent.mkdir(parents=True, exist_ok=True)
            (self.folder / name).write_bytes(text.encode())
        return self.path

    def contents(self) -> dict[str, str]:
        files = (
            file
            for file in self.folder.rglob("*")
            if file.is_file() and file.suffix != ".crc"
        )
        return {
            str(file.relative_to(self.folder)): file.read_bytes().decode(
                errors="replace"
            )
            for file in files
        }


def make_labels(**values: str | None) -> list[dict]:
    return [{"key": key, "value": value} for key, value in values.items()]


def make_gcp_charge(
    used_at: str | datetime,
    cost: float,
    service: str = "Compute",
    project: str = "web",
    **overrides
) -> dict:
    """Build a GCP billing export row."""
    return {
        "org_id": 1,
        "export_time": used_at,
        "usage_start_time": used_at,
        "service": {"description": service},
        "project": {"id": project},
        "cost": cost,
        "cost_type": "regular",
        **overrides,
    }


def make_aws_line_item(
    used_at: str, cost: float, service: str = "EC2", **overrides
) -> dict:
    """Build an AWS line item row."""
    return {
        "org_id": 1,
        "posted_at": used_at,
        "usage_start_time": used_at,
        "linked_account": "007",
        "service": service,
        "record_type": "Usage",
        "unblended_cost": cost,
        **overrides,
    }


def response(
    endpoint: str, body: dict, key: str | None = None, status: int = 200
) -> dict:
    """Build a saved API response."""
    return {
        "endpoint": endpoint,
        "request_key": key,
        "status": status,
        "body": json.dumps(body),
    }


def make_collector_run(
    number: int, provider: str, *responses: dict, window=("2026-07-01", "2026-08-01")
) -> dict:
    """Build a collector run. ``number`` is the run ID, and higher numbers start later."""
    return {
        "run_id": number,
        "org_id": 1,
        "provider": provider,
        "started_at": instant("2026-08-01") + timedelta(hours=number),
        "window_start": window[0],
        "window_end": window[1],
        "responses": list(responses),
    }


def make_aws_run(
    number: int, daily_amounts: dict[str, str], metric: str = "UnblendedCost", **options
) -> dict:
    """Build an AWS collector run with the given daily amounts for a single service."""
    periods = [
        {
            "TimePeriod": {"Start": start},
            "Groups": [{"Keys": ["EC2"], "Metrics": {metric: {"Amount": amount}}}],
        }
        for start, amount in daily_amounts.items()
    ]
    return make_collector_run(
        number, "aws", response("cost_and_usage", {"ResultsByTime": periods}), **options
    )
