"""Value parsers and a list-backed spend table for the reference implementations."""

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from typing import NamedTuple

import pyarrow.parquet as pq

_HIGH_PRECISION_CONTEXT = Context(prec=80, rounding=ROUND_HALF_UP)


class RejectedInputError(Exception):
    """Raised when a file or run is invalid and must leave the stored data unchanged."""


class SpendRecord(NamedTuple):
    org_id: int
    provider: str
    spend_date: date
    service: str
    amount: Decimal
    currency: str


def round_decimal(value: Decimal | int, scale: int = 10) -> Decimal:
    return Decimal(value).quantize(
        Decimal(1).scaleb(-scale), context=_HIGH_PRECISION_CONTEXT
    )


def number(text: str) -> Decimal | None:
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    return round_decimal(Decimal(text)) if Decimal(text).copy_abs() < 10**18 else None


def parse_date(text: str | None, date_format: str) -> date | None:
    pattern = re.sub(
        "yyyy|MM|dd|M|d",
        lambda match: "[0-9]{%s}" % (len(match[0]) if match[0][1:] else "1,2"),
        date_format,
    )
    if not isinstance(text, str) or not re.fullmatch(pattern, text):
        return None
    try:
        return datetime.strptime(
            text,
            re.sub("M+", "%m", re.sub("d+", "%d", date_format)).replace("yyyy", "%Y"),
        ).date()
    except ValueError:
        return None


def parse_iso_date(text: str | None) -> date | None:
    return parse_date(text, "yyyy-MM-dd")


def parse_iso_month(text: str | None) -> date | None:
    return parse_date(text, "yyyy-MM")


def parse_json(text: str | None):
    def reject_constant(name: str) -> None:
        raise RejectedInputError(name)

    try:
        return json.loads(
            text or "",
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError as error:
        raise RejectedInputError(text) from error


def upsert(
    existing_rows: list[SpendRecord], new_rows: list[SpendRecord]
) -> list[SpendRecord]:
    latest_by_key = {row[:4]: row for row in new_rows}
    return [row for row in existing_rows if row[:4] not in latest_by_key] + list(
        latest_by_key.values()
    )
