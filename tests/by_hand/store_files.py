"""Reference implementation that parses a file-based store's JSON files with the standard library."""

import re
from decimal import Decimal

from tests.by_hand.values import (
    RejectedInputError,
    parse_iso_date,
    parse_json,
    round_decimal,
)


def _require_type(value, expected_type: type, default=None):
    value = default if value is None else value
    if not isinstance(value, expected_type):
        raise RejectedInputError(value)
    return value


def _parse_day(value):
    if not parse_iso_date(value):
        raise RejectedInputError(value)
    return parse_iso_date(value)


def _parse_number(value) -> Decimal:
    return _require_type(value, Decimal, Decimal(0))


def _require_objects(parsed) -> list[dict]:
    return [_require_type(entry, dict) for entry in _require_type(parsed, list, [])]


def parse_spend_records(content: str) -> list[tuple]:
    return [
        (
            record_no,
            _parse_day(entry.get("date")),
            _require_type(entry.get("service"), str, ""),
            round_decimal(_parse_number(entry.get("amount"))),
            _require_type(entry.get("currency"), str, ""),
        )
        for record_no, entry in enumerate(_require_objects(parse_json(content)), 1)
    ]


def parse_budget_records(content: str) -> list[tuple]:
    parsed = parse_json(content)
    records = []
    seen_years = set()
    entries = _require_objects([parsed] if isinstance(parsed, dict) else parsed)
    for record_no, entry in enumerate(
        sorted(entries, key=lambda entry: _parse_number(entry.get("year"))), 1
    ):
        year, amount, threshold = (
            _parse_number(entry.get(name))
            for name in ("year", "annualBudget", "alertThreshold")
        )
        if year % 1:
            raise RejectedInputError(year)
        currency = _require_type(entry.get("currency"), str, "")
        records.append(
            (
                record_no,
                int(year),
                round_decimal(amount),
                currency,
                float(threshold),
                year not in seen_years,
            )
        )
        seen_years.add(year)
    return records


def parse_workload_records(content: str) -> list[tuple]:
    records = []
    for line in filter(str.strip, content.split("\n")):
        day, group, item, cost, gross, *_ = (
            _require_type(parse_json(line), list) + [None] * 5
        )
        amounts = _require_type(cost, Decimal), _require_type(gross, Decimal, cost)
        records.append(
            (
                _parse_day(day),
                _require_type(group, str),
                _require_type(item, str),
                *(round_decimal(a, 4) for a in amounts),
            )
        )
    return records
