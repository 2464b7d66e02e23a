"""Reference implementation that parses and applies collector runs sequentially."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

from tests.by_hand.values import (
    RejectedInputError,
    SpendRecord,
    parse_iso_date,
    parse_iso_month,
    number,
    parse_json,
    round_decimal,
    upsert,
)


def get_json_path(value, *path):
    """Return the value at ``path`` in parsed JSON, or None if it is missing."""
    for key in path:
        value = (
            value.get(key) if isinstance(value, dict) else value[key] if value else None
        )
    return value


def parse_body(response: dict | None) -> dict:
    parsed = parse_json(get_json_path(response, "body"))
    if get_json_path(response, "status") != 200 or not isinstance(parsed, dict):
        raise RejectedInputError("bad response")
    return parsed


def require_value(value):
    if value is None:
        raise RejectedInputError("missing or unreadable value")
    return value


def window(run: dict) -> set[date]:
    start = require_value(run["window_start"])
    end = require_value(run["window_end"])
    return {start + timedelta(offset) for offset in range((end - start).days)}


def iter_aws_cells(run: dict):
    """Yield (position, time period, first key, cell) for each group or ungrouped total that has ``UnblendedCost``."""
    for page_no, response in enumerate(run["responses"], 1):
        for period_no, period in enumerate(
            get_json_path(parse_body(response), "ResultsByTime") or [], 1
        ):
            groups = list(enumerate(get_json_path(period, "Groups") or [], 1)) or [
                (0, {"Metrics": get_json_path(period, "Total")})
            ]
            for group_no, group in groups:
                if (
                    cell := get_json_path(group, "Metrics", "UnblendedCost")
                ) is not None:
                    yield (page_no, period_no, group_no), get_json_path(
                        period, "TimePeriod"
                    ), get_json_path(group, "Keys", 0), cell


def parse_aws_amount(cell: dict) -> Decimal:
    return require_value(number(cell.get("Amount") or "0"))


def _parse_aws_run(run: dict) -> list[tuple]:
    rows = [
        (
            require_value(parse_iso_date(period.get("Start"))),
            key or "",
            parse_aws_amount(cell),
            cell.get("Unit") or "USD",
        )
        for position, period, key, cell in iter_aws_cells(run)
        if position[2] and period is not None
    ]
    window_dates = window(run)
    return [row for row in rows if row[0] in window_dates]


def _parse_ibm_run(run: dict) -> list[tuple]:
    months = {day.replace(day=1) for day in window(run)}
    totals = defaultdict(Decimal)
    for response in run["responses"]:
        month = parse_iso_month(get_json_path(response, "request_key"))
        if month in months and response["status"] != 404:
            for resource in get_json_path(parse_body(response), "resources") or []:
                name = (get_json_path(resource, "resource_name") or "").strip() or (
                    get_json_path(resource, "resource_id") or ""
                ).strip()
                totals[month, name] += get_json_path(resource, "billable_cost") or 0
    return [
        (*key, round_decimal(amount), "USD") for key, amount in totals.items() if amount
    ]


def _parse_fastly_run(run: dict) -> list[tuple]:
    bytes_by_day = {
        date(1970, 1, 1)
        + timedelta(
            int(get_json_path(point, "start_time") or 0) // 86400
        ): get_json_path(point, "bandwidth")
        or 0
        for response in run["responses"]
        for point in get_json_path(parse_body(response), "data") or []
    }
    return [
        (day, "", round_decimal(Decimal(num_bytes) / 10**9), "GB")
        for day, num_bytes in bytes_by_day.items()
    ]


def _parse_number_or_zero(text: str | None) -> Decimal:
    return number((text or "").strip()) or Decimal(0)


def parse_invoice_lines(summary: dict) -> tuple[dict[str, Decimal], Decimal]:
    overages = _parse_number_or_zero(get_json_path(summary, "overages", "amount"))
    lines = defaultdict(Decimal)
    gross = (
        _parse_number_or_zero(get_json_path(summary, "product_charges", "amount"))
        + overages
    )
    for item in get_json_path(summary, "product_charges", "items") or []:
        lines[
            (get_json_path(item, "name") or "").strip() or "Product charges"
        ] += _parse_number_or_zero(get_json_path(item, "amount"))
    if overages:
        lines["Overages"] += overages
    if lines and abs(residual := gross - sum(lines.values())) > Decimal("0.005"):
        lines["(other)"] += residual
    return lines, gross


def _parse_invoice(run: dict, invoice: dict | None) -> list[tuple]:
    month = parse_iso_month((get_json_path(invoice, "invoice_period") or "").strip())
    uuid = get_json_path(invoice, "invoice_uuid")
    if not month:
        return []
    if not uuid:
        return [(month, "", _parse_number_or_zero(invoice.get("amount")), "USD")]
    summaries = [
        r
        for r in run["responses"]
        if (get_json_path(r, "endpoint"), get_json_path(r, "request_key"))
        == ("invoice_summary", uuid)
    ]
    lines, gross = parse_invoice_lines(parse_body(get_json_path(summaries, 0)))
    if not lines:
        return [(month, "", gross, "USD")]
    return [(month, name, amount, "USD") for name, amount in lines.items() if amount]


def _parse_digitalocean_run(run: dict) -> list[tuple]:
    pages = require_value(
        [
            parse_body(response)
            for response in run["responses"]
            if get_json_path(response, "endpoint") == "invoices"
        ]
        or None
    )
    rows = [
        row
        for page in pages
        for invoice in page.get("invoices") or []
        for row in _parse_invoice(run, invoice)
    ]
    previews = [
        page["invoice_preview"]
        for page in pages
        if get_json_path(page, "invoice_preview", "invoice_period")
    ]
    try:
        return rows + _parse_invoice(run, get_json_path(previews, 0))
    except RejectedInputError:
        return rows


RUN_PARSERS = {
    "aws": _parse_aws_run,
    "digitalocean": _parse_digitalocean_run,
    "ibm-power": _parse_ibm_run,
    "ibm-z": _parse_ibm_run,
    "fastly": _parse_fastly_run,
}


def _apply(
    run: dict, new_rows: list[SpendRecord], existing_rows: list[SpendRecord]
) -> list[SpendRecord]:
    if run["provider"] == "fastly" or (
        run["provider"] == "digitalocean" and not new_rows
    ):
        return upsert(existing_rows, new_rows)
    if run["provider"] == "aws":
        window_dates = window(run)
        return [
            row for row in existing_rows if row.spend_date not in window_dates
        ] + new_rows
    covered_dates = (
        [row.spend_date for row in new_rows]
        if run["provider"] == "digitalocean"
        else window(run)
    )
    first_month = min(covered_dates, default=date.max).replace(day=1)
    last_date = max(covered_dates, default=date.min)
    return [
        row
        for row in existing_rows
        if not first_month <= row.spend_date.replace(day=1) <= last_date
    ] + new_rows
