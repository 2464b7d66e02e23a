"""Reference implementation that parses CSV exports character by character."""

from tests.by_hand.values import (
    RejectedInputError,
    SpendRecord,
    parse_date,
    parse_iso_date,
    parse_iso_month,
    number,
    upsert,
)

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
COLUMN_ROLES = ("date", "amount", "service", "currency")


def records(content: str) -> list[list[str]]:
    text = content.removeprefix(BOM) + "\n"
    rows, cells, cell, state = [], [], "", "fresh"
    for index, char in enumerate(text):
        if state == "quoted":
            state, cell = ("closed", cell) if char == '"' else (state, cell + char)
        elif char == '"':
            if state == "plain" and cell.strip():
                raise RejectedInputError("broken_quoting")
            state, cell = "quoted", cell + char if state == "closed" else ""
        elif char in ",\n":
            if char == "," or cells or state != "fresh":
                cells.append(cell)
            if char == "\n" and cells:
                rows.append(cells)
                cells = []
            state, cell = "fresh", ""
        elif text[index : index + 2] != "\r\n":
            if state == "closed":
                raise RejectedInputError("broken_quoting")
            state, cell = "plain", cell + char
    if state == "quoted":
        raise RejectedInputError("broken_quoting")
    if not rows:
        raise RejectedInputError("no_header")
    return rows


def scan_file(file: dict, profile: dict) -> tuple[str, list, list | None]:
    """Return the file's status, the 1-based column position for each role, and the non-blank data records."""
    try:
        header, *data_records = records(file["content"])
    except RejectedInputError as error:
        return str(error), [None] * 4, None
    positions = {
        name.removeprefix(BOM).strip().lower(): position
        for position, name in enumerate(header, 1)
    }
    columns = [
        next(
            (
                positions[alias.lower()]
                for alias in profile[f"{role}_aliases"]
                if alias.lower() in positions
            ),
            None,
        )
        for role in COLUMN_ROLES
    ]
    status = (
        "no_amount"
        if not columns[1]
        else "ok" if columns[0] or file["period_month"] else "no_date"
    )
    return status, columns, [cells for cells in data_records if "".join(cells).strip()]


def parse_amount(text: str):
    is_negative = text[:1] + text[-1:] == "()"
    value = number(
        "".join(
            char
            for char in (text[1:-1] if is_negative else text)
            if char not in "$€£, "
        )
    )
    return -value if is_negative and value else value


def get_cleaned_rows(file: dict, profile: dict) -> list[SpendRecord]:
    status, columns, data_records = scan_file(file, profile)
    if status != "ok":
        raise RejectedInputError(status)
    rows = []
    for cells in data_records:
        day, amount, service, currency = (
            cells[c - 1].strip() if c and c <= len(cells) else "" for c in columns
        )
        candidate_dates = [
            parse_iso_date(day[:10]),
            *(parse_date(day, date_format) for date_format in profile["date_layouts"]),
        ]
        spend_date = next(
            filter(None, candidate_dates), parse_iso_month(file["period_month"])
        )
        rows.append(
            SpendRecord(
                file["org_id"],
                file["folder"],
                spend_date,
                service,
                parse_amount(amount),
                currency or "USD",
            )
        )
    return rows


def get_loadable_rows(file: dict, profile: dict) -> list[SpendRecord]:
    rows = [row for row in get_cleaned_rows(file, profile) if row.amount is not None]
    if not all(row.spend_date for row in rows):
        raise RejectedInputError("bad_date")
    if not profile["summed"]:
        return rows
    totals = {}
    for row in rows:
        acc = totals.get(row[:4], row._replace(amount=0))
        totals[row[:4]] = acc._replace(amount=acc.amount + row.amount)
    return list(totals.values())
