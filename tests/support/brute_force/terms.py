"""Shared helpers for the brute-force reference implementations."""

import json
import re
from collections import defaultdict, namedtuple
from datetime import UTC, date, datetime
from operator import attrgetter

INVALID_JSON = object()
NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"

Landed = namedtuple(
    "Landed",
    "run_id account_id entity page_no pos record fetched_at value record_id updated_at",
)
Walk = namedtuple("Walk", "ending stop_page kept")


def parse_json(raw_json):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(raw_json, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def to_compact_json(value, **options):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, **options)


def text(value, key):
    field_value = value.get(key) if isinstance(value, dict) else None
    return (
        field_value
        if field_value is None or isinstance(field_value, str)
        else to_compact_json(field_value)
    )


def record_id(value):
    return text(value, "id") or None


def updated_at(value):
    raw = text(value, "lastUpdate") or ""
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?",
        raw,
        re.ASCII,
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(raw)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def real_date(written):
    try:
        return (
            date.fromisoformat(written)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", written or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def number(written):
    return float(written) if re.fullmatch(NUMBER_PATTERN, written or "") else None


def lower_ascii(written):
    return "".join(char.lower() if "A" <= char <= "Z" else char for char in written)


def find_changed_keys(old, new):
    keys = {key for value in (old, new) if isinstance(value, dict) for key in value}
    return sorted(key for key in keys if text(old, key) != text(new, key))


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[attrgetter(*columns)(row)].append(row)
    return groups


def null_lowest(moment):
    return (moment is not None, moment or datetime.min)


def unwrap_envelope(body):
    value = parse_json(body)
    root = value if isinstance(value, dict) else {}
    nested = root.get("value") if isinstance(root.get("value"), dict) else {}
    candidates = {
        "array": value,
        "data": root.get("data"),
        "value": root.get("value"),
        "value_data": nested.get("data"),
    }
    return next(
        (
            (shape, items)
            for shape, items in candidates.items()
            if isinstance(items, list)
        ),
        ("none", []),
    )


def fails(page):
    return page.status is None or page.status >= 400 or not page.is_json


def elements(page):
    return unwrap_envelope(page.body)[1]


def paginate(pages, max_records=None):
    """Replay pagination over ``pages``. The result's ``kept`` field is a list of (page, position, element)."""
    pages_by_number = {page.page_no: page for page in pages}
    records, page_no = [], 0
    while max_records is None or len(records) < max_records:
        page = pages_by_number.get(page_no)
        if page is None or fails(page):
            return Walk("missing" if page is None else "failed", page_no, records)
        items = elements(page)
        records += [(page, pos, element) for pos, element in enumerate(items)]
        if not items or len(items) < page.take:
            return Walk("short", page_no, records[:max_records])
        page_no += 1
    return Walk("cap", page_no, records[: max(max_records, 0)])


def paginate_runs(tables):
    pages = group_by(tables.api_pages, "run_id")
    return [
        (run, paginate(pages[run.run_id], run.max_records))
        for run in tables.export_runs
        if run.run_id in pages
    ]


def infer_header(records):
    return list(dict.fromkeys(key for record in records for key in record))


def landed(tables):
    """Return the landed records that parse as JSON objects, ordered by run, page and position."""
    parsed = (
        (row, parse_json(row.record))
        for row in sorted(
            tables.landed_records, key=attrgetter("run_id", "page_no", "pos")
        )
    )
    return [
        Landed(*row, value, record_id(value), updated_at(value))
        for row, value in parsed
        if isinstance(value, dict)
    ]


def get_record_observations(tables):
    """Return the landed records that have an ID, ordered by fetch time."""
    return sorted(
        (row for row in landed(tables) if row.record_id), key=attrgetter("fetched_at")
    )


def group_by_record_key(rows):
    return group_by(rows, "account_id", "entity", "record_id")


def get_latest_records(tables, entity=None):
    return {
        key: max(reversed(observations), key=lambda row: null_lowest(row.updated_at))
        for key, observations in group_by_record_key(
            get_record_observations(tables)
        ).items()
        if entity in (None, key[1])
    }


def get_snapshots(tables):
    """Map each account and entity to its full snapshots, as (run, {record_id: row}) pairs ordered by start time."""
    full_runs = {
        run.run_id: run
        for run in tables.export_runs
        if run.max_records is None and run.filter_json is None
    }
    snapshots = defaultdict(list)
    observations = (
        row for row in landed(tables) if row.record_id and row.run_id in full_runs
    )
    for (account_id, entity, run_id), rows in group_by(
        observations, "account_id", "entity", "run_id"
    ).items():
        snapshots[account_id, entity].append(
            (full_runs[run_id], {row.record_id: row for row in rows})
        )
    return {
        key: sorted(group, key=lambda s: (s[0].started_at, s[0].run_id))
        for key, group in snapshots.items()
    }
