"""Reference implementations of the API jobs, replaying recorded requests sequentially."""

import re
from collections import namedtuple

from tests.support.brute_force.terms import (
    INVALID_JSON,
    to_compact_json,
    elements,
    fails,
    infer_header,
    number,
    parse_json,
    real_date,
    record_id,
    text,
    updated_at,
)
from tests.support.compare import EquivalentJson

Page = namedtuple("Page", "page_no skip take status is_json body")
Fetched = namedtuple("Fetched", "account pages failed kept")


def fetch(tables, method, path, defaults=None, filters=None, cap=None):
    responses = {row[:4]: row[4:] for row in tables.api_exchanges}
    for account in tables.api_accounts:
        if not (account.api_key or account.token):
            continue
        pages, records, skip = [], [], 0
        while (take := 100 if cap is None else min(100, cap - len(records))) > 0:
            request = to_compact_json(
                (defaults or {}) | {"skip": skip, "take": take} | (filters or {}),
                sort_keys=True,
            )
            status, body = responses.get(
                (account.account_id, method, path, request), (200, "[]")
            )
            pages.append(
                Page(
                    len(pages),
                    skip,
                    take,
                    status,
                    parse_json(body) is not INVALID_JSON,
                    body,
                )
            )
            page_records = [] if fails(pages[-1]) else elements(pages[-1])
            records = (records + page_records)[:cap]
            skip = skip + take
            if len(page_records) < take:
                break
        yield Fetched(account, pages, fails(pages[-1]), records)


def fetch_catalog(tables):
    for entry in tables.entity_catalog:
        if entry.pagination in ("query", "body"):
            defaults = (
                parse_json(entry.default_body) if entry.pagination == "body" else None
            )
            method = "GET" if entry.pagination == "query" else "POST"
            yield entry, list(
                fetch(
                    tables,
                    method,
                    entry.path,
                    defaults if isinstance(defaults, dict) else None,
                )
            )


def cells(results):
    for account, _, failed, records in results:
        if not failed and all(isinstance(element, dict) for element in records):
            for col_no, key in enumerate(infer_header(records)):
                for row_no, record in enumerate(records):
                    yield account.account_id, row_no, col_no, key, text(
                        record, key
                    ) or ""


def lines(results):
    return [
        (result.account.account_id, line_no, element)
        for result in results
        if not result.failed
        for line_no, element in enumerate(result.kept)
    ]


def export_contacts_csv(tables):
    return cells(fetch(tables, "GET", "/api/contacts"))


def export_contracts_filtered_csv(tables):
    defaults = {"filter": {}, "sort": ""}
    filters = {"filter": {"status": "active"}}
    return cells(fetch(tables, "POST", "/api/contracts/list", defaults, filters))


def export_jobs_capped_jsonl(tables):
    for account_id, line_no, job in lines(fetch(tables, "GET", "/api/jobs", cap=500)):
        yield account_id, line_no, record_id(job), text(job, "note"), EquivalentJson(
            job
        )


def export_activities_since_jsonl(tables):
    results = fetch(
        tables, "GET", "/api/activities", filters={"lastUpdate": "2026-01-01"}
    )
    for account_id, line_no, item in lines(results):
        yield account_id, line_no, record_id(item), updated_at(item), text(
            item, "note"
        ), EquivalentJson(item)


def export_invoices_typed(tables):
    def parse_bigint(value):
        return (
            int(value)
            if re.fullmatch("-?[0-9]+", value) and -(2**63) <= int(value) < 2**63
            else None
        )

    converters = {
        "id": parse_bigint,
        "contactId": parse_bigint,
        "number": str,
        "issuedOn": real_date,
        "total": number,
        "paid": {"true": True, "false": False}.get,
    }
    for account_id, row_no, invoice in lines(
        fetch(tables, "POST", "/api/invoices/search")
    ):
        converted = {
            key: convert(text(invoice, key))
            for key, convert in converters.items()
            if text(invoice, key) is not None
        }
        error = next(
            (key for key in converted if converted[key] is None),
            None if isinstance(invoice, dict) else "not_object",
        )
        yield account_id, row_no, *map(converted.get, converters), error


def export_all_entities(tables):
    results = {
        (entry, result.account): result
        for entry, entity_results in fetch_catalog(tables)
        for result in entity_results
    }
    for entry in tables.entity_catalog:
        for account in tables.api_accounts:
            key, result = (account.account_id, entry.entity), results.get(
                (entry, account)
            )
            if result is None:
                yield *key, (
                    "bad_catalog"
                    if account.api_key or account.token
                    else "no_credentials"
                ), 0, None, None, None
            elif result.failed:
                yield *key, "failed", len(result.pages), None, result.pages[
                    -1
                ].status, None
            else:
                yield *key, "exported", len(result.pages), len(
                    result.kept
                ), None, entry.entity + ".jsonl"


def land_raw_pages(tables):
    for entry, results in fetch_catalog(tables):
        for account, pages, _, _ in results:
            for page in pages:
                yield account.account_id, entry.entity, *page[
                    :3
                ], account.base_url.rstrip("/") + entry.path, *page[3:]


def entity_tables(tables):
    for entry, results in fetch_catalog(tables):
        rows = lines(results)
        ids = {
            (account_id, record_id(element))
            for account_id, _, element in rows
            if record_id(element)
        }
        keys = infer_header(
            element for _, _, element in rows if isinstance(element, dict)
        )
        yield entry.entity, len(rows), len({row[0] for row in rows}), len(ids), len(
            keys
        )


def stream_paged_source(tables):
    for account, pages, _, _ in fetch(tables, "GET", "/api/activities"):
        for page in pages:
            for pos, element in enumerate([] if fails(page) else elements(page)):
                yield account.account_id, page.skip, pos, record_id(element), text(
                    element, "note"
                )


def parse_run_filter(run):
    return parse_json(run.filter_json or "null") or {}


def first_take(run):
    return min(
        size
        for size in (100 if run.take is None else run.take, run.max_records)
        if size is not None
    )


def output_name(run):
    return (
        run.output_path
        or f"{run.entity}.{'jsonl' if run.out_format is None else run.out_format}"
    )


def validate_export_requests(tables):
    paths = {entry.entity: entry.path for entry in tables.entity_catalog}
    accounts = {account.account_id: account for account in tables.api_accounts}
    for run in tables.export_runs:
        account, filters = accounts.get(run.account_id), parse_run_filter(run)
        errors = {
            "unknown_entity": run.entity not in paths,
            "bad_format": run.out_format not in (None, "jsonl", "csv"),
            "bad_filter": not isinstance(filters, dict),
            "paging_in_filter": isinstance(filters, dict)
            and ("skip" in filters or "take" in filters),
            "no_credentials": not (account and (account.api_key or account.token)),
            "nothing_to_fetch": first_take(run) <= 0,
        }
        if any(errors.values()):
            yield run.run_id, next(
                name for name in errors if errors[name]
            ), None, None, None, None
        else:
            auth = (
                "both"
                if account.api_key and account.token
                else "key" if account.api_key else "token"
            )
            url = account.base_url.rstrip("/") + paths[run.entity]
            yield run.run_id, "ok", first_take(run), output_name(run), url, auth


def request_parameters(tables):
    catalog = {entry.entity: entry for entry in tables.entity_catalog}
    for run in tables.export_runs:
        entry, filters = catalog.get(run.entity), parse_run_filter(run)
        if (
            not entry
            or first_take(run) <= 0
            or not isinstance(filters, dict)
            or {"skip", "take"} & set(filters)
        ):
            continue
        request = {"skip": 0, "take": first_take(run)} | filters
        if entry.pagination == "body":
            defaults = parse_json(entry.default_body)
            for name, value in (
                (defaults if isinstance(defaults, dict) else {}) | request
            ).items():
                yield run.run_id, name, 0, "POST", entry.path, to_compact_json(value)
        elif entry.pagination == "query":
            for name, value in request.items():
                items = [
                    item
                    for item in (value if isinstance(value, (list, dict)) else [value])
                    if item is not None
                ]
                for item_no, item in enumerate(items):
                    serialized = (
                        str(item)
                        if isinstance(item, (bool, str))
                        else to_compact_json(item)
                    )
                    yield run.run_id, name, item_no, "GET", entry.path, serialized
