"""Brute-force reference implementations of the jobs that process landed pages."""

from collections import defaultdict, namedtuple
from datetime import timedelta
from itertools import groupby
from statistics import fmean

import numpy as np

from tests.support.brute_force.api import output_name, validate_export_requests
from tests.support.brute_force.terms import (
    elements,
    unwrap_envelope,
    fails,
    group_by,
    infer_header,
    record_id,
    paginate_runs,
    text,
    paginate,
)
from tests.support.compare import EquivalentJson

Attempt = namedtuple("Attempt", "attempt page_no take status is_json body")


def envelope_unwrap(tables):
    for page in tables.api_pages:
        shape, items = unwrap_envelope(page.body)
        yield page.run_id, page.page_no, shape, len(items), sum(
            isinstance(item, dict) for item in items
        )


def page_flatten(tables):
    for page in tables.api_pages:
        for pos, item in enumerate([] if fails(page) else elements(page)):
            summary = (
                record_id(item),
                text(item, "note"),
                len(item) if isinstance(item, dict) else None,
            )
            yield page.run_id, page.page_no, pos, page.account_id, page.entity, *summary, EquivalentJson(
                item
            )


def end_of_data_cut(tables):
    for run_id, pages in group_by(tables.api_pages, "run_id").items():
        stop_reason, stop_page, records = paginate(pages)
        later_pages = [page for page in pages if page.page_no > stop_page]
        yield run_id, stop_page, stop_reason, len(records), len(later_pages), sum(
            map(fails, later_pages)
        )


def stream_pages_to_records(tables):
    for run, pagination in paginate_runs(tables):
        for seq_no, (page, pos, element) in enumerate(pagination.kept):
            yield run.run_id, seq_no, page.page_no, pos, record_id(element), text(
                element, "note"
            )


def record_cap(tables):
    capped_run_ids = {
        run.run_id for run in tables.export_runs if run.max_records is not None
    }
    return [
        row[:-1] for row in stream_pages_to_records(tables) if row[0] in capped_run_ids
    ]


def failed_page_check(tables):
    pages = {(page.run_id, page.page_no): page for page in tables.api_pages}
    for run, pagination in paginate_runs(tables):
        if pagination.ending == "failed":
            page = pages[run.run_id, pagination.stop_page]
            kind = (
                "connection"
                if page.status is None
                else "http" if page.status >= 400 else "not_json"
            )
            yield run.run_id, page.page_no, kind, page.status, page.url, page.body and page.body[
                :500
            ], len(
                pagination.kept
            )


def stream_run_progress(tables):
    pages = group_by(tables.api_pages, "run_id")
    for run, (stop_reason, stop_page, records) in paginate_runs(tables):
        landed_times = [page.landed_at for page in pages[run.run_id]]
        yield run.run_id, stop_reason, len(records), (
            None if stop_reason in ("cap", "short") else stop_page
        ), len(landed_times), max(landed_times)


def export_requested_runs(tables):
    for run, pagination in paginate_runs(tables):
        out_format = "jsonl" if run.out_format is None else run.out_format
        row_prefix, records = (run.run_id, out_format, output_name(run)), [
            element for _, _, element in pagination.kept
        ]
        if out_format not in ("jsonl", "csv"):
            yield *row_prefix, "bad_format", None, None
        elif pagination.ending in ("missing", "failed"):
            yield *row_prefix, pagination.ending, None, None
        elif out_format == "csv" and not all(
            isinstance(element, dict) for element in records
        ):
            yield *row_prefix, "not_tabular", None, None
        else:
            yield *row_prefix, "exported", len(records), (
                len(infer_header(records)) if out_format == "csv" else None
            )


def export_replace_previous(tables):
    record_counts = {row[0]: row[4] for row in export_requested_runs(tables)}
    runs_by_destination = defaultdict(list)
    for run in sorted(tables.export_runs, key=lambda run: (run.started_at, run.run_id)):
        if run.run_id in record_counts:
            runs_by_destination[run.account_id, output_name(run)].append(run.run_id)
    for destination, run_ids in runs_by_destination.items():
        succeeded = [run_id for run_id in run_ids if record_counts[run_id] is not None]
        last_success = succeeded[-1] if succeeded else None
        yield *destination, len(run_ids), len(
            succeeded
        ), last_success, record_counts.get(last_success), last_success != run_ids[-1]


def export_resume_after_stop(tables):
    pages = group_by(tables.api_pages, "run_id")
    retries = group_by(tables.page_retries, "run_id")
    for run in tables.export_runs:
        if run.run_id not in retries:
            continue
        attempts = sorted(
            Attempt(
                getattr(row, "attempt", 0),
                row.page_no,
                row.take,
                row.status,
                row.is_json,
                row.body,
            )
            for row in pages[run.run_id] + retries[run.run_id]
        )
        best_attempts = [
            min(page_attempts, key=fails)
            for page_attempts in group_by(attempts, "page_no").values()
        ]
        pagination = paginate(best_attempts, run.max_records)
        for line_no, (page, _, item) in enumerate(
            pagination.kept if pagination.ending in ("cap", "short") else []
        ):
            yield run.run_id, line_no, page.page_no, page.attempt, record_id(
                item
            ), text(item, "note"), EquivalentJson(item)


def page_gap_audit(tables):
    for run_id, pages in group_by(tables.api_pages, "run_id").items():
        failed = {page.page_no for page in pages if fails(page)}
        succeeded = sorted(page.page_no for page in pages if not fails(page))
        for lower, upper in zip(
            [-1, *succeeded], [*succeeded, max(page.page_no for page in pages) + 1]
        ):
            if upper > lower + 1:
                failed_count = sum(lower < page_no < upper for page_no in failed)
                yield run_id, lower + 1, upper - 1, upper - lower - 1 - failed_count, failed_count


def silent_truncation_audit(tables):
    for run_id, pages in group_by(tables.api_pages, "run_id").items():
        stop_reason, stop_page, _ = paginate(pages)
        if stop_reason == "short":
            last_page = next(page for page in pages if page.page_no == stop_page)
            shape, items = unwrap_envelope(last_page.body)
            missed_count = sum(
                len(elements(page))
                for page in pages
                if page.page_no > stop_page and not fails(page)
            )
            if shape == "none" or missed_count:
                reason = "unknown_shape" if shape == "none" else "later_records"
                yield run_id, stop_page, last_page.take, len(
                    items
                ), missed_count, reason


def stuck_paging_audit(tables):
    for run_id, pages in group_by(tables.api_pages, "run_id").items():
        ids_per_page = sorted(
            (page.page_no, [*map(record_id, elements(page))])
            for page in pages
            if not fails(page)
        )
        for (_, ids), group in groupby(
            enumerate(ids_per_page), lambda item: (item[1][0] - item[0], item[1][1])
        ):
            page_numbers = [page_no for _, (page_no, _) in group]
            if any(ids) and len(page_numbers) > 1:
                yield run_id, page_numbers[0], page_numbers[-1], len(ids) * (
                    len(page_numbers) - 1
                )


def endpoint_health_daily(tables):
    pages_by_entity_date = defaultdict(list)
    for page in tables.api_pages:
        pages_by_entity_date[page.entity, page.fetched_at.date()].append(page)
    for key, pages in pages_by_entity_date.items():
        causes = [
            {None: "lost", 401: "denied", 403: "denied", 429: "throttled"}.get(
                page.status
            )
            or ("other" if page.status >= 400 else "not_json")
            for page in filter(fails, pages)
        ]
        latencies = [page.elapsed_ms for page in pages if page.elapsed_ms is not None]
        yield (
            *key,
            len(pages),
            *map(causes.count, ("lost", "denied", "throttled", "other", "not_json")),
            sum(len(elements(page)) for page in pages if not fails(page)),
            sum(len((page.body or "").encode()) for page in pages),
            fmean(latencies) if latencies else None,
        )


def outage_episodes(tables):
    failures = sorted(
        (p for p in tables.api_pages if p.status is None or p.status >= 500),
        key=lambda p: p.fetched_at,
    )
    for entity, pages in group_by(failures, "entity").items():
        outages = []
        for page in pages:
            if not outages or page.fetched_at - outages[-1][-1].fetched_at > timedelta(
                minutes=10
            ):
                outages.append([])
            outages[-1].append(page)
        for outage in outages:
            counts = (
                len(outage),
                len(group_by(outage, "run_id")),
                len(group_by(outage, "account_id")),
            )
            yield entity, outage[0].fetched_at, outage[-1].fetched_at, *counts


def peak_request_rate(tables):
    for account_id, pages in group_by(tables.api_pages, "account_id").items():
        starts = sorted(page.fetched_at for page in pages)
        windows = {
            s: [
                p.status for p in pages if s <= p.fetched_at < s + timedelta(seconds=60)
            ]
            for s in starts
        }
        peak_start = max(starts, key=lambda s: len(windows[s]))
        yield account_id, len(windows[peak_start]), peak_start, windows[
            peak_start
        ].count(429)


def stream_failure_windows(tables):
    windows = defaultdict(list)
    for page in tables.api_pages:
        latest_start = page.fetched_at.replace(
            minute=page.fetched_at.minute // 15 * 15, second=0, microsecond=0
        )
        for offset in range(4):
            windows[page.entity, latest_start - timedelta(minutes=15 * offset)].append(
                page
            )
    for window, pages in windows.items():
        failed_count = sum(map(fails, pages))
        late_count = sum(
            page.landed_at - page.fetched_at > timedelta(minutes=10) for page in pages
        )
        yield *window, len(pages), failed_count, failed_count / len(pages), late_count


def run_ledger(tables):
    validation_statuses = {row[0]: row[1] for row in validate_export_requests(tables)}
    grouped_tables = [
        group_by(rows, "run_id")
        for rows in (tables.api_pages, tables.landed_records, tables.export_files)
    ]
    for run_id in set(validation_statuses).union(*grouped_tables):
        status = validation_statuses.get(run_id)
        counts = [len(rows_by_run[run_id]) for rows_by_run in grouped_tables]
        if any(counts):
            finding = {None: "unrequested", "ok": None, "nothing_to_fetch": None}.get(
                status, "invalid"
            )
        else:
            finding = "lost" if status == "ok" else None
        yield run_id, status, *counts, finding


def retry_outcomes(tables):
    retries = group_by(tables.page_retries, "run_id", "page_no")
    for status, pages in group_by(filter(fails, tables.api_pages), "status").items():
        kind = (
            "connection" if status is None else "http" if status >= 400 else "not_json"
        )
        retried = [
            attempts
            for page in pages
            if (attempts := retries[page.run_id, page.page_no])
        ]
        recovered = [
            min(succeeded)
            for attempts in retried
            if (succeeded := [r.attempt for r in attempts if not fails(r)])
        ]
        yield kind, status, len(pages), len(retried), len(recovered), recovered.count(
            1
        ), max(recovered, default=None)


def get_pages_with_latency(tables):
    return [
        page
        for page in tables.api_pages
        if not fails(page) and page.elapsed_ms is not None
    ]


def learn_page_latency(tables):
    for entity, pages in group_by(get_pages_with_latency(tables), "entity").items():
        (t0, s0), (t1, s1) = min((p.take, p.skip) for p in pages), max(
            (p.take, p.skip) for p in pages
        )
        if len(pages) < 10 or all(
            (p.take - t0) * (s1 - s0) == (p.skip - s0) * (t1 - t0) for p in pages
        ):
            yield entity, len(pages), None, None, None, None
        else:
            features = np.array([(1, page.take, page.skip) for page in pages], float)
            latencies = np.array([page.elapsed_ms for page in pages], float)
            scale = np.abs(features).max(axis=0)
            coefs = np.linalg.lstsq(features / scale, latencies)[0] / scale
            yield entity, len(pages), *map(float, coefs), float(
                np.sqrt(np.mean((latencies - features @ coefs) ** 2))
            )
