"""Brute-force reference implementations of the jobs that process landed records."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import median

from tests.support.brute_force.terms import (
    INVALID_JSON,
    group_by_record_key,
    find_changed_keys,
    get_latest_records,
    group_by,
    infer_header,
    landed,
    lower_ascii,
    null_lowest,
    number,
    parse_json,
    real_date,
    record_id,
    get_record_observations,
    get_snapshots,
    text,
    updated_at,
)

JSON_TYPES = (type(None), str, int, float, bool, list, dict)
BUNDLED_ENTITIES = ("jobs", "activities", "estimates", "contracts", "invoices", "tasks")


def group_values_by(tables, *names):
    return {
        key: [row.value for row in rows]
        for key, rows in group_by(landed(tables), *names).items()
    }


def ordered_key_union(tables):
    for run_id, rows in group_by(landed(tables), "run_id").items():
        for ordinal, key in enumerate(infer_header(row.value for row in rows)):
            first_row = next(row for row in rows if key in row.value)
            yield run_id, key, ordinal, first_row.page_no, first_row.pos


def stream_header_keys(tables):
    for entity, rows in group_by(
        sorted(landed(tables), key=lambda row: row.fetched_at), "entity"
    ).items():
        for ordinal, key in enumerate(infer_header(row.value for row in rows)):
            matches = [row for row in rows if key in row.value]
            yield entity, key, ordinal, matches[0].fetched_at, matches[
                0
            ].run_id, matches[-1].fetched_at


def align_records(tables):
    keys = (
        "id",
        "name",
        "email",
        "phone",
        "active",
        "address",
        "tags",
        "note",
        "ID",
        "geo.lat",
    )
    for row in landed(tables):
        if row.entity == "contacts":
            values = [text(row.value, key) for key in keys]
            yield row.run_id, row.page_no, row.pos, *values, len(
                row.value.keys() - keys
            )


def records_to_jsonl(tables):
    sorted_rows = sorted(
        tables.landed_records, key=lambda row: (row.run_id, row.page_no, row.pos)
    )
    for entity, rows in group_by(sorted_rows, "entity").items():
        for line_no, value in enumerate(
            value
            for row in rows
            if (value := parse_json(row.record)) is not INVALID_JSON
        ):
            key_summary = (
                (next(iter(value), None), len(value))
                if isinstance(value, dict)
                else (None, None)
            )
            yield entity, line_no, record_id(value), text(value, "note"), *key_summary


def records_to_csv(tables):
    for entity, records in group_values_by(tables, "entity").items():
        for col_no, key in enumerate(infer_header(records)):
            cell_lengths = {
                row_no: len(cell)
                for row_no, record in enumerate(records)
                if (cell := text(record, key))
            }
            row_range = min(cell_lengths, default=None), max(cell_lengths, default=None)
            yield entity, col_no, key, len(records), len(cell_lengths), sum(
                cell_lengths.values()
            ), *row_range


def field_profile(tables):
    for entity, records in group_values_by(tables, "entity").items():
        for key in infer_header(records):
            values = [record[key] for record in records if key in record]
            type_counts = Counter(map(type, values))
            max_length = max(
                (len(value) for value in values if isinstance(value, str)), default=None
            )
            yield entity, key, len(records) - len(values), *(
                type_counts[t] for t in JSON_TYPES
            ), max_length


def infer_column_types(tables):
    def infer_type(values):
        value_types = set(map(type, values))
        if value_types == {int} and all(-(2**63) <= value < 2**63 for value in values):
            return "bigint"
        if value_types == {int} and all(abs(value) < 10**38 for value in values):
            return "decimal"
        type_rules = [
            (set(), "void"),
            ({bool}, "boolean"),
            ({list}, "array"),
            ({dict}, "object"),
            ({float}, "double"),
            ({int, float}, "double"),
        ]
        return next(
            (name for rule_types, name in type_rules if value_types == rule_types),
            "string",
        )

    for collection, records in group_values_by(tables, "account_id", "entity").items():
        for key in infer_header(records):
            values = [record[key] for record in records if record.get(key) is not None]
            yield *collection, key, infer_type(values), len(values) < len(records)


def schema_drift(tables):
    for collection, snapshots in get_snapshots(tables).items():
        counts = [
            (run.run_id, Counter(key for row in rows.values() for key in row.value))
            for run, rows in snapshots
        ]
        for (old_run, old), (new_run, new) in pairwise(counts):
            for key in old.keys() ^ new.keys():
                yield *collection, new_run, key, old_run, (
                    "added" if key in new else "removed"
                ), old[key] + new[key]


def safe_column_names(tables):
    for entity, records in group_values_by(tables, "entity").items():
        name_counts = Counter()
        for key in infer_header(records):
            base = re.sub("[^a-z0-9]+", "_", lower_ascii(key)).strip("_")
            base = base if base[:1].isalpha() else "c_" + base
            name_counts[base] += 1
            yield entity, key, base, (
                base if name_counts[base] == 1 else f"{base}__{name_counts[base]}"
            )


def nested_path_inventory(tables):
    type_names = dict(
        zip(
            JSON_TYPES,
            ("null", "string", "number", "number", "boolean", "array", "object"),
        )
    )

    def visit(value, path):
        if path:
            yield path, type_names[type(value)]
        if isinstance(value, dict):
            for key, child in value.items():
                yield from visit(
                    child, path + "/" + key.replace("~", "~0").replace("/", "~1")
                )
        elif isinstance(value, list):
            for child in value:
                yield from visit(child, path + "/*")

    value_counts, record_counts = Counter(), Counter()
    for row in landed(tables):
        paths = [(row.entity, *path) for path in visit(row.value, "")]
        value_counts.update(paths)
        record_counts.update(set(paths))
    return [(*path, value_counts[path], record_counts[path]) for path in value_counts]


def offset_drift_repeats(tables):
    for key, rows in group_by(
        get_record_observations(tables), "run_id", "account_id", "entity", "record_id"
    ).items():
        if len(rows) > 1:
            pages = [row.page_no for row in rows]
            yield *key, len(rows), min(pages), max(pages), any(
                find_changed_keys(rows[0].value, row.value) for row in rows
            )


def offset_drift_skips(tables):
    for collection, snapshots in get_snapshots(tables).items():
        for rec_id in {rec_id for _, rows in snapshots for rec_id in rows}:
            present_indices = [
                i for i, (_, rows) in enumerate(snapshots) if rec_id in rows
            ]
            for before, after in pairwise(present_indices):
                for run, _ in snapshots[before + 1 : after]:
                    yield *collection, run.run_id, rec_id, snapshots[before][
                        0
                    ].run_id, snapshots[after][0].run_id


def snapshot_volume_check(tables):
    for collection, snapshots in get_snapshots(tables).items():
        for i, (run, rows) in enumerate(snapshots):
            baseline = (
                float(
                    median(
                        len(prior_rows)
                        for _, prior_rows in snapshots[max(i - 3, 0) : i]
                    )
                )
                if i
                else None
            )
            yield *collection, run.run_id, len(rows), baseline, i > 0 and len(
                rows
            ) < baseline / 2


def update_filter_audit(tables):
    rows_by_run = group_by(landed(tables), "run_id")
    for run in tables.export_runs:
        since = real_date(text(parse_json(run.filter_json), "lastUpdate"))
        if since and run.run_id in rows_by_run:
            timestamps = [
                row.updated_at for row in rows_by_run[run.run_id] if row.updated_at
            ]
            stale_count = sum(ts.date() < since for ts in timestamps)
            null_count = len(rows_by_run[run.run_id]) - len(timestamps)
            yield run.run_id, since, len(
                timestamps
            ) - stale_count, stale_count, null_count, min(timestamps, default=None)


def current_records(tables):
    observations = group_by_record_key(get_record_observations(tables))
    return [
        (*key, row.run_id, row.updated_at, row.record, len(observations[key]))
        for key, row in get_latest_records(tables).items()
    ]


def stream_upsert_records(tables):
    return [
        (*key, row.updated_at, row.fetched_at, row.record)
        for key, row in get_latest_records(tables).items()
    ]


def upsert_into_target(tables):
    source = get_latest_records(tables)
    target = {row[:3]: row.record for row in tables.target_records}
    for key in source.keys() | target.keys():
        if key not in source or key not in target:
            action = "inserted" if key in source else "target_only"
        elif not find_changed_keys(source[key].value, parse_json(target[key])):
            action = "unchanged"
        else:
            is_target_newer = null_lowest(
                updated_at(parse_json(target[key]))
            ) > null_lowest(source[key].updated_at)
            action = "kept_newer" if is_target_newer else "updated"
        record = (
            source[key].record if action in ("inserted", "updated") else target[key]
        )
        yield *key, action, updated_at(parse_json(record)), record


def target_reconciliation(tables):
    source = get_latest_records(tables)
    target = {row[:3]: row.record for row in tables.target_records}
    status_counts = defaultdict(Counter)
    field_mismatches = defaultdict(Counter)
    for key in source.keys() | target.keys():
        if key in source and key in target:
            changed_keys = find_changed_keys(source[key].value, parse_json(target[key]))
            field_mismatches[key[:2]].update(changed_keys)
            status_counts[key[:2]]["differing" if changed_keys else "matching"] += 1
        else:
            status_counts[key[:2]]["source" if key in source else "target"] += 1
    for collection, counts in status_counts.items():
        top_mismatch = max(
            sorted(field_mismatches[collection]),
            key=field_mismatches[collection].get,
            default=None,
        )
        yield *collection, counts["matching"], counts["differing"], counts[
            "source"
        ], counts["target"], top_mismatch


def propagate_deletions(tables):
    snapshots = get_snapshots(tables)
    observations = group_by_record_key(get_record_observations(tables))
    for row in tables.target_records:
        if row[:2] in snapshots:
            run, snapshot_rows = snapshots[row[:2]][-1]
            last_seen = max(
                (observation.fetched_at for observation in observations[row[:3]]),
                default=None,
            )
            if row.record_id not in snapshot_rows and (
                last_seen is None or last_seen < run.started_at
            ):
                yield *row[:3], run.run_id, run.started_at, last_seen


def apply_incremental_runs(tables):
    filters = {
        run: parse_json(run.filter_json)
        for run in tables.export_runs
        if run.max_records is None
    }
    delta_starts = {
        run.run_id: run.started_at
        for run, f in filters.items()
        if isinstance(f, dict) and list(f) == ["lastUpdate"]
    }
    changes = group_by(
        (row for row in landed(tables) if row.record_id and row.run_id in delta_starts),
        "account_id",
        "entity",
    )
    for collection, snapshots in get_snapshots(tables).items():
        run, snapshot_rows = snapshots[-1]
        sorted_changes = sorted(
            changes[collection], key=lambda row: delta_starts[row.run_id]
        )
        upserts = {
            row.record_id: row
            for row in sorted_changes
            if delta_starts[row.run_id] > run.started_at
        }
        for rec_id, row in (snapshot_rows | upserts).items():
            origin = (
                "snapshot"
                if rec_id not in upserts
                else "replaced" if rec_id in snapshot_rows else "added"
            )
            yield *collection, rec_id, row.run_id, origin, row.record


def next_update_filters(tables):
    for collection, rows in group_by(landed(tables), "account_id", "entity").items():
        dated_rows = [row for row in rows if row.updated_at]
        valid_timestamps = [
            row.updated_at for row in dated_rows if row.updated_at <= row.fetched_at
        ]
        watermark = max(valid_timestamps, default=None)
        yield *collection, watermark, watermark and f'{{"lastUpdate":"{watermark.date()}"}}', len(
            dated_rows
        ) - len(
            valid_timestamps
        )


def snapshot_diff(tables):
    for collection, snapshots in get_snapshots(tables).items():
        for (old_run, old), (new_run, new) in pairwise(snapshots[-2:]):
            for rec_id in old.keys() | new.keys():
                row_prefix = *collection, rec_id, old_run.run_id, new_run.run_id
                if rec_id not in old or rec_id not in new:
                    yield *row_prefix, "added" if rec_id in new else "removed", None
                elif changed_keys := find_changed_keys(
                    old[rec_id].value, new[rec_id].value
                ):
                    yield *row_prefix, "changed", len(changed_keys)


def record_history(tables):
    for key, rows in group_by_record_key(get_record_observations(tables)).items():
        version_starts = [
            i
            for i, row in enumerate(rows)
            if i == 0 or find_changed_keys(rows[i - 1].value, row.value)
        ]
        for version_no, (start, end) in enumerate(
            pairwise([*version_starts, len(rows)]), start=1
        ):
            valid_to = rows[end].fetched_at if end < len(rows) else None
            yield *key, version_no, rows[start].fetched_at, valid_to, end - start, rows[
                start
            ].record


def field_change_log(tables):
    for key, rows in group_by_record_key(get_record_observations(tables)).items():
        for old, new in pairwise(rows):
            for field in find_changed_keys(old.value, new.value):
                values = text(old.value, field), text(new.value, field)
                yield new.run_id, new.page_no, new.pos, field, *key, new.fetched_at, *values


def invoice_lines_table(tables):
    for row in get_latest_records(tables, "invoices").values():
        lines = row.value.get("lines")
        for line_no, line in enumerate(lines if isinstance(lines, list) else []):
            if isinstance(line, dict):
                amounts = number(text(line, "qty")), number(text(line, "price"))
                yield row.account_id, row.record_id, line_no, text(
                    line, "sku"
                ), *amounts


def orphan_references(tables):
    latest_records = get_latest_records(tables)
    for key, row in latest_records.items():
        for field, entity in (
            ("contactId", "contacts"),
            ("jobId", "jobs"),
            ("parentId", row.entity),
        ):
            foreign_key = text(row.value, field)
            if (
                foreign_key
                and (row.account_id, entity, foreign_key) not in latest_records
            ):
                yield *key, field, foreign_key


def build_contact_bundles(tables):
    latest_records = get_latest_records(tables)
    bundles = {
        key: [row] for key, row in latest_records.items() if row.entity == "contacts"
    }
    for row in latest_records.values():
        referencing_row = (
            latest_records.get((row.account_id, "jobs", text(row.value, "jobId")))
            if row.entity == "tasks"
            else row
        )
        if referencing_row and row.entity in BUNDLED_ENTITIES:
            bundles.get(
                (row.account_id, "contacts", text(referencing_row.value, "contactId")),
                [],
            ).append(row)
    return {
        (account_id, contact_id): rows
        for (account_id, _, contact_id), rows in bundles.items()
    }


def contact_bundles(tables):
    for contact, rows in build_contact_bundles(tables).items():
        counts = Counter(row.entity for row in rows)
        yield *contact, *(counts[entity] for entity in BUNDLED_ENTITIES), max(
            (row.updated_at for row in rows), key=null_lowest
        )


def duplicate_contact_clusters(tables):
    for account_id, rows in group_by(
        get_latest_records(tables, "contacts").values(), "account_id"
    ).items():
        clusters = []
        for row in rows:
            email = lower_ascii((text(row.value, "email") or "").strip(" "))
            phone = re.sub("[^0-9]", "", text(row.value, "phone") or "")
            ids = {row.record_id}
            match_keys = {
                email if "@" in email else None,
                phone if len(phone) > 6 else None,
            } - {None}
            overlapping = [cluster for cluster in clusters if cluster[1] & match_keys]
            for cluster in overlapping:
                clusters.remove(cluster)
                ids, match_keys = ids | cluster[0], match_keys | cluster[1]
            clusters.append((ids, match_keys))
        yield from (
            (account_id, contact_id, min(ids), len(ids))
            for ids, _ in clusters
            for contact_id in ids
        )


def task_load_order(tables):
    for account_id, rows in group_by(
        get_latest_records(tables, "tasks").values(), "account_id"
    ).items():
        parents = {row.record_id: text(row.value, "parentId") for row in rows}
        for task in parents:
            chain = [task]
            while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
                chain.append(parents[chain[-1]])
            if parents[chain[-1]] in chain:
                yield account_id, task, "cyclic", None, None
            else:
                yield account_id, task, (
                    "orphaned" if parents[chain[-1]] else "rooted"
                ), chain[-1], len(chain) - 1


def review_sample(tables):
    for collection, rows in group_by(
        get_latest_records(tables).values(), "account_id", "entity"
    ).items():
        rows.sort(
            key=lambda row: hashlib.sha256(
                f"{row.entity}/{row.record_id}".encode()
            ).hexdigest()
        )
        yield from (
            (*collection, rank, row.record_id, row.record, len(rows))
            for rank, row in enumerate(rows[:20], start=1)
        )
