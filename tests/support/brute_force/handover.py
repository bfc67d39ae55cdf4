"""Brute-force reference implementations of the jobs that deliver data to its destination."""

import re
from collections import Counter, defaultdict

from tests.support.brute_force.api import output_name
from tests.support.brute_force.terms import (
    group_by_record_key,
    get_latest_records,
    group_by,
    infer_header,
    lower_ascii,
    null_lowest,
    number,
    real_date,
    paginate_runs,
    get_record_observations,
    text,
    updated_at,
)

CONVERTERS = {
    "boolean": {"true": True, "false": False}.get,
    "bigint": lambda s: (
        int(s)
        if re.fullmatch("-?(0|[1-9][0-9]*)", s) and -(2**63) <= int(s) < 2**63
        else None
    ),
    "double": lambda s: number(s) if abs(number(s) or 0) < 2**53 else None,
    "date": real_date,
    "timestamp_ntz": lambda s: updated_at({"lastUpdate": s}),
}


def get_latest_successful_runs(tables):
    """Map each output path to its latest successful run and that run's records."""
    latest_by_path = {}
    for run, pagination in sorted(
        paginate_runs(tables), key=lambda pair: (pair[0].started_at, pair[0].run_id)
    ):
        records = [element for _, _, element in pagination.kept]
        is_valid_csv = run.out_format == "csv" and all(
            isinstance(element, dict) for element in records
        )
        if pagination.ending in ("cap", "short") and (
            is_valid_csv or run.out_format in (None, "jsonl")
        ):
            latest_by_path[f"{run.account_id}/{output_name(run)}"] = run, records
    return latest_by_path


def deliver_export_files(tables):
    """Yield each export's delivery status, omitting sizes and digests because they depend on JSON whitespace."""

    def is_invalid_path(path):
        return any(
            part in ("", ".", "..") or "\0" in part or len(part.encode()) > 255
            for part in path.split("/")
        )

    files = get_latest_successful_runs(tables)
    for path, (run, records) in files.items():
        if is_invalid_path(path):
            yield path, run.account_id, run.run_id, "bad_path", None
        elif any(
            other.startswith(f"{path}/") and not is_invalid_path(other)
            for other in files
        ):
            yield path, run.account_id, run.run_id, "is_folder", None
        else:
            yield path, run.account_id, run.run_id, "delivered", len(records)


def load_warehouse_tables(tables):
    def sanitize_name(key):
        base = re.sub("[^a-z0-9]+", "_", lower_ascii(key)).strip("_")
        return base if base[:1].isalpha() else "c_" + base

    for entity, rows in group_by(get_latest_records(tables).values(), "entity").items():
        name_counts = Counter(["account_id", "record_id"])
        for key in sorted(
            infer_header(row.value for row in rows),
            key=lambda key: (key != sanitize_name(key), key),
        ):
            name_counts[base := sanitize_name(key)] += 1
            values = [
                value for row in rows if (value := text(row.value, key)) is not None
            ]
            cast_counts = {
                name: sum(cast(value) is not None for value in values)
                for name, cast in CONVERTERS.items()
            }
            best_type = max(cast_counts, key=cast_counts.get)
            meets_threshold = cast_counts[best_type] and 10 * cast_counts[
                best_type
            ] >= 9 * len(values)
            column_type, valid_count = (
                (best_type, cast_counts[best_type])
                if meets_threshold
                else ("string", len(values))
            )
            name = base if name_counts[base] == 1 else f"{base}__{name_counts[base]}"
            yield entity, key, name, column_type, len(rows), valid_count, len(
                values
            ) - valid_count


def rekey_for_destination(tables):
    first_seen = {
        key: rows[0].fetched_at
        for key, rows in group_by_record_key(get_record_observations(tables)).items()
    }
    entity_counts, surrogate_keys = Counter(), {}
    for key in sorted(first_seen, key=lambda key: (first_seen[key], key)):
        entity_counts[key[1]] += 1
        surrogate_keys[key] = entity_counts[key[1]]
    for key, row in get_latest_records(tables).items():
        references = (
            ("contactId", "contacts"),
            ("jobId", "jobs"),
            ("parentId", row.entity),
        )
        foreign_keys = [
            (row.account_id, entity, text(row.value, field))
            for field, entity in references
        ]
        dangling_count = sum(
            bool(fk[2]) and fk not in surrogate_keys for fk in foreign_keys
        )
        yield *key, surrogate_keys[key], *map(
            surrogate_keys.get, foreign_keys
        ), dangling_count


def merge_contact_groups(tables):
    """Yield each contact group's members, most recently updated first, and their merged record."""
    contacts = {
        (row.account_id, row.record_id): row
        for row in get_latest_records(tables, "contacts").values()
    }
    labels_by_edge = defaultdict(set)
    groups = {key: frozenset([key]) for key in contacts}
    for pair in tables.contact_pairs:
        labels_by_edge[
            frozenset((pair.account_id, id_) for id_ in (pair.left_id, pair.right_id))
        ].add(pair.same_person)
    for edge, labels in labels_by_edge.items():
        if labels - {None} == {True} and edge <= contacts.keys():
            merged_group = frozenset().union(*(groups[key] for key in edge))
            groups.update(dict.fromkeys(merged_group, merged_group))
    for keys in set(groups.values()):
        ranked = sorted(
            map(contacts.get, sorted(keys)),
            key=lambda row: null_lowest(row.updated_at),
            reverse=True,
        )
        records = [row.value for row in ranked]
        yield ranked, {
            key: next((r[key] for r in records if text(r, key)), None)
            for key in infer_header(records)
        }


def merge_confirmed_contacts(tables):
    non_contacts = (
        row for row in get_latest_records(tables).values() if row.entity != "contacts"
    )
    reference_counts = Counter(
        (row.account_id, text(row.value, "contactId")) for row in non_contacts
    )
    for (survivor, *duplicates), record in merge_contact_groups(tables):
        field_values = (
            text(record, key) for key in ("name", "email", "phone", "address")
        )
        remapped_count = sum(
            reference_counts[row.account_id, row.record_id] for row in duplicates
        )
        yield survivor.account_id, survivor.record_id, len(
            duplicates
        ) + 1, *field_values, remapped_count


def unnest_into_tables(tables):
    def flatten(value, path=""):
        """Flatten nested objects into (path, value) pairs, treating scalars and arrays as leaves."""
        if not isinstance(value, dict):
            return [(path, value)]
        escaped_keys = {
            key: key.replace("~", "~0").replace("/", "~1").replace("*", "~2")
            for key in value
        }
        return [
            leaf
            for key in value
            for leaf in flatten(value[key], f"{path}/{escaped_keys[key]}")
        ]

    def unnest(value, table_path, row_path, parent_path):
        leaves = dict(flatten(value))
        cells = [
            (path, text(leaves, path))
            for path in leaves
            if not isinstance(leaves[path], list | None)
        ]
        yield from (
            (table_path, row_path, parent_path, *cell) for cell in cells or [("", None)]
        )
        for path, items in leaves.items():
            for index, item in enumerate(items if isinstance(items, list) else []):
                yield from unnest(
                    item, f"{table_path}{path}/*", f"{row_path}{path}/{index}", row_path
                )

    return [
        (*key, *cell)
        for key, row in get_latest_records(tables).items()
        for cell in unnest(row.value, "", "", None)
    ]
