"""Reference implementations of the jobs that process previously exported files."""

import ast
import warnings
from itertools import groupby

from tests.support.brute_force import terms
from tests.support.brute_force.terms import (
    INVALID_JSON,
    to_compact_json,
    infer_header,
    parse_json,
    record_id,
    text,
    updated_at,
)


def parse_json_lines(content):
    lines = enumerate(content.removeprefix("\ufeff").split("\n"))
    return [
        (line_no, parse_json(line)) for line_no, line in lines if line.strip(" \t\r")
    ]


def parse_csv_rows(content):
    """Parse CSV content character by character. A row with an unterminated quote is returned as None."""
    content = content.removeprefix("\ufeff")
    rows, cells, state, pos = [], [""], "row start", 0
    while pos < len(content):
        lookahead = content[pos : pos + 2]
        token = (
            lookahead
            if lookahead == ('""' if state == "quoted" else "\r\n")
            else content[pos]
        )
        pos += len(token)
        if state == "quoted":
            state = "plain" if token == '"' else "quoted"
            cells[-1] += "" if token == '"' else token[0]
        elif token in ("\n", "\r\n"):
            rows.append(cells)
            cells, state = [""], "row start"
        elif token == ",":
            cells.append("")
            state = "cell start"
        elif token == '"' and state != "plain":
            state = "quoted"
        else:
            cells[-1] += token
            state = "plain"
    return (
        rows if state == "row start" else [*rows, None if state == "quoted" else cells]
    )


def iter_valid_cells(content):
    header, *rows = parse_csv_rows(content) or [None]
    for row_no, row in enumerate(rows):
        if row is not None and len(row) == len(header):
            yield from (
                (row_no, col_no, name, row[col_no])
                for col_no, name in enumerate(header)
            )


def format_csv_line(cells):
    def escape(cell):
        needs_quotes = set(cell) & set(',"\r\n') or cells == [""]
        return '"' + cell.replace('"', '""') + '"' if needs_quotes else cell

    return ",".join(map(escape, cells))


def literal_to_json(cell):
    def serialize(node):
        if isinstance(node, ast.List):
            return "[" + ",".join(map(serialize, node.elts)) + "]"
        if isinstance(node, ast.Dict):
            return (
                "{"
                + ",".join(
                    f"{serialize(key)}:{serialize(value)}"
                    for key, value in zip(node.keys, node.values)
                )
                + "}"
            )
        if isinstance(node, ast.Constant) and (
            node.value is None or isinstance(node.value, (str, bool))
        ):
            return to_compact_json(node.value)
        return "?" if isinstance(node, ast.Name) else ast.get_source_segment(cell, node)

    try:
        with warnings.catch_warnings(action="ignore"):
            serialized = serialize(ast.parse(cell, mode="eval").body)
    except (SyntaxError, ValueError):
        return None
    return None if parse_json(serialized) is INVALID_JSON else serialized


def files(tables, out_format):
    return [file for file in tables.export_files if file.out_format == out_format]


def read_jsonl_exports(tables):
    for file in files(tables, "jsonl"):
        for line_no, value in parse_json_lines(file.content):
            kind = (
                "record"
                if isinstance(value, dict)
                else "broken" if value is INVALID_JSON else "other"
            )
            yield file.run_id, line_no, kind, record_id(value), updated_at(value), text(
                value, "note"
            )


def read_csv_exports(tables):
    return [
        (file.run_id, *cell)
        for file in files(tables, "csv")
        for cell in iter_valid_cells(file.content)
    ]


def convert_jsonl_to_csv(tables):
    for file in files(tables, "jsonl"):
        records = [
            value
            for _, value in parse_json_lines(file.content)
            if isinstance(value, dict)
        ]
        header = infer_header(records)
        rows = [
            header,
            *([text(record, key) or "" for key in header] for record in records),
        ]
        yield from (
            (file.run_id, row_no, format_csv_line(row))
            for row_no, row in enumerate(rows)
            if header
        )


def convert_csv_to_jsonl(tables):
    def cell_to_json(cell):
        return (
            "null"
            if not cell
            else cell[0] in "[{" and literal_to_json(cell) or to_compact_json(cell)
        )

    for file in files(tables, "csv"):
        for line_no, (_, row) in enumerate(
            groupby(iter_valid_cells(file.content), lambda cell: cell[0])
        ):
            yield file.run_id, line_no, "{" + ",".join(
                f"{to_compact_json(key)}:{cell_to_json(cell)}" for *_, key, cell in row
            ) + "}"


def restore_csv_nested_cells(tables):
    return [
        (*cell_key, literal_to_json(cell))
        for *cell_key, cell in read_csv_exports(tables)
        if cell.startswith(("[", "{"))
    ]


def export_file_audit(tables):
    for file in tables.export_files:
        if file.out_format == "csv":
            header, *rows = parse_csv_rows(file.content) or [None]
            valid_flags = [row is not None and len(row) == len(header) for row in rows]
        else:
            valid_flags = [
                isinstance(value, dict) for _, value in parse_json_lines(file.content)
            ]
        content = file.content.removeprefix("\ufeff")
        status = (
            "empty"
            if not content
            else (
                "torn"
                if content[-1] != "\n"
                else "ok" if all(valid_flags) else "damaged"
            )
        )
        yield file.run_id, len(file.content.encode()), valid_flags.count(
            True
        ), valid_flags.count(False), status


def stream_export_folder(tables):
    collections = {
        run.run_id: (run.account_id, run.entity) for run in tables.export_runs
    }
    complete_files = [
        f
        for f in files(tables, "jsonl")
        if f.run_id in collections and f.content[-1:] in ("", "\n")
    ]
    latest_files = {
        collections[f.run_id]: f
        for f in sorted(complete_files, key=lambda f: (f.written_at, f.run_id))
    }
    for collection, file in latest_files.items():
        for line_no, value in parse_json_lines(file.content):
            if isinstance(value, dict):
                yield *collection, line_no, file.run_id, record_id(value), text(
                    value, "note"
                )


def load_export_archive(tables):
    def parse_records(file):
        if file.out_format != "csv":
            return [
                value
                for _, value in parse_json_lines(file.content)
                if file.out_format == "jsonl"
            ]
        header, *rows = parse_csv_rows(file.content) or [None]
        complete_rows = rows if file.content.endswith("\n") else rows[:-1]
        return [
            dict(zip(header, (cell or None for cell in row)))
            for row in complete_rows
            if row and len(row) == len(header)
        ]

    collections = {
        run.run_id: (run.account_id, run.entity) for run in tables.export_runs
    }
    versions_by_key = {}
    for file in sorted(
        tables.export_files, key=lambda file: (file.written_at, file.run_id)
    ):
        for value in filter(
            record_id, parse_records(file) if file.run_id in collections else []
        ):
            versions_by_key.setdefault(
                (*collections[file.run_id], record_id(value)), []
            ).append((file, value))
    landed_records = terms.get_latest_records(tables)
    for key, versions in versions_by_key.items():
        file, value = max(
            reversed(versions),
            key=lambda version: terms.null_lowest(updated_at(version[1])),
        )
        yield *key, file.run_id, file.out_format, updated_at(value), text(
            value, "note"
        ), len(versions), key not in landed_records
