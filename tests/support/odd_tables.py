"""Generate small, seeded input tables covering the edge cases their constraints allow.

All data is synthetic, including the people, the credentials and the deliberately corrupted text.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support.tables import append_rows

START_TIME = datetime(2026, 3, 8, 1, 30)
CATALOG = [
    ("contacts", "GET", "/api/contacts", "query", '{"never": "sent"}'),
    ("jobs", "GET", "/api/jobs", "query", None),
    ("activities", "POST", "/api/activities", "query", None),
    ("contracts", "POST", "/api/contracts/list", "body", '{"filter": {}, "sort": ""}'),
    ("invoices", "POST", "/api/invoices/search", "body", "[1]"),
    (
        "mémos/2",
        "GET",
        "/api/memos",
        "body",
        '{"take": 10, "z": {"b": 1.50, "a": "é"}}',
    ),
    ("", "GET", "/api/jobs", "query", None),
    ("tasks", "GET", "/api/tasks", "Query", None),
]
ACCOUNTS = [
    (1, "https://one.example", "made-up-key-1", None),
    (2, "https://two.example//", "", "made-up-token-2"),
    (3, "https://three.example/", "made-up-key-3", "made-up-token-3"),
    (4, "https://four.example", "", None),
    (-5, "https://five.example", " ", ""),
    (2**40, "https://six.example", "made-up-key-6", None),
]
ENTITIES = [
    "contacts",
    "contacts",
    "jobs",
    "tasks",
    "tasks",
    "invoices",
    "activities",
    "mémos/2",
    "",
]
TEXTS = [
    "",
    " ",
    "plain",
    " padded ",
    "null",
    "NULL",
    "true",
    "7",
    "2,50",
    "[1]",
    '{"a": 1}',
    "[draft]",
    "None's",
    'say "hi" ',
    '"',
    "back\\slash\\",
    "\\u0022",
    "\\uD83D\\uDD27",
    "a\nb",
    "a\r\nb",
    "end\r",
    "\t\x01\x1f\x7f",
    "é",
    "e\u0301",
    "🔧 文",
    "\u2028\u0085",
    "\ufeffmark",
    "x" * 600,
]
KEYS = [
    "ID",
    "note ",
    "Note",
    "geo.lat",
    "geo_lat",
    "ref, old",
    'size"',
    "in/out~",
    "`tag`",
    "2nd",
    "città",
    "",
    "*",
    "a\nb",
]
NUMBERS = [
    0,
    -1,
    7,
    2**53 + 1,
    2**63 - 1,
    -(2**63),
    2**63,
    10**38,
    1.1,
    2.0,
    -0.5,
    1234567.25,
]
TIMESTAMPS = [
    "2026-01-01T00:00:00",
    "2026-01-01T00:30:00+01:00",
    "2025-12-31T23:30:00-05:30",
    "2026-02-01T10:00:00.5Z",
    "2026-03-08T02:30:00.123456",
    "2027-01-01T00:00:00",
    "2026-02-30T10:00:00",
    "2026-01-01T24:00:00",
    "2026-01-01",
    "2026-01-01T10:00:00.1234567",
    "2026-01-01T10:00:00\n",
    "2026-01-01 10:00:00",
    "2026-01-01T10:00:60",
    "",
    None,
    17,
]
INVALID_RECORDS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"{}"',
    "[]",
    '[{"id": 1}]',
    '{"id": 1',
    '{"id": 1} x',
    "{'id': 1}",
    '{"id": NaN}',
]
NON_LIST_BODIES = [
    None,
    "",
    "<html>🔧" + "é" * 600,
    "null",
    "42",
    "{}",
    '{"Data": [1]}',
    '{"data": "[1]"}',
    "[1] x",
    '[{"id": 1},',
]
FILTERS = [
    "",
    " ",
    "null",
    "false",
    "true",
    "0",
    "-0.0",
    "0e3",
    "1",
    '""',
    '"open"',
    " [ ] ",
    "[0]",
    "{}",
    "{a: 1}",
    "{} x",
    '{"skip": 1}',
    '{"t\\u0061ke": null}',
    '{"Take": 5, "ids": [3, null, 3, true, "true", [1], {"a": "🔧"}], "min": 2.50}',
    '{"filter": {"b": 1, "a": null}, "sort": null, "q": "caffè \\" & co"}',
    '{"a": 1, "a": false}',
    '{"lastUpdate": "2026-02-30"}',
    '{"lastUpdate": "2026-01-01", "q": 1}',
    '{"lastupdate": "2026-01-01"}',
]
LAST_UPDATE_FILTER = '{"lastUpdate": "2026-01-01"}'
CSV_FILES = [
    "",
    "\ufeff",
    "\n",
    'a\r\n\r\n""\r\nx',
    '"open',
    "a,b\r\n1,2\r",
    '\ufeff"a\nb",c\n1,2,3\n\n"x"y"z,5" \n"",\\\n',
    'a,a\r\n1,"two\r\n\r\n""lines"""\r\n"\n","\n"\r\n3,"torn\nand never closed\r\n4,5\r\n',
    "v\n[1.10]\n[1e3]\n[true]\n[1 2]\n{1: 2}\n[]x\n['\\x41\\101\\q']\n['\\xZ']\n"
    "[()]\n{'a': [{'b': [None]}]}\n['open]\n[01]\n",
]


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, data_dir: Path) -> None:
        runs = [self.run(run_id) for run_id in self.random.sample(range(-20, 400), 190)]
        known_runs = runs[:-8]
        pages = [page for run in runs[-60:] for page in self.pages(run)]
        landed_rows = [row for run in runs[:70] + runs[-3:] for row in self.landed(run)]
        tables = {
            "entity_catalog": CATALOG,
            "api_accounts": ACCOUNTS,
            "export_runs": known_runs,
            "api_exchanges": self.with_copies(self.exchanges()),
            "api_pages": self.with_copies(pages),
            "page_retries": self.with_copies(
                [retry for run in runs[-40:] for retry in self.retries(run)]
            ),
            "landed_records": self.with_copies(landed_rows),
            "export_files": self.files(runs[-45:]),
            "target_records": self.target(landed_rows),
            "contact_pairs": [
                (
                    n,
                    1,
                    str(self.small_id()),
                    str(self.small_id()),
                    self.pick([True, False, None]),
                )
                for n in range(60)
            ],
        }
        for name, rows in tables.items():
            rows = self.random.sample(rows, len(rows))
            append_rows(data_dir, name, rows[::2])
            append_rows(data_dir, name, rows[1::2])

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def with_copies(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def moment(self) -> datetime:
        step = self.pick(
            [timedelta(seconds=30), timedelta(minutes=10), timedelta(hours=9)]
        )
        return (
            START_TIME
            + step * self.random.randrange(8)
            + timedelta(microseconds=self.pick([0, 0, 0, 1]))
        )

    def small_id(self) -> int:
        return self.random.randrange(1, 30)

    def any_id(self):
        edge_case_ids = [None, "", "007", "🔧", 2**64, 1.5, [1], True]
        return (
            self.pick(edge_case_ids)
            if self.chance(0.12)
            else self.pick([int, int, str])(self.small_id())
        )

    def value(self, depth: int = 0):
        if depth < 3 and self.chance(0.3):
            items = [self.value(depth + 1) for _ in range(self.random.randrange(3))]
            return (
                items
                if self.chance(0.5)
                else dict(zip(self.random.sample(KEYS, 3), items))
            )
        return self.pick([*TEXTS, *NUMBERS, True, False, None, None])

    def record(self) -> dict:
        record_id = self.any_id()
        # Most occurrences of an ID share a seed, so unchanged records are common too.
        generator = EdgeCaseTableGenerator(f"{record_id}-{self.pick([0, 0, 0, 1, 2])}")
        line_item = {
            "sku": generator.value(),
            "qty": generator.pick([2, "2.50", "2,50", " 2", None, "1e2"]),
            "price": generator.pick(NUMBERS),
        }
        fields = {
            "lastUpdate": generator.pick(TIMESTAMPS),
            "note": generator.value(),
            "contactId": generator.any_id(),
            "jobId": generator.any_id(),
            "parentId": generator.any_id(),
            "email": generator.pick(
                [
                    "",
                    "none",
                    "É@x",
                    "é@x",
                    *(
                        f"{pad}{name}{generator.small_id()}@x"
                        for pad in ("", " ", "\t")
                        for name in "aA"
                    ),
                ]
            ),
            "phone": generator.pick(
                [
                    None,
                    "123456",
                    f"+1 555-01{generator.small_id():02}",
                    15550100 + generator.small_id(),
                    f"555{record_id}0000",
                ]
            ),
            "lines": generator.pick(
                [[line_item, None, line_item, "{}"], [], "[{}]", {"0": line_item}]
            ),
            "issuedOn": generator.pick(
                ["2026-01-31", "2026-02-30", "2026-1-1", " 2026-01-31", None]
            ),
            "total": generator.pick([1.5, 7, "8.25", "+1", "1.", "NaN", None]),
            "paid": generator.pick([True, False, "true", "True", 1]),
            **{key: generator.value() for key in generator.random.sample(KEYS, 2)},
        }
        entries = [
            ("id", record_id),
            *(entry for entry in fields.items() if generator.chance(0.7)),
        ]
        if self.chance(0.2):
            entries = self.random.sample([*entries, ("fax", None)], len(entries) + 1)
        return {} if self.chance(0.02) else dict(entries)

    def spell(self, value) -> str:
        dump_options = [{"separators": (",", ":"), "ensure_ascii": False}] * 4 + [
            {},
            {"indent": 1, "ensure_ascii": False},
        ]
        serialized = json.dumps(value, **self.pick(dump_options))
        if self.chance(0.1):
            serialized = serialized.replace(
                '{"id":', '{"note":"overruled","id":0,"id":'
            )
            serialized = serialized.replace(' \\"hi\\"', " \\u0022hi\\u0022")
        return f" {serialized}\r\n" if self.chance(0.05) else serialized

    def body(self, size: int, others: float = 0.0) -> str:
        elements = [
            self.value() if self.chance(others) else self.record() for _ in range(size)
        ]
        envelopes = [
            elements,
            {"data": elements, "value": [0]},
            {"value": elements, "data": {"value": [0]}},
            {"data": "[1]", "value": {"data": elements}},
        ]
        return self.spell(self.pick(envelopes))

    def response(self, take: int, edge_case_rate: float) -> tuple:
        if not self.chance(edge_case_rate):
            return 200, True, self.body(take + self.pick([0, 0, 0, 2]), 0.03)
        return self.pick(
            [
                (200, True, self.body(self.random.randrange(max(take, 1)))),
                (200, True, self.body(self.random.randrange(max(take, 1)))),
                (self.pick([200, 399]), self.chance(0.6), self.pick(NON_LIST_BODIES)),
                (
                    self.pick([None, 400, 401, 403, 429, 500, 503]),
                    self.chance(0.5),
                    self.pick([self.body(take), *NON_LIST_BODIES]),
                ),
            ]
        )

    def run(self, run_id: int) -> tuple:
        return (
            run_id,
            self.pick([1, 1, 1, 1, 2, 2, 3, 4, 99]),
            self.pick([*ENTITIES, "contracts"]),
            self.pick([None, None, 2, 3, 5, 5, 0, -1]),
            self.pick([None] * 12 + [0, -1, 1, 4, 6, 7, 5_000_000_000]),
            self.pick([None, None, "jsonl", "csv", "csv", "csv", "CSV", ""]),
            self.pick(
                [None, None, None, "", "../out/a b%.txt", "../out/a b%.txt", "🔧" * 200]
            ),
            self.pick(
                [
                    None,
                    None,
                    None,
                    LAST_UPDATE_FILTER,
                    self.pick(FILTERS),
                    self.pick(FILTERS),
                ]
            ),
            self.moment(),
        )

    def pages(self, run: tuple):
        take, response = self.pick([0, 1, 2, 2, 3]), None
        for page_no in [
            *range(self.random.randrange(1, 9)),
            *[2**33] * self.chance(0.05),
        ]:
            response = (
                response
                if response and self.chance(0.2)
                else self.response(take, 0.1 * page_no + 0.1)
            )
            fetched_at = self.moment()
            landed_at = fetched_at + timedelta(minutes=self.pick([0, 10, 11, 3000]))
            elapsed_ms = self.pick([None, *range(50, 900, 37)])
            if self.chance(0.93):
                request = page_no, page_no % 1000 * take, take, "https://one.example/x"
                yield *run[:3], *request, *response, elapsed_ms, fetched_at, landed_at

    def retries(self, run: tuple):
        for page_no in range(self.random.randrange(10)):
            for attempt in self.random.sample([1, 2, 3], self.pick([0, 1, 2, 2])):
                yield run[0], page_no, attempt, page_no * 2, 2, *self.response(
                    2, 0.5
                ), self.moment()

    def landed(self, run: tuple):
        for page_no in self.random.sample(range(6), self.random.randrange(1, 5)):
            fetched_at = self.moment()
            for pos in range(self.random.randrange(1, 9)):
                record = (
                    self.pick(INVALID_RECORDS)
                    if self.chance(0.08)
                    else self.spell(self.record())
                )
                yield run[0], 2 if self.chance(0.02) else run[1], run[
                    2
                ], page_no, pos, record, fetched_at

    def exchanges(self) -> list:
        endpoints = [
            ("GET", "/api/contacts", {}),
            ("GET", "/api/jobs", {}),
            ("GET", "/api/activities", {}),
            ("GET", "/api/activities", {"lastUpdate": "2026-01-01"}),
            (
                "POST",
                "/api/contracts/list",
                {"filter": {"status": "active"}, "sort": ""},
            ),
            ("POST", "/api/invoices/search", {}),
            ("POST", "/api/memos", {"z": {"b": 1.5, "a": "é"}}),
        ]
        # Each scenario lists page sizes in order. None marks a failed request and "gap" an unrecorded one.
        scenarios = [
            [100, 140, 100, 100, 100, 3],
            [100, None, 2],
            [5, None],
            [100, "gap", 2],
            [0, 4],
            ["others"],
            ["shape"],
        ]
        rows = []
        for method, path, extra_params in endpoints:
            for account, scenario in zip(
                ACCOUNTS, [scenarios[0], *self.random.sample(scenarios[1:], 5)]
            ):
                page_requests = [
                    (page_no * 100, 100, size)
                    for page_no, size in enumerate(scenario)
                    if size != "gap"
                ]
                for skip, take, size in [
                    *page_requests,
                    (400, 60, 61),
                    (0, 5, 5),
                    (50, 100, 1),
                ]:
                    request = json.dumps(
                        extra_params | {"skip": skip, "take": take},
                        sort_keys=True,
                        separators=(",", ":"),
                        ensure_ascii=False,
                    )
                    if size is None:
                        response = self.pick(
                            [(None, None), (500, "[]"), (200, "[1] x"), (204, "")]
                        )
                    elif size == "shape":
                        response = 200, '{"error": "busy"}'
                    else:
                        response = 200, (
                            self.body(9, 0.4) if size == "others" else self.body(size)
                        )
                    rows.append((account[0], method, path, request, *response))
        return [
            *rows,
            (3, "GET", "/api/contacts", '{"skip": 0, "take": 100}', 500, ""),
            (3, "GET", "/api/jobs", "{", 500, ""),
        ]

    def files(self, runs: list) -> list:
        contents = [("csv", content) for content in CSV_FILES]
        contents += [("jsonl", ""), ("jsonl", "\ufeff"), ("jsonl", "{}\n{}\n")]
        contents += [
            ("jsonl", '{"n": null}\n{"n": ""}\n{"n": "x"}\n'),
            ("JSON", '{"id": 1}\n7\n'),
        ]
        while len(contents) < len(runs):
            records = [self.record() for _ in range(self.random.randrange(1, 9))]
            if self.chance(0.35):
                out_format, buffer = "csv", io.StringIO()
                header = list(
                    dict.fromkeys(key for record in records for key in record)
                )
                csv.writer(buffer).writerows(
                    [
                        header,
                        *([record.get(name) for name in header] for record in records),
                    ]
                )
                content = buffer.getvalue()
            else:
                lines = [json.dumps(record, ensure_ascii=False) for record in records]
                lines.insert(
                    self.random.randrange(len(lines)),
                    self.pick(
                        [*INVALID_RECORDS[1:], " \t\r", lines[0] + "\r", lines[0]]
                    ),
                )
                out_format, content = "jsonl", "\n".join(lines) + "\n"
            truncated = content[: -self.random.randrange(1, 30)]
            contents.append(
                (
                    out_format,
                    self.pick([content, content, "\ufeff" + content, truncated]),
                )
            )
        return [
            (run[0], "same.name", *content, self.moment())
            for run, content in zip(runs, contents)
        ]

    def target(self, landed_rows: list) -> list:
        records_by_key = {}
        for _, account_id, entity, *_ in self.random.sample(landed_rows, 300):
            record = self.record()
            serialized = (
                self.pick(INVALID_RECORDS[1:])
                if self.chance(0.1)
                else self.spell(record)
            )
            records_by_key[
                self.pick([account_id] * 9 + [77]), entity, str(record.get("id"))
            ] = (serialized, self.moment())
        return [(*key, *values) for key, values in records_by_key.items()]
