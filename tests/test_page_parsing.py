"""Tests that typical pages take the single-parse fast path and match the general path. Malformed bodies are synthetic."""

import json
import random

from pyspark.sql.functions import col, explode, lit, raise_error, transform

from pagelift.functions import json_nodes as nodes
from pagelift.functions import responses
from pagelift.operators import walk
from tests.support.odd_tables import NON_LIST_BODIES, EdgeCaseTableGenerator

ENVELOPES = {
    "array": "\n @ ",
    "data": '{"total": 2, "data": @}',
    "value": '{"data": null, "value" : @}',
    "value_data": '{"value":\n{"data": @, "next": {}}}',
}
RECORDS = '[{"id": 1.10, "value": {"a\\u0022": " \\" \\ud83d\\udd27\\u001F\\\\"}}, {"data": [-0, "\\u00e9"]}]'


def landed(spark, bodies):
    pages_df = spark.createDataFrame(
        [*enumerate(bodies)], "page_no bigint, body string"
    ).coalesce(2)
    return pages_df.selectExpr("*", "9 AS take", "200 AS status", "true AS is_json")


def test_object_array_skips_unwrapping_for_every_envelope(spark, monkeypatch):
    def make_failing_stub(result_type):
        return lambda *_: raise_error("The body was parsed once for each level").cast(
            result_type
        )

    monkeypatch.setattr(
        responses,
        "unwrap",
        make_failing_stub("struct<shape string, items array<string>>"),
    )
    monkeypatch.setattr(walk, "_element_texts", make_failing_stub("array<string>"))
    # Pass a Column to bypass the expression cache, so the stub does not leak into other tests.
    monkeypatch.setattr(walk, "outline", lambda source: responses.outline(col(source)))
    stats_df = walk.compute_page_stats(
        landed(spark, [text.replace("@", RECORDS) for text in ENVELOPES.values()]),
        "shape",
        "body",
    )
    actual = (
        walk.flatten(stats_df, "list_length")
        .select("shape", "leading_objects", "record")
        .collect()
    )
    records = [
        json.dumps(record, ensure_ascii=False, separators=(",", ":"))
        for record in json.loads(RECORDS)
    ]
    assert actual == [(shape, 2, record) for shape in ENVELOPES for record in records]


def test_single_parse_matches_unwrapping_on_edge_case_and_malformed_bodies(spark):
    generator = EdgeCaseTableGenerator(7)
    rng = random.Random(4)
    elements = [
        "null",
        '"{}"',
        '""',
        '"\\\\uD83D"',
        "7",
        "[{}]",
        '{"a":1,"a":2}',
        '{"a":"\\ud800"}',
        '{"a":1e999}',
    ]
    elements += [
        '{"a":"Infinity"}',
        '{"a":' + "[" * 1100 + "]" * 1100 + "}",
        '{"' + "k" * 50_001 + '":1}',
    ]
    arrays = ["[]", RECORDS, *(f'[{{"id":1}},{element},{{}}]' for element in elements)]
    envelopes = [
        *ENVELOPES.values(),
        *(
            '{"data":[],"value":@}',
            '{"value":[{}],"data":@}',
            '{"data":@,"value":1e999}',
            '{"data":"","value":@}',
        ),
        *(
            '{"data":@,"data":null}',
            '{"data":5,"data":@}',
            '{"value":{"data":@},"value":{}}',
            '{"data":{"data":@}}',
        ),
        *(
            '{"x":{"value":{}},"value":@}',
            '{"x":{"value":1},"value":{"data":@}}',
            '{"value":{"value":@}}',
        ),
        *(
            '{"d\\u0061ta":@}',
            '{"v\\u0061lue":{"data":@}}',
            '{"Data":@}',
            '{" data":@}',
        ),
        *("@,[]", '{"data":@},{}', '{"data":@}]}', "\ufeff@", "\x0c@"),
    ]
    bodies = [
        None,
        *NON_LIST_BODIES,
        *(envelope.replace("@", text) for envelope in envelopes for text in arrays),
    ]
    bodies += [generator.body(size % 5, others=0.1) for size in range(200)]
    for _ in range(2000):
        valid_body = rng.choice([*ENVELOPES.values()]).replace("@", RECORDS)
        start = rng.randrange(len(valid_body) + 1)
        inserted = rng.choice(["", *"{}[]\",:\\ \t0.-'/\x00"])
        bodies.append(
            valid_body[:start]
            + inserted
            + valid_body[start + rng.choice([0, 1, 2, 999]) :]
        )

    stats_df = walk.compute_page_stats(
        landed(spark, bodies), "shape AS measured_shape", "body"
    ).localCheckpoint()
    pages = (
        walk.with_page_items(stats_df)
        .withColumn("items", transform("items", nodes.json_of))
        .collect()
    )
    for page in pages:
        leading_objects = [
            *(item.startswith("{") for item in page["items"]),
            False,
        ].index(False)
        actual_stats = (page.measured_shape, page.list_length, page.leading_objects)
        assert actual_stats == (
            page.shape,
            len(page["items"]),
            leading_objects,
        ), page.body
    limits_df = stats_df.withColumn("kept", explode(lit([1, 2, 3])))
    actual = (
        walk.flatten(limits_df, "kept")
        .select("page_no", "kept", "pos", "record")
        .collect()
    )
    prefixes = (
        (page.page_no, limit, page["items"][:limit])
        for page in pages
        for limit in (1, 2, 3)
    )
    assert actual == [
        (page_no, limit, *element)
        for page_no, limit, items in prefixes
        for element in enumerate(items)
    ]
