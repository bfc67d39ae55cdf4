from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from pagelift.functions import scalars
from pagelift.functions.literals import literal_to_json
from tests.support.brute_force.terms import to_compact_json
from tests.support.odd_tables import EdgeCaseTableGenerator

CASES = {
    scalars.to_bigint: {
        "007": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "+1": None,
        "1 ": None,
        "1.0": None,
        "٣": None,
    },
    scalars.to_double: {
        "2.50": 2.5,
        "-1e2": -100.0,
        "2,50": None,
        ".5": None,
        "01": None,
        "1.5d": None,
        "NaN": None,
        "1\n": None,
    },
    scalars.to_boolean: {
        "true": True,
        "false": False,
        "True": None,
        "yes": None,
        "1": None,
    },
    scalars.to_date: {
        "2024-02-29": date(2024, 2, 29),
        "2026-02-29": None,
        "2026-1-1": None,
        "0000-01-01": None,
        "2026-01-01T00": None,
    },
    scalars.to_utc: {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-01-01T00:00:00.5Z": datetime(2026, 1, 1, 0, 0, 0, 500_000),
        "2026-01-01T00:00:00.000001+01:00": datetime(2025, 12, 31, 23, 0, 0, 1),
        "2026-01-01T00:00:00-00:30": datetime(2026, 1, 1, 0, 30),
        "2026-01-01T00:00:00+0100": None,
        "2026-01-01T00:00:00+01:60": None,
        "2026-01-01T00:00:00.": None,
        "2026-01-01T23:59:60": None,
        "2026-01-01t00:00:00z": None,
    },
    literal_to_json: {
        "{'b': 1.10, 'a': [True, None, 1e+16]}": '{"b":1.10,"a":[true,null,1e+16]}',
        """["it's None", 'say "True"', 'both \\' "']""": '["it\'s None","say \\"True\\"","both \' \\""]',
        r"['\xa0\u2028\U0001f527\x1f\\n\n']": '["\xa0\u2028🔧\\u001f\\\\n\\n"]',
        **dict.fromkeys(
            [
                "[draft]",
                "{open",
                "[true]",
                "[1 2]",
                "[(1)]",
                "{1: 2}",
                "['a' 'b']",
                "['open]",
                "[nan]",
            ]
        ),
        "[1] ": "[1]",
    },
}


def convert(spark, function, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], "text string").coalesce(1)
    return dict(df.select("text", function(col("text"))).collect())


@pytest.mark.parametrize("function", CASES)
def test_conversion_requires_exact_format(spark, function):
    expected = {**CASES[function], "": None, None: None}
    assert convert(spark, function, expected) == expected


def test_python_repr_converts_to_equivalent_json(spark):
    generator = EdgeCaseTableGenerator(4)
    values = [[generator.record(), "\U000e0001"] for _ in range(200)] + [
        ["'\"\\" * 50_000]
    ]
    assert convert(spark, literal_to_json, map(repr, values)) == {
        repr(value): to_compact_json(value) for value in values
    }
