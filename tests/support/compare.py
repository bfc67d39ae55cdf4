"""Helpers for comparing results as multisets of rows and reading exports without Spark."""

import json
import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame


class EquivalentJson(str):
    """Expected JSON text that is compared ignoring differences in whitespace and escaping."""

    def __new__(cls, value):
        return super().__new__(cls, json.dumps(value))


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance and other values exactly."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = [tuple(row) for row in expected]
    json_cols = {
        i
        for row in expected[:1]
        for i, value in enumerate(row)
        if isinstance(value, EquivalentJson)
    }
    if json_cols:
        actual = [
            tuple(
                EquivalentJson(json.loads(v)) if i in json_cols else v
                for i, v in enumerate(row)
            )
            for row in actual
        ]

    unexpected = sorted(
        (Counter(actual) - Counter(expected)).elements(), key=_non_float_key
    )
    missing = sorted(
        (Counter(expected) - Counter(actual)).elements(), key=_non_float_key
    )
    if len(unexpected) != len(missing) or not all(map(_close, unexpected, missing)):
        raise AssertionError(
            f"{len(unexpected)} of {len(actual)} rows are unexpected, such as {repr(unexpected[:3])[:900]}\n"
            f"{len(missing)} of {len(expected)} rows are missing, such as {repr(missing[:3])[:900]}"
        )


def read_export_text(export_dir: Path) -> str:
    """Concatenate an export's part files in filename order."""
    parts = sorted(path for path in Path(export_dir).iterdir())
    assert parts, f"{export_dir} has no part file"
    return b"".join(path.read_bytes() for path in parts).decode()


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _close(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
