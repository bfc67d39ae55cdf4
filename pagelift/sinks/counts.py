"""Line count validation using metrics observed in the write tasks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

from pagelift.errors import RowCountMismatchError


class LineTotals(NamedTuple):
    """Line count and checksum for a set of exports.

    ``checksum`` sums a hash of each line's export key, so an extra line in one export cannot mask a missing line in
    another.
    """

    lines: int = 0
    checksum: int = 0


def line_totals(keys: Sequence[str], line_count: Column) -> dict[str, Column]:
    """Build the :class:`LineTotals` aggregates. Each row adds ``line_count`` to the export identified by ``keys``."""
    key_hash = xxhash64(*keys).bitwiseAND(2**20 - 1) if keys else lit(0)
    sums = {"lines": F.sum(line_count), "checksum": F.sum(line_count * key_hash)}
    return {name: coalesce(total, lit(0)) for name, total in sums.items()}


class WriteCounter:
    """Accumulates line counts across writes to the exports identified by ``keys``."""

    def __init__(self, keys: Sequence[str] = ()):
        self._keys = keys
        self._observations: list[Observation] = []

    def counting(self, df: DataFrame, is_line: Column) -> DataFrame:
        """Return ``df`` with a line count observation attached.

        Write the result without another shuffle: Spark counts a retried task exactly once only in the final stage.
        """
        self._observations.append(Observation())
        totals = line_totals(self._keys, is_line.cast("long"))
        return df.observe(
            self._observations[-1],
            *(total.alias(name) for name, total in totals.items())
        )

    def confirm(self, expected: LineTotals, *others: "WriteCounter") -> None:
        """Raise ``RowCountMismatchError`` unless the completed writes, plus those of ``others``, match ``expected``."""
        # A write that Spark determines to be empty before execution reports no metrics.
        totals = (
            LineTotals(**observation.get)
            for counter in (self, *others)
            for observation in counter._observations
        )
        actual = LineTotals(*map(sum, zip(*totals)))
        if actual != expected:
            raise RowCountMismatchError(expected.lines, actual.lines)
