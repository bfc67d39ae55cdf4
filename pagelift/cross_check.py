"""Load the DuckDB SQL equivalents that many jobs have, so results can be validated against a second engine.

A job's query is in ``sql/<job>.sql`` next to its module, and reads each input table through a view of the same name.
DuckDB's JSON parser is more lenient than the jobs' (``NaN``, trailing commas) and keeps the first value of a duplicate
key, so results are only expected to match on data without these cases.
"""

from collections.abc import Callable
from importlib.resources import files


def duckdb_sql(job: Callable) -> str:
    """Return a self-contained DuckDB query that produces the same rows as ``job``."""
    common_sql = (files("pagelift.plans") / "sql" / "common_terms.sql").read_text(
        encoding="utf-8"
    )
    job_sql = (
        files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    ).read_text(encoding="utf-8")
    return f"{common_sql}SELECT * FROM (\n{job_sql})"
