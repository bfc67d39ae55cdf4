"""Brute-force Python reference implementations of every job with an exact result.

They operate on lists of rows and favor clarity over speed. Each function is named after its job,
takes a ``Tables`` instance and returns tuples in the job's column order.
"""

from pathlib import Path

from tests.support.brute_force import api, files, handover, pages, records
from tests.support.tables import Tables


def compute_expected_rows(job_name: str, data_dir: Path | str) -> list[tuple]:
    module = next(
        module
        for module in (api, files, handover, pages, records)
        if hasattr(module, job_name)
    )
    return list(getattr(module, job_name)(Tables(data_dir)))
