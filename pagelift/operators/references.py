"""Foreign key references between records within an account."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pagelift.operators.sightings import RECORD_KEY

#: Maps each foreign key to the entity it references. None means the record's own entity.
REFERENCE_TARGETS = {"contactId": "contacts", "jobId": "jobs", "parentId": None}
#: Pass to ``with_record_metadata`` or ``get_current_versions`` to extract each key as a string column of that name.
REFERENCE_COLUMNS = {key: key for key in REFERENCE_TARGETS}
#: The columns of :func:`explode_references` that identify the referenced record.
TARGET_KEY = ("account_id", "target", "target_id")


def explode_references(
    records: DataFrame, targets: Mapping[str, str | None] = REFERENCE_TARGETS
) -> DataFrame:
    """Return one row per non-null, non-empty foreign key of each record, labeled with its ``key_name``."""
    stack_args = ", ".join(
        f"'{key}', {repr(entity) if entity else 'entity'}, {key}"
        for key, entity in targets.items()
    )
    references = records.selectExpr(
        *RECORD_KEY,
        f"stack({len(targets)}, {stack_args}) AS (key_name, target, target_id)",
    )
    return references.where("target_id <> ''")
