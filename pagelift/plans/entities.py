"""Expose the API's collections as named tables for SQL queries across all accounts."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    explode,
    lit,
    map_keys,
)

from pagelift.operators.extraction import Extraction, extract, open_cursors
from pagelift.operators.records import with_fields
from pagelift.operators.sightings import COLLECTION_KEY
from pagelift.operators.walk import IS_FINISHED
from pagelift.sinks.tables import publish
from pagelift.sources.catalog import (
    PAGINATION_STYLES,
    Endpoint,
    find_endpoint,
    read_catalog,
)
from pagelift.sources.services import RecordedService, Service
from pagelift.storage import empty_dataframe, output_folder, stage

_ELEMENT_SCHEMA = (
    "account_id bigint, entity string, page_no bigint, pos int, record string"
)
_SKIPPED_ACCOUNT_SCHEMA = (
    "account_id bigint, entity string, reason string, error string"
)


class EntityTables:
    """A catalog's entities as tables with ``account_id``, ``page_no``, ``pos`` and ``record``.

    Each entity is fetched lazily, and only once. ``views`` maps each entity to a view of the same name. Spark view
    names are case-insensitive, so when names differ only in case, the lowercase one (or else the last in sort order)
    keeps its name, and the others get the first available suffix of ``_2``, ``_3`` and so on.
    """

    def __init__(self, service: Service, catalog: Sequence[Endpoint]):
        self._service = service
        self._catalog = tuple(catalog)
        self._spark = service.accounts().sparkSession
        self._extractions: list[Extraction] = []
        self._elements: dict[str, DataFrame] = {}
        self.names = [
            endpoint.entity
            for endpoint in catalog
            if endpoint.pagination in PAGINATION_STYLES
        ]
        self.views = _view_names(self.names)

    def table(self, entity: str) -> DataFrame:
        """Return one entity's elements. Raises ``ValueError`` for an unknown name or pagination style."""
        self.land([entity])
        return self._elements[entity].where(col("entity") == entity).drop("entity")

    def sql(self, statement: str) -> DataFrame:
        """Run SQL over the ``views``, fetching only the entities that Spark reports as unresolved during analysis."""
        pending_views = {view.lower(): entity for entity, view in self.views.items()}
        for view in self.views.values():
            self._spark.catalog.dropTempView(view)
        while True:
            try:
                return self._spark.sql(statement)
            except AnalysisException as error:
                is_missing = error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND"
                view = (
                    is_missing
                    and error.getMessageParameters()["relationName"][1:-1]
                    .replace("``", "`")
                    .lower()
                )
                if view not in pending_views:
                    raise
                self.create_views([pending_views.pop(view)])

    def create_views(self, entities: Sequence[str] | None = None) -> dict[str, str]:
        """Fetch ``entities`` (all, if None) in parallel, register temporary views, and return the view names."""
        entities = self.names if entities is None else entities
        self.land(entities)
        for entity in entities:
            self.table(entity).createOrReplaceTempView(
                "`" + self.views[entity].replace("`", "``") + "`"
            )
        return {entity: self.views[entity] for entity in entities}

    def land(self, entities: Sequence[str]) -> None:
        """Fetch any ``entities`` that have not been fetched yet, in a single extraction."""
        if new_entities := sorted(set(entities) - self._elements.keys()):
            endpoints = [
                find_endpoint(entity, self._catalog) for entity in new_entities
            ]
            self._extractions.append(
                extract(self._service, open_cursors(self._service, endpoints))
            )
            self._elements |= dict.fromkeys(
                new_entities, self._extractions[-1].elements().drop("seq_no")
            )

    def elements(self) -> DataFrame:
        """Return the union of all tables fetched so far, with an ``entity`` column."""
        return self._union(
            _ELEMENT_SCHEMA,
            (extraction.elements().drop("seq_no") for extraction in self._extractions),
        )

    def left_out(self) -> DataFrame:
        """Return the accounts excluded from each table fetched so far, with the ``reason`` and any ``error``."""
        unfinished = (
            extraction.cursors.rows.where(f"NOT ({IS_FINISHED})")
            for extraction in self._extractions
        )
        reasons = (
            rows.selectExpr(*COLLECTION_KEY, "ending AS reason", "error")
            for rows in unfinished
        )
        return self._union(_SKIPPED_ACCOUNT_SCHEMA, reasons)

    def _union(self, schema: str, tables: Iterable[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.unionByName, tables, empty_dataframe(self._spark, schema)
        )


def entity_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a view per catalog entity, and return the size of each table.

    Publishes the view names as ``views`` and the skipped accounts as ``left_out``.
    """
    out_path = output_folder(spark, out_dir)
    tables = EntityTables(
        RecordedService.from_tables(spark, data_dir), read_catalog(spark, data_dir)
    )
    view_map = create_map(*map(lit, chain(*tables.create_views().items()))).cast(
        "map<string, string>"
    )
    views = publish(
        spark.range(1, numPartitions=1).select(
            explode(view_map).alias("entity", "view")
        ),
        f"{out_path}/views",
    )
    publish(tables.left_out(), f"{out_path}/left_out")

    parsed = stage(
        with_fields(tables.elements()).select(
            *COLLECTION_KEY, "record_id", map_keys("fields").alias("keys")
        )
    )
    per_account = parsed.groupBy(*COLLECTION_KEY).agg(
        F.count("*").alias("elements"), count_distinct("record_id").alias("ids")
    )
    per_entity = per_account.groupBy("entity").agg(
        F.sum("elements").alias("element_count"),
        F.count("*").alias("account_count"),
        F.sum("ids").alias("id_count"),
    )
    keys = parsed.select("entity", explode("keys").alias("key_name"))
    key_counts = keys.groupBy("entity").agg(
        count_distinct("key_name").alias("key_count")
    )
    return (
        views.drop("view")
        .join(per_entity, "entity", "left")
        .join(key_counts, "entity", "left")
        .fillna(0)
    )


def _view_names(entities: Sequence[str]) -> dict[str, str]:
    entity_by_view = {name.lower(): name for name in sorted(entities) if name}
    views = {}
    for name in sorted(set(entities)):
        candidates = chain(
            filter(None, [name]), (f"{name}_{suffix}" for suffix in count(2))
        )
        views[name] = next(
            view
            for view in candidates
            if entity_by_view.setdefault(view.lower(), name) == name
        )
    return views
