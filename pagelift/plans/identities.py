"""Remap record ids while preserving referential integrity. Both jobs use the current version of each record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    map_entries,
    posexplode,
    struct,
    transform_values,
    when,
)

from pagelift.functions import json_nodes as nodes
from pagelift.functions import json_text
from pagelift.functions.binding import with_pushdown_barrier
from pagelift.functions.times import to_micros
from pagelift.operators.graphs import connected_components
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.ordering import with_positions
from pagelift.operators.records import ID_KEY, with_record_metadata
from pagelift.operators.references import (
    REFERENCE_TARGETS,
    TARGET_KEY,
    explode_references,
)
from pagelift.operators.sightings import (
    COLLECTION_KEY,
    RECORD_KEY,
    get_current_versions,
    get_quarantined_rows,
    reduce_to_current,
)
from pagelift.sinks.exports import ExportFolder
from pagelift.sinks.tables import publish
from pagelift.sources.tables import read_table
from pagelift.storage import output_folder, stage

#: Maps each JSON key that holds an id to the column containing its new value.
NEW_ID_COLUMNS = {
    ID_KEY: "new_id",
    "contactId": "new_contact_id",
    "jobId": "new_job_id",
    "parentId": "new_parent_id",
}
SHOWN_KEYS = ("name", "email", "phone", "address")

_MEMBER_KEY = ("account_id", "record_id")
_GROUP_KEY = ("account_id", "contact_id")


def rekey_for_destination(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign sequential ids per entity, starting at 1, so all accounts can share one destination. Returns the new ids.

    Records are ordered by first fetch time, then by account and old id, so rows fetched later never change an
    assigned id. The mapping is published to ``id_map``, and each entity is exported in new id order to
    ``exports/name=<entity>.jsonl``, with its ids and foreign keys replaced.

    A reference to a record missing from the account is set to null, counted in ``dangling``, and published to
    ``dangling`` with its original value. Rows that are not JSON objects or have no id are published to ``quarantine``.
    """
    out = output_folder(spark, out_dir)
    deduplicated = stage(
        reduce_to_current(
            read_table(spark, data_dir, "landed_records"),
            first_seen=F.min("fetched_at"),
        )
    )
    publish(get_quarantined_rows(deduplicated), f"{out}/quarantine")
    current = deduplicated.where("problem IS NULL")

    numbered = with_positions(
        current.select(*RECORD_KEY, "first_seen"),
        ["entity"],
        ["first_seen", *_MEMBER_KEY],
    )
    id_map = Lookup.of(
        numbered.selectExpr(*RECORD_KEY, "position + 1 AS new_id"),
        lambda df: publish(df, f"{out}/id_map"),
    )

    # Treat a record's own id as a self-reference so the same join remaps it.
    with_ids = with_record_metadata(
        current.select(*COLLECTION_KEY, "record"),
        **{key: key for key in NEW_ID_COLUMNS},
    )
    targets = id_map.select(
        "account_id", "entity AS target", "record_id AS target_id", "new_id"
    )
    refs = stage(
        attach(
            explode_references(with_ids, {ID_KEY: None, **REFERENCE_TARGETS}),
            targets,
            TARGET_KEY,
            "left",
        )
    )
    publish(
        refs.where("new_id IS NULL").selectExpr(
            *RECORD_KEY, "key_name", "target_id AS old_text"
        ),
        f"{out}/dangling",
    )

    id_aggs = (
        expr(f"max(IF(key_name = '{key}', new_id, NULL)) AS {column}")
        for key, column in NEW_ID_COLUMNS.items()
    )
    rekeyed = Lookup.of(
        refs.groupBy(*RECORD_KEY).agg(
            *id_aggs, expr("int(count_if(new_id IS NULL)) AS dangling")
        )
    )
    _export_rekeyed(current.select(*RECORD_KEY, "record"), rekeyed, f"{out}/exports")
    return rekeyed.rows


def merge_confirmed_contacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge contacts that reviewers confirmed as duplicates. Returns one row per person, merged or not.

    A pair is confirmed if it is labelled true and never false. Each connected component of confirmed pairs is a group,
    whose members are ranked by latest update, then by id. The top-ranked member is the survivor, and each key takes
    the first non-null, non-empty value in rank order.

    Publishes the merged ``contacts``, a ``survivors`` mapping from each duplicate to its survivor, and the ``records``
    of all other entities, where any ``contactId`` that references a duplicate is ``repointed`` to the survivor.
    """
    out = output_folder(spark, out_dir)
    landed = read_table(spark, data_dir, "landed_records")
    current = stage(
        get_current_versions(landed, "record", "updated_at", named_contact="contactId")
    )
    contacts = current.where("entity = 'contacts'")
    members = Lookup.of(
        _confirmed_groups(contacts, read_table(spark, data_dir, "contact_pairs"))
    )
    merged = publish(
        _merge(
            attach(
                contacts.select(*_MEMBER_KEY, "record"), members, _MEMBER_KEY, "left"
            )
        ),
        f"{out}/contacts",
    )
    survivor_map = members.rows.where("record_id <> contact_id").select(
        *_MEMBER_KEY, "contact_id"
    )
    survivor_map = publish(survivor_map, f"{out}/survivors").withColumnRenamed(
        "record_id", "named_contact"
    )

    # Write each reference with the same JSON type (number or string) as the survivor's own id.
    id_nodes = merged.where("members > 1").select(
        *_GROUP_KEY, json_text.members("record")[ID_KEY].alias("id_node")
    )
    id_updates = attach(survivor_map, id_nodes, _GROUP_KEY)
    non_contacts = attach(
        current.where("entity <> 'contacts'"),
        id_updates,
        ["account_id", "named_contact"],
        "left",
    )
    rewritten = json_text.with_values("record", expr("map('contactId', id_node)"))
    record = (
        when(isnull("contact_id"), col("record")).otherwise(rewritten).alias("record")
    )
    published = publish(
        non_contacts.select(
            *RECORD_KEY, record, col("contact_id").alias("repointed_to")
        ),
        f"{out}/records",
    )

    repointed = (
        published.selectExpr("account_id", "repointed_to AS contact_id")
        .dropna()
        .groupBy(*_GROUP_KEY)
        .count()
    )
    summary = merged.select(
        *_GROUP_KEY,
        "members",
        with_pushdown_barrier(json_text.pick("record", SHOWN_KEYS)).alias("texts"),
    )
    field_exprs = (f"texts[{i}] AS {key}" for i, key in enumerate(SHOWN_KEYS))
    with_counts = attach(summary, repointed, _GROUP_KEY, "left")
    return with_counts.selectExpr(
        *_GROUP_KEY, "members", *field_exprs, "coalesce(count, 0) AS repointed"
    )


def _export_rekeyed(records: DataFrame, rekeyed: Lookup, export_dir: str) -> None:
    new_values = expr(
        "map({})".format(
            ", ".join(
                f"'{key}', string({column})" for key, column in NEW_ID_COLUMNS.items()
            )
        )
    )
    destination = {"name": expr("entity || '.jsonl'"), "out_format": lit("jsonl")}
    lines = attach(records, rekeyed, RECORD_KEY).withColumns(
        {
            **destination,
            "seq_no": col("new_id") - 1,
            "record": json_text.with_values("record", new_values),
        }
    )
    record_counts = rekeyed.rows.groupBy("entity").agg(count("*").alias("record_count"))
    ExportFolder(export_dir, ["name"]).write(
        lines, record_counts.withColumns(destination)
    )


def _confirmed_groups(contacts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each matched contact with its ``rank``, survivor id (``contact_id``) and group size (``members``)."""
    rank = struct(
        isnull("updated_at").alias("undated"),
        (-to_micros("updated_at")).alias("age"),
        "record_id",
    )
    contact_lookup = Lookup.of(contacts.select(*_MEMBER_KEY, "updated_at"))
    normalized = pairs.selectExpr(
        "*", "least(left_id, right_id) AS a", "greatest(left_id, right_id) AS b"
    )
    edges = (
        normalized.groupBy("account_id", "a", "b")
        .agg(bool_and("same_person").alias("confirmed"))
        .where("confirmed")
    )
    for side in ("a", "b"):
        edges = attach(
            edges,
            contact_lookup.select("account_id", f"record_id AS {side}"),
            ["account_id", side],
            "left_semi",
        )

    # A component's id is one of its nodes, which may have no row of its own.
    components = connected_components(edges, "account_id").withColumn(
        "record_id", explode(array("node", "component"))
    )
    ranked = stage(
        attach(
            components.drop("node").distinct(), contact_lookup, _MEMBER_KEY
        ).withColumn("rank", rank)
    )
    groups = ranked.groupBy("account_id", "component").agg(
        expr("min(rank).record_id AS contact_id"), count("*").alias("members")
    )
    return attach(ranked, groups, ["account_id", "component"]).select(
        *_MEMBER_KEY, "rank", "contact_id", "members"
    )


def _merge(contacts: DataFrame) -> DataFrame:
    """Merge each group into one ``record``. Values are aggregated per key, so groups can be arbitrarily large."""
    fields = transform_values(
        json_text.members("record"),
        lambda _, node: when(nodes.text_of(node) != "", node),
    )
    singletons = contacts.where("members IS NULL").withColumn(
        "entries", map_entries(fields)
    )
    singletons = singletons.selectExpr(
        "account_id", "record_id AS contact_id", "1L AS members", "entries"
    )

    exploded = contacts.where("members IS NOT NULL").select(
        "*", posexplode(fields).alias("place", "key", "node")
    )
    values = exploded.groupBy(*_GROUP_KEY, "members", "key").agg(
        expr("min(struct(rank, place)) AS first"),
        expr("min_by(node, IF(node IS NULL, NULL, rank)) AS value"),
    )
    merged = values.groupBy(*_GROUP_KEY, "members").agg(
        expr("sort_array(collect_list(struct(first, key, value))) AS entries")
    )
    columns = (
        *_GROUP_KEY,
        "members",
        json_text.entries_to_json(col("entries")).alias("record"),
    )
    return singletons.select(*columns).union(merged.select(*columns))
