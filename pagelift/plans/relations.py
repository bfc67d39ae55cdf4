"""Relationships between separately exported records. All jobs use the current version of each record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    expr,
    format_string,
    lit,
    posexplode,
)

from pagelift.functions import json_nodes as nodes
from pagelift.functions import json_text
from pagelift.functions.binding import with_pushdown_barrier
from pagelift.functions.contacts import normalize_email, normalize_phone
from pagelift.operators.graphs import resolve_hierarchy, connected_components
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.records import Field, convert_fields
from pagelift.operators.references import (
    REFERENCE_COLUMNS,
    TARGET_KEY,
    explode_references,
)
from pagelift.operators.sightings import RECORD_KEY, get_current_versions
from pagelift.sinks.exports import JSONL_LINE
from pagelift.sinks.long_lines import publish_lines
from pagelift.sinks.tables import publish
from pagelift.sources.tables import read_table
from pagelift.storage import checkpoint, output_folder, stage

LINE_FIELDS = (
    Field("sku", "sku", "string"),
    Field("qty", "qty", "double"),
    Field("price", "price", "double"),
)
BUNDLED_ENTITIES = ("jobs", "activities", "estimates", "contracts", "invoices", "tasks")
# Approximate maximum size of each fragment of a contact's JSON line.
FRAGMENT_BYTES = 64 * 2**20

_CONTACT_KEY = ("account_id", "contact_id")
_BUNDLE_ORDER = ("contacts", *BUNDLED_ENTITIES)


def invoice_lines_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize invoices into the parent table ``invoices`` and the child table ``invoice_lines``. Return the child."""
    output_root = output_folder(spark, out_dir)
    current = get_current_versions(
        _read_landed_records(spark, data_dir, "invoices"), "record"
    )
    members = with_pushdown_barrier(json_text.members("record")).alias("members")
    invoices = checkpoint(
        current.select("account_id", col("record_id").alias("invoice_id"), members)
    )
    without_lines = json_text.entries_to_json(
        expr("filter(map_entries(members), entry -> entry.key <> 'lines')")
    )
    publish(
        invoices.select("account_id", "invoice_id", without_lines.alias("record")),
        f"{output_root}/invoices",
    )

    items = posexplode(nodes.parse_array(expr("members['lines']"))).alias(
        "line_no", "node"
    )
    line_objects = invoices.select("account_id", "invoice_id", items).where(
        nodes.is_object(col("node"))
    )
    lines = convert_fields(
        line_objects.withColumn("record", nodes.json_of("node")), LINE_FIELDS
    )
    return publish(
        lines.drop("node", "record", "problem"), f"{output_root}/invoice_lines"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``contactId``, ``jobId`` or ``parentId`` that matches no record in any of the account's exports."""
    current = Lookup.of(
        get_current_versions(
            read_table(spark, data_dir, "landed_records"), **REFERENCE_COLUMNS
        )
    )
    target_keys = current.select(
        "account_id", "entity AS target", "record_id AS target_id"
    )
    orphans = attach(
        explode_references(current.rows), target_keys, TARGET_KEY, "left_anti"
    )
    return orphans.selectExpr(*RECORD_KEY, "key_name", "target_id AS missing_id")


def contact_bundles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one JSON line per contact with all its related records, and return the counts per contact.

    Records join to a contact on ``contactId``; tasks join through their job. Records with no matching contact are
    published as ``unowned``. Line length is unbounded, and a very long line spans multiple part files.
    The lines are published last, as ``contact_bundles.jsonl``, and atomically replace those of an earlier run.
    """
    output_root = output_folder(spark, out_dir)
    landed = _read_landed_records(spark, data_dir, *_BUNDLE_ORDER)
    current = stage(
        get_current_versions(
            landed, "record", "updated_at", named_contact="contactId", job_id="jobId"
        )
    )
    jobs = current.where("entity = 'jobs'")
    job_contacts = jobs.selectExpr(
        "account_id", "record_id AS job_id", "named_contact AS contact_id"
    )
    records = (
        current.where("entity <> 'tasks'")
        .withColumn(
            "contact_id", expr("IF(entity = 'contacts', record_id, named_contact)")
        )
        .unionByName(
            attach(
                current.where("entity = 'tasks'"),
                job_contacts,
                ["account_id", "job_id"],
                "left",
            )
        )
    )
    contact_stats = records.groupBy(*_CONTACT_KEY).agg(
        *(
            expr(f"count_if(entity = '{entity}') AS {entity}")
            for entity in BUNDLED_ENTITIES
        ),
        expr("max(updated_at) AS last_update"),
        expr(f"ceil(sum(octet_length(record)) / {FRAGMENT_BYTES}) AS parts"),
        array(
            *(expr(f"min(IF(entity = '{e}', record_id, NULL))") for e in _BUNDLE_ORDER)
        ).alias("first_ids"),
        expr("bool_or(entity = 'contacts') AS is_contact"),
    )
    contacts = Lookup.of(contact_stats.where("is_contact").drop("is_contact"))

    joined = attach(
        records,
        contacts.select(*_CONTACT_KEY, "parts", "first_ids"),
        _CONTACT_KEY,
        "left",
    )
    publish(
        joined.where("parts IS NULL").select(*RECORD_KEY, "record"),
        f"{output_root}/unowned",
    )
    fragments = _bundle_fragments(contacts.rows, joined.where("parts IS NOT NULL"))
    publish_lines(fragments, _CONTACT_KEY, f"{output_root}/contact_bundles.jsonl")
    return contacts.rows.drop("parts", "first_ids")


def duplicate_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each account's contacts into connected components by shared email address or phone number.

    Each contact is linked only to the lowest id that shares each of its addresses, so the edge count for a widely
    shared address is linear in its contacts rather than quadratic.
    """
    current = get_current_versions(
        _read_landed_records(spark, data_dir, "contacts"), email="email", phone="phone"
    )
    addresses = array(normalize_email(col("email")), normalize_phone(col("phone")))
    contacts = checkpoint(
        current.select(
            "account_id", col("record_id").alias("node"), addresses.alias("addresses")
        )
    )

    exploded = contacts.selectExpr(
        "account_id", "node", "explode(addresses) AS address"
    ).where("address IS NOT NULL")
    address_stats = exploded.groupBy("account_id", "address").agg(
        F.min("node").alias("b"), count("*").alias("owners")
    )
    edges = attach(
        exploded.withColumnRenamed("node", "a"),
        address_stats.where("owners > 1"),
        ["account_id", "address"],
    )

    labeled = contacts.join(
        connected_components(edges, "account_id"), ["account_id", "node"], "left"
    )
    members = checkpoint(
        labeled.selectExpr(
            "account_id", "node", "coalesce(component, node) AS component"
        )
    )
    clusters = members.groupBy("account_id", "component").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    return attach(
        members, clusters.where("size > 1"), ["account_id", "component"], "left"
    ).selectExpr(
        "account_id",
        "node AS record_id",
        "coalesce(lowest, node) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def task_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's depth from its root so that parents load first, flagging broken chains and cycles."""
    tasks = get_current_versions(
        _read_landed_records(spark, data_dir, "tasks"), parent="parentId"
    )
    hierarchy = resolve_hierarchy(
        tasks.selectExpr(
            "account_id", "record_id AS node", "nullif(parent, '') AS parent"
        ),
        "account_id",
    )
    return hierarchy.selectExpr(
        "account_id",
        "node AS record_id",
        "chain",
        "top AS top_id",
        "int(depth) AS depth",
    )


def _read_landed_records(
    spark: SparkSession, data_dir: str, *entities: str
) -> DataFrame:
    return read_table(spark, data_dir, "landed_records").where(
        col("entity").isin(*entities)
    )


def _bundle_fragments(contacts: DataFrame, bundle_records: DataFrame) -> DataFrame:
    """Build each contact's JSON ``text`` as one ``fragment``, or up to ``parts`` per array if ``parts`` exceeds 1."""
    prefix = format_string(
        '{"account_id":%d,"contact_id":%s,"contact":',
        "account_id",
        nodes.quote(col("contact_id")),
    )
    separators = [
        f'{"]" if index else ""},"{entity}":['
        for index, entity in enumerate(BUNDLED_ENTITIES)
    ]
    envelope = posexplode(array(prefix, *map(lit, separators), lit("]}"))).alias(
        "section", "text"
    )

    section = array_position(lit(list(_BUNDLE_ORDER)), col("entity")).cast("int") - 1
    records = bundle_records.withColumn("section", section).selectExpr(
        *(*_CONTACT_KEY, "parts", "section", "record_id"),
        f"IF(record_id = first_ids[section], '', ',') || {JSONL_LINE} AS text",
        "IF(record_id = first_ids[section], 0, pmod(xxhash64(record_id), parts)) AS part",
    )
    segments = records.unionByName(
        contacts.select(*_CONTACT_KEY, "parts", envelope), allowMissingColumns=True
    )
    return segments.groupBy(
        *_CONTACT_KEY,
        expr("IF(parts = 1, 0, section * parts + coalesce(part, 0)) AS fragment"),
    ).agg(
        expr(
            "array_join(sort_array(collect_list(struct(section, record_id, text))).text, '') AS text"
        )
    )
