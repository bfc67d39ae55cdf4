"""Replay sequential pagination over pages that were fetched in parallel.

A *walk* reads a collection's pages in order from the first and keeps their list elements. Its stop reason is

* ``cap`` once it has ``max_records`` elements,
* ``missing`` at a missing page,
* ``failed`` at a failed page, or
* ``short`` after a list that is empty or shorter than the requested page size.

Only ``cap`` and ``short`` count as *finished*. Pages after the stopping point are ignored, including failed ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    posexplode,
    size,
    transform,
    when,
)

from pagelift.errors import ApiError
from pagelift.functions import json_nodes as nodes
from pagelift.functions.binding import with_pushdown_barrier, takes_names
from pagelift.functions.json_text import is_json
from pagelift.functions.responses import (
    body_start,
    failure_kind,
    first_objects,
    has_failed,
    outline,
    unwrap,
)
from pagelift.operators.joins import Lookup, attach
from pagelift.operators.ordering import OrderedGroups
from pagelift.storage import checkpoint, observed

PAGES_PER_BLOCK = 4096
IS_FINISHED = "ending IN ('cap', 'short')"
PAGE_STATS_COLUMNS = ("page_no", "take", "failed", "list_length", "leading_objects")

_IS_FULL_PAGE = "list_length >= greatest(take, 1)"


def with_page_items(
    pages: DataFrame, source: str = "body", parser: Callable[[str], Column] = unwrap
) -> DataFrame:
    """Parse the ``source`` column once to add ``shape`` and ``items``. Also add ``is_json`` if it is missing."""
    parsed = pages.select(
        "*", with_pushdown_barrier(parser(source)).alias("list")
    ).selectExpr("* EXCEPT (list)", "list.*")
    if "is_json" in pages.columns:
        return parsed
    return parsed.withColumn(
        "is_json", when(F.expr("shape = 'none'"), is_json("body")).otherwise(True)
    )


def compute_page_stats(pages: DataFrame, *columns: str) -> DataFrame:
    """Return the per-page statistics a walk needs, plus ``columns``, to avoid shuffling response bodies.

    ``list_length`` is 0 for a failed page, whose list is never extracted. ``leading_objects`` counts the elements
    before the first non-object.
    """
    is_success = (
        "status < 400 AND is_json" if "is_json" in pages.columns else "status < 400"
    )
    parsed = with_page_items(
        pages.selectExpr("*", f"IF({is_success}, body, NULL) AS good_body"),
        "good_body",
        outline,
    )
    stats = {
        "failed": has_failed(),
        "list_length": size("items"),
        "leading_objects": _count_leading_objects("items"),
    }
    return parsed.withColumns(stats).selectExpr(*PAGE_STATS_COLUMNS, *columns)


def order_pages(
    pages: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, OrderedGroups]:
    """Deduplicate and checkpoint the pages, and return them with their ordering within ``keys``.

    If any group spans more than ``PAGES_PER_BLOCK`` pages, the ordering is split into blocks of that size.
    """
    checkpointed, metrics = observed(
        checkpoint, pages.dropDuplicates([*keys, "page_no"]), last_page=F.max("page_no")
    )
    if (metrics["last_page"] or 0) < PAGES_PER_BLOCK:
        return checkpointed, OrderedGroups(keys, ["page_no"], None)
    with_blocks = checkpointed.withColumn(
        "page_block", F.expr(f"page_no DIV {PAGES_PER_BLOCK}")
    )
    return with_blocks, OrderedGroups(keys, ["page_no"], "page_block")


def walk_pages(
    page_stats: DataFrame,
    keys: Sequence[str],
    settings: DataFrame | Lookup | None = None,
) -> DataFrame:
    """Walk each group's pages, given the output of :func:`compute_page_stats`.

    Three optional columns are read from ``page_stats`` or from ``settings``, which has one row per group to walk:
    ``max_records`` (null for no limit), and ``start_page`` and ``start_seq`` for resuming an earlier walk.
    Returns every distinct page, with

    * ``is_read``: whether the walk reaches it,
    * ``first_seq``: the number of elements before it,
    * ``kept``: how many of its elements the walk keeps, and
    * ``ending``: the stop reason if the walk ends here, otherwise null.
    """
    pages, ordering = order_pages(page_stats, keys)
    if settings is not None:
        pages = attach(pages, settings, keys)
    defaults = {"max_records": "bigint(NULL)", "start_page": "0L", "start_seq": "0L"}
    pages = pages.selectExpr(
        "*",
        *(
            f"{defaults[name]} AS {name}"
            for name in defaults
            if name not in pages.columns
        ),
    )
    running_totals = ordering.with_sums_before(
        pages.where("page_no >= start_page"),
        full_before=F.expr(f"int({_IS_FULL_PAGE})"),
        seen_before=F.expr("list_length"),
    )
    return running_totals.selectExpr(
        "* EXCEPT (full_before, seen_before)",
        "start_seq + seen_before AS first_seq",
        "page_no = start_page + full_before AND coalesce(start_seq + seen_before < max_records, true) AS is_read",
    ).selectExpr(
        "*",
        "IF(is_read, int(least(list_length, max_records - first_seq)), 0) AS kept",
        f"""CASE WHEN max_records <= start_seq THEN 'cap'
                 WHEN NOT is_read THEN NULL
                 WHEN failed THEN 'failed'
                 WHEN NOT {_IS_FULL_PAGE} THEN 'short'
                 WHEN first_seq + list_length >= max_records THEN 'cap' END AS ending""",
    )


def summarize_walks(
    walked_pages: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one summary row per walk, with any additional ``aggregates`` over its pages.

    ``stop_page`` is the missing, failed or short page, or the first page skipped because of the record limit.
    ``is_tabular`` is true if all kept elements are objects, as CSV output requires.
    """
    return walked_pages.groupBy(*keys).agg(
        F.expr("coalesce(max(ending), 'missing') AS ending"),
        F.expr(f"max(start_page) + count_if(is_read AND {_IS_FULL_PAGE}) AS stop_page"),
        F.expr("max(start_seq) + sum(kept) AS elements_kept"),
        F.expr("bool_and(kept <= leading_objects) AS is_tabular"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )


def with_bodies(
    walked_pages: DataFrame, pages: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Join ``body`` and other wide ``columns`` back from the pages that the statistics were computed from."""
    page_key = [*keys, "page_no"]
    return walked_pages.join(
        pages.select(*page_key, "body", *columns)
        .dropDuplicates(page_key)
        .hint("merge"),
        page_key,
    )


def get_failed_pages(
    walked_pages: DataFrame, pages: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the pages at which walks failed, with the details needed for an error message."""
    failed = with_bodies(
        walked_pages.where("ending = 'failed'"),
        pages.where(has_failed()),
        keys,
        "status",
        "url",
    )
    return failed.select(
        *keys,
        "page_no",
        failure_kind().alias("kind"),
        "status",
        "url",
        body_start().alias("body_start"),
        col("first_seq").alias("elements_before"),
    )


def raise_if_failed(
    walked_pages: DataFrame, pages: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``ApiError`` if a walk has failed."""
    failure = get_failed_pages(walked_pages, pages, keys).first()
    if failure:
        raise ApiError(failure.status, failure.url, failure.body_start)


def flatten(pages: DataFrame, limit: str | None = None) -> DataFrame:
    """Explode pages into one row per list element, with its ``pos`` and its JSON as ``record``.

    ``limit`` names a column that caps the elements per page. Flattening is much faster when ``leading_objects`` from
    :func:`compute_page_stats` shows that all elements up to the limit are objects.
    """
    records = _element_texts("body", limit)
    if limit and "leading_objects" in pages.columns:
        records = coalesce(
            when(col(limit) <= col("leading_objects"), first_objects("body", limit)),
            records,
        )
    return pages.select("*", posexplode(records).alias("pos", "record")).drop("body")


def extract_kept_elements(walked_pages: DataFrame) -> DataFrame:
    """Return the elements a walk keeps, with a zero-based ``seq_no``. The input must include ``body``."""
    return flatten(walked_pages.where("kept > 0"), "kept").withColumn(
        "seq_no", F.expr("first_seq + pos")
    )


@takes_names
def _element_texts(body: Column, limit: Column | None) -> Column:
    items = unwrap(body)["items"]
    return transform(
        items if limit is None else F.slice(items, 1, limit), nodes.json_of
    )


@takes_names
def _count_leading_objects(are_objects: Column) -> Column:
    return array_position(array_append(are_objects, False), False) - 1
