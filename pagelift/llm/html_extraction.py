"""Extract the main text of web pages, selecting containers by a majority vote per host.

Scoring a page in isolation fails when a short article sits next to long, unmarked boilerplate. Hosts generate pages
from a few templates, so each page votes for the path of its best container, and paths that win on most of the host's
pages outweigh an individual page's scores. The same vote classifies the ambiguous parts of an article: they are
boilerplate if the host repeats their text under different titles.
"""

from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    expr,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    row_number,
    size,
    struct,
    xxhash64,
)

from pagelift.llm.batches import to_list_array, columns_except, with_arrow_columns
from pagelift.llm.documents import text_or_empty
from pagelift.llm.html_containers import Page
from pagelift.llm.url_filter import extract_host
from pagelift.operators.joins import Lookup, attach
from pagelift.storage import stage

MIN_VOTES = 3
# Maximum number of majority paths joined to every page of a host. The rest are joined only to pages that contain them.
PATHS_PER_HOST = 32


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` for the article in each row's ``html``, using votes from the host of its ``url``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden text and user comments are removed.
    Character references are decoded, whitespace is collapsed within blocks, and blocks are joined with newlines.

    Null or empty pages and pages without an article produce empty text. Pages of any length and depth are parsed in
    full, even if truncated. Pages without a host use only their own scores. Duplicate rows each vote and each get their
    text. Existing ``text`` and ``n_chars`` columns are replaced, and an empty input produces an empty output.
    """

    def extract_batch(htmls: pa.Array, host_odds: pa.Array) -> list[list]:
        pages_with_odds = zip(
            map(Page, htmls.to_pylist()),
            (dict(odds or ()) for odds in host_odds.to_pylist()),
        )
        texts = [
            page.text(page.best_path(odds), repeated=odds)
            for page, odds in pages_with_odds
        ]
        return [texts, [len(text) for text in texts]]

    votes = stage(_build_path_votes(pages))
    majority_paths = stage(_select_majority_paths(votes))
    rank = row_number().over(Window.partitionBy("host").orderBy(desc("won"), "path"))
    top_paths = majority_paths.withColumn("place", rank).where(
        f"place <= {PATHS_PER_HOST}"
    )
    odds = collect_set(struct("path", "odds"))
    odds_by_host = Lookup.of(
        top_paths.groupBy("host").agg(odds.alias("host_odds")),
        most=F.max(size("host_odds")),
    )

    df = pages.select(
        *_page_key(), struct(*columns_except(pages, ["text", "n_chars"])).alias("page")
    )
    df = attach(df, odds_by_host, ["host"], "left")
    odds_entries = col("host_odds")
    if odds_by_host.observed["most"] == PATHS_PER_HOST:
        overflow_paths = attach(
            votes,
            majority_paths.join(top_paths, ["host", "path"], "left_anti"),
            ["host", "path"],
        )
        odds_by_page = overflow_paths.groupBy("host", "page_key").agg(
            odds.alias("page_odds")
        )
        df = attach(df, odds_by_page, ["host", "page_key"], "left")
        odds_entries = concat(odds_entries, coalesce("page_odds", array()))
    inputs = [text_or_empty("page.html"), map_from_entries(odds_entries)]
    return with_arrow_columns(
        df, inputs, "text string, n_chars long", extract_batch
    ).select("page.*", "text", "n_chars")


def _build_path_votes(pages: DataFrame) -> DataFrame:
    """Return one row per container ``path`` of each page with a host, flagging the page's top path as ``is_best``.

    Each insert's hash is treated as a path that always wins. The page's ``story`` is set only on these rows.
    """

    def compute_votes(htmls: pa.Array) -> list:
        parsed = map(Page, htmls.to_pylist())
        votes = (
            (
                [*page.inserts, *page.scores],
                len(page.inserts),
                page.story(),
                page.best_path(),
            )
            for page in parsed
        )
        paths, *other_columns = zip(*votes)
        return [
            to_list_array(
                pa.array(chain.from_iterable(paths), pa.int64()), list(map(len, paths))
            ),
            *other_columns,
        ]

    df = pages.select(*_page_key(), "html").where("host IS NOT NULL")
    schema = "paths array<long>, inserts int, story long, choice long"
    exploded = with_arrow_columns(
        df, [text_or_empty("html")], schema, compute_votes
    ).select("*", posexplode("paths"))
    is_best_expr = "pos < inserts OR col = choice AS is_best"
    story_expr = "IF(pos < inserts, story, NULL) AS story"
    return exploded.selectExpr(
        "host", "page_key", "col AS path", is_best_expr, story_expr
    )


def _select_majority_paths(votes: DataFrame) -> DataFrame:
    """Return the ``odds`` of each ``host`` and ``path`` that wins on more than half of the host's pages containing it.

    Votes are partially aggregated before the shuffle, so a host with most of the pages does not cause shuffle skew.
    """
    vote_counts = votes.groupBy("host", "path").agg(
        expr("count_if(is_best) AS won"),
        expr("count_if(NOT is_best) AS lost"),
        expr("min(story) = max(story) AS in_one_story"),
    )
    majority_paths = vote_counts.where(
        f"won >= {MIN_VOTES} AND won > lost AND in_one_story IS NOT TRUE"
    )
    # Cube the odds so a clear majority overrides any page's scores, while a narrow one only breaks near-ties.
    return majority_paths.selectExpr(
        "host", "path", "won", "pow((won + 1) / (lost + 1), 3) AS odds"
    )


def _page_key() -> list[Column]:
    return [
        nullif(extract_host(col("url")), lit("")).alias("host"),
        xxhash64("html").alias("page_key"),
    ]
