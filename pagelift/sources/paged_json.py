"""``spark.read.format("paged_json")``: fetch the raw pages of a single account's collection in parallel.

Options (only the first two are required):

=================  ========================================================================================
``base_url``       Base URL of the API.
``entity``         A standard entity, or any name if ``endpoint`` is set.
``endpoint``       Path of a custom list endpoint, used with ``pagination`` and ``default_body`` (JSON).
``params``         JSON object of server-side filters, sent with every request.
``take``           Page size (default 100).
``max_records``    Maximum number of records to request.
``pages_per_task`` Maximum pages per partition (default 64), which limits what a failed task refetches.
``num_partitions`` Number of partitions for smaller collections (default 8). With 1, a single task fetches
                   pages sequentially without probing for the last page.
``start_page``     First page (default 0). ``start_seq`` is its record offset; ``end_page`` is exclusive.
``max_pages``      Raise an error if the collection has not ended after this many pages (default no limit).
``timeout``        Request timeout in seconds (default 30), with ``retries`` (2) and ``backoff`` (1).
``api_key_env``    Worker environment variable holding the API key (default ``PAGELIFT_API_KEY``).
``token_env``      Worker environment variable holding the bearer token (default ``PAGELIFT_TOKEN``).
``transport``      ``module:function`` factory for a custom transport, such as one that replays a recording.
=================  ========================================================================================

Every action refetches the data, one partition per available core, and may return pages past the end of the collection.
``operators.landing`` instead reads ``num_partitions`` ranges at a time, drops pages past the end, and saves the rest.
"""

import json
import math
import pkgutil
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field
from itertools import pairwise

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from pagelift.functions.requests import DEFAULT_TAKE, PAGING_KEYS
from pagelift.sources.catalog import PAGINATION_STYLES, STANDARD_ENDPOINTS
from pagelift.sources.http import (
    Client,
    Page,
    Response,
    Transport,
    open_http,
    parse_page,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = "entity string, page_no bigint, skip bigint, take int, url string, status int, is_json boolean, body string"
_STANDARD_ENDPOINTS_BY_ENTITY = {
    endpoint.entity: asdict(endpoint) for endpoint in STANDARD_ENDPOINTS
}


def read_pages(spark: SparkSession, **options: str | int | float | None) -> DataFrame:
    """Register and load the data source. Options set to None use their defaults."""
    spark.dataSource.register(PagedJsonSource)
    reader_options = {
        name: value for name, value in options.items() if value is not None
    }
    return spark.read.format(PagedJsonSource.name()).options(**reader_options).load()


class PagedJsonSource(DataSource):
    """Data source that returns one row per API response."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema) -> "PagedJsonReader":
        return PagedJsonReader(self.options)


@dataclass
class PageRange(InputPartition):
    """Input partition covering pages ``[start, end)``, or up to the end of the data if that comes first.

    ``known`` caches the responses fetched while probing for the last page (a few dozen at most).
    """

    start: int
    end: int
    known: dict[int, Response] = field(default_factory=dict)


class PagedJsonReader(DataSourceReader):
    """Validates options before any request, probes for the last page, and reads page ranges."""

    def __init__(self, options: Mapping[str, str]):
        self.entity = options["entity"]
        endpoint = _STANDARD_ENDPOINTS_BY_ENTITY.get(self.entity, {})
        path = options.get("endpoint", endpoint.get("path"))
        pagination = options.get("pagination", endpoint.get("pagination", "query"))
        self.params = json.loads(options.get("params") or "null") or {}
        if path is None:
            raise ValueError(
                f"Unknown entity {self.entity!r}: name a standard one or give its endpoint"
            )
        if pagination not in PAGINATION_STYLES:
            raise ValueError(f"Unknown pagination style {pagination!r}")
        if not isinstance(self.params, dict) or set(self.params) & set(PAGING_KEYS):
            raise ValueError("params must be a JSON object without skip and take")

        self.url = options["base_url"].rstrip("/") + path
        self.method = "GET" if pagination == "query" else "POST"
        defaults = (
            json.loads(options["default_body"])
            if "default_body" in options
            else endpoint.get("default_body")
        )
        self.defaults = defaults if defaults and self.method == "POST" else {}
        self.take = int(options.get("take", DEFAULT_TAKE))
        self.max_records = int(options.get("max_records", sys.maxsize))
        self.num_partitions = int(options.get("num_partitions", 8))
        self.pages_per_task = int(options.get("pages_per_task", 64))
        # At least two pages are needed to detect a server that ignores ``skip``.
        if self.num_partitions < 1 or self.pages_per_task < 2:
            raise ValueError(
                "num_partitions must be at least 1, and pages_per_task at least 2"
            )
        self.start_page = int(options.get("start_page", 0))
        self.start_seq = int(options.get("start_seq", self.start_page * self.take))
        self.end_page = int(options.get("end_page", sys.maxsize))
        self.max_pages = int(options.get("max_pages", sys.maxsize))
        self.client = Client(
            timeout=float(options.get("timeout", Client.timeout)),
            retries=int(options.get("retries", Client.retries)),
            backoff=float(options.get("backoff", Client.backoff)),
            api_key_env=options.get("api_key_env", "PAGELIFT_API_KEY"),
            token_env=options.get("token_env", "PAGELIFT_TOKEN"),
            open_transport=(
                pkgutil.resolve_name(options["transport"])
                if "transport" in options
                else open_http
            ),
        )

    @property
    def request(self) -> str:
        """Canonical string of all settings that determine which records the pages contain."""
        limit_suffix = (
            ""
            if self.max_records == sys.maxsize
            else f" up to {self.max_records} records"
        )
        payload = json.dumps(self._payload(0, self.take), sort_keys=True)
        return f"{self.entity} by {self.method} {self.url} {payload}{limit_suffix}"

    def partitions(self) -> list[PageRange]:
        if (
            self.num_partitions == 1
            or self.take <= 0
            or self.end_page <= self.start_page
        ):
            return [PageRange(self.start_page, self.end_page)]
        probed_pages: dict[int, Page] = {}
        num_pages = self._find_last_page(probed_pages) + 1 - self.start_page
        num_ranges = max(
            self.num_partitions, math.ceil(num_pages / self.pages_per_task)
        )
        start_pages = sorted(
            {self.start_page + num_pages * i // num_ranges for i in range(num_ranges)}
        )
        # The final range extends past the last page because the collection may grow during the read.
        ranges = [
            PageRange(start, end)
            for start, end in pairwise([*start_pages, self.end_page])
        ]
        for page_no, page in probed_pages.items():
            ranges[bisect_right(start_pages, page_no) - 1].known[page_no] = Response(
                page.status, page.body
            )
        return ranges

    def read(self, partition: PageRange) -> Iterator[tuple]:
        transport = self.client.open_transport()
        page = None
        remaining = self.max_records - self._records_before(partition.start)
        for page_no in range(partition.start, partition.end):
            take = min(self.take, remaining)
            if take <= 0:
                break
            is_cached = page_no in partition.known and take == self.take
            page = (
                parse_page(partition.known[page_no])
                if is_cached
                else self._ask(transport, page_no, take, page)
            )
            yield self.entity, page_no, page_no * self.take, take, self.url, page.status, page.is_json, page.body
            remaining = remaining - len(page.items) if len(page.items) >= take else 0

    def _find_last_page(self, probed_pages: dict[int, Page]) -> int:
        """Find the last page by exponential then binary search, since the API returns no total count.

        A bounded range that starts mid-collection most likely extends to ``end_page``, so its end is probed first.
        """
        transport = self.client.open_transport()

        def is_last_or_later(page_no: int) -> bool:
            if self._records_before(page_no + 1) >= self.max_records:
                return True
            probed_pages[page_no] = self._ask(
                transport, page_no, self.take, probed_pages.get(page_no // 2)
            )
            return len(probed_pages[page_no].items) < self.take

        max_page_no = self.end_page - 1
        low = high = self.start_page
        if self.start_page and self.end_page < sys.maxsize:
            high = max(low, min(max_page_no, self.max_pages - 1))
        while not is_last_or_later(high):
            if high == max_page_no:
                return max_page_no
            low = high + 1
            high = max(high + 1, min(2 * high, max_page_no, self.max_pages - 1))
        return bisect_left(range(high), True, lo=low, key=is_last_or_later)

    def _records_before(self, page_no: int) -> int:
        """Return a lower bound on the record count before ``page_no``, since a page may exceed the page size."""
        return self.start_seq + (page_no - self.start_page) * self.take

    def _payload(self, page_no: int, take: int) -> dict:
        return self.defaults | {"skip": page_no * self.take, "take": take} | self.params

    def _ask(
        self, transport: Transport, page_no: int, take: int, previous_page: Page | None
    ) -> Page:
        credentials = self.client.credentials()
        if not credentials:
            raise ValueError(
                f"No credentials: set {self.client.api_key_env} or {self.client.token_env} on the workers"
            )
        if page_no >= self.max_pages:
            raise RuntimeError(f"{self.url} has not ended after {self.max_pages} pages")
        payload = self._payload(page_no, take)
        return self.client.fetch_page(
            transport, self.method, self.url, payload, credentials, previous_page
        )
