"""A paged JSON API as a partitioned Spark source.

The reader plans one input partition per page (offset ``k * page_size`` up
to the row cap) and fetches pages on the executors, in parallel. Each page
is retried on 429 and 5xx responses, waiting ``min(cap, 2 ** attempt)``
seconds, up to five attempts; any other failure stops the job at once. The
rows it returns have the shape of saved responses (``api_pages``), so the
saved-page operators in ``fleetline.sources.api`` — first successful
response per offset, stop at the first short page, record numbering and
landing — apply unchanged.

The transport that performs one request is a plain function
``(url, params) -> (status, body)`` named by module path; the default uses
``urllib``. Tests pass a file-backed transport.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = (
    "page_id bigint, dataset string, request_offset bigint, request_limit int, "
    "fetched_at timestamp, http_status int, payload string"
)
MAX_ATTEMPTS = 5


class PageFetchFailed(RuntimeError):
    """A page failed with a final status, or kept failing after every retry."""


def http_get(url: str, params: dict) -> tuple[int, str | None]:
    """One GET request with query parameters; returns (status, body)."""
    from urllib.error import HTTPError
    from urllib.parse import urlencode
    from urllib.request import urlopen

    try:
        with urlopen(f"{url}?{urlencode(params)}", timeout=120) as response:
            return response.status, response.read().decode("utf-8")
    except HTTPError as err:
        body = err.read().decode("utf-8") if err.fp is not None else None
        return err.code, body


def load_transport(path: str) -> Callable[[str, dict], tuple[int, str | None]]:
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def retryable(status: int) -> bool:
    return status == 429 or 500 <= status <= 599


def fetch_page(
    transport: Callable[[str, dict], tuple[int, str | None]],
    url: str,
    params: dict,
    wait_cap: float = 60.0,
    sleep: Callable[[float], None] = time.sleep,
) -> list[tuple[int, str | None, dt.datetime]]:
    """Every response for one page, the last one successful; raises on final or exhausted failures."""
    responses = []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        status, body = transport(url, params)
        responses.append((status, body, dt.datetime.now(dt.timezone.utc)))
        if status == 200:
            return responses
        if not retryable(status) or attempt == MAX_ATTEMPTS:
            raise PageFetchFailed(f"{url} {params}: HTTP {status} after {attempt} attempt(s)")
        sleep(min(wait_cap, 2.0**attempt))
    raise PageFetchFailed(f"{url} {params}: no response")


class PagePartition(InputPartition):
    def __init__(self, index: int, offset: int):
        super().__init__(index)
        self.offset = offset


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.dataset = options.get("dataset", "records")
        self.page_size = int(options.get("page_size", 5000))
        self.max_rows = int(options["max_rows"]) if "max_rows" in options else None
        self.readers = int(options.get("readers", 32))
        self.where = options.get("where")
        self.order = options.get("order", ":id")
        self.transport = options.get("transport", "fleetline.sources.paged_api:http_get")
        self.wait_cap = float(options.get("wait_cap_seconds", 60))

    def partitions(self):
        if self.max_rows is None:
            return [PagePartition(i, i * self.page_size) for i in range(self.readers)]
        pages = max(1, -(-self.max_rows // self.page_size))
        return [PagePartition(i, i * self.page_size) for i in range(pages)]

    def read(self, partition: PagePartition) -> Iterator[tuple]:
        """The partition's page; without ``max_rows``, every page at its distance until one is short."""
        if self.max_rows is not None:
            yield from self.read_page(partition.offset, min(self.page_size, self.max_rows - partition.offset))
            return
        offset, full = partition.offset, True
        while full:
            for row in self.read_page(offset, self.page_size):
                full = row[5] == 200 and len(json.loads(row[6])) == self.page_size
                yield row
            offset += self.readers * self.page_size

    def read_page(self, offset: int, limit: int) -> Iterator[tuple]:
        transport = load_transport(self.transport)
        params = {"$limit": limit, "$offset": offset, "$order": self.order}
        if self.where:
            params["$where"] = self.where
        for attempt, (status, body, fetched_at) in enumerate(fetch_page(transport, self.url, params, self.wait_cap)):
            page_id = offset * MAX_ATTEMPTS + attempt
            yield (page_id, self.dataset, offset, params["$limit"], fetched_at, status, body)


class PagedApiSource(DataSource):
    """``spark.read.format("paged_json_api").option("url", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "paged_json_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(dict(self.options))


def register(spark) -> None:
    """Make the ``paged_json_api`` format available to ``spark.read``."""
    spark.dataSource.register(PagedApiSource)
