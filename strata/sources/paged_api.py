"""A paged JSON API as a Spark data source.

The driver asks the API's meta endpoint for ``total`` once and plans
``ceil(total / per_page)`` pages; executors fetch the pages, a range of
pages per input partition, in parallel. Every record field is read as text
(numbers keep their literal text), so a declared string schema holds.

A request that does not answer 200, a body that is neither a list nor an
object, a meta answer without ``total`` or a page with fewer records than
planned fails the read.

The HTTP client is a small transport object chosen by name, so tests and
offline runs can serve pages from files: ``option("transport",
"package.module:Class")`` plus any ``transport.*`` options for it;
:class:`RecordedTransport` replays answers saved in a folder.

    spark.dataSource.register(PagedApiSource)
    df = (spark.read.format("paged_api")
          .option("base_url", "https://api.example.test/v1/breweries")
          .option("per_page", 200)
          .load())
"""

from __future__ import annotations

import importlib
import json
import math
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Fields of one directory record, all read as text.
DEFAULT_FIELDS = (
    "id,name,brewery_type,address_1,address_2,address_3,city,state_province,postal_code,"
    "country,longitude,latitude,phone,website_url,state,street"
)


class ApiError(RuntimeError):
    """The API answered something the extract cannot use."""


class HttpTransport:
    """Fetch ``<base_url>/meta`` and ``<base_url>?page=N&per_page=M`` over HTTP(S)."""

    def __init__(self, options: dict[str, str]):
        self.base_url = options["base_url"].rstrip("/")
        self.timeout = float(options.get("timeout", "30"))
        self.params = {k[len("param."):]: v for k, v in options.items() if k.startswith("param.")}

    def _get(self, url: str) -> tuple[int, str]:
        with urllib.request.urlopen(url, timeout=self.timeout) as resp:
            return resp.status, resp.read().decode("utf-8")

    def meta(self) -> tuple[int, str]:
        query = urllib.parse.urlencode(self.params)
        return self._get(f"{self.base_url}/meta" + (f"?{query}" if query else ""))

    def page(self, page: int, per_page: int) -> tuple[int, str]:
        query = urllib.parse.urlencode({**self.params, "page": page, "per_page": per_page})
        return self._get(f"{self.base_url}?{query}")


class RecordedTransport:
    """Serve recorded answers from a folder: ``meta.json`` and ``page-<N>.json``
    (one file per page at the recorded page size). Answers missing from the
    folder read as HTTP 404."""

    def __init__(self, options: dict[str, str]):
        folder = options["transport.folder"]
        self.folder = folder[len("file:"):] if folder.startswith("file:") else folder

    def _read(self, name: str) -> tuple[int, str]:
        import os

        path = os.path.join(self.folder, name)
        if not os.path.exists(path):
            return 404, ""
        with open(path, encoding="utf-8") as f:
            return 200, f.read()

    def meta(self) -> tuple[int, str]:
        return self._read("meta.json")

    def page(self, page: int, per_page: int) -> tuple[int, str]:
        return self._read(f"page-{page}.json")


def load_transport(options: dict[str, str]):
    """Build the transport named by the ``transport`` option (HTTP by default)."""
    name = options.get("transport")
    if not name:
        return HttpTransport(options)
    module, _, cls = name.partition(":")
    return getattr(importlib.import_module(module), cls)(options)


def _json_body(status: int, body: str, what: str):
    if status != 200:
        raise ApiError(f"{what}: HTTP status {status}")
    value = json.loads(body, parse_float=str, parse_int=str)
    if not isinstance(value, (list, dict)):
        raise ApiError(f"{what}: body is neither a list nor an object")
    return value


def plan_pages(total: int, per_page: int) -> int:
    """Pages needed for ``total`` records at ``per_page`` per page."""
    if per_page <= 0:
        raise ValueError("per_page must be positive")
    return math.ceil(total / per_page) if total > 0 else 0


@dataclass
class PageRange(InputPartition):
    first: int
    last: int


def _text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False)


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str], fields: list[str]):
        self.options = dict(options)
        self.fields = fields
        self.per_page = int(self.options.get("per_page", "50"))
        self.pages_per_partition = int(self.options.get("pages_per_partition", "10"))
        meta = _json_body(*load_transport(self.options).meta(), "meta")
        if not isinstance(meta, dict) or "total" not in meta:
            raise ApiError("meta: answer has no total")
        self.total = int(meta["total"])

    def partitions(self):
        pages = plan_pages(self.total, self.per_page)
        step = max(1, self.pages_per_partition)
        return [PageRange(p, min(p + step - 1, pages)) for p in range(1, pages + 1, step)]

    def read(self, partition: PageRange):
        transport = load_transport(self.options)
        for page in range(partition.first, partition.last + 1):
            records = _json_body(*transport.page(page, self.per_page), f"page {page}")
            if isinstance(records, dict):
                records = [records]
            expected = min(self.per_page, self.total - (page - 1) * self.per_page)
            if len(records) != expected:
                raise ApiError(f"page {page}: {len(records)} records, expected {expected}")
            for rec in records:
                yield tuple(_text(rec.get(f)) for f in self.fields) + (page,)


class PagedApiSource(DataSource):
    """``spark.read.format("paged_api")``: every record of a paged JSON API."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def _fields(self) -> list[str]:
        return [f.strip() for f in self.options.get("fields", DEFAULT_FIELDS).split(",") if f.strip()]

    def schema(self) -> str:
        return ", ".join(f"`{f}` string" for f in self._fields()) + ", page int"

    def reader(self, schema):
        return PagedApiReader(self.options, self._fields())
