"""Paged REST sources as a Spark Python data source.

Each tenant is one input partition, so tenants are fetched in parallel on
executors; pages within a tenant are fetched in order. A page that fails
with 500/502/503/504 is retried with exponential backoff; paging stops after
the first page that fails or holds no cell, and at the page cap. Failed
responses are rows too, as received. Credentials travel as request headers
only: they never appear in a column or an error text.

Rows: ``source_unit, page, http_status, fetched_at, body, error``. The raw
pages are meant to be landed once (``cell_pages`` / ``plan_pages``) and
parsed from there, since every action on a live source would fetch again.

The transport is pluggable: option ``transport`` names a module-level
factory ``"package.module:function"`` returning ``fetch(url, headers,
timeout) -> (status, body)``; the default uses ``urllib``.
"""

from __future__ import annotations

import datetime as _dt
import importlib
import itertools
import json
import sys
import time
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from riskledger.sources.cells import page_rows

PAGE_SCHEMA = ("source_unit string, page int, http_status int, fetched_at timestamp, body string, "
               "error string")
RETRY_STATUSES = (500, 502, 503, 504)


def urllib_transport(**_options):
    """HTTP GET with ``urllib``; returns (status, body text)."""
    import urllib.error
    import urllib.request

    def fetch(url: str, headers: dict, timeout: float):
        req = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, None

    return fetch


def load_transport(spec: str | None, options: dict):
    if not spec:
        return urllib_transport(**options)
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)(**options)


def has_cells(body: str | None) -> bool:
    """True when the page holds a cell by the rules that parse it later."""
    return any(isinstance(cell, dict) and "header" in cell for row in page_rows(body) for cell in row)


def crawl(fetch: Callable[[int], tuple[int, str | None] | None], paged: bool = True, max_pages: int | None = None,
          retries: int = 5, pause: Callable[[int], None] = lambda attempt: None) -> Iterator[tuple]:
    """Ask for page after page: ``(page, http_status, fetched_at, body,
    error)`` of every answer, the one that ends the crawl included. ``fetch``
    returns None for a page that the source does not have."""
    for page in itertools.count(1) if max_pages is None else range(1, max_pages + 1):
        status, body, error = None, None, None
        for attempt in range(retries + 1):
            try:
                answer = fetch(page)
            except Exception as exc:
                status, body, error = None, None, f"request failed: {type(exc).__name__}"
                break
            if answer is None:
                return
            status, body = answer
            if status not in RETRY_STATUSES or attempt == retries:
                break
            pause(attempt)
        if error is None and status != 200:
            error = f"HTTP {status}"
        yield page, status, _now(), body, error
        if error is not None or not paged or not has_cells(body):
            return
    yield None, None, _now(), None, "page cap reached"


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


class TenantPartition(InputPartition):
    def __init__(self, unit: str):
        super().__init__(unit)
        self.unit = unit


class RestPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        tenants = json.loads(self.options.get("tenants", "{}"))
        return [TenantPartition(u) for u in sorted(tenants)]

    def read(self, partition):
        o = self.options
        tenants = json.loads(o.get("tenants", "{}"))
        creds = tenants.get(partition.unit, {})
        headers = {o.get("key_header", "X-API-Key"): creds.get("api_key", ""),
                   o.get("tenant_header", "X-Tenant-Key"): creds.get("tenant_key", "")}
        paged = o.get("paged", "true").lower() == "true"
        max_pages = int(o["max_pages"]) if paged and "max_pages" in o else None
        retries = int(o.get("retries", "5")) if paged else 0
        backoff = float(o.get("backoff", "2"))
        timeout = float(o.get("timeout", "60"))
        fetch = load_transport(o.get("transport"), {k: v for k, v in o.items() if k.startswith("transport.")})
        url = o["url"].replace("{unit}", partition.unit)
        if o.get("unit_in_path", "false").lower() == "true":
            url = f"{url.rstrip('/')}/{partition.unit}"

        def ask(page: int) -> tuple[int, str | None]:
            return fetch(f"{url}{'&' if '?' in url else '?'}page={page}" if paged else url, headers, timeout)

        def pause(attempt: int) -> None:
            time.sleep(min(backoff * (2 ** attempt), 60.0) * float(o.get("backoff_scale", "1")))

        for answer in crawl(ask, paged, max_pages, retries, pause):
            yield (partition.unit, *answer)


class RestPagesSource(DataSource):
    """``spark.read.format("rest_pages").option("url", ...).option("tenants",
    json).load()``; ``paged=false`` reads one response per tenant (the
    action-plan source)."""

    @classmethod
    def name(cls):
        return "rest_pages"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return RestPagesReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(RestPagesSource)


# Readers run in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
