"""The upstream service-request endpoint as a Spark data source.

``remote_source(fetch)`` returns a Python data source named ``service_requests``. Reading it with a
``windows`` option (a JSON list of ``[month, start, end]``) creates one input partition per month
window, so executors page through the windows in parallel: each partition requests pages of
``page_size`` records in key order for ``start <= created_date < end`` and stops at the first short
page. Without windows it is a single scan with filter (``where``), projection (``select``), order,
``limit`` and ``offset`` applied by the service.

The page fetch is pluggable: by default an HTTP GET of the service's query API (optional app token,
60 s timeout, HTTP errors raise); any callable ``fetch(url, params, token) -> list[dict]`` can take
its place.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle

from civicpulse.schema import RAW_FIELDS

# The reader runs in executor Python workers, which need not have this package installed: ship
# this module's code with the data source instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_NAME = "service_requests"
OUTPUT_SCHEMA = ", ".join(f"{f} string" for f in RAW_FIELDS) + ", month string, row_pos bigint"


def http_fetch(url: str, params: dict, token: str | None = None, timeout: float = 60.0) -> list[dict]:
    """One page from the service's JSON query API."""
    import urllib.parse
    import urllib.request

    request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}")
    if token:
        request.add_header("X-App-Token", token)
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.loads(response.read().decode("utf-8"))


def window_clause(start: str, end: str) -> str:
    return f"created_date >= '{start.replace(' ', 'T')}' AND created_date < '{end.replace(' ', 'T')}'"


def remote_source(fetch=None):
    """A data source class bound to ``fetch`` (HTTP by default); register it with the session."""
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    page_fetch = fetch or http_fetch

    class Window(InputPartition):
        def __init__(self, month, start, end):
            self.month, self.start, self.end = month, start, end

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.url = options.get("url", "")
            self.token = options.get("token")
            self.page_size = int(options.get("page_size", "50000"))
            self.pause = float(options.get("pause_seconds", "0.5"))
            self.where = options.get("where")
            self.select = options.get("select", ",".join(RAW_FIELDS))
            self.order = options.get("order", "unique_key")
            self.limit = int(options["limit"]) if "limit" in options else None
            self.offset = int(options.get("offset", "0"))
            self.windows = json.loads(options.get("windows", "[]"))

        def partitions(self):
            if not self.windows:
                return [Window(None, None, None)]
            return [Window(m, s, e) for m, s, e in self.windows]

        def read(self, partition):
            import time

            clauses = [c for c in [self.where, partition.start and window_clause(partition.start, partition.end)] if c]
            offset, remaining = self.offset, self.limit
            while True:
                size = self.page_size if remaining is None else min(self.page_size, remaining)
                if size <= 0:
                    return
                params = {"$select": self.select, "$order": self.order, "$limit": size, "$offset": offset}
                if clauses:
                    params["$where"] = " AND ".join(f"({c})" for c in clauses)
                page = page_fetch(self.url, params, self.token)
                for i, record in enumerate(page):
                    yield tuple(record.get(f) for f in RAW_FIELDS) + (partition.month, offset + i)
                if len(page) < size:
                    return
                offset += len(page)
                if remaining is not None:
                    remaining -= len(page)
                time.sleep(self.pause)

    class ServiceRequests(DataSource):
        @classmethod
        def name(cls):
            return SOURCE_NAME

        def schema(self):
            return OUTPUT_SCHEMA

        def reader(self, schema):
            return Reader(self.options)

    return ServiceRequests


def read_windows(spark, windows: list[tuple[str, str, str]], fetch=None, **options):
    """Records of the given (month, start, end) windows, one partition per window."""
    spark.dataSource.register(remote_source(fetch))
    reader = spark.read.format(SOURCE_NAME).option("windows", json.dumps([list(w) for w in windows]))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def scan(spark, fetch=None, **options):
    """One filtered, projected, ordered and limited scan of the endpoint."""
    spark.dataSource.register(remote_source(fetch))
    reader = spark.read.format(SOURCE_NAME)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
