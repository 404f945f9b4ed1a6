"""Jobs that serve a single read request or an entire request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from wattloom.operators import reads
from wattloom.operators.quarantine import to_quarantine_rows
from wattloom.operators.rows import union_all, union_with_label
from wattloom.runtime import create_small_dataframe
from wattloom.schema import REASON, REQUEST, TABLE_SCHEMAS, ZONE
from wattloom.sources.tables import publish_tables, read_table, read_tables

_RUN_ROUTES = {
    "range": (reads.range_requests, reads.answer_ranges),
    "list": (reads.page_requests, reads.answer_pages),
}


def read_zone(
    spark: SparkSession,
    source: str,
    store: str,
    route: str,
    zone_id: int,
    record_key: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    page_limit: int | None = None,
    page_skip: int | None = None,
) -> DataFrame:
    """Query one zone of a store for a ``record`` by key, the ``latest`` record, a time ``range`` or a ``list`` page.

    Applies the same rules as for logged requests, except that an invalid range or page raises ``ValueError``.
    """
    params = {
        REQUEST: 0,
        ZONE: zone_id,
        "store": store,
        "route": route,
        "record_key": record_key,
    }
    params |= {
        "start_date": start_date,
        "end_date": end_date,
        "page_limit": page_limit,
        "page_skip": page_skip,
    }
    request_log = create_small_dataframe(
        spark,
        [list(map(params.get, TABLE_SCHEMAS["read_requests"].names))],
        TABLE_SCHEMAS["read_requests"],
    )
    table = read_table(spark, source, reads.STORE_TABLES[store])
    if route in ("record", "latest"):
        return reads.lookup(request_log, table, store).drop(REQUEST)
    validator, handler = _RUN_ROUTES[route]
    request = validator(request_log, store)
    if reason := request.select(REASON).first()[0]:
        raise ValueError(f"The read is invalid: {reason}")
    return handler(request, table, store).drop(REQUEST).orderBy("row_no")


def serve_range_requests(
    spark: SparkSession, source: str, output: str, store: str
) -> DataFrame:
    """Return the rows for a store's range requests. Invalid requests are published as ``quarantine``."""
    request_log, table = read_tables(
        spark, source, "read_requests", reads.STORE_TABLES[store]
    )
    requests = reads.range_requests(request_log, store)
    publish_tables(
        {"quarantine": to_quarantine_rows(requests, "read_requests")}, output
    )
    return reads.answer_ranges(requests, table, store)


def serve_page_requests(
    spark: SparkSession, source: str, output: str, store: str
) -> DataFrame:
    """Return the rows for a store's paginated list requests. Invalid requests are published as ``quarantine``."""
    request_log, table = read_tables(
        spark, source, "read_requests", reads.STORE_TABLES[store]
    )
    requests = reads.page_requests(request_log, store)
    publish_tables(
        {"quarantine": to_quarantine_rows(requests, "read_requests")}, output
    )
    return reads.answer_pages(requests, table, store)


def serve_reads(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Serve all ``read_requests``, publishing one response table per store and request type, plus ``quarantine``.

    Returns the row count and distinct request count of each response table.
    """
    request_log, *store_tables = read_tables(
        spark, source, "read_requests", *reads.STORE_TABLES.values()
    )
    responses, rejected = {}, []
    for store, table in zip(reads.STORE_TABLES, store_tables, strict=True):
        ranges, pages = reads.range_requests(request_log, store), reads.page_requests(
            request_log, store
        )
        responses[f"lookup_{store}"] = reads.lookup(request_log, table, store)
        responses[f"range_{store}"] = reads.answer_ranges(ranges, table, store)
        responses[f"page_{store}"] = reads.answer_pages(pages, table, store)
        rejected += [
            to_quarantine_rows(requests, "read_requests")
            for requests in (ranges, pages)
        ]
    written = publish_tables(responses | {"quarantine": union_all(rejected)}, output)
    count_exprs = [
        count("*").alias("n_rows"),
        count_distinct(REQUEST).alias("n_requests"),
    ]
    return union_with_label(
        {name: written[name].agg(*count_exprs) for name in responses}, "table_name"
    )
