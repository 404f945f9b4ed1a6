"""Serve batches of logged read requests: key lookups, latest record, time ranges and pagination.

Ranges and pages both select consecutive rows in a zone's sort order. Each request is converted to start and
end row offsets, then joined only to the small chunks of the table that those offsets overlap.
The table is filtered to the requested zones and times before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    sequence,
    timestamp_micros,
    when,
)

from wattloom.functions.text import any_of, first_matching_label, is_object_id
from wattloom.functions.timestamps import MICROS_PER_DAY, parse_utc
from wattloom.operators.documents import DOCUMENT_COLUMNS, DOCUMENT_ORDER
from wattloom.operators.requests import deduplicate_log
from wattloom.operators.rows import (
    filter_time_range,
    with_columns_no_pushdown,
    top_per_group,
)
from wattloom.operators.series import Series, with_row_number, with_running_total
from wattloom.operators.skew import join_lookup, fanout_join, broadcast_or_materialize
from wattloom.runtime import materialize
from wattloom.schema import DOCUMENT_KEY, REASON, REQUEST, TABLE_SCHEMAS, TS, ZONE

DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 1000
_CHUNK_ROWS = 64
_TIME_BUCKET_MICROS = 16 * MICROS_PER_DAY
_MAX_IN_LIST_ZONES = 1000

STORE_TABLES = {"records": "energy_demand", "documents": "hourly_records"}
_COLUMNS = {
    "records": tuple(TABLE_SCHEMAS["energy_demand"].names),
    "documents": DOCUMENT_COLUMNS,
}
_ORDER = {"records": (TS,), "documents": DOCUMENT_ORDER}


def _select_read_requests(
    log: DataFrame, store: str, routes: Sequence[str]
) -> DataFrame:
    filtered_log = log.where((col("store") == store) & col("route").isin(*routes))
    return deduplicate_log(filtered_log.select(*TABLE_SCHEMAS["read_requests"].names))


def _build_zone_filter(zones: pa.ChunkedArray) -> Column:
    """Build a zone predicate for file skipping: an IN list, or a min/max range if there are too many zones."""
    zone_ids = sorted(zones.unique().drop_null().to_pylist())
    if len(zone_ids) > _MAX_IN_LIST_ZONES:
        return col(ZONE).between(zone_ids[0], zone_ids[-1])
    return (
        expr(f"{ZONE} IN ({', '.join(map(str, zone_ids))})") if zone_ids else lit(False)
    )


def _filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join the table to ``keys``, whose first column is the zone."""
    key_lookup = broadcast_or_materialize(keys.distinct())
    if key_lookup.small is not None:
        table = table.where(_build_zone_filter(key_lookup.small[ZONE]))
        if "_period" in keys.columns and key_lookup.small.num_rows:
            min_bucket, max_bucket = (
                pc.min_max(key_lookup.small["_period"]).as_py().values()
            )
            bounds = (
                min_bucket * _TIME_BUCKET_MICROS,
                (max_bucket + 1) * _TIME_BUCKET_MICROS - 1,
            )
            table = filter_time_range(
                table, *(timestamp_micros(lit(bound)) for bound in bounds)
            )
    return key_lookup.joined_to(table, keys.columns, "left_semi")


def _time_bucket(time_col: str) -> Column:
    return expr(
        f"(unix_micros({time_col}) - pmod(unix_micros({time_col}), {_TIME_BUCKET_MICROS})) DIV {_TIME_BUCKET_MICROS}"
    )


def prefilter_by_ranges(table: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter the table to each range's zone and the 16-day time buckets that the range overlaps."""
    buckets = explode(sequence(_time_bucket("start_ts"), _time_bucket("end_ts"))).alias(
        "_period"
    )
    return _filter_by_keys(
        table.withColumn("_period", _time_bucket(TS)), ranges.select(ZONE, buckets)
    ).drop("_period")


def lookup(log: DataFrame, table: DataFrame, store: str) -> DataFrame:
    """Serve ``record`` and ``latest`` requests for the ``records`` or ``documents`` store, each with a ``status``."""
    order_cols = _ORDER[store]
    key_col = order_cols[-1]
    raw_key = col("record_key")
    is_latest = col("route") == "latest"
    requests = _select_read_requests(log, store, ["record", "latest"]).withColumn(
        "_named", parse_utc(raw_key)
    )
    is_well_formed = is_latest | col("_named").isNotNull()
    if store == "documents":
        is_well_formed |= is_object_id(raw_key)
    parsed_requests = materialize(
        requests.select(
            REQUEST, ZONE, "route", "_named", is_well_formed.alias("_well_formed")
        ),
        "reads",
    )
    candidate_keys = _filter_by_keys(
        table.select(ZONE, *order_cols), parsed_requests.where(is_latest).select(ZONE)
    )
    latest_keys = top_per_group(
        candidate_keys, [ZONE], [desc(name) for name in order_cols]
    )
    resolved_requests = join_lookup(
        parsed_requests,
        latest_keys.select(ZONE, col(key_col).alias("_newest")),
        [ZONE],
        "left",
    ).select(
        REQUEST,
        ZONE,
        when(is_latest, col("_newest")).otherwise(col("_named")).alias("_key"),
        "_well_formed",
    )
    # Exclude null keys from the join, since they would all be shuffled to one task.
    keyed_requests = resolved_requests.where("_key IS NOT NULL")
    null_key_requests = resolved_requests.where("_key IS NULL")
    join_keys = [ZONE, "_key"]
    matched_rows = _filter_by_keys(
        table.select(*_COLUMNS[store], col(key_col).alias("_key")),
        keyed_requests.select(*join_keys),
    )
    results = fanout_join(keyed_requests, matched_rows, join_keys, "left").unionByName(
        null_key_requests, allowMissingColumns=True
    )
    status = first_matching_label(
        {
            "invalid": ~col("_well_formed"),
            "not_found": col(key_col).isNull(),
            "ok": lit(True),
        }
    )
    return results.select(REQUEST, ZONE, status.alias("status"), *_COLUMNS[store][1:])


def _with_range_bounds(requests: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        requests,
        {
            "start_ts": parse_utc(col("start_date")),
            "end_ts": parse_utc(col("end_date")),
        },
    )


def range_requests(log: DataFrame, store: str) -> DataFrame:
    """Return a store's ``range`` requests with ``start_ts``, ``end_ts`` and a ``reason`` if either is unparseable."""
    has_invalid_date = col("start_ts").isNull() | col("end_ts").isNull()
    return _with_range_bounds(_select_read_requests(log, store, ["range"])).withColumn(
        REASON, when(has_invalid_date, "bad_date")
    )


def page_requests(log: DataFrame, store: str) -> DataFrame:
    """Return a store's ``list`` requests with defaults applied and a ``reason`` for invalid ones.

    Only ``records`` supports date filters, and both dates are needed. Such a request is an unpaginated range query.
    """
    requests = _select_read_requests(log, store, ["list"]).fillna(
        {"page_limit": DEFAULT_PAGE_SIZE, "page_skip": 0}
    )
    error_conditions = {
        "bad_limit": ~col("page_limit").between(1, MAX_PAGE_SIZE),
        "bad_skip": col("page_skip") < 0,
    }
    if store == "records":
        requests = _with_range_bounds(requests)
        invalid_dates = [
            col(f"{bound}_date").isNotNull() & col(f"{bound}_ts").isNull()
            for bound in ("start", "end")
        ]
        error_conditions["bad_date"] = any_of(invalid_dates)
    return requests.withColumn(REASON, first_matching_label(error_conditions))


def answer_ranges(requests: DataFrame, table: DataFrame, store: str) -> DataFrame:
    """Return the rows in each valid request's inclusive time range, with ``row_no`` starting at 1."""
    ranges = requests.where(col(REASON).isNull() & (col("start_ts") <= col("end_ts")))
    candidate_rows = prefilter_by_ranges(table, ranges)
    return _fetch(
        _compute_range_offsets(ranges, candidate_rows, store), candidate_rows, store
    )


def answer_pages(requests: DataFrame, table: DataFrame, store: str) -> DataFrame:
    """Return the rows for each valid ``list`` request, with ``row_no`` starting at 1."""
    valid_requests = requests.where(col(REASON).isNull())
    if store == "documents":
        return _resolve_list_requests(valid_requests, table, store)
    is_range = col("start_ts").isNotNull() & col("end_ts").isNotNull()
    return _resolve_list_requests(
        valid_requests.where(~is_range), table, store
    ).unionByName(answer_ranges(valid_requests, table, store))


def _resolve_list_requests(
    requests: DataFrame, table: DataFrame, store: str
) -> DataFrame:
    start_offset = col("page_skip").cast("long")
    row_ranges = requests.select(
        REQUEST,
        ZONE,
        start_offset.alias("_skipped"),
        (start_offset + col("page_limit")).alias("_last"),
    )
    return _fetch(row_ranges, _filter_by_keys(table, requests.select(ZONE)), store)


def _compute_range_offsets(
    requests: DataFrame, table: DataFrame, store: str
) -> DataFrame:
    """Compute row offsets by sorting range boundaries with the table's timestamps and counting the rows before each."""
    start_kind, row_kind, end_kind = 0, 1, 2
    boundaries = requests.selectExpr(
        REQUEST,
        ZONE,
        f"stack(2, start_ts, {start_kind}, end_ts, {end_kind}) AS ({TS}, _kind)",
    )
    timestamps = table.select(ZONE, *_ORDER[store], lit(row_kind).alias("_kind"))
    kind = col("_kind")
    merged = boundaries.unionByName(timestamps, allowMissingColumns=True).withColumn(
        "_rows", (kind == row_kind).cast("long")
    )
    order_cols = [TS, "_kind", REQUEST, *_ORDER[store][1:]]
    cumulative_counts = with_running_total(
        Series.of(merged, [ZONE], order_cols), "_rows", "_preceding"
    ).rows
    row_ranges = (
        cumulative_counts.where(kind != row_kind)
        .groupBy(REQUEST, ZONE)
        .agg(F.min("_preceding").alias("_skipped"), F.max("_preceding").alias("_last"))
    )
    return materialize(row_ranges.where("_skipped < _last"), "runs")


def _fetch(row_ranges: DataFrame, table: DataFrame, store: str) -> DataFrame:
    """Fetch the rows numbered ``_skipped + 1`` through ``_last`` in each range's zone.

    Documents are numbered using only their keys. Payloads are then joined back for the requested chunks only.
    """

    def chunk_index(offset: Column) -> Column:
        return floor(offset / _CHUNK_ROWS)

    row_number = col("_number")
    start_offset = col("_skipped")
    end_offset = col("_last")
    join_keys = [ZONE, "_chunk"]
    projected = (
        table.select(ZONE, *_ORDER[store])
        if store == "documents"
        else table.select(*_COLUMNS[store])
    )
    numbered_rows = with_row_number(
        Series.of(projected, [ZONE], _ORDER[store]), "_number"
    ).to_frame()
    requested_chunks = row_ranges.withColumn(
        "_chunk",
        explode(sequence(chunk_index(start_offset), chunk_index(end_offset - 1))),
    )
    chunk_rows = broadcast_or_materialize(
        requested_chunks.select(*join_keys).distinct()
    ).joined_to(
        numbered_rows.withColumn("_chunk", chunk_index(row_number - 1)),
        join_keys,
        "semi",
    )
    if store == "documents":
        chunk_rows = chunk_rows.join(
            table.select(*_COLUMNS[store]).drop(TS), list(DOCUMENT_KEY)
        )
    matched_rows = fanout_join(requested_chunks, chunk_rows, join_keys).where(
        (row_number > start_offset) & (row_number <= end_offset)
    )
    return matched_rows.select(
        REQUEST, (row_number - start_offset).alias("row_no"), *_COLUMNS[store]
    )
