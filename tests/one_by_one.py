"""Reference implementation that applies write requests sequentially to an in-memory dictionary."""

from __future__ import annotations

import json
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.comparison import normalize_timestamps, read_rows
from wattloom.schema import DEMAND_MEASURES, LOAD, WEATHER_MEASURES

_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?",
    re.ASCII,
)
_EMPTY_DOCUMENT = {"ts": None, "demand": None, "generation": None, "weather": []}


class InvalidRequestError(Exception):
    pass


def parse_iso_timestamp(text) -> datetime | None:
    if not isinstance(text, str) or not _TIMESTAMP_PATTERN.fullmatch(text):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    parsed = parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
    return (
        normalize_timestamps(parsed)
        if abs(parsed.utcoffset()) <= timedelta(hours=18)
        else None
    )


def parse_json(text):
    """Parse strict JSON with numbers as decimals. Return None for invalid input."""
    try:
        return json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except (TypeError, ValueError):
        return None


def _require(condition, reason: str) -> None:
    if not condition:
        raise InvalidRequestError(reason)


def _parse_body(request: dict) -> dict:
    body = {} if request["verb"] == "DELETE" else parse_json(request["payload"])
    _require(isinstance(body, dict), "bad_json")
    return body


def _parse_record(request: dict) -> tuple[datetime, dict]:
    body = _parse_body(request)
    is_post = request["verb"] == "POST"
    key = parse_iso_timestamp(
        body.get("timestamp", body.get("ts")) if is_post else request["record_key"]
    )
    _require(key, "bad_time")
    _require(body.get(LOAD, None if is_post else 0) is not None, "missing_load")
    values = {name: body[name] for name in DEMAND_MEASURES if name in body}
    for name, value in values.items():
        if value is not None:
            _require(
                isinstance(value, Decimal) and abs(value) < Decimal("99999999.995"),
                "bad_value",
            )
            values[name] = value.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
    return key, values


def _parse_numeric_fields(value, field_names) -> dict:
    _require(isinstance(value, dict), "bad_value")
    _require(
        all(isinstance(value.get(name), Decimal | None) for name in field_names),
        "bad_value",
    )
    return {
        name: None if value.get(name) is None else float(value[name])
        for name in field_names
    }


def _parse_document(request: dict) -> tuple[datetime | None, dict]:
    is_post = request["verb"] == "POST"
    record_key = request["record_key"]
    _require(
        is_post
        or parse_iso_timestamp(record_key)
        or re.fullmatch("[0-9a-fA-F]{24}", record_key or ""),
        "bad_id",
    )
    body, values = _parse_body(request), {}
    _require(not is_post or {"timestamp", "demand"} <= body.keys(), "missing_field")
    if "timestamp" in body:
        values["ts"] = parse_iso_timestamp(body["timestamp"])
        _require(values["ts"], "bad_value")
    if "demand" in body:
        values["demand"] = _parse_numeric_fields(body["demand"], DEMAND_MEASURES)
    if "generation" in body:
        generation = body["generation"]
        entries = (
            None
            if generation is None
            else sorted(_parse_numeric_fields(generation, generation).items())
        )
        values["generation"] = entries and [
            {"key": name, "value": value} for name, value in entries
        ]
    if "weather" in body:
        _require(isinstance(body["weather"], list), "bad_value")
        values["weather"] = [
            _parse_numeric_fields(reading, WEATHER_MEASURES)
            | {"city": reading.get("city")}
            for reading in body["weather"]
        ]
        _require(
            all(
                isinstance(reading["city"], str | None) for reading in values["weather"]
            ),
            "bad_value",
        )
    return values["ts"] if is_post else parse_iso_timestamp(record_key), values


class WriteLogReplay:
    """Replay a folder's write log, exposing per-request ``checks`` and ``outcomes`` and the table's ``final_rows``."""

    def __init__(self, folder: str, log_table: str) -> None:
        table, self.key, self.parse, self.blank = {
            "record_requests": (
                "energy_demand",
                "ts",
                _parse_record,
                dict.fromkeys(DEMAND_MEASURES),
            ),
            "document_requests": (
                "hourly_records",
                "record_id",
                _parse_document,
                _EMPTY_DOCUMENT,
            ),
        }[log_table]
        self.rows = {
            (row["zone_id"], row[self.key]): _with_generation_entries(row)
            for row in read_rows(folder, table)
        }
        self.checks = []
        self.outcomes = []
        self.deleted = set()
        for _, request in sorted(
            {row["request_id"]: row for row in read_rows(folder, log_table)}.items()
        ):
            self._handle(request)

    @property
    def final_rows(self) -> list[dict]:
        return list(self.rows.values())

    def _handle(self, request: dict) -> None:
        try:
            _require(request["verb"] in ("POST", "PUT", "PATCH", "DELETE"), "bad_verb")
            (key, values), reason = self.parse(request), None
            status = self._apply(request["verb"], (request["zone_id"], key), values)
        except InvalidRequestError as error:
            key, values, reason, status = None, None, str(error), "invalid"
        id_fields = {
            "request_id": request["request_id"],
            "zone_id": request["zone_id"],
            self.key: key,
        }
        result_row = (
            self.rows[request["zone_id"], key]
            if status in ("created", "updated")
            else dict.fromkeys(self.blank)
        )
        self.checks.append(id_fields | {"reason": reason, "values": values})
        self.outcomes.append(id_fields | result_row | {"status": status})

    def _apply(self, verb: str, key: tuple, values: dict) -> str:
        if verb == "POST":
            if key in self.rows:
                return "conflict"
            self.rows[key] = {"zone_id": key[0], self.key: key[1]} | self.blank | values
            return "created"
        if key not in self.rows:
            return "not_found"
        if verb == "DELETE":
            del self.rows[key]
            self.deleted.add(key)
            return "deleted"
        self.rows[key] = self.rows[key] | values
        return "updated"


def _with_generation_entries(row: dict) -> dict:
    if not row.get("generation"):
        return row
    return row | {
        "generation": [
            {"key": name, "value": value} for name, value in sorted(row["generation"])
        ]
    }
