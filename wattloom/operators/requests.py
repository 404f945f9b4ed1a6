"""Validation of logged write requests.

Both validators keep a request's raw columns and add ``reason``, which is null for valid requests. A valid request
also gets its key, its typed values and ``set_fields``, the fields it supplies. Only ``set_fields`` distinguishes an
omitted field from an explicit null. Rows are validated independently, so streaming input is supported. Use
``deduplicate_log`` to remove duplicate deliveries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    is_variant_null,
    lit,
    map_values,
    transform,
    when,
)

from wattloom.functions import json_values as json
from wattloom.functions.text import (
    all_matching_labels,
    all_of,
    any_of,
    first_matching_label,
    is_object_id,
)
from wattloom.functions.timestamps import parse_utc
from wattloom.operators.rows import with_columns_no_pushdown, top_per_group
from wattloom.runtime import configure
from wattloom.schema import (
    AMOUNT_TYPE,
    DEMAND_MEASURES,
    DEMAND_STRUCT,
    GENERATION_MAP,
    LOAD,
    REASON,
    REQUEST,
    TABLE_SCHEMAS,
    TS,
    WEATHER_ARRAY,
    WEATHER_MEASURES,
)

VERBS = ("POST", "PUT", "PATCH", "DELETE")
RAW_COLUMNS = tuple(TABLE_SCHEMAS["record_requests"].names)

# Maps each top-level field of a document payload to the stored column it sets.
DOCUMENT_FIELDS = {
    "timestamp": TS,
    "demand": "demand",
    "generation": "generation",
    "weather": "weather",
}
_NESTED_TYPES = {
    "demand": DEMAND_STRUCT,
    "generation": GENERATION_MAP,
    "weather": WEATHER_ARRAY,
}


def deduplicate_log(log: DataFrame, key: str = REQUEST) -> DataFrame:
    """Return one row per ``key`` from a log that may contain duplicate deliveries."""
    return top_per_group(log, [key], [key])


def _with_parsed_body(log: DataFrame) -> DataFrame:
    """Parse the payload into ``body``, which is null unless it is a JSON object. DELETE payloads are ignored."""
    configure(log.sparkSession)
    payload = when(col("verb") == "DELETE", "{}").otherwise(col("payload"))
    return with_columns_no_pushdown(
        log.select(*RAW_COLUMNS), {"body": json.as_object(json.parse_strict(payload))}
    )


def _apply_validation_rules(
    requests: DataFrame,
    rejection_rules: dict[str, Column],
    output_columns: dict[str, Column],
) -> DataFrame:
    validated = with_columns_no_pushdown(
        requests, {REASON: first_matching_label(rejection_rules)}
    )
    columns_if_valid = {
        name: when(col(REASON).isNull(), value)
        for name, value in output_columns.items()
    }
    return with_columns_no_pushdown(validated, columns_if_valid).select(
        *RAW_COLUMNS, REASON, *output_columns
    )


def validate_record_requests(log: DataFrame) -> DataFrame:
    """Validate writes to demand records. A POST's key is the payload's ``timestamp``, falling back to ``ts``."""
    body = col("body")
    is_post = col("verb") == "POST"
    payload_key = json.convert(coalesce(body["timestamp"], body[TS]), "string")
    raw_fields = {name: body[name] for name in DEMAND_MEASURES}
    typed_fields = {
        name: json.as_number(value, AMOUNT_TYPE.simpleString())
        for name, value in raw_fields.items()
    }
    key = parse_utc(when(is_post, payload_key).otherwise(col("record_key")))
    requests = _with_parsed_body(log).withColumns({TS: key} | typed_fields)
    rejection_rules = {
        "bad_verb": ~col("verb").isin(*VERBS),
        "bad_json": body.isNull(),
        "bad_time": col(TS).isNull(),
        "missing_load": is_variant_null(raw_fields[LOAD])
        | (is_post & raw_fields[LOAD].isNull()),
        "bad_value": any_of(
            ~json.is_empty(value) & col(name).isNull()
            for name, value in raw_fields.items()
        ),
    }
    set_fields = all_matching_labels(
        {name: value.isNotNull() for name, value in raw_fields.items()}
    )
    return _apply_validation_rules(
        requests,
        rejection_rules,
        {name: col(name) for name in (TS, *raw_fields)} | {"set_fields": set_fields},
    )


def _is_number_or_empty(value: Column) -> Column:
    return json.is_empty(value) | json.is_number(value)


def _has_numeric_fields(members: Column, field_names: Iterable[str]) -> Column:
    return members.isNotNull() & all_of(
        _is_number_or_empty(members[name]) for name in field_names
    )


def _is_valid_observation(members: Column) -> Column:
    return _has_numeric_fields(members, WEATHER_MEASURES) & (
        json.is_empty(members["city"]) | json.is_text(members["city"])
    )


def _all_elements_match(
    elements: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Check that the array is non-null and every element satisfies ``predicate``."""
    return coalesce(forall(elements, predicate), lit(False))


def validate_document_requests(log: DataFrame) -> DataFrame:
    """Validate writes to documents. A hexadecimal object ID is valid but matches no document, so its key is null."""
    body = col("body")
    is_post = col("verb") == "POST"
    raw_fields = {name: body[name] for name in DOCUMENT_FIELDS}
    parsed_columns = {
        TS: json.as_instant(raw_fields["timestamp"]),
        "_addressed": parse_utc(col("record_key")),
        "_demand": json.as_object(raw_fields["demand"]),
    }
    generation_values = map_values(json.as_object(raw_fields["generation"]))
    field_checks = {
        "timestamp": col(TS).isNotNull(),
        "demand": _has_numeric_fields(col("_demand"), DEMAND_MEASURES),
        "generation": json.is_empty(raw_fields["generation"])
        | _all_elements_match(generation_values, _is_number_or_empty),
        "weather": _all_elements_match(
            transform(json.as_array(raw_fields["weather"]), json.as_object),
            _is_valid_observation,
        ),
    }
    rejection_rules = {
        "bad_verb": ~col("verb").isin(*VERBS),
        "bad_id": ~is_post
        & col("_addressed").isNull()
        & ~is_object_id(col("record_key")),
        "bad_json": body.isNull(),
        "missing_field": is_post
        & (raw_fields["timestamp"].isNull() | raw_fields["demand"].isNull()),
        "bad_value": any_of(
            raw_fields[name].isNotNull() & ~is_valid
            for name, is_valid in field_checks.items()
        ),
    }
    output_columns = {
        "record_id": when(is_post, col(TS)).otherwise(col("_addressed")),
        "set_fields": all_matching_labels(
            {name: value.isNotNull() for name, value in raw_fields.items()}
        ),
        TS: col(TS),
        **{
            name: json.convert(raw_fields[name], data_type.simpleString())
            for name, data_type in _NESTED_TYPES.items()
        },
    }
    return _apply_validation_rules(
        _with_parsed_body(log).withColumns(parsed_columns),
        rejection_rules,
        output_columns,
    )


def get_invalid_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests with their raw columns and rejection reason."""
    return validated.where(col(REASON).isNotNull()).select(*RAW_COLUMNS, REASON)
