"""Apply change logs of creates, partial updates and deletes to whole tables.

Requests take effect sequentially, but are resolved without looping over each key's history. A key exists after any
POST and is absent after any DELETE, regardless of outcome, so the latest preceding POST or DELETE determines each
request's status. A field's value then comes from the latest successful request that set it. Both are nearest
non-null lookups over a ``Series``, which also handles skew by distributing the requests for a hot key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    desc,
    lit,
    max_by,
    struct,
    when,
)

from wattloom.functions.numbers import to_decimal
from wattloom.functions.text import any_of, first_matching_label
from wattloom.operators.cleaning import parse_energy_readings
from wattloom.operators.requests import DOCUMENT_FIELDS
from wattloom.operators.rows import drop_null, top_per_group
from wattloom.operators.series import Series, with_nearest_non_null
from wattloom.operators.skew import join_lookup
from wattloom.schema import (
    AMOUNT_TYPE,
    DEMAND_MEASURES,
    DOCUMENT_KEY,
    LOAD,
    REASON,
    RECORD_KEY,
    REQUEST,
    SEQ,
    TS,
    ZONE,
)

_INITIAL_SEQ = -(1 << 63)


@dataclass(frozen=True)
class TargetTable:
    """A table that requests write to, defined by its key columns and a payload-field-to-column mapping."""

    key: tuple[str, ...]
    fields: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.fields.values()]


RECORDS_TARGET = TargetTable(RECORD_KEY, {name: name for name in DEMAND_MEASURES})
DOCUMENTS_TARGET = TargetTable(DOCUMENT_KEY, DOCUMENT_FIELDS)


def resolve_record_outcomes(validated: DataFrame, demand: DataFrame) -> DataFrame:
    return _resolve_outcomes(validated, demand, RECORDS_TARGET)


def resolve_document_outcomes(validated: DataFrame, documents: DataFrame) -> DataFrame:
    """Like ``resolve_record_outcomes``, for documents. Fields are fully replaced, and weather defaults to empty."""
    return _resolve_outcomes(
        validated.withColumn("weather", coalesce("weather", array())),
        documents,
        DOCUMENTS_TARGET,
    )


def _resolve_outcomes(
    validated: DataFrame, existing: DataFrame, target: TargetTable
) -> DataFrame:
    """Return each request's key and ``status``, plus the resulting row for successful creates and updates."""
    key_columns = list(target.key)
    value_columns = list(target.fields.values())
    has_key = col(key_columns[-1]).isNotNull()
    requests = validated.where(has_key).select(
        REQUEST, "verb", "set_fields", *target.columns
    )
    # Treat each existing row as a synthetic POST that precedes every request.
    initial_events = existing.join(
        requests.select(*key_columns).distinct(), key_columns, "left_semi"
    ).select(
        lit(_INITIAL_SEQ).alias(REQUEST), lit("POST").alias("verb"), *target.columns
    )
    events = requests.unionByName(initial_events, allowMissingColumns=True)
    history = _with_status(Series.of(events, key_columns, [REQUEST], bulk=requests))
    resolved = _with_resolved_fields(history, target.fields).where(
        col("set_fields").isNotNull()
    )

    rejection_status = when(col(REASON).isNull(), "not_found").otherwise("invalid")
    rejected = validated.where(~has_key).select(
        REQUEST, *key_columns, rejection_status.alias("status")
    )
    return resolved.select(REQUEST, *key_columns, "status", *value_columns).unionByName(
        rejected, allowMissingColumns=True
    )


def _with_status(history: Series) -> Series:
    verb = col("verb")
    exists_after = when(verb.isin("POST", "DELETE"), verb == "POST")
    history = with_nearest_non_null(
        history.with_rows(history.rows.withColumn("present", exists_after)),
        ["present"],
        REQUEST,
    )
    exists_before = coalesce("present_before", lit(False))
    status = (
        when(verb == "POST", when(exists_before, "conflict").otherwise("created"))
        .when(~exists_before, "not_found")
        .when(verb == "DELETE", "deleted")
        .otherwise("updated")
    )
    return history.with_rows(history.rows.withColumn("status", status))


def _with_resolved_fields(history: Series, fields: Mapping[str, str]) -> DataFrame:
    created = col("status") == "created"
    updated = col("status") == "updated"
    # Wrap each value in a struct to distinguish an explicit null from a field the request does not set.
    assignments = {
        column: when(
            created | (updated & array_contains("set_fields", field)), struct(column)
        )
        for field, column in fields.items()
    }
    df = with_nearest_non_null(
        history.with_rows(history.rows.withColumns(assignments)),
        list(assignments),
        REQUEST,
    ).rows
    return df.withColumns(
        {
            column: when(
                created | updated, coalesce(column, f"{column}_before")[column]
            )
            for column in assignments
        }
    )


def compute_net_changes(outcomes: DataFrame, target: TargetTable) -> DataFrame:
    """Return the final state of each changed key, with ``is_present`` false if its last change was a delete."""
    successful = outcomes.where(col("status").isin("created", "updated", "deleted"))
    latest = top_per_group(successful, target.key, [desc(REQUEST)])
    return latest.select(
        *target.columns, (col("status") != "deleted").alias("is_present")
    )


def apply_outcomes(
    existing: DataFrame, outcomes: DataFrame, target: TargetTable
) -> DataFrame:
    """Return the table after applying all requests."""
    return apply_changes(existing, compute_net_changes(outcomes, target), target)


def apply_changes(
    existing: DataFrame, changes: DataFrame, target: TargetTable
) -> DataFrame:
    """Merge the output of ``compute_net_changes`` into the existing table."""
    unchanged = existing.select(*target.columns).join(
        changes, list(target.key), "left_anti"
    )
    return unchanged.unionByName(changes.where("is_present").drop("is_present"))


def cascade_deletes(child_df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Remove child rows whose parent record was ever deleted. Recreating the parent does not restore them."""
    deleted_keys = (
        outcomes.where(col("status") == "deleted").select(*RECORD_KEY).distinct()
    )
    return join_lookup(child_df, deleted_keys, RECORD_KEY, "left_anti")


def get_latest_feed_values(
    energy_feed: DataFrame, measures: Sequence[str] = DEMAND_MEASURES
) -> DataFrame:
    """Return each measure's last delivered non-null value that fits ``AMOUNT_TYPE``, per zone and valid timestamp."""
    readings = drop_null(parse_energy_readings(energy_feed, measures), [TS])
    decimal_readings = readings.withColumns(
        {name: to_decimal(col(name), AMOUNT_TYPE) for name in measures}
    )
    latest_values = [
        max_by(name, when(col(name).isNotNull(), col(SEQ))).alias(name)
        for name in measures
    ]
    return decimal_readings.groupBy(ZONE, TS).agg(*latest_values)


def upsert_demand(demand: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the non-null values of ``updates`` into ``demand`` and label each key with its ``change_kind``.

    A new key without a load cannot be stored; it is returned as ``skipped`` for the caller to filter out.
    """
    existing = demand.select(
        ZONE, TS, *[col(name).alias(f"old_{name}") for name in DEMAND_MEASURES]
    )
    values = {name: coalesce(name, f"old_{name}") for name in DEMAND_MEASURES}
    kinds = {
        "skipped": values[LOAD].isNull(),
        "inserted": col(f"old_{LOAD}").isNull(),
        "updated": any_of(
            ~value.eqNullSafe(col(f"old_{name}")) for name, value in values.items()
        ),
        "unchanged": lit(True),
    }
    merged = [value.alias(name) for name, value in values.items()]
    return existing.join(updates, [ZONE, TS], "full").select(
        ZONE, TS, *merged, first_matching_label(kinds).alias("change_kind")
    )
