"""Skew-aware window operations over many ordered series.

A window partitioned by zone alone would bottleneck on the largest zone. A ``Series`` splits every
disproportionately long series into consecutive blocks, and windows run per block. State that crosses block
boundaries (a running total, the nearest non-null value, the last few rows) is exchanged through tables
whose size depends only on the number of blocks. Results do not depend on where the boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from wattloom.functions.text import all_of
from wattloom.operators.rows import drop_null, top_per_group
from wattloom.operators.skew import (
    estimate_skew,
    materialize_block_summary,
    compute_task_count,
)
from wattloom.runtime import get_cluster_parallelism, materialize

BLOCK = "_block"
IS_BLOCK_OWNED = "_is_own"
IS_DUPLICATE = "is_repeat"
_PREVIOUS_BLOCK_END = "_previous_end"


@dataclass(frozen=True)
class Series:
    """Rows that form one series per value of the non-null ``keys``, each in ascending ``order``.

    ``rows`` holds the data and a block number. ``cut_filter`` is a predicate on the keys that matches every
    multi-block series, or None if no series is split. ``n_rows`` is the estimated row count, if known.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cut_filter: Column | None = None
    n_rows: float = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        bulk: DataFrame | None = None,
    ) -> Series:
        """Estimate series lengths from a sample and split the long series into blocks.

        If given, ``bulk`` is sampled instead of ``df``. It should be a cheaper-to-read subset that accounts for the skew.
        """
        return _split_into_blocks(
            df, keys, order, df if bulk is None else bulk
        ).transform(lambda rows: rows.drop(_PREVIOUS_BLOCK_END))

    @classmethod
    def whole(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Series:
        """Keep every series in a single block. Use for series of bounded length, such as one row per hour."""
        return cls(df.withColumn(BLOCK, lit(0)), tuple(keys), tuple(order))

    @property
    def is_cut(self) -> bool:
        return self.cut_filter is not None

    @property
    def block_keys(self) -> list[str]:
        return [*self.keys, BLOCK]

    @property
    def _n_tasks(self) -> int:
        return compute_task_count(self.rows.sparkSession, self.n_rows)

    @property
    def _task(self) -> str:
        """SQL expression for a block's partition ID. A series' blocks are assigned round-robin to avoid hash collisions."""
        return f"int(pmod(bigint(hash({', '.join(self.keys)})) + {BLOCK}, {self._n_tasks}))"

    @property
    def window_keys(self) -> list[str]:
        """SQL expressions identifying a block. Including the partition ID lets Spark reuse the ``by_block`` shuffle."""
        return [*self.block_keys, self._task] if self.is_cut else self.block_keys

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*map(expr, self.window_keys)).orderBy(*self.order)

    def by_block(self, df: DataFrame) -> DataFrame:
        """Repartition for a window. Otherwise Spark would coalesce blocks that are small in bytes but have many rows."""
        if self.is_cut:
            return df.repartitionById(self._n_tasks, expr(self._task))
        return (
            df.repartition(self._n_tasks, *self.keys)
            if self._n_tasks > get_cluster_parallelism(df.sparkSession)
            else df
        )

    def with_rows(self, df: DataFrame) -> Series:
        """Return a copy backed by ``df``, which must retain the key, order and block columns."""
        return replace(self, rows=df)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        return self.with_rows(func(self.rows))

    def settled(self, label: str) -> Series:
        """Materialize expensive rows if any series is split, since cross-block operations will read them again."""
        return self.with_rows(materialize(self.rows, label)) if self.is_cut else self

    def to_frame(self) -> DataFrame:
        return self.rows.drop(BLOCK)


def _split_into_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sample_source: DataFrame
) -> Series:
    """Add each row's block number and the sampled end boundary of the previous block."""
    sort_key = struct(*order)
    n_rows, sample = estimate_skew(sample_source.select(*keys, *order), keys)
    boundaries = (
        None if sample is None else _compute_block_boundaries(sample, keys, order)
    )
    boundary_table = None if boundaries is None else boundaries.toArrow()
    if not boundary_table:
        unsplit = Series.whole(
            df.withColumn(_PREVIOUS_BLOCK_END, when(lit(False), sort_key)), keys, order
        )
        return replace(unsplit, n_rows=n_rows)

    boundaries = broadcast(
        df.sparkSession.createDataFrame(boundary_table, boundaries.schema)
    )
    rows = df.join(boundaries, list(keys), "left").withColumn(BLOCK, lit(0))
    block = col(BLOCK)
    max_boundaries = max(
        len(series_boundaries) for series_boundaries in boundary_table["_ends"]
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = block + (1 << bit)
        rows = rows.withColumn(
            BLOCK,
            when(get("_ends", candidate - 1) < sort_key, candidate).otherwise(block),
        )
    rows = rows.select(
        *df.columns, BLOCK, get("_ends", block - 1).alias(_PREVIOUS_BLOCK_END)
    )
    cut_filter = all_of(
        col(key).isin(boundary_table[key].unique().to_pylist()) for key in keys
    )
    return Series(rows, tuple(keys), tuple(order), cut_filter, n_rows)


def _compute_block_boundaries(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the sorted block end boundaries of each long series."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    boundaries = sample.withColumn("_rank", rank).where(
        "_rank % _samples_per_block = 0"
    )
    return boundaries.groupBy(*keys).agg(
        sort_array(collect_set(struct(*order))).alias("_ends")
    )


def _join_block_carryover(
    series: Series, summary_exprs: Sequence[str], carryover_exprs: Sequence[str]
) -> DataFrame:
    """Join each row with the values carried over from the other blocks of its series.

    ``summary_exprs`` aggregate each block to one row. ``carryover_exprs`` are window functions over those rows, with
    ``{earlier}`` and ``{later}`` as placeholders for windows over the preceding and following blocks, nearest last.
    """
    keys = ", ".join(series.keys)
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    over_clauses = {
        "earlier": f"OVER (PARTITION BY {keys} ORDER BY {BLOCK} {frame})",
        "later": f"OVER (PARTITION BY {keys} ORDER BY {BLOCK} DESC {frame})",
    }
    block_summaries = (
        series.rows.where(series.cut_filter)
        .groupBy(*series.block_keys)
        .agg(*map(expr, summary_exprs))
    )
    carryover = block_summaries.selectExpr(
        *series.block_keys,
        *[expression.format(**over_clauses) for expression in carryover_exprs],
        f"count(*) OVER (PARTITION BY {keys}) AS _blocks",
    )
    carryover_lookup = materialize_block_summary(
        carryover.where("_blocks > 1").drop("_blocks")
    )
    return series.by_block(series.rows).join(
        carryover_lookup, series.block_keys, "left"
    )


def with_running_total(series: Series, value_col: str, output_col: str) -> Series:
    """Add the cumulative sum of an integer column, including the current row."""
    total = F.sum(value_col).over(
        series.window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return _add_block_offsets(series, total, f"sum({value_col})", output_col)


def with_row_number(series: Series, output_col: str = "row_no") -> Series:
    """Add a 1-based row number within each series."""
    return _add_block_offsets(
        series, row_number().over(series.window).cast("long"), "count(*)", output_col
    )


def _add_block_offsets(
    series: Series, local_value: Column, block_total_sql: str, output_col: str
) -> Series:
    if not series.is_cut:
        return series.with_rows(
            series.by_block(series.rows).withColumn(output_col, local_value)
        )
    rows = _join_block_carryover(
        series, [f"{block_total_sql} AS _total"], ["sum(_total) {earlier} AS _offset"]
    )
    return series.with_rows(
        rows.withColumn(output_col, local_value + coalesce("_offset", lit(0))).drop(
            "_offset"
        )
    )


def with_nearest_non_null(
    series: Series, columns: Sequence[str], position_col: str, look_ahead: bool = False
) -> Series:
    """Add ``<column>_before``, the last non-null value on an earlier row, and optionally ``<column>_after``.

    ``position_col`` must increase with the series order, and rows with the same position must have the same values.
    """
    over_prefix = f"OVER (PARTITION BY {', '.join(series.window_keys)} ORDER BY {', '.join(series.order)}"
    local_exprs = {}
    summary_exprs = []
    carryover_exprs = []
    for column in columns:
        non_null_position = f"if({column} IS NULL, NULL, {position_col})"
        local_exprs[f"{column}_before"] = (
            f"last({column}, true) {over_prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        summary_exprs.append(f"max_by({column}, {non_null_position}) AS {column}_last")
        carryover_exprs.append(
            f"last({column}_last, true) {{earlier}} AS {column}_before"
        )
        if look_ahead:
            local_exprs[f"{column}_after"] = (
                f"lead({column}) IGNORE NULLS {over_prefix})"
            )
            summary_exprs.append(
                f"min_by({column}, {non_null_position}) AS {column}_first"
            )
            carryover_exprs.append(
                f"last({column}_first, true) {{later}} AS {column}_after"
            )

    if not series.is_cut:
        return series.with_rows(
            series.rows.selectExpr(
                "*", *[f"{sql} AS {name}" for name, sql in local_exprs.items()]
            )
        )
    coalesced_exprs = [
        f"coalesce({sql}, {name}) AS {name}" for name, sql in local_exprs.items()
    ]
    return series.with_rows(
        _join_block_carryover(series, summary_exprs, carryover_exprs).selectExpr(
            *series.rows.columns, *coalesced_exprs
        )
    )


def with_overlap_rows(series: Series, lookback: int) -> DataFrame:
    """Pad each block with copies of the preceding ``lookback`` rows. ``IS_BLOCK_OWNED`` is false for the copies."""
    owned_rows = series.rows.withColumn(IS_BLOCK_OWNED, lit(True))
    if not series.is_cut:
        return owned_rows
    descending_order = [col(name).desc() for name in series.order]
    block_tails = top_per_group(
        series.rows.where(series.cut_filter),
        series.block_keys,
        descending_order,
        lookback,
    )
    # The lookback can span several short blocks, so copy a row to every block starting within the next `lookback` rows.
    following_window = (
        Window.partitionBy(*series.keys).orderBy(*series.order).rowsBetween(1, lookback)
    )
    target_blocks = array_remove(collect_set(BLOCK).over(following_window), col(BLOCK))
    overlap_rows = (
        block_tails.withColumn("_borrowers", target_blocks)
        .withColumn(BLOCK, explode("_borrowers"))
        .drop("_borrowers")
    )
    return series.by_block(
        owned_rows.unionByName(overlap_rows.withColumn(IS_BLOCK_OWNED, lit(False)))
    )


def apply_lookback_window(
    series: Series, lookback: int, func: Callable[[DataFrame, WindowSpec], DataFrame]
) -> Series:
    """Apply window functions that read at most ``lookback`` rows back, with the same result as on unsplit series."""
    return series.with_rows(
        func(with_overlap_rows(series, lookback), series.window)
        .where(IS_BLOCK_OWNED)
        .drop(IS_BLOCK_OWNED)
    )


def deduplicate_by_arrival(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    arrival_col: str,
    keep_duplicates: bool = False,
) -> Series:
    """Keep the first row to arrive for each non-null key and timestamp. Downstream windows reuse the shuffle and sort.

    With ``keep_duplicates``, later rows are retained, flagged by ``is_repeat`` and with their values set to null.

    Duplicates of a single reading may span blocks. A block's first row is a duplicate if and only if
    the previous block ends at the same timestamp.
    """
    series = _split_into_blocks(df, keys, [time_col, arrival_col], df)
    previous_time = coalesce(
        lag(time_col).over(series.window), col(_PREVIOUS_BLOCK_END)[time_col]
    )
    partitioned = series.by_block(drop_null(series.rows, [*keys, time_col]))
    flagged = partitioned.withColumn(
        IS_DUPLICATE, col(time_col).eqNullSafe(previous_time)
    )
    if not keep_duplicates:
        return series.with_rows(
            flagged.where(~col(IS_DUPLICATE)).drop(IS_DUPLICATE, _PREVIOUS_BLOCK_END)
        )
    masked_exprs = [
        f"if({IS_DUPLICATE}, NULL, {name}) AS {name}"
        for name in df.columns
        if name not in (*keys, time_col, arrival_col)
    ]
    return series.with_rows(
        flagged.selectExpr(
            *series.block_keys, time_col, arrival_col, IS_DUPLICATE, *masked_exprs
        )
    )
