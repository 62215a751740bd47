"""Ordered scans over groups that may be too large for one task.

A window over a whole group sends all its rows to one task. Instead, each group is split into chunks by its first
ordering column, typically a date. Chunks are scanned in parallel; a second window over one summary row per chunk
then supplies the context from preceding and following chunks.

Group, order and value columns must not be null, and the ordering must be unique within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wicketworks.functions.expressions import (
    array,
    columns,
    aliased_columns,
    over,
    struct,
)


def collapse_runs(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per run of consecutive equal values (gaps and islands), with its 1-based `run_no` and `length`.

    The structs `opening` and `closing` hold the ordering columns of the run's first and last rows. `successor` holds
    those of the next row, or null for the group's last run.
    """
    chunk_key = [*group_cols, order_cols[0]]
    chunk_window = over(chunk_key, order_cols)
    group_window = over(group_cols, order_cols[:1])
    scan_cols = columns(
        _at=struct(*order_cols),
        _next=f"lead({struct(*order_cols)}) {chunk_window}",
        _head=f"first({struct(at=struct(*order_cols), value=value_col)}) {chunk_window}",
        _opens=f"{value_col} <> lag({value_col}) {chunk_window}",
        _closes=f"{value_col} <> lead({value_col}) {chunk_window}",
        _position=f"row_number() {chunk_window}",
    )
    scanned = df.withColumns(scan_cols).withColumns(
        columns(_changes=f"count_if(_opens) {chunk_window}")
    )

    # Use the last row of each chunk as its summary.
    boundary_cols = columns(
        _chunk_opens=f"NOT (_head.value <=> lag({value_col}) {group_window})",
        _chunk_closes=f"NOT ({value_col} <=> lead(_head.value) {group_window})",
        _after=f"lead(_head.at) {group_window}",
        _rows_before=f"sum(_position) {group_window} - _position",
    )
    first_run = (
        f"sum(_changes + int(_chunk_opens)) {group_window} - _changes AS _first_run"
    )
    context = (
        scanned.filter("_next IS NULL")
        .withColumns(boundary_cols)
        .selectExpr(*chunk_key, *boundary_cols, first_run)
    )

    run_aggs = aliased_columns(
        length="max(_rows_before + _position) - min(_rows_before + _position) + 1",
        opening="min(_at)",
        closing="max(_at)",
        successor="max_by(coalesce(_next, _after), _at)",
    )
    return (
        scanned.join(context, chunk_key)
        .filter("coalesce(_opens, _chunk_opens) OR coalesce(_closes, _chunk_closes)")
        .groupBy(
            *group_cols, *aliased_columns(run_no="_first_run + _changes"), value_col
        )
        .agg(*run_aggs)
    )


def with_running_history(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    lookback: int,
) -> DataFrame:
    """Add a running total and recent history to each row.

    `running_total` sums `value_col` up to and including the row, `recent` lists its latest `lookback` values, newest
    first, and `previous` is the first ordering column of the preceding row, or null.
    """
    chunk_key = [*group_cols, order_cols[0]]
    chunk_window = over(chunk_key, order_cols)
    group_window = over(group_cols, order_cols[:1])
    recent_values = array(
        f"lag({value_col}, {offset}) {chunk_window}" for offset in range(lookback)
    )
    scanned = df.withColumns(
        columns(
            _position=f"row_number() {chunk_window}",
            _is_last=f"lead({value_col}) {chunk_window} IS NULL",
            _total=f"sum({value_col}) {chunk_window}",
            _recent=f"array_compact({recent_values})",
        )
    )

    # Use the last row of each chunk as its summary.
    preceding_values = "collect_list(_recent) " + over(
        group_cols, order_cols[:1], f"ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
    )
    carryover_cols = aliased_columns(
        _earlier_total=f"sum(_total) {group_window} - _total",
        _earlier=f"slice(flatten(reverse({preceding_values})), 1, {lookback})",
        _earlier_chunk=f"lag({order_cols[0]}) {group_window}",
    )
    context = scanned.filter("_is_last").select(*chunk_key, *carryover_cols)

    history_cols = aliased_columns(
        running_total="_earlier_total + _total",
        recent=f"slice(concat(_recent, _earlier), 1, {lookback})",
        previous=f"IF(_position > 1, {order_cols[0]}, _earlier_chunk)",
    )
    return scanned.join(context, chunk_key).select(*df.columns, *history_cols)
