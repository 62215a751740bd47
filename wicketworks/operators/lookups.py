"""Lookup joins that handle skewed keys and lookup tables of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, levenshtein, try_subtract

from wicketworks.functions.expressions import (
    array,
    literal,
    aliased_columns,
    over,
    struct,
)
from wicketworks.functions.measures import or_zero, total

BROADCAST_LIMIT_SETTING = "spark.wicketworks.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
MAX_SCAN_RANGES = 16


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(side: DataFrame) -> bool:
    """Return whether `side`, which must have a flat schema, fits within the broadcast limit.

    Size is measured from the rows because these tables compress too well for file size to be a useful estimate.
    """
    if nested_columns := [name for name, dtype in side.dtypes if "<" in dtype]:
        raise TypeError(f"cannot measure the nested columns {nested_columns}")
    length_exprs = [
        or_zero(f"octet_length({name})")
        for name, dtype in side.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = " + ".join([f"{16 * len(side.columns)}L", *length_exprs])
    return side.selectExpr(total(row_bytes)).collect()[0][0] <= broadcast_limit(
        side.sparkSession
    )


def allow_skew_join(side: DataFrame) -> DataFrame:
    """Let adaptive query execution split the hot keys of a join with `side`.

    Spark splits a skewed partition only if both inputs come directly from a shuffle. An input just grouped
    by the join key would reuse its partitioning, and one task would get all rows of a hot key.
    """
    return side.hint("rebalance")


def too_large(side: DataFrame) -> DataFrame:
    """Apply `allow_skew_join` and hint a sort-merge join, preventing a broadcast whatever Spark's size estimate."""
    return allow_skew_join(side).hint("merge")


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Broadcast `side` if its measured size is within the limit; otherwise use a skew-aware sort-merge join."""
    return broadcast(side) if fits_broadcast(side) else too_large(side)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter `df` by the keys in `keys_df` without shuffling it. A later join must drop any false positives.

    Keys that fit in a broadcast are split into ranges at their widest gaps. The range predicates are pushed down, so
    Parquet skips the row groups between old and new keys. For larger key sets, only the min/max range is used.
    """
    distinct_keys = keys_df.select(key).dropna().distinct()
    dtype = dict(df.dtypes)[key]
    if can_broadcast := fits_broadcast(distinct_keys):
        ordered_keys = distinct_keys.coalesce(1).selectExpr(
            "*", "spark_partition_id() AS _all"
        )
        ordered_keys = ordered_keys.selectExpr(
            key,
            f"lag({key}) {over(['_all'], [key])} AS _before",
            f"max({key}) {over(['_all'])} AS _highest",
        )
        gap = (
            levenshtein(key, "_before")
            if dtype == "string"
            else try_subtract(key, "_before")
        )
        widest_gaps = ordered_keys.orderBy(gap.desc_nulls_first()).limit(
            MAX_SCAN_RANGES
        )
        bounds = (
            widest_gaps.orderBy(key)
            .selectExpr(f"string({key})", "string(nvl(_before, _highest))")
            .collect()
        )
        ranges = [
            (bound[0], next_bound[1])
            for bound, next_bound in zip(bounds, bounds[1:] + bounds[:1])
        ]
    else:
        ranges = (
            keys_df.selectExpr(
                f"string(min({key})) AS low", f"string(max({key})) AS high"
            )
            .dropna()
            .collect()
        )
    predicates = (
        f"{key} >= {literal(low)}::{dtype} AND {key} <= {literal(high)}::{dtype}"
        for low, high in ranges
    )
    in_range_df = df.filter(" OR ".join(predicates) or "false")
    return (
        in_range_df.join(broadcast(distinct_keys), key, "left_semi")
        if can_broadcast
        else in_range_df
    )


def attach(
    df: DataFrame,
    side: DataFrame,
    join_keys: Mapping[str, str],
    value_columns: Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join columns from the lookup table `side` onto `df`.

    `join_keys` and `value_columns` map output names to columns of `side`, so one table can be joined in several roles.
    """
    lookup_df = side.selectExpr(
        *(
            f"{column} AS {name}"
            for name, column in {**join_keys, **value_columns}.items()
        )
    )
    return df.join(lookup_df, list(join_keys), how)


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup of `values` from the table `side` by `key`. `roles` maps foreign key columns to output column names.

    `mentions` optionally lists the keys referenced by each `unit` group (a superset is fine), which avoids
    computing an expensive input twice.
    """

    side: DataFrame
    key: Sequence[str]
    values: Sequence[str]
    roles: Mapping[tuple[str, ...], tuple[str, ...]]
    mentions: DataFrame | None = None

    def key_in(self, key_columns: Sequence[str]) -> str:
        return struct(**dict(zip(self.key, key_columns)))

    def directories(
        self, df: DataFrame, unit: Sequence[str], map_column: str
    ) -> DataFrame:
        """For each `unit` group in `df`, build a map from the keys it references to their lookup values."""
        referenced_keys = self.mentions
        if referenced_keys is None:
            referenced_keys = df.selectExpr(
                *unit, f"inline({array(map(self.key_in, self.roles))})"
            )
        matched_df = (
            referenced_keys.distinct()
            .join(too_large(self.side), list(self.key))
            .repartition(*unit)
        )
        values_by_key = matched_df.groupBy(*unit, *self.key).agg(
            *aliased_columns(_values=f"collect_list({struct(*self.values)})")
        )
        map_expr = (
            f"map_from_entries(collect_list(struct({struct(*self.key)}, _values)))"
        )
        return values_by_key.groupBy(*unit).agg(
            *aliased_columns(**{map_column: map_expr})
        )


def join_lookups(
    df: DataFrame, lookups: Sequence[Lookup], unit: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to each lookup table once per role, using a `left` or `inner` join.

    Tables too large to broadcast would cost one skewed shuffle of `df` per role. Instead, each `unit` group gets small
    maps of only the keys it references, and `df` is shuffled once, by `unit`. The `unit` columns must be non-null,
    and each group should reference few keys.
    """
    map_columns = {
        lookup: f"_directory_{i}"
        for i, lookup in enumerate(lookups)
        if not fits_broadcast(lookup.side)
    }
    if map_columns:
        lookup_maps = (
            lookup.directories(df, unit, name) for lookup, name in map_columns.items()
        )
        combined_maps = reduce(
            lambda acc, map_df: acc.join(map_df, list(unit), "full"), lookup_maps
        )
        df = df.join(too_large(combined_maps), list(unit), "left")
    inline_function = {"left": "inline_outer", "inner": "inline"}[how]
    for lookup in lookups:
        for key_columns, output_columns in lookup.roles.items():
            if lookup in map_columns:
                lookup_expr = f"try_element_at({map_columns[lookup]}, {lookup.key_in(key_columns)})"
                df = df.selectExpr(
                    "*",
                    f"{inline_function}({lookup_expr}) AS ({', '.join(output_columns)})",
                )
            else:
                join_keys = dict(zip(key_columns, lookup.key))
                value_columns = dict(zip(output_columns, lookup.values))
                df = attach(df, broadcast(lookup.side), join_keys, value_columns, how)
    return df.drop(*map_columns.values())
