"""Incremental aggregates over records that may be resent, with retraction of superseded versions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from wicketworks import schema
from wicketworks.functions.cricket import IS_BALL
from wicketworks.functions.expressions import columns, aliased_columns, struct
from wicketworks.functions.measures import or_na, total
from wicketworks.operators.lookups import fits_broadcast, prefilter_by_keys
from wicketworks.operators.versions import first_per_key, last_per_key
from wicketworks.reports.teams import POINTS_EXPR, explode_by_team
from wicketworks.schema import (
    LOAD_KEY,
    MATCH_LOAD_KEY,
    MATCH_NUMBER,
    Table,
    bigint_columns,
    string_columns,
)
from wicketworks.session import materialize
from wicketworks.sources.warehouse import Load, Warehouse
from wicketworks.streaming import runner


@dataclass(frozen=True)
class RunningTotals:
    """Running sums per `group`, with each record deduplicated to its earliest or latest loaded version.

    A journal records added versions with sign 1 and retracted versions with sign -1. Each micro-batch
    applies its journal entries to the stored totals of the affected groups. It reads only the journal
    ranges covering its own matches, and keeps no in-memory state that would grow with the history.
    """

    name: str
    source: Table
    where: str
    record: tuple[str, ...]
    attributes: tuple[str, ...]
    latest_counts: bool
    to_groups: Callable[[DataFrame], DataFrame]
    group: tuple[str, ...]
    # SQL expression to sum for each total. The first must be a row count; a group is deleted when it drops to 0.
    measures: Mapping[str, str]

    @property
    def journal(self) -> Table:
        """The changelog table of added and retracted record versions."""
        column_types = {
            name: self.source.columns[name] for name in self._version_columns
        }
        return Table(
            "consumption",
            f"{self.name}_journal",
            {**column_types, "sign": "bigint"},
            ranged_by=MATCH_NUMBER,
        )

    @property
    def table(self) -> Table:
        """The table of current totals, upserted by `group`."""
        column_types = {**string_columns(*self.group), **bigint_columns(*self.measures)}
        count_column = next(iter(self.measures))
        return Table(
            "consumption",
            self.name,
            column_types,
            upsert_key=self.group,
            live_if=f"{count_column} > 0",
        )

    @property
    def _version_columns(self) -> tuple[str, ...]:
        return (*self.record, *LOAD_KEY, *self.attributes)

    def start(
        self,
        source_df: DataFrame,
        warehouse: Warehouse,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that updates `table` from streamed `source` rows, independent of order and batching."""
        versions_df = source_df.filter(self.where).select(*self._version_columns)
        return runner.start(
            self.name, versions_df, warehouse, self._apply, trigger_interval
        )

    def _apply(self, load: Load, versions_df: DataFrame) -> None:
        load.write(
            self.journal, self._journal_entries(load, self._best_of_batch(versions_df))
        )
        delta_exprs = {
            name: total(f"sign * ({expr})") for name, expr in self.measures.items()
        }
        totals_df = (
            self.to_groups(load.written(self.journal))
            .groupBy(*self.group)
            .agg(*aliased_columns(**delta_exprs))
        )
        if not load.starts_empty(self.table):
            stored_df = load.before(self.table).select(
                *self.group, *aliased_columns(stored=struct(*self.measures))
            )
            updated_measures = columns(
                **{
                    name: f"{name} + coalesce(stored.{name}, 0)"
                    for name in self.measures
                }
            )
            totals_df = totals_df.join(stored_df, list(self.group), "left").withColumns(
                updated_measures
            )
        load.write(self.table, totals_df)

    def _best(self, versions_df: DataFrame) -> DataFrame:
        return (last_per_key if self.latest_counts else first_per_key)(
            versions_df, self.record, LOAD_KEY
        )

    def _best_of_batch(self, df: DataFrame) -> DataFrame:
        """Deduplicate a micro-batch to one version per record.

        When a match has many records, only the few matches that appear in multiple loads are shuffled,
        provided their keys are small enough to broadcast.
        """
        if self.record == (MATCH_NUMBER,):
            return self._best(df)
        load_counts_df = (
            df.select(*MATCH_LOAD_KEY).distinct().groupBy(MATCH_NUMBER).count()
        )
        resent_keys_df = materialize(load_counts_df.filter("count > 1").drop("count"))
        if not fits_broadcast(resent_keys_df):
            return self._best(df)
        resent_df = df.join(broadcast(resent_keys_df), MATCH_NUMBER, "left_semi")
        return df.join(
            broadcast(resent_keys_df), MATCH_NUMBER, "left_anti"
        ).unionByName(self._best(resent_df))

    def _journal_entries(self, load: Load, incoming_df: DataFrame) -> DataFrame:
        """Return additions for new or superseding versions, and retractions for the versions they replace."""
        if load.starts_empty(self.journal):
            return incoming_df.withColumns(columns(sign="1"))
        incoming_df = materialize(incoming_df)
        journal_df = load.before(self.journal, near=incoming_df.select(MATCH_NUMBER))
        current_df = self._best(
            prefilter_by_keys(journal_df, incoming_df, MATCH_NUMBER)
        )
        version_struct = struct(*self._version_columns)
        new_df = incoming_df.select(
            *self.record,
            *aliased_columns(new=version_struct, new_load=struct(*LOAD_KEY)),
        )
        old_df = current_df.select(
            *self.record,
            *aliased_columns(old=version_struct, old_load=struct(*LOAD_KEY)),
        )
        return (
            new_df.join(old_df, list(self.record), "left")
            .filter(
                f"old IS NULL OR new_load {'>' if self.latest_counts else '<'} old_load"
            )
            .selectExpr("stack(2, 1, new, -1, old) AS (sign, version)")
            .filter("version IS NOT NULL")
            .select("version.*", "sign")
        )


# Each ball is counted once, using its earliest loaded version.
BATTING_TOTALS = RunningTotals(
    name="batting_totals",
    source=schema.DELIVERY_CLEAN,
    where=IS_BALL,
    record=(MATCH_NUMBER, "innings_no", "over_no", "ball_no"),
    attributes=("country", "batter", "runs"),
    latest_counts=False,
    to_groups=lambda balls_df: balls_df.withColumnRenamed("country", "team"),
    group=("team", "batter"),
    measures={
        "balls": "1",
        "runs": "runs",
        "fours": "int(runs = 4)",
        "sixes": "int(runs = 6)",
    },
)
# Each match is counted once, using its latest loaded version.
TEAM_STANDINGS = RunningTotals(
    name="team_standings",
    source=schema.MATCH_CLEAN,
    where=f"{MATCH_NUMBER} IS NOT NULL",
    record=(MATCH_NUMBER,),
    attributes=("season", "first_team", "second_team", "winner"),
    latest_counts=True,
    to_groups=lambda matches_df: explode_by_team(matches_df).withColumns(
        columns(season=or_na("season"))
    ),
    group=("season", "team"),
    measures={
        "played": "1",
        "won": "int(won)",
        "lost": "int(lost)",
        "points": POINTS_EXPR,
    },
)
