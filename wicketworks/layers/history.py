"""Read the clean tables, deduplicating matches that were loaded more than once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wicketworks.functions.cricket import FIELDING_SIDE
from wicketworks.functions.expressions import aliased_columns
from wicketworks.operators.versions import first_per_key
from wicketworks.schema import (
    DELIVERY_CLEAN,
    LOAD_KEY,
    MATCH_CLEAN,
    MATCH_LOAD_KEY,
    MATCH_NUMBER,
    PLAYER_CLEAN,
    SIDES,
)
from wicketworks.sources.extract import open_tables
from wicketworks.sources.warehouse import ReadTable


class History:
    """Lazy access to the clean tables of any source, such as `History(warehouse.read)`.

    Matches are deduplicated by keeping the first load. Rosters and deliveries join to it on both match number
    and load key, so a join key never covers more than one document's rows, however often a match is re-sent.
    """

    def __init__(self, read_table: ReadTable):
        self.read = read_table

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> History:
        """Open the history of the warehouse or extract in `data_dir`."""
        return cls(open_tables(spark, data_dir).read)

    @cached_property
    def headers(self) -> DataFrame:
        """Match headers from all loads."""
        return self.read(MATCH_CLEAN)

    @cached_property
    def rosters(self) -> DataFrame:
        """Roster rows from all loads."""
        return self.read(PLAYER_CLEAN)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Delivery rows from all loads."""
        return self.read(DELIVERY_CLEAN)

    @cached_property
    def matches(self) -> DataFrame:
        """Match headers, deduplicated to the first load of each match."""
        return get_first_loads(self.headers)

    def counted(self, df: DataFrame, *header: str) -> DataFrame:
        """Filter `df` to first loads, adding `match_id` and the `header` expressions evaluated on the match header."""
        headers = self.matches.selectExpr(
            *MATCH_LOAD_KEY, f"{MATCH_NUMBER} AS match_id", *header
        )
        return df.join(headers, list(MATCH_LOAD_KEY))

    def per_load(
        self, group_by: Sequence[str], measures: Mapping[str, str], where: str = "true"
    ) -> DataFrame:
        """Aggregate the deliveries of every load by the `group_by` expressions."""
        grouped = self.deliveries.filter(where).groupBy(
            *MATCH_LOAD_KEY, *map(expr, group_by)
        )
        return grouped.agg(*aliased_columns(**measures))

    def tally(
        self,
        group_by: Sequence[str],
        measures: Mapping[str, str],
        where: str = "true",
        header: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate like `per_load`, keeping only first loads. Only the aggregates are shuffled for the header join."""
        return self.counted(self.per_load(group_by, measures, where), *header)

    def tally_fielding(
        self,
        group_by: Sequence[str],
        measures: Mapping[str, str],
        where: str = "true",
        header: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate like `tally`, per fielding `team`. Rows whose batting team matches neither side are dropped."""
        totals = self.tally(
            ["country", *group_by], measures, where, [*SIDES.values(), *header]
        )
        return totals.selectExpr("*", f"{FIELDING_SIDE} AS team").filter(
            "team IS NOT NULL"
        )


def get_first_loads(headers: DataFrame) -> DataFrame:
    """Return the earliest load for each match number, dropping documents with a null match number."""
    return first_per_key(
        headers.filter(f"{MATCH_NUMBER} IS NOT NULL"), [MATCH_NUMBER], LOAD_KEY
    )


def filter_by_loads(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Keep the roster or delivery rows whose match load key appears in `headers`."""
    return df.join(headers.select(*MATCH_LOAD_KEY), list(MATCH_LOAD_KEY), "left_semi")
