"""Entity resolution for player names on rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks.functions.expressions import aliased_columns, struct
from wicketworks.functions.json_text import ANY_KEY, TEXT
from wicketworks.layers.documents import unnest_rosters
from wicketworks.operators.graphs import connected_components
from wicketworks.operators.lookups import allow_skew_join
from wicketworks.session import materialize


def resolve_player_identities(raw_df: DataFrame) -> DataFrame:
    """Map each (team, player name) pair to a canonical identity: the minimum pair in its connected component.

    Pairs are linked transitively through shared registry codes. A matching name alone does not link them.
    """
    rosters = unnest_rosters(raw_df, registry={"people": {ANY_KEY: TEXT}})
    code_columns = aliased_columns(
        node=struct(team="country", player_name="player_name"),
        code="info.registry.people[player_name]",
    )
    codes = materialize(
        rosters.dropna(subset=["country", "player_name"])
        .select(*code_columns)
        .distinct()
    )
    # Link each node to one anchor per code, so a widely shared code does not produce a quadratic number of edges.
    anchors = (
        codes.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(*aliased_columns(anchor="min(node)"))
    )
    roots = connected_components(
        codes.join(allow_skew_join(anchors), "code").select("node", "anchor")
    )

    component_sizes = roots.groupBy("root").agg(
        *aliased_columns(members="count(*) + 1")
    )
    members = codes.select("node").distinct().join(roots, "node", "left")
    person_columns = aliased_columns(
        person_team="root.team",
        person_name="root.player_name",
        members="coalesce(members, 1L)",
    )
    return (
        members.selectExpr("node", "coalesce(root, node) AS root")
        .join(allow_skew_join(component_sizes), "root", "left")
        .select("node.*", *person_columns)
    )
