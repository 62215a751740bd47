"""Data skew tests where one key holds nearly all rows. A many-to-many join on it would produce billions of rows."""

from __future__ import annotations

from tests.samples import delivery_row, create_df, header_row
from tests.support import rows
from wicketworks import schema
from wicketworks.audits import arrivals
from wicketworks.functions.expressions import columns
from wicketworks.layers import legacy, revisions
from wicketworks.layers.history import History
from wicketworks.models import identity
from wicketworks.reports import innings

COPIES = 100_000


def replicate_across_loads(spark, table, record: dict, **overrides: str):
    """Replicate a record across COPIES distinct loads. Expressions in `overrides` can use the `copy` index column."""
    replicated_df = (
        create_df(spark, table, [record])
        .selectExpr("*", f"explode(sequence(1L, {COPIES})) AS copy")
        .repartition(8)
    )
    return replicated_df.withColumns(
        columns(stg_file_row_number="copy", **overrides)
    ).drop("copy")


def test_repeatedly_loaded_match_avoids_join_explosion(spark, nothing_is_small):
    headers_df = replicate_across_loads(spark, schema.MATCH_CLEAN, header_row(1))
    deliveries_df = replicate_across_loads(
        spark, schema.DELIVERY_CLEAN, delivery_row(1), total="copy"
    )
    history = History(
        {schema.MATCH_CLEAN: headers_df, schema.DELIVERY_CLEAN: deliveries_df}.get
    )

    assert rows(innings.scorecard(history), "total_runs") == [(1,)]
    assert rows(
        arrivals.diff_ball_revisions(deliveries_df), "old_total", "new_total"
    ) == [(1, COPIES)]
    measures_df = legacy.with_side_measures(
        headers_df.select(schema.MATCH_NUMBER, *schema.SIDES.values()), deliveries_df
    )
    assert rows(measures_df, "bowls_played_by_team_a") == [(COPIES * COPIES,)]


def test_shared_match_number_and_registry_code_avoid_join_explosion(
    spark, nothing_is_small
):
    info_template = '{"match_type_number": 1, "players": {"T%06d": ["Ann"]}, "registry": {"people": {"Ann": "c"}}}'
    record = {**header_row(1), "meta": "{}", "innings": "[]"}
    raw_df = replicate_across_loads(
        spark, schema.MATCH_RAW, record, info=f"format_string('{info_template}', copy)"
    )

    assert rows(revisions.classify_documents(raw_df).groupBy("status").count()) == [
        ("first", 1),
        ("revision", COPIES - 1),
    ]
    assert rows(
        identity.resolve_player_identities(raw_df)
        .groupBy("person_team", "members")
        .count()
    ) == [("T000001", COPIES, COPIES)]
