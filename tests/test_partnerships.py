"""The partnerships report sorts every delivery, so rows per task must not depend on the shuffle partition setting."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from tests.samples import delivery_row, create_df, header_row
from tests.support import rows, settings
from wicketworks import schema
from wicketworks.functions.expressions import columns
from wicketworks.layers.history import History
from wicketworks.reports import innings

MATCHES, BALLS = 4000, 300


def test_large_input_uses_more_partitions_than_configured(spark, nothing_is_small):
    match_numbers = columns(match_type_number=f"explode(sequence(1L, {MATCHES}))")
    headers_df = create_df(spark, schema.MATCH_CLEAN, [header_row(1)]).withColumns(
        match_numbers
    )
    first_balls_df = create_df(
        spark, schema.DELIVERY_CLEAN, [delivery_row(1, runs=1)]
    ).withColumns(match_numbers)
    deliveries_df = first_balls_df.withColumns(
        columns(ball_no=f"explode(sequence(1L, {BALLS}))")
    )
    history = History(
        {schema.MATCH_CLEAN: headers_df, schema.DELIVERY_CLEAN: deliveries_df}.get
    )

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        partition_totals = rows(
            innings.partnerships(history)
            .groupBy(spark_partition_id())
            .sum("balls", "end_score")
        )
    _, balls, scores = zip(*partition_totals)
    assert sum(balls) == sum(scores) == MATCHES * BALLS
    assert max(balls) <= 500_000
