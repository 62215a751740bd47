"""Classifier labels and their train/holdout split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32

THRESHOLD = 0.5


@dataclass(frozen=True)
class LabelTarget:
    """A binary label column. A document is held out when `crc32(string(doc_id)) % modulus == remainder`."""

    column: str
    modulus: int
    remainder: int

    def is_held_out(self) -> Column:
        return (crc32(col("doc_id").cast("string")) % self.modulus).eqNullSafe(
            self.remainder
        )

    def training_labels(self, labels: DataFrame) -> DataFrame:
        """Return one `label` per `doc_id` in the training split, ignoring nulls and averaging duplicates."""
        train_df = labels.filter(
            ~self.is_held_out()
            & col("doc_id").isNotNull()
            & col(self.column).isNotNull()
        )
        return train_df.groupBy("doc_id").agg(avg(self.column).alias("label"))

    def verdicts(self, scores: DataFrame) -> DataFrame:
        """Threshold the scores and return `doc_id`, `held_out`, `score` and the `predicted` label."""
        predicted = (col("score") >= THRESHOLD).cast("int")
        return scores.select(
            "doc_id",
            self.is_held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
        )


QUALITY = LabelTarget("quality", modulus=3, remainder=1)
TOXIC = LabelTarget("toxic", modulus=5, remainder=0)
