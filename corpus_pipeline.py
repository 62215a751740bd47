"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the `labels`
and `benchmark` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wicketworks.llm import decontamination, minhash, packing, pii, quality
from wicketworks.llm.labels import QUALITY, THRESHOLD
from wicketworks.llm.queries import SEQUENCE_TOKENS, table, build_training_chunks
from wicketworks.session import materialize_as_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality score. Texts with no words are always dropped; without labels, all other rows are kept."""
    model = quality.fit_quality_model(
        docs, QUALITY.training_labels(table(spark, sf_dir, "labels"))
    )
    return docs.filter(quality.quality_score("text", model) >= THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity of five-word shingles. Rows with a null ID or no words are kept."""
    return minhash.drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or all of a shorter item. Null texts are kept."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars` for modified texts. No rows are dropped."""
    redacted_text = pii.redact_pii(col("text"))
    n_chars = when(redacted_text != col("text"), length(redacted_text)).otherwise(
        col("n_chars")
    )
    return docs.withColumns(
        {"text": redacted_text}
        | ({"n_chars": n_chars} if "n_chars" in docs.columns else {})
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token `ids` and sequence position. Null text yields only EOS."""
    return packing.pack(build_training_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
