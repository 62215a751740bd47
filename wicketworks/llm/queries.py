"""Queries that run each corpus operator with production settings on the full tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wicketworks.functions.expressions import aliased_columns, is_in
from wicketworks.llm import (
    backoff,
    decontamination,
    minhash,
    packing,
    pii,
    quality,
    toxicity,
    warc,
)
from wicketworks.llm.labels import QUALITY, TOXIC
from wicketworks.llm.threshold_search import quantise, top_inner_products
from wicketworks.llm.token_files import read_token_files, write_token_files
from wicketworks.llm.tokens import tokenize, vocabulary_file
from wicketworks.session import new_scratch_dir

SEQUENCE_TOKENS = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_training_chunks(documents: DataFrame) -> DataFrame:
    """Tokenise documents with word-level BPE, append end token 1, and split them into sequence-length chunks."""
    return packing.split_into_pieces(
        tokenize(documents, vocabulary_file("word_bpe_49k.json"), end_id=1),
        SEQUENCE_TOKENS,
    )


def huffman_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents as Huffman-coded byte-level BPE ids, read them back, and return their offsets and checksums."""
    output_dir = new_scratch_dir(spark, "tokens")
    documents = table(spark, folder, "documents")
    write_token_files(
        tokenize(documents, vocabulary_file("byte_bpe_50k.json"), end_id=0), output_dir
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents with word-bigram Jaccard similarity of at least 80%, marking each cluster's first as kept."""
    return minhash.near_duplicates(table(spark, folder, "documents"), shingle_words=2)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the kinds in `pii.BASE_KINDS`."""

    def format_spans(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)))"

    spans_df = table(spark, folder, "documents").select(
        "doc_id", pii.personal_data("text").alias("found")
    )
    counts = {
        f"n_{kind}": f"bigint(size(filter(found, span -> span.kind = '{kind}')))"
        for kind in pii.BASE_KINDS
    }
    base_spans = f"filter(found, span -> {is_in('span.kind', pii.BASE_KINDS)})"
    return spans_df.select(
        "doc_id",
        *aliased_columns(
            **counts,
            base_sha256=f"sha2({format_spans(base_spans)}, 256)",
            spans=format_spans("found"),
        ),
    )


def deduplicated_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to payload-deduplicated WARC files, then read back each record's metadata with revisits resolved."""
    output_dir = new_scratch_dir(spark, "archives")
    pages = table(spark, folder, "pages")
    captures = pages.select(
        "page_id", "url", *aliased_columns(date="string(NULL)", payload="binary(html)")
    )
    warc.write_archives(warc.deduplicate(captures), output_dir)
    records = warc.resolve_revisits(warc.read_archives(spark, output_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours by integer inner product for each vector whose id is divisible by 50."""
    vectors = quantise(table(spark, folder, "embeddings"))
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    matches = decontamination.find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    summary = aliased_columns(
        n_hit="bigint(size(hit_words))",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(concat_ws(',', sort_array(CAST(item_ids AS array<string>))), 256)",
        contaminated="size(hit_words) > 0",
    )
    return matches.select("doc_id", "n_words", *summary)


def backoff_perplexities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's perplexity under a stupid-backoff trigram model trained on all other documents."""
    scores = backoff.backoff_scores(table(spark, folder, "documents"))
    column_names = ("n_unknown", "n_unigram", "n_bigram", "n_trigram")
    match_counts = (
        col("matched")[order].alias(name) for order, name in enumerate(column_names)
    )
    return scores.select(
        "doc_id", "n_words", "log10_score", "perplexity", *match_counts
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a quality classifier with a third of the labels held out, and score every document."""
    documents = table(spark, folder, "documents")
    model = quality.fit_quality_model(
        documents, QUALITY.training_labels(table(spark, folder, "labels"))
    )
    return QUALITY.verdicts(
        documents.select("doc_id", quality.quality_score("text", model).alias("score"))
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Bin-pack all documents into 4096-token sequences, and return each piece's position and checksum."""
    pieces = build_training_chunks(table(spark, folder, "documents"))
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a toxicity classifier with a fifth of the labels held out, and score every document after deobfuscation."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit_toxicity_model(
        documents, TOXIC.training_labels(table(spark, folder, "labels"))
    )
    return TOXIC.verdicts(toxicity.toxicity_scores(documents, model))
