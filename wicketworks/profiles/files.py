"""Profiling queries for the archived landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wicketworks import schema
from wicketworks.functions.expressions import aliased_columns
from wicketworks.layers.documents import with_info
from wicketworks.layers.raw import file_documents, split_documents
from wicketworks.operators.lookups import allow_skew_join
from wicketworks.operators.parsing import with_column_computed_once
from wicketworks.plans import ingest
from wicketworks.schema import DOCUMENT_KEY, MATCH_NUMBER
from wicketworks.session import materialize
from wicketworks.sources.extract import Extract
from wicketworks.sources.landing import LandingZone, filter_match_files
from wicketworks.sources.warehouse import Warehouse


def landing_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file statistics per landing zone folder, to help identify misplaced files."""
    agg_exprs = aliased_columns(
        files="count(*)", total_bytes="sum(size_bytes)", newest="max(modified_ts)"
    )
    with Extract(spark, data_dir).landing() as landing:
        return (
            LandingZone(spark, landing.root, prefix="")
            .listing()
            .groupBy("folder")
            .agg(*agg_exprs)
        )


def documents_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and loadable documents in each parseable file."""
    files = filter_match_files(Extract(spark, data_dir).read(schema.LANDED_FILES))
    output_columns = aliased_columns(
        stg_file_name="file_name",
        documents="bigint(size(reasons))",
        loadable="bigint(size(reasons) - size(array_compact(reasons)))",
    )
    return (
        with_column_computed_once(files, "reasons", f"({file_documents()}).reason")
        .filter("reasons IS NOT NULL")
        .select(*output_columns)
    )


def bulk_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the position and match number of each document in files that contain a JSON array."""
    files = filter_match_files(Extract(spark, data_dir).read(schema.LANDED_FILES))
    documents = split_documents(files.filter(r"file_text RLIKE '^\\s*\\['")).filter(
        "stg_file_row_number > 0"
    )
    return with_info(documents).select(*DOCUMENT_KEY, MATCH_NUMBER)


def documents_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's lineage and the name of the earliest file with the same content hash."""
    lineage = materialize(
        _read_landing_documents(spark, data_dir).select(*schema.LINEAGE_COLUMNS)
    )
    original_files = lineage.groupBy("stg_file_hashkey").agg(
        *aliased_columns(
            original_file_name="min_by(stg_file_name, struct(stg_modified_ts, stg_file_name))"
        )
    )
    return lineage.join(allow_skew_join(original_files), "stg_file_hashkey").select(
        *schema.LINEAGE_COLUMNS, "original_file_name"
    )


def root_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in each document's `meta`, `info` and `innings`, to help identify nearly empty documents."""
    size_columns = aliased_columns(
        meta_fields="bigint(array_size(array_distinct(json_object_keys(meta))))",
        info_fields="bigint(array_size(array_distinct(json_object_keys(info))))",
        innings_count="bigint(json_array_length(innings))",
    )
    return _read_landing_documents(spark, data_dir).select(*DOCUMENT_KEY, *size_columns)


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw load in a scratch warehouse, and count the loaded documents and the rejects per reason."""
    load = Warehouse.scratch(spark).increment()
    ingest.load_raw(
        load, filter_match_files(Extract(spark, data_dir).read(schema.LANDED_FILES))
    )
    loaded = load.written(schema.MATCH_RAW).selectExpr("'loaded' AS outcome")
    outcomes = loaded.union(load.written(schema.REJECTED_DOCUMENTS).select("reason"))
    return outcomes.groupBy("outcome").agg(*aliased_columns(records="count(*)"))


def _read_landing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    files = filter_match_files(Extract(spark, data_dir).read(schema.LANDED_FILES))
    return split_documents(files).filter("stg_file_row_number > 0")
