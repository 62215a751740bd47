"""Classify and deduplicate documents that share a match number. Only metadata is shuffled, not document bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks.functions.expressions import (
    columns,
    first_matching_label,
    aliased_columns,
    struct,
)
from wicketworks.functions.json_text import INTEGER, TEXT
from wicketworks.layers.documents import with_info
from wicketworks.layers.history import get_first_loads
from wicketworks.operators.lookups import prefilter_by_keys, allow_skew_join
from wicketworks.operators.parsing import decode
from wicketworks.operators.versions import last_per_key
from wicketworks.schema import (
    DOCUMENT_KEY,
    LINEAGE_COLUMNS,
    LOAD_KEY,
    MATCH_LOAD_KEY,
    MATCH_NUMBER,
    ROOT_FIELDS,
)
from wicketworks.session import materialize

_STATUS_CONDITIONS = {
    "no_number": f"{MATCH_NUMBER} IS NULL",
    "first": f"{struct(*LOAD_KEY)} = first_load",
    "copy": "fingerprint = first_fingerprint",
    "collision": "match_type IS DISTINCT FROM first_match_type",
}


def classify_documents(raw: DataFrame) -> DataFrame:
    """Assign each document a `status` relative to the first load of its match number, named in `first_file_name`.

    A later document is a `copy` if its root fields have identical text, a `collision` if it has the same
    match number but a different match type, and otherwise a `revision`.
    """
    fingerprint_expr = " || ".join(
        f"unhex(sha2({field}, 256))" for field in ROOT_FIELDS
    )
    decoded = with_info(
        raw.withColumns(columns(fingerprint=fingerprint_expr)), match_type=TEXT
    )
    index = materialize(
        decoded.select(*MATCH_LOAD_KEY, "fingerprint", "info.match_type")
    )
    first_loads = get_first_loads(index).select(
        MATCH_NUMBER,
        *aliased_columns(
            first_load=struct(*LOAD_KEY),
            first_fingerprint="fingerprint",
            first_match_type="match_type",
        ),
    )
    status_cols = aliased_columns(
        status=first_matching_label(_STATUS_CONDITIONS, "'revision'"),
        first_file_name="first_load.stg_file_name",
    )
    return index.join(allow_skew_join(first_loads), MATCH_NUMBER, "left").select(
        *DOCUMENT_KEY, MATCH_NUMBER, *status_cols
    )


def build_lineage_index(raw: DataFrame) -> DataFrame:
    """Materialize each document's lineage columns and match number."""
    return materialize(with_info(raw).select(*LINEAGE_COLUMNS, MATCH_NUMBER))


def find_documents_to_skip(
    index: DataFrame, stored_headers: DataFrame | None = None
) -> DataFrame:
    """Return the `build_lineage_index` rows that add no new match, with a `reason` of `no_number` or `resent`."""
    new_matches = get_first_loads(index)
    if stored_headers is not None:
        existing_keys = prefilter_by_keys(
            stored_headers.select(MATCH_NUMBER), index, MATCH_NUMBER
        )
        new_matches = new_matches.join(
            existing_keys.distinct(), MATCH_NUMBER, "left_anti"
        )
    reason = columns(reason=f"IF({MATCH_NUMBER} IS NULL, 'no_number', 'resent')")
    return index.join(
        new_matches.select(*LOAD_KEY), list(LOAD_KEY), "left_anti"
    ).withColumns(reason)


def get_latest_revisions(raw: DataFrame) -> DataFrame:
    """Return the match number and load key of each match's highest `meta.revision`, breaking ties by latest load."""
    decoded = decode(with_info(raw), "meta", {"revision": INTEGER}).filter(
        f"{MATCH_NUMBER} IS NOT NULL"
    )
    revisions = decoded.select(*MATCH_LOAD_KEY, "meta.revision")
    return last_per_key(revisions, [MATCH_NUMBER], ["revision", *LOAD_KEY]).drop(
        "revision"
    )
