"""Load each landed file exactly once, identified by name and modification time.

A load first records its files in `SEEN_FILES`, then processes them, and finally overwrites `DAY_DIGESTS`. A load
interrupted between the first and last steps is resumed with the same files before anything else is loaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wicketworks.functions.expressions import columns, aliased_columns
from wicketworks.operators.lookups import broadcast_if_small, prefilter_by_keys
from wicketworks.schema import SEEN_FILES, DAY_DIGESTS
from wicketworks.session import materialize
from wicketworks.sources.landing import IS_UNFINISHED_UPLOAD, LandingZone
from wicketworks.sources.warehouse import Load, Warehouse

type LoadFiles = Callable[[Load, DataFrame], None]


def load_all_files(
    landing: LandingZone, warehouse: Warehouse, load_files: LoadFiles
) -> None:
    """Pass every file to `load_files` in a single rebuild, resetting the ledger of processed files."""
    listing = _list_landing_files(landing)
    _run_load(
        warehouse.rebuild(),
        landing,
        load_files,
        listing,
        _compute_daily_digests(listing),
    )


def load_new_files(
    landing: LandingZone,
    warehouse: Warehouse,
    load_files: LoadFiles,
    max_files: int | None = None,
) -> None:
    """Pass unprocessed files to `load_files`, oldest first. Nothing is written if there are none.

    A batch ends after `max_files`, but files with the same timestamp stay together, so batching can't change which
    file counts as first.
    """
    listing = _list_landing_files(landing)
    unprocessed = pending = _find_unprocessed_files(listing, warehouse)

    def get_completed_day_digests(remaining: DataFrame) -> DataFrame:
        return _compute_daily_digests(listing).join(
            remaining.select("day").distinct(), "day", "left_anti"
        )

    last_load = warehouse.last_load(SEEN_FILES)
    if last_load and not last_load.has_written(DAY_DIGESTS):
        _run_load(
            last_load,
            landing,
            load_files,
            last_load.written(SEEN_FILES),
            get_completed_day_digests(pending),
        )
    while (watermark := _get_next_watermark(pending, max_files)) is not None:
        within_watermark = f"modified_ts <= TIMESTAMP_NTZ '{watermark}'"
        batch = pending.filter(within_watermark)
        pending = unprocessed.filter(f"NOT {within_watermark}")
        _run_load(
            warehouse.increment(),
            landing,
            load_files,
            batch,
            get_completed_day_digests(pending),
        )


def _run_load(
    load: Load,
    landing: LandingZone,
    load_files: LoadFiles,
    listing: DataFrame,
    digests: DataFrame,
) -> None:
    load.write(SEEN_FILES, listing)
    load_files(load, landing.read(listing))
    load.replacing().write(DAY_DIGESTS, digests)


def _list_landing_files(landing: LandingZone) -> DataFrame:
    completed_uploads = landing.listing().filter(f"NOT {IS_UNFINISHED_UPLOAD}")
    return completed_uploads.withColumns(columns(day="date(modified_ts)"))


def _compute_daily_digests(listing: DataFrame) -> DataFrame:
    return listing.groupBy("day").agg(
        *aliased_columns(digest="bit_xor(xxhash64(file_name, modified_ts))")
    )


def _find_unprocessed_files(listing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return files missing from the ledger. Only days whose digest changed are shuffled or read from the ledger."""
    if not warehouse.parts(SEEN_FILES):
        return listing
    changed_days = materialize(
        _compute_daily_digests(listing)
        .subtract(warehouse.read(DAY_DIGESTS))
        .select("day")
    )
    candidates = listing.join(broadcast_if_small(changed_days), "day", "left_semi")
    seen_files = prefilter_by_keys(warehouse.read(SEEN_FILES), changed_days, "day")
    return materialize(
        candidates.join(seen_files, ["file_name", "modified_ts"], "left_anti")
    )


def _get_next_watermark(pending: DataFrame, max_files: int | None) -> str | None:
    """Return the latest modification time in the next batch as a string, or None if no files are pending."""
    batch = (
        pending.select("modified_ts").orderBy("modified_ts").limit(max_files)
        if max_files
        else pending
    )
    return batch.selectExpr("string(max(modified_ts))").collect()[0][0]
