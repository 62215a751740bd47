"""The landing zone: the directory tree where incoming match files are delivered."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wicketworks.functions.dates import to_utc_timestamp_ntz
from wicketworks.functions.expressions import literal, aliased_columns
from wicketworks.functions.measures import total
from wicketworks.operators.lookups import too_large
from wicketworks.options import ReadOptions
from wicketworks.session import configure, materialize
from wicketworks.sources import file_tasks
from wicketworks.sources.folders import HadoopFileSystem

# Expected location of match documents, relative to the landing root.
MATCH_FOLDER = "cricket/json"
# Number of directory levels to distribute across the cluster before each task lists its subtrees recursively.
FAN_OUT_LEVELS = 2
BYTES_PER_TASK = 512 * 1024 * 1024

_ENTRY_SCHEMA = (
    "file_name string, is_folder boolean, size_bytes bigint, modified_ts timestamp_ntz"
)
_FILE_SCHEMA = "file_name string, modified_ts timestamp_ntz, content binary"
# Hadoop tools add this suffix during an upload and rename the file on completion.
IS_UNFINISHED_UPLOAD = "file_name RLIKE '[.]_COPYING_(/|$)'"


class LandingZone:
    """Lists and reads the files at `prefix`, a directory or a single file under a landing root.

    File names are relative to the root and timestamps are in UTC. `options` controls how loads read the documents.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = MATCH_FOLDER,
        options: ReadOptions = ReadOptions(),
    ):
        self.spark = configure(spark)
        self.options = options
        self.folders = HadoopFileSystem(spark, root)
        self.root = self.folders.root
        self.prefix = prefix.strip("/")
        self._archived_times: DataFrame | None = None

    def listing(self) -> DataFrame:
        """List all files on the executors, returning `file_name`, `folder`, `size_bytes` and `modified_ts`.

        The listing is materialized, so a retried task sees the same files even if more have arrived since.
        """
        entries = self.spark.range(1, numPartitions=1).select(
            *aliased_columns(
                file_name=literal(self.prefix),
                is_folder="true",
                size_bytes="bigint(NULL)",
                modified_ts="CAST(NULL AS timestamp_ntz)",
            )
        )
        for _ in range(FAN_OUT_LEVELS):
            entries = entries.mapInArrow(
                partial(file_tasks.list_folders, self.root, False), _ENTRY_SCHEMA
            )
            entries = entries.repartition(
                self.spark.sparkContext.defaultParallelism, "file_name"
            )
        entries = entries.mapInArrow(
            partial(file_tasks.list_folders, self.root, True), _ENTRY_SCHEMA
        )
        if self._archived_times is not None:
            entries = entries.drop("modified_ts").join(
                too_large(self._archived_times), "file_name"
            )
        folder_expr = "regexp_extract(file_name, '(?s)^(.*)/', 1) AS folder"
        return materialize(
            entries.filter("NOT is_folder").selectExpr(
                "file_name", folder_expr, "size_bytes", "modified_ts"
            )
        )

    def read(self, listing: DataFrame | None = None) -> DataFrame:
        """Return `file_name`, `modified_ts` and `file_text` for the listed files (default: all current files)."""
        listing = self.listing() if listing is None else listing
        file_count, total_bytes = listing.selectExpr(
            "count(*)", total("size_bytes")
        ).collect()[0]
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            1, min(file_count, parallelism), math.ceil(total_bytes / BYTES_PER_TASK)
        )
        return (
            listing.repartition(num_partitions, "file_name")
            .mapInArrow(partial(file_tasks.read_files, self.root), _FILE_SCHEMA)
            .selectExpr("file_name", "modified_ts", "string(content) AS file_text")
            .transform(self.options.attach, "file_name")
        )

    def arrivals(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of new files, oldest first, with the same columns as `read`.

        Spark reports modification times with millisecond precision, and skips empty and hidden files.
        """
        source_dir = f"{self.root}/{self.prefix}"
        self.folders.create(source_dir)
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .option("recursiveFileLookup", True)
            # By default Spark ignores files that are a week older than the newest one it has seen.
            .option("maxFileAge", "365000d")
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        file_columns = aliased_columns(
            file_name=f"substr(path, {len(self.root) + 2})",
            modified_ts=to_utc_timestamp_ntz("modificationTime"),
            file_text="string(content)",
        )
        return reader.load(source_dir).select(*file_columns)

    def restore(self, archived_files: DataFrame) -> None:
        """Write rows with the schema of `read` back to files, to replay an archived landing zone.

        Tasks can set modification times only on a mounted volume. Elsewhere `listing` takes them from the rows.
        """
        write_fn = partial(file_tasks.write_files, self.root, self.folders.is_mounted)
        archived_files.mapInArrow(write_fn, "file_name string").write.format(
            "noop"
        ).mode("append").save()
        if not self.folders.is_mounted:
            self._archived_times = archived_files.select("file_name", "modified_ts")


def filter_match_files(files: DataFrame) -> DataFrame:
    """Filter archived files to those under `MATCH_FOLDER`."""
    return files.filter(f"startswith(file_name, '{MATCH_FOLDER}/')")
