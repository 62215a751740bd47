"""Parquet tables under one root, with atomic, idempotent writes so that jobs can be stopped or rerun at any point.

A table is stored in `<root>/<layer>/<name>`. Each write is staged and then renamed into that directory as a
numbered commit (a "part"), so readers never see a partial write. A table consists of its latest full snapshot
plus any later commits. Commits are never modified or deleted. Like Spark's streaming checkpoints,
this requires a file system with atomic renames, and a single writer per table.

Commits to clean and fact tables are partitioned by match number range, so that a job on a subset of matches
reads or overwrites only their partitions.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr

from wicketworks.operators.versions import last_per_key
from wicketworks.schema import Table
from wicketworks.session import configure, new_scratch_dir
from wicketworks.sources.folders import HadoopFileSystem

type ReadTable = Callable[[Table], DataFrame]

# Commit kinds written by loads: append, full overwrite and partition overwrite.
ADDED = "added"
REPLACED = "replaced"
PATCHED = "patched"
# Commit kinds written by compaction: a rewrite of the whole table, or of the immediately preceding appends.
COMPACTED, MERGED = "compacted", "merged"
# Number of consecutive append commits that triggers compaction.
MAX_PARTS = 32
# Adjacent match numbers share a partition. Ranges wrap around to cap the partition count for sparse numbers.
RANGE = "match_range"
MATCHES_PER_RANGE = 65_536
RANGES = 512
# Readers fetch thousands of rows of a row group at once, which for whole documents could be gigabytes.
DOCUMENTS_PER_ROW_GROUP = 256


@dataclass(frozen=True)
class Commit:
    """A committed write, stored in the directory `<number>-<kind>-<label>`."""

    path: str
    number: int
    kind: str
    label: str


class Warehouse:
    """Reads tables and creates the loads that write them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.folders = HadoopFileSystem(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_dir(spark, "warehouse"))

    def rebuild(self) -> Load:
        """Create a full load that overwrites its tables."""
        return Load(self, REPLACED, uuid.uuid4().hex)

    def increment(self, label: str | None = None) -> Load:
        """Create an incremental load that appends to its tables. Reusing a label resumes that load."""
        if label and not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, dots, dashes and underscores: {label!r}"
            )
        return Load(self, ADDED, label or uuid.uuid4().hex)

    def patch(self, match_numbers: DataFrame) -> Load:
        """Create a load that overwrites only the partitions for `match_numbers`, a single-column DataFrame."""
        return Load(
            self, PATCHED, uuid.uuid4().hex, _collect_range_partitions(match_numbers)
        )

    def last_load(self, table: Table) -> Load | None:
        """Return the most recent load that wrote the table, if any, ignoring compactions."""
        for commit in reversed(self.parts(table)):
            if commit.kind not in (COMPACTED, MERGED):
                return Load(
                    self,
                    commit.kind,
                    commit.label,
                    self.ranges_in(commit.path) if commit.kind == PATCHED else None,
                )
        return None

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot, which later writes don't affect. A table with no commits is empty."""
        return self.read_parts(table, _get_active_commits(self.parts(table)))

    def stream(self, table: Table) -> DataFrame:
        """Stream the rows of an append-only table as they are committed, ignoring compactions."""
        reader = self.spark.readStream.schema(table.ddl).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            f"{self.path(table)}/*-{{{ADDED},{REPLACED},{PATCHED}}}-*"
        )

    def create_views(self, tables: Iterable[Table]) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def compact(self, table: Table) -> None:
        """Compact the table's active commits into one. Must not run while a load is writing the table."""
        if len(_get_active_commits(self.parts(table))) > 1:
            Load(self, COMPACTED, uuid.uuid4().hex).write(table, self.read(table))

    def superseded(self, table: Table) -> list[str]:
        """Return the directories that batch reads no longer use, for a retention policy to expire."""
        commits = self.parts(table)
        active = _get_active_commits(commits)
        partition_paths = {
            f"{commit.path}/{name}"
            for commit in active
            for name in self.ranges_in(commit.path)
        }
        return [commit.path for commit in commits if commit not in active] + sorted(
            partition_paths - {*self._folders_of(table, active)}
        )

    def path(self, table: Table) -> str:
        return f"{self.folders.root}/{table.layer}/{table.name}"

    def checkpoint_path(self, stream_name: str) -> str:
        return f"{self.folders.root}/checkpoints/{stream_name}"

    def parts(self, table: Table) -> list[Commit]:
        """Return all of the table's commits, oldest first."""
        commits = []
        for name in self.folders.children(self.path(table)):
            if name[0].isdigit():
                number, kind, label = name.split("-", 2)
                commits.append(
                    Commit(f"{self.path(table)}/{name}", int(number), kind, label)
                )
        return commits

    def ranges_in(self, directory: str) -> frozenset[str]:
        return frozenset(
            name
            for name in self.folders.children(directory)
            if name.startswith(f"{RANGE}=")
        )

    def read_parts(
        self,
        table: Table,
        commits: Sequence[Commit],
        partitions: frozenset[str] | None = None,
    ) -> DataFrame:
        """Read the given commits, optionally pruned to `partitions`. Keep the latest row per upsert key, if set."""
        if not (paths := self._folders_of(table, commits, partitions)):
            return self.spark.sql(
                f"SELECT {', '.join(_build_cast_exprs([], table.columns))} LIMIT 0"
            )
        df = self.spark.read.schema(table.ddl).parquet(*paths, recursiveFileLookup=True)
        if table.upsert_key and len(commits) > 1:
            versions = df.withColumn("_file", col("_metadata.file_path"))
            df = last_per_key(versions, table.upsert_key, ["_file"]).drop("_file")
        return df.filter(table.live_if) if table.live_if else df

    def _folders_of(
        self,
        table: Table,
        commits: Sequence[Commit],
        partitions: frozenset[str] | None = None,
    ) -> list[str]:
        if not table.ranged_by:
            return [commit.path for commit in commits]
        paths, overwritten = [], frozenset()
        for commit in reversed(commits):
            commit_partitions = self.ranges_in(commit.path)
            paths += [
                f"{commit.path}/{name}"
                for name in sorted(commit_partitions - overwritten)
                if partitions is None or name in partitions
            ]
            if commit.kind == PATCHED:
                overwritten |= commit_partitions
        return paths


@dataclass(frozen=True)
class Load:
    """A unit of work, such as a full build or a micro-batch, that writes each table at most once.

    Writes that are already committed are skipped, so an interrupted load can safely be rerun
    with the same label.
    """

    warehouse: Warehouse
    kind: str
    label: str
    ranges: frozenset[str] | None = None

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def adds(self) -> bool:
        """Whether this load appends to its tables rather than overwriting them."""
        return self.kind == ADDED

    def replacing(self) -> Load:
        """Return a copy of this load in full overwrite mode, for rewriting a small table."""
        return replace(self, kind=REPLACED, ranges=None)

    def starts_empty(self, table: Table) -> bool:
        """Return whether `before` has no commits to read, without running a Spark job."""
        return not self._kept_parts(table)

    def before(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the existing rows this load builds on, optionally pruned to the partitions for `near`.

        `near` is a single column of match numbers. The result is empty for a rebuild or a table being patched.
        """
        commits = self._kept_parts(table)
        return self.warehouse.read_parts(
            table,
            commits,
            _collect_range_partitions(near) if commits and near is not None else None,
        )

    def replaced(self, table: Table) -> DataFrame:
        """Read the rows that this rebuild or patch overwrites."""
        return self.warehouse.read_parts(
            table, [] if self.adds else self._earlier_parts(table), self.ranges
        )

    def has_written(self, table: Table) -> bool:
        return bool(self._own_parts(table))

    def written(self, table: Table) -> DataFrame:
        """Read the rows written by this load back from storage."""
        return self.warehouse.read_parts(table, self._own_parts(table))

    def write(self, table: Table, df: DataFrame) -> None:
        """Write `df` using the table's schema. An empty append creates no commit."""
        if self.has_written(table):
            return
        self._tidy(table)
        with self.warehouse.folders.temporary("staging") as staging_dir:
            staged_path = f"{staging_dir}/rows"
            _create_partitioned_writer(conform_to_schema(df, table), table).parquet(
                staged_path
            )
            if (
                not self.adds
                or not self.spark.read.schema(table.ddl).parquet(staged_path).isEmpty()
            ):
                self._publish(table, staged_path)

    def write_split(
        self, table: Table, df: DataFrame, condition: str, side_table: Table
    ) -> None:
        """Write `df` in a single pass, routing rows that match `condition` to `side_table` and the rest to `table`."""
        if self.has_written(table):
            return
        self._tidy(table)
        self._tidy(side_table)
        flagged_df = df.selectExpr("*", f"({condition}) IS TRUE AS diverted")
        cast_exprs = _build_cast_exprs(
            flagged_df.columns,
            {**table.columns, **side_table.columns, "diverted": "boolean"},
        )
        file_system = self.warehouse.folders
        with file_system.temporary("staging") as staging_dir:
            _create_partitioned_writer(
                flagged_df.selectExpr(*cast_exprs), table, "diverted"
            ).parquet(f"{staging_dir}/rows")
            # Commit the main table last, so its commit implies that both writes completed.
            for target, diverted in ((side_table, "true"), (table, "false")):
                staged_path = f"{staging_dir}/rows/diverted={diverted}"
                if not self.adds:
                    file_system.create(staged_path)
                if file_system.exists(staged_path) and not self.has_written(target):
                    self._publish(target, staged_path)

    def _tidy(self, table: Table) -> None:
        """Compact the table before an append once it has `MAX_PARTS` consecutive append commits.

        Dimensions and totals are fully compacted, as every load reads them in full. Other rows are merged only once.
        """
        appends = list(
            takewhile(
                lambda commit: commit.kind == ADDED,
                reversed(self.warehouse.parts(table)),
            )
        )
        if not self.adds or len(appends) < MAX_PARTS:
            return
        if table.natural_key or table.live_if:
            self.warehouse.compact(table)
        else:
            Load(self.warehouse, MERGED, uuid.uuid4().hex).write(
                table, self.warehouse.read_parts(table, appends)
            )

    def _publish(self, table: Table, staged_path: str) -> None:
        if self.kind == PATCHED:
            if (
                not table.ranged_by
                or not self.warehouse.ranges_in(staged_path) <= self.ranges
            ):
                raise ValueError(
                    f"the rows for {table.name} lie outside the ranges of the patch"
                )
            for name in self.ranges:
                self.warehouse.folders.create(f"{staged_path}/{name}")
        number = (
            max((commit.number for commit in self.warehouse.parts(table)), default=0)
            + 1
        )
        name = f"{number:09d}-{self.kind}-{self.label}"
        self.warehouse.folders.move(staged_path, f"{self.warehouse.path(table)}/{name}")

    def _own_parts(self, table: Table) -> list[Commit]:
        return [
            commit
            for commit in self.warehouse.parts(table)
            if commit.label == self.label
        ]

    def _kept_parts(self, table: Table) -> list[Commit]:
        return (
            self._earlier_parts(table)
            if self.adds or (self.kind == PATCHED and not table.ranged_by)
            else []
        )

    def _earlier_parts(self, table: Table) -> list[Commit]:
        return _get_active_commits(
            list(
                takewhile(
                    lambda commit: commit.label != self.label,
                    self.warehouse.parts(table),
                )
            )
        )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name and cast them to their types, filling missing optional columns with null."""
    if missing_columns := {table.primary_key, *table.required} - {None, *df.columns}:
        raise ValueError(
            f"the rows for {table.name} lack the columns {sorted(missing_columns)}"
        )
    return df.selectExpr(*_build_cast_exprs(df.columns, table.columns))


def create_writer(df: DataFrame, table: Table) -> DataFrameWriter:
    """Create a writer, limiting the Parquet row group size for tables that store whole documents."""
    if table.holds_documents:
        return df.write.option("parquet.block.row.count.limit", DOCUMENTS_PER_ROW_GROUP)
    return df.write


def _create_partitioned_writer(
    df: DataFrame, table: Table, *partition_columns: str
) -> DataFrameWriter:
    if table.ranged_by:
        return create_writer(
            df.withColumn(RANGE, _range_partition_expr(table.ranged_by)), table
        ).partitionBy(*partition_columns, RANGE)
    return create_writer(df, table).partitionBy(*partition_columns)


def _range_partition_expr(match_number: str) -> Column:
    return expr(f"pmod(coalesce({match_number}, 0) DIV {MATCHES_PER_RANGE}, {RANGES})")


def _collect_range_partitions(match_numbers: DataFrame) -> frozenset[str]:
    """Collect the partition directory names for the given match numbers. There are at most `RANGES` of them."""
    (column,) = match_numbers.columns
    return frozenset(
        f"{RANGE}={range_id}"
        for (range_id,) in match_numbers.select(_range_partition_expr(column))
        .distinct()
        .collect()
    )


def _build_cast_exprs(
    source_columns: Sequence[str], target_schema: Mapping[str, str]
) -> list[str]:
    quoted_columns = {name: f"`{name}`" for name in source_columns}
    return [
        f"CAST({quoted_columns.get(name, 'NULL')} AS {dtype}) AS `{name}`"
        for name, dtype in target_schema.items()
    ]


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    """Return the latest full snapshot and all later commits, excluding appends that have been merged."""
    active: list[Commit] = []
    for commit in commits:
        if commit.kind in (REPLACED, COMPACTED):
            active.clear()
        while commit.kind == MERGED and active and active[-1].kind == ADDED:
            active.pop()
        active.append(commit)
    return active
