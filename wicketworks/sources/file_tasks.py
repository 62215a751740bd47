"""File I/O that runs inside Spark tasks, on Arrow record batches.

Spark's file sources list everything in a single process, and skip empty files and names that start with a
dot or an underscore. These functions let executors list and read a landing zone without either limitation.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator, Sequence
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import compute, fs
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

ENTRY = pa.schema(
    {
        "file_name": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_ts": pa.timestamp("us"),
    }
)
FILE = pa.schema(
    {
        "file_name": pa.string(),
        "modified_ts": pa.timestamp("us"),
        "content": pa.binary(),
    }
)
ENTRIES_PER_BATCH = 10_000
BYTES_PER_BATCH = 4 * 1024 * 1024


def list_folders(root: str, recursive: bool, batches: Batches) -> Batches:
    """Expand each directory entry into its contents. An entry that turns out to be a file is listed as a file."""
    files, base_path = resolve_file_system(root)
    for batch in batches:
        is_folder = compute.field("is_folder")
        yield batch.filter(~is_folder).cast(ENTRY)
        for directory in batch.filter(is_folder)["file_name"].to_pylist():
            file_info = files.get_file_info(f"{base_path}/{directory}".rstrip("/"))
            entries = (
                [file_info] if file_info.is_file else _walk(files, file_info, recursive)
            )
            for chunk in batched(entries, ENTRIES_PER_BATCH):
                yield _to_record_batch(chunk, base_path)


def read_files(root: str, batches: Batches) -> Batches:
    """Read the listed files in batches of a few megabytes, skipping any deleted since the listing."""
    files, base_path = resolve_file_system(root)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, name in enumerate(batch["file_name"].to_pylist(), start=1):
            contents.append(_read_bytes(files, f"{base_path}/{name}"))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                metadata = batch.slice(end - len(contents), len(contents))
                yield pa.record_batch(
                    [metadata["file_name"], metadata["modified_ts"], contents],
                    schema=FILE,
                ).drop_null()
                contents, buffered_bytes = [], 0


def write_files(root: str, set_times: bool, batches: Batches) -> Batches:
    """Write files and yield their names. Idempotent: a retry rewrites the same bytes."""
    files, base_path = resolve_file_system(root)
    for batch in batches:
        mtimes = batch["modified_ts"].cast(pa.int64()).to_pylist()
        for name, mtime_us, content in zip(
            batch["file_name"].to_pylist(), mtimes, batch["file_text"]
        ):
            if {"", ".", ".."} & set(name.split("/")):
                raise ValueError(f"{name!r} is not a plain path below the landing root")
            path = f"{base_path}/{name}"
            files.create_dir(path.rpartition("/")[0])
            with files.open_output_stream(path, compression=None) as file:
                file.write(content.as_buffer())
            if set_times:
                os.utime(path, ns=(mtime_us * 1000, mtime_us * 1000))
        yield batch.select(["file_name"])


def _walk(
    files: fs.FileSystem, directory: fs.FileInfo, recursive: bool
) -> Iterator[fs.FileInfo]:
    """Yield a directory's entries. Mounted volumes are scanned lazily; Arrow can only list other storage eagerly."""
    if not isinstance(files, fs.LocalFileSystem):
        yield from files.get_file_info(
            fs.FileSelector(directory.path, allow_not_found=True, recursive=recursive)
        )
    elif directory.type == fs.FileType.Directory:
        with os.scandir(directory.path) as entries:
            for file_info in (files.get_file_info(entry.path) for entry in entries):
                yield file_info
                if recursive:
                    yield from _walk(files, file_info, recursive)


def _read_bytes(files: fs.FileSystem, path: str) -> bytes | None:
    try:
        with files.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None


def _to_record_batch(found: Sequence[fs.FileInfo], base_path: str) -> pa.RecordBatch:
    columns = [
        [entry.path[len(base_path) + 1 :] for entry in found],
        [not entry.is_file for entry in found],
        [entry.size for entry in found],
        [entry.mtime_ns // 1000 if entry.is_file else None for entry in found],
    ]
    return pa.record_batch(columns, schema=ENTRY)


def resolve_file_system(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop location, URL-encoding it and mapping `s3a` to `s3`."""
    scheme, _, location = root.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
