"""Direct file I/O from tasks, on storage shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from wicketworks.sources.file_tasks import resolve_file_system
from wicketworks.sources.folders import HadoopFileSystem


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its full path. A non-empty folder raises `FileExistsError` and is left untouched."""
    fs = HadoopFileSystem(spark, folder)
    if fs.children(fs.root):
        raise FileExistsError(f"{fs.root} is not empty")
    fs.create(fs.root)
    return fs.root


@contextmanager
def publishing(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so that a retried task leaves one complete file."""
    fs, base_path = resolve_file_system(folder)
    temp_path = f"{base_path}/.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{base_path}/{name}")


def open_file(location: str) -> pa.NativeFile:
    fs, path = resolve_file_system(location)
    return fs.open_input_file(path)
