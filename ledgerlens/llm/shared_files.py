"""Binary file I/O for tasks using a directory shared across the cluster."""

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from ledgerlens.sources import files


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory, which must be absent or empty, and return its URI for use in tasks."""
    if files.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    return files.make_folder(spark, path)


def write_file(uri: str, content: bytes) -> None:
    """Write to a hidden temporary file and then rename it, so that a retried task replaces the whole file."""
    fs, path = FileSystem.from_uri(uri)
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def read_file(uri: str) -> bytes:
    """Read an entire file into memory. Use only for files of bounded size."""
    with open_file(uri) as file:
        return file.read()
