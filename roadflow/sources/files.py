"""Direct file I/O from Spark tasks, on any file system that PyArrow supports."""

import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from roadflow.sources.folder import Folder
from roadflow.sources.scratch import shared_folder

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    shared_dir = Folder(spark, shared_folder(spark))
    zip_name = f"{package_dir.name}-{uuid4().hex}.zip"
    shared_dir.publish(zip_name, buffer.getvalue())
    sc.addPyFile(f"{shared_dir.qualified_path()}/{zip_name}")
    _shipped_app_ids.add(sc.applicationId)


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return filesystem, root.rstrip("/")


def _resolve_path(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI, which is not percent-encoded, to a file system and path."""
    scheme, path = (
        ("file", address) if address.startswith("/") else address.split(":", 1)
    )
    authority, _, path = path.removeprefix("//").partition("/")
    filesystem, root = _get_filesystem(scheme, authority)
    return filesystem, f"{root}/{path}"


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its qualified path for use in tasks. Fail if it exists."""
    folder = Folder(spark, path)
    if folder.has(""):
        raise FileExistsError(f"{path} exists already")
    folder.create()
    return folder.qualified_path()


@contextmanager
def publishing(address: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, then move the completed file to `address`.

    A failed task leaves at most a hidden temporary file, and its retry writes the same bytes.
    """
    filesystem, path = _resolve_path(address)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads of its raw bytes."""
    filesystem, path = _resolve_path(address)
    return filesystem.open_input_file(path)


def read_file(address: str) -> bytes:
    """Return the full contents of a file."""
    with open_file(address) as file:
        return file.read()
