"""Path utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the session's Hadoop FileSystem API.

    Existing paths are never overwritten or deleted. New content is written to a hidden staging
    path and renamed into place, so readers never see partial writes. Like Spark's streaming
    checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def parent(self) -> Location:
        return Location(self.spark, posixpath.dirname(self.path) or ".")

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, which resolves the same on every node."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def matches(self) -> list[Location]:
        """Expand this path as a glob pattern and return the matches, sorted by path."""
        statuses = self._fs.globStatus(self._hadoop_path) or []
        paths = sorted(status.getPath().toString() for status in statuses)
        return [Location(self.spark, path) for path in paths]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist yet."""
        target._require_absent()
        target.parent.make_folder()
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    @contextmanager
    def publishing(self) -> Iterator[Location]:
        """Yield a staging path to write to, and rename it to this path if the block succeeds.

        Spark's readers skip names that start with an underscore, so they never see staged data.
        """
        self._require_absent()
        staging = self.parent / f"_draft-{uuid.uuid4().hex}"
        yield staging
        staging.move_to(self)

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subfolder."""
        folder = OwnedFolder(self.spark, self / f"{prefix}-{uuid.uuid4().hex}")
        folder.make_folder()
        return folder

    @contextmanager
    def scratch(self) -> Iterator[Location]:
        """Yield a temporary subfolder and delete it on exit."""
        temp_folder = self.new_folder("scratch")
        try:
            yield temp_folder
        finally:
            temp_folder.remove()

    def read_json(self) -> Any:
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, content: Any) -> None:
        """Atomically create a small JSON file."""
        with self.publishing() as staging:
            with closing(self._fs.create(staging._hadoop_path, False)) as stream:
                stream.write(json.dumps(content).encode() + b"\n")

    def _require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} exists already")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Location):
    """A folder created by :meth:`Location.new_folder`. Only these paths can be deleted."""

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)
