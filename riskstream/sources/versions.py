"""The current state of a table as small numbered files.

A writer first writes its data to folders that no reader looks at, then adds
the next state, which names them. So readers see all of a change or nothing of
it, and a change that stops half-way leaves no trace in the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_GROUP = 1000  # states per folder, so that finding the highest lists few files


def _files(spark: SparkSession, path: str):
    """A path and its file system, as the cluster sees them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    path, files = _files(spark, path)
    return files.exists(path)


def add_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with its whole content at once; False if it exists.

    The file system has to refuse a rename onto an existing file, as HDFS and
    local disks do.
    """
    target, files = _files(spark, path)
    if files.exists(target):
        return False
    files.mkdirs(target.getParent())
    draft = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    no_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(draft, target, no_options)
    except Py4JJavaError:
        if not files.exists(target):
            raise
        files.delete(draft, False)
        return False
    return True


class Versions:
    """States in a folder that all writers and readers share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _numbers(self, folder: str) -> list[int]:
        path, files = _files(self.spark, folder)
        names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
        return sorted((int(name) for name in names if name.isdigit()), reverse=True)

    def read(self) -> tuple[int, dict | None]:
        """Number and content of the current state; (0, None) before the first."""
        for group in self._numbers(self.folder):
            for number in self._numbers(f"{self.folder}/{group}"):
                path, files = _files(self.spark, f"{self.folder}/{group}/{number}")
                stream = files.open(path)
                try:
                    return number, json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                finally:
                    stream.close()
        return 0, None

    def update(self, change: Callable[[dict | None], dict]) -> dict:
        """Replace the current state by `change` of it. If another writer was
        first, `change` is applied again, to that writer's state."""
        while True:
            number, state = self.read()
            after = change(state)
            if add_file(self.spark, f"{self.folder}/{(number + 1) // _GROUP}/{number + 1}", json.dumps(after)):
                return after
