"""Small files on shared storage, reached through the file systems that Spark itself uses."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedFolder:
    """A folder of small text files, each written once."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _file(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, name)

    def names(self) -> list[str]:
        """Names of the finished files, in order; none if the folder doesn't exist."""
        if not self._files.exists(self._path):
            return []
        found = [status.getPath().getName() for status in self._files.listStatus(self._path)]
        return sorted(name for name in found if not name.startswith("."))

    def read(self, name: str) -> str:
        stream = self._files.open(self._file(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Write the file unless it exists; of several writers exactly one gets True.

        The text is written under a name of its own first, so nobody sees half a file. The last
        step is a rename that never replaces a file (on a local disk, where a rename does, a hard
        link). Storage without such a rename can't keep writers apart.
        """
        own, target = self._file(f".{uuid.uuid4().hex}"), self._file(name)
        stream = self._files.create(own, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        local = self._files.getUri().getScheme() == "file"
        try:
            if local:
                os.link(own.toUri().getPath(), target.toUri().getPath())
            done = local or self._files.rename(own, target)
        except FileExistsError:
            done = False
        except Py4JJavaError as error:
            if "AlreadyExists" not in error.java_exception.getClass().getName():
                raise
            done = False
        if local or not done:
            self._files.delete(own, False)
        return done
