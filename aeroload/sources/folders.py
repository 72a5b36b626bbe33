"""Small files and folder listings on the storage Spark writes to, through Hadoop's file system interface."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folders:
    """Listings, small text files and removal on any storage that the session can reach."""

    def __init__(self, spark: SparkSession):
        jvm = spark._jvm
        # Classes are looked up once; each lookup by name takes many calls.
        self.path, self.file_util = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.hadoop.fs.FileUtil
        self.arrays, self.streams = jvm.org.apache.commons.lang3.ArrayUtils, jvm.org.apache.commons.io.IOUtils
        self.conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _open(self, path: str):
        found = self.path(path)
        return found.getFileSystem(self.conf), found

    def names(self, path: str) -> list[str]:
        """Names in a folder, sorted; none if it does not exist."""
        fs, found = self._open(path)
        if not fs.exists(found):
            return []
        # One call for the whole listing; names of the store hold no commas.
        listed = self.arrays.toString(self.file_util.stat2Paths(fs.listStatus(found)))
        return sorted(name.rsplit("/", 1)[-1] for name in listed[1:-1].split(",") if name)

    def size(self, path: str) -> int:
        """Bytes of all files below ``path``."""
        fs, found = self._open(path)
        return fs.getContentSummary(found).getLength()

    def exists(self, path: str) -> bool:
        fs, found = self._open(path)
        return fs.exists(found)

    def read_text(self, path: str) -> str:
        fs, found = self._open(path)
        stream = fs.open(found)
        try:
            return self.streams.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file that appears whole or not at all; a file of that name that exists already is an error."""
        fs, found = self._open(path)
        _, part = self._open(f"{path[:path.rindex('/')]}/_{uuid.uuid4().hex}.part")
        stream = fs.create(part, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if fs.exists(found) or not fs.rename(part, found):
            fs.delete(part, False)
            raise FileExistsError(path)

    def remove(self, path: str) -> None:
        fs, found = self._open(path)
        fs.delete(found, True)
