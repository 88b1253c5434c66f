"""File operations using the Hadoop FileSystem API, so that paths resolve as they do in Spark."""

import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import SparkSession

_CHECKSUM_FS_CLASS = "org.apache.hadoop.fs.ChecksumFileSystem"
_CONCAT_CAPABILITY = "fs.capability.paths.concat"


@dataclass(frozen=True)
class StorageEntry:
    """A file or folder. ``path`` is fully qualified."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class Storage:
    """Wrapper for the file system at ``location``. Callers handle only paths and short strings."""

    def __init__(self, spark: SparkSession, location: str):
        self._context = spark.sparkContext
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        # Bypass the local ChecksumFileSystem, which hides delivered files named like checksum files.
        if getattr(spark._jvm, _CHECKSUM_FS_CLASS)._java_lang_class.isInstance(
            self._fs
        ):
            self._fs = self._fs.getRawFileSystem()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entry(self, path: str) -> StorageEntry:
        return self._entry(self._fs.getFileStatus(self._existing(path)))

    def children(self, folder: str) -> list[StorageEntry]:
        """List a folder's immediate children, sorted by name."""
        statuses = self._fs.listStatus(self._existing(folder))
        return sorted(map(self._entry, statuses), key=lambda entry: entry.path)

    def iterate(self, folder: str) -> Iterator[StorageEntry]:
        """Lazily yield a folder's immediate children in no particular order."""
        statuses = self._fs.listStatusIterator(self._existing(folder))
        while statuses.hasNext():
            yield self._entry(statuses.next())

    def is_empty(self, folder: str) -> bool:
        return not self._fs.listStatusIterator(self._existing(folder)).hasNext()

    def uri(self, path: str) -> str:
        """Return the percent-encoded URI of a path, as reported by Spark's ``_metadata.file_path``."""
        return self._path(path).toUri().toString()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file. Fail without overwriting if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Concatenate part files that this run wrote to the same folder into a new file.

        HDFS only relinks the blocks. On a local or mounted disk, one task per part copies it into
        its byte range of the target. Other file systems fall back to streaming through the driver.
        """
        self.write_text(target, "")
        if not parts:
            return
        # The local file system reports concat support, but implements it as a copy on the driver.
        if self._fs.getUri().getScheme() == "file":
            self._copy_in_tasks(parts, target)
            return
        target_path = self._path(target)
        sources = self._gateway.new_array(self._path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._path(part)
        if self._fs.hasPathCapability(target_path, _CONCAT_CAPABILITY):
            self._fs.concat(target_path, sources)
            return
        with closing(self._fs.create(target_path, True)) as sink:
            for source in sources:
                with closing(self._fs.open(source)) as stream:
                    stream.transferTo(sink)

    def rename(self, source: str, target: str) -> None:
        """Move a completed file or folder to ``target``, which must not already exist."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"Could not rename {source} to {target}")

    def _copy_in_tasks(self, parts: Sequence[str], target: str) -> None:
        """Copy parts into an existing file in parallel. Fixed offsets make task retries idempotent."""
        target_path, *part_paths = (
            self._fs.pathToFile(self._path(path)).getAbsolutePath()
            for path in (target, *parts)
        )
        *offsets, total_bytes = accumulate(
            (self.entry(part).size for part in parts), initial=0
        )

        def copy_part(path_and_offset: tuple[str, int]) -> int:
            part_path, offset = path_and_offset
            with open(part_path, "rb") as source, open(target_path, "r+b") as sink:
                sink.seek(offset)
                shutil.copyfileobj(source, sink)
                return sink.tell() - offset

        parts_rdd = self._context.parallelize(
            list(zip(part_paths, offsets)), len(part_paths)
        )
        if (copied_bytes := parts_rdd.map(copy_part).sum()) != total_bytes:
            raise OSError(f"Copied {copied_bytes} of {total_bytes} bytes to {target}")

    def _existing(self, path: str):
        hadoop_path = self._path(path)
        if not self._fs.exists(hadoop_path):
            raise FileNotFoundError(f"{path} does not exist")
        return hadoop_path

    @staticmethod
    def _entry(status) -> StorageEntry:
        return StorageEntry(
            status.getPath().toString(), status.isDirectory(), status.getLen()
        )


class TemporaryFolder(Storage):
    """A uniquely named temporary folder under ``parent``, hidden from Spark scans of ``parent``.

    It is deleted on exiting a ``with`` block, or otherwise at application shutdown. Nothing else in
    this package deletes files.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/_{label}-{uuid.uuid4().hex}"
        self._made = self._path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self.remove()
