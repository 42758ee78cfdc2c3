"""File operations, such as listing and renaming, on any Hadoop file system available to the session."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

# Spark treats files with these prefixes as markers or checksums rather than data.
_HIDDEN_PREFIXES = ("_", ".")

# A month can have thousands of files, and on an object store each rename is a copy.
_CONCURRENT_RENAMES = 16


class StoragePath:
    """A file or directory, given as a local path or a URI such as hdfs:// or s3a://."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._fs = path.getFileSystem(self._settings)
        self._path = self._fs.makeQualified(path)

    def _at(self, path) -> StoragePath:
        other = copy.copy(self)
        other._path = path
        return other

    def sibling_at(self, uri: str) -> StoragePath:
        """Return a path for `uri` that reuses this Hadoop configuration, which is slow to copy from the session."""
        other = self._at(getattr(self._jvm, "org.apache.hadoop.fs.Path")(uri))
        other._fs = other._path.getFileSystem(self._settings)
        return other

    def __truediv__(self, name: str) -> StoragePath:
        return self._at(self._path.suffix(f"/{name}"))

    def __str__(self) -> str:
        return self._path.toString()

    def as_sql(self) -> str:
        """Return the path as a SQL string literal."""
        return "'" + str(self).replace("\\", "\\\\").replace("'", "\\'") + "'"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the directory's entries, excluding markers and checksums. Return an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def any_data_file(self) -> StoragePath:
        """Return this file, or the first data file found in this directory, without a full listing."""
        entries = self._fs.listStatusIterator(self._path)
        while entries.hasNext():
            path = entries.next().getPath()
            if not path.getName().startswith(_HIDDEN_PREFIXES):
                return self._at(path)
        raise FileNotFoundError(f"{self} holds no data file.")

    def parquet_columns(self) -> str:
        """Return the column names and types in this file's Parquet footer as a string, without running a Spark job."""
        file = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(self._path, self._settings)
        options = (
            getattr(self._jvm, "org.apache.parquet.HadoopReadOptions")
            .builder(self._settings)
            .build()
        )
        with closing(
            getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
                file, options
            )
        ) as reader:
            return reader.getFileMetaData().getSchema().getFields().toString()

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write to a temporary file and rename it to this path, so readers never see a partial write."""
        temp_path = self._path.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        self._rename(temp_path, self._path)

    def move_into(self, target: StoragePath, exclude: Collection[str] = ()) -> None:
        """Move this directory's files into `target`, keeping the files already there.

        A directory that does not exist in `target` is moved with a single rename. `exclude` lists the
        relative paths of subdirectories to leave in place.
        """
        moves = list(self._moves_into(target, exclude))
        with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
            list(pool.map(lambda move: self._rename(*move), moves))

    def _moves_into(
        self, target: StoragePath, exclude: Collection[str]
    ) -> Iterator[tuple]:
        if not exclude and not target.exists():
            self._fs.mkdirs(target._path.getParent())
            yield self._path, target._path
            return
        target.make_folder()
        existing_names = set(target.names())
        for name in set(self.names()) - set(exclude):
            nested_excludes = [
                path.removeprefix(f"{name}/")
                for path in exclude
                if path.startswith(f"{name}/")
            ]
            if nested_excludes or name in existing_names:
                yield from (self / name)._moves_into(target / name, nested_excludes)
            else:
                yield (self / name)._path, (target / name)._path

    def _rename(self, source, target) -> None:
        if not self._fs.rename(source, target):
            raise OSError(
                f"Could not rename {source.toString()} to {target.toString()}."
            )


class WorkFolder:
    """A uniquely named working directory owned by this run. The library never deletes any other kind of path."""

    def __init__(self, parent: StoragePath):
        self.name = uuid.uuid4().hex
        self.path = parent / self.name

    def remove(self) -> None:
        self.path._fs.delete(self.path._path, True)
