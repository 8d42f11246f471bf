"""A sink that writes each row as one file under the name that the row gives.

    register(spark)
    df.select("name", "content").write.format("named_files").mode("append").save(folder)

``name`` may hold folders, ``content`` is binary.  Tasks write to a folder of the
run below the target; only when all have ended are the files moved to their
names.  A failed task or job leaves no file behind.  The target may be a local
or mounted path, or any URI that Arrow opens, such as ``hdfs://`` or ``s3://``.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

#: Files moved to their names at the same time.
MOVES = 16
#: Times that the removal of a run's folder is tried.
ATTEMPTS = 5


@dataclass
class Written(WriterCommitMessage):
    """The files of one task: where each lies and the name it is to have."""

    files: list[tuple[str, str]]


def _checked(name: str | None) -> str:
    """A name as a path below the target folder."""
    parts = [p for p in (name or "").split("/") if p not in ("", ".")]
    if not parts or ".." in parts:
        raise ValueError(f"not a file name below the target folder: {name!r}")
    return "/".join(parts)


class NamedFileWriter(DataSourceWriter):
    def __init__(self, folder: str):
        self.folder = folder
        self.run = f"_writing-{uuid.uuid4().hex}"

    def _open(self) -> tuple[fs.FileSystem, str]:
        if "://" in self.folder or self.folder.startswith("file:"):
            return fs.FileSystem.from_uri(self.folder)
        return fs.LocalFileSystem(), self.folder

    def start(self) -> None:
        files, root = self._open()
        files.create_dir(posixpath.join(root, self.run), recursive=True)

    def write(self, iterator: Iterator[Row]) -> Written:
        files, root = self._open()
        # Another attempt of the same task writes to a folder of its own.  A task that outlives
        # its job finds the run's folder gone and writes nothing.
        own = posixpath.join(root, self.run, uuid.uuid4().hex)
        files.create_dir(own, recursive=False)
        done = []
        for number, row in enumerate(iterator):
            place = posixpath.join(own, str(number))
            with files.open_output_stream(place) as out:
                out.write(bytes(row.content or b""))
            done.append((place, _checked(row.name)))
        return Written(done)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, root = self._open()
        moves = [move for message in messages if message for move in message.files]
        names = [name for _, name in moves]
        if len(set(names)) < len(names):
            self.abort(messages)
            raise ValueError("two rows have the same file name")
        for folder in {posixpath.dirname(name) for name in names}:
            files.create_dir(posixpath.join(root, folder), recursive=True)
        with ThreadPoolExecutor(MOVES) as pool:
            list(pool.map(lambda move: files.move(move[0], posixpath.join(root, move[1])), moves))
        self.abort(messages)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Remove the folder of this run, with all that hasn't been moved."""
        files, root = self._open()
        own = posixpath.join(root, self.run)
        for attempt in range(ATTEMPTS):
            if files.get_file_info(own).type == fs.FileType.NotFound:
                return
            try:
                files.delete_dir(own)
            except OSError:  # a task that is being stopped has just added a file
                if attempt == ATTEMPTS - 1:
                    raise


class NamedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "named_files"

    def schema(self) -> str:
        return "name string, content binary"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("named_files only adds files; use mode('append')")
        if set(schema.names) != {"name", "content"}:
            raise ValueError("named_files takes the columns name and content")
        writer = NamedFileWriter(self.options["path"])
        writer.start()
        return writer


def register(spark: SparkSession) -> None:
    spark.dataSource.register(NamedFiles)


def write_named_files(files: DataFrame, folder: str) -> None:
    """Write rows of (name, content) as files below a folder."""
    register(files.sparkSession)
    files.select("name", "content").write.format("named_files").mode("append").save(folder)
