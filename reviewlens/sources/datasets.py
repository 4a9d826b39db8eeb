"""Named tables in one folder that are replaced or extended in a single step.

New rows go to new folders first. Publishing then adds one small version file,
which lists the folders of every table; readers follow the newest version. So
several tables change together, and a run that fails before that point leaves
all of them as they were.

Nothing is deleted. Readers that began with an older version can finish, and
whoever runs the storage may remove folders that the newest version does not
list.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

VERSIONS = "_versions"


class Datasets:
    """The tables published under ``root``, on any storage that Spark can write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _files(self, *parts: str):
        """Hadoop's file system for ``root``, and a path under it."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, *parts))
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        """Number of the newest version file, and the tables of the newest complete one."""
        files, root = self._files()
        _, folder = self._files(VERSIONS)
        if not (files.exists(root) and files.getFileStatus(root).isDirectory() and files.exists(folder)):
            return 0, {}
        names = (status.getPath().getName() for status in files.listStatus(folder))
        names = sorted((name for name in names if name.removesuffix(".json").isdigit()), reverse=True)
        for name in names:
            stream = files.open(self._files(VERSIONS, name)[1])
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if text.endswith("}\n"):  # else its writer was stopped, and it counts as not published
                return int(names[0].removesuffix(".json")), json.loads(text)
        return (int(names[0].removesuffix(".json")) if names else 0), {}

    def folders(self, name: str) -> list[str]:
        """Where the rows of a table lie; empty if it does not exist."""
        return [os.path.join(self.root, folder) for folder in self._newest()[1].get(name, [])]

    def exists(self, name: str) -> bool:
        return bool(self.folders(name))

    def read(self, name: str) -> DataFrame:
        """The table as it is now; a later version does not change what was read."""
        folders = self.folders(name)
        if not folders:
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        return self.spark.read.parquet(*folders)

    def read_folder(self, folder: str) -> DataFrame:
        """Rows that :meth:`write` stored, before or after they are published."""
        return self.spark.read.parquet(os.path.join(self.root, folder))

    def write(self, name: str, rows: DataFrame, write: Callable[[DataFrame, str], None] | None = None) -> str:
        """Store rows in a new folder that no reader sees yet, and return its name.

        They are stored as Parquet unless ``write(rows, path)`` does it.
        """
        folder = f"{name}-{uuid.uuid4().hex[:12]}"
        (write or (lambda rows, path: rows.write.parquet(path)))(rows, os.path.join(self.root, folder))
        return folder

    def publish(self, replaced: Mapping[str, str] | None = None, appended: Mapping[str, str] | None = None) -> None:
        """Let written folders take the place of tables, or add to them, all in one step.

        A version that another run publishes at the same time is kept: the
        change is then made on top of it.
        """
        while True:
            number, tables = self._newest()
            tables |= {name: [folder] for name, folder in (replaced or {}).items()}
            for name, folder in (appended or {}).items():
                tables[name] = [*tables.get(name, []), folder]
            files, path = self._files(VERSIONS, f"{number + 1:09d}.json")
            try:
                stream = files.create(path, False)
            except Py4JJavaError:
                if not files.exists(path):
                    raise
                continue
            try:
                stream.write(f"{json.dumps(tables)}\n".encode())
            finally:
                stream.close()
            return
