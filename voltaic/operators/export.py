"""Readings written as line files in the landing format, one folder for each UTC day.

``LineFiles`` is a Spark data source for text files of given names.  Its tasks write into a
folder of their own run; only when all are done do the files move to their places.  A task that
fails leaves nothing behind, nor does a run that is given up.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from voltaic import schema as S
from voltaic.functions.numbers import is_finite
from voltaic.functions.text import java_double_text
from voltaic.functions.time import utc_day
from voltaic.session import ship_package

# Range of ``seq`` whose readings of one day share a file: a file holds no more lines than that.
FILE_SEQS = 1_000_000


@dataclass
class Written(WriterCommitMessage):
    """The files that a task wrote: where they lie, and where they belong."""

    files: list[tuple[str, str]]


class LineWriter(DataSourceWriter):
    """Writes rows (file, line), sorted by file, as UTF-8 lines below ``path``."""

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")
        self.staging = f"{self.path}/_staging-{uuid.uuid4().hex}"

    def place(self, name: str) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(name) if "://" in name or name.startswith("file:") else (fs.LocalFileSystem(), name)

    def write(self, iterator: Iterator) -> Written:
        """Write the files of one task; if it fails, remove them."""
        own, files = f"{self.staging}/{TaskContext.get().taskAttemptId()}", []
        store, root = self.place(own)
        try:
            for name, rows in groupby(iterator, itemgetter(0)):
                store.create_dir(f"{root}/{name.rpartition('/')[0]}", recursive=True)
                with store.open_output_stream(f"{root}/{name}") as out:
                    for row in rows:
                        out.write(f"{row[1]}\n".encode())
                files.append((f"{own}/{name}", f"{self.path}/{name}"))
        except BaseException:
            if store.get_file_info(root).type != fs.FileType.NotFound:
                store.delete_dir(root)
            raise
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        """Move all files to their places, over those of an earlier export."""
        for source, target in (f for m in messages if m for f in m.files):
            store, to = self.place(target)
            store.create_dir(to.rpartition("/")[0], recursive=True)
            store.move(self.place(source)[1], to)
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        """Remove what this run has left."""
        store, root = self.place(self.staging)
        if store.get_file_info(root).type != fs.FileType.NotFound:
            store.delete_dir(root)


class LineFiles(DataSource):
    """Format ``line_files``: rows (file, line) to the files named in them."""

    @classmethod
    def name(cls) -> str:
        return "line_files"

    def writer(self, schema, overwrite: bool) -> LineWriter:
        return LineWriter(self.options["path"])


def exportable() -> F.Column:
    """Whether a reading can be written as a line that reads back the same."""
    finite = is_finite(F.col(S.VOLTAGE)) & is_finite(F.col(S.CURRENT))  # null for nulls
    return F.coalesce(finite & ~F.col(S.VIN).rlike("[,\n\r]"), F.lit(False)) & F.col(S.TS).isNotNull() & F.col(S.STATUS).isNotNull()


def reading_lines(readings: DataFrame) -> DataFrame:
    """(day, seq, line) of every reading that can be exported."""
    fields = [F.col(S.VIN), F.col(S.TS).cast("string"), java_double_text(F.col(S.VOLTAGE)), java_double_text(F.col(S.CURRENT)),
              F.col(S.STATUS).cast("string")]
    return readings.where(exportable()).select(utc_day(F.col(S.TS)).alias("day"), S.SEQ, F.concat_ws(",", *fields).alias("line"))


def export_lines(lines: DataFrame, path: str) -> None:
    """Write ``reading_lines`` below ``path``; the same reading always goes to the same file."""
    ship_package(lines.sparkSession)
    lines.sparkSession.dataSource.register(LineFiles)
    part = F.floor(F.col(S.SEQ) / F.lit(FILE_SEQS))
    name = F.format_string("day=%s/readings-%08d.csv", F.col("day").cast("string"), part)
    named = lines.select(name.alias("file"), S.SEQ, "line").repartition("file").sortWithinPartitions("file", S.SEQ)
    named.select("file", "line").write.format("line_files").mode("append").save(path)
