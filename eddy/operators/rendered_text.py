"""A sink that renders each partition as one brace-enclosed text, like ``{a,b,c}``.

Every task writes its own file, a batch at a time, so memory does not grow with the partition.
Files wait in a pending folder until the whole write succeeds.  Only then is one file for
each partition moved into place, so a task that ran twice leaves no second output.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType


@dataclass
class RenderedFile(WriterCommitMessage):
    """What a task reports: its partition, its file, and how many values that holds."""

    partition: int
    file: str
    words: int


class RenderedTextWriter(DataSourceArrowWriter):
    """Writes the first column of each partition; a null is written as an empty text."""

    def __init__(self, path: str) -> None:
        self.path, self.pending = path, f"_pending-{uuid.uuid4().hex}"

    def folder(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> RenderedFile:
        store, base = self.folder()
        partition, words = TaskContext.get().partitionId(), 0
        name = f"part-{partition:05}-{uuid.uuid4().hex}.txt"
        store.create_dir(f"{base}/{self.pending}")
        with store.open_output_stream(f"{base}/{self.pending}/{name}") as out:
            out.write(b"{")
            for batch in iterator:
                if batch.num_rows:
                    text = ",".join(value or "" for value in batch.column(0).to_pylist())
                    out.write((("," if words else "") + text).encode("utf-8"))
                    words += batch.num_rows
            out.write(b"}")
        return RenderedFile(partition, name, words)

    def commit(self, messages: list[RenderedFile | None]) -> None:
        store, base = self.folder()
        done = [m for m in messages if m is not None]
        store.create_dir(f"{base}/text")
        for m in done:
            store.move(f"{base}/{self.pending}/{m.file}", f"{base}/text/{m.file}")
        store.create_dir(f"{base}/files")
        with store.open_output_stream(f"{base}/files/{self.pending.removeprefix('_pending-')}.json") as out:
            out.write("".join(json.dumps(asdict(m)) + "\n" for m in done).encode("utf-8"))
        self.drop_pending()

    def abort(self, messages: list[RenderedFile | None]) -> None:
        self.drop_pending()

    def drop_pending(self) -> None:
        """Remove this write's own pending folder, with what is left of repeated tasks."""
        store, base = self.folder()
        if store.get_file_info(f"{base}/{self.pending}").type == fs.FileType.Directory:
            store.delete_dir(f"{base}/{self.pending}")


class RenderedText(DataSource):
    """``df.write.format("rendered_text").mode("append").save(path)``"""

    @classmethod
    def name(cls) -> str:
        return "rendered_text"

    def writer(self, schema: StructType, overwrite: bool) -> RenderedTextWriter:
        if overwrite:
            raise ValueError("rendered texts are only added to a folder")
        return RenderedTextWriter(self.options["path"])


def write_rendered(df: DataFrame, column: str, path: str) -> DataFrame:
    """Render ``column`` of every partition below ``path``/text; the list of written files.

    Columns ``partition``, ``words`` and ``file``.  ``path`` is a folder that the whole cluster sees.
    """
    spark = df.sparkSession
    spark.dataSource.register(RenderedText)
    df.select(df[column].cast("string")).write.format(RenderedText.name()).mode("append").save(path)
    return spark.read.schema("partition int, words long, file string").json(f"{path}/files")
