"""A stream sink that publishes every micro-batch whole or not at all.

The store is a folder.  Tasks write their rows to data files, which no reader looks at yet.  When all tasks have
succeeded, one small list of these files is put in place: the release.  Releases are numbered from 1 without
gaps, and each remembers its micro-batch, so one that Spark repeats after a failure is not published again.

    data/turn=<n>/<file>.parquet    rows written for release n, by successful and by failed attempts
    releases/<n>.json               micro-batch and data files of release n

One query writes to a store at a time; any number of readers may look at it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery

from rivulet.sources.fs import exists, qualified

SINK_NAME = "released_batches"


class ReleaseStore:
    """The files of a store, as tasks and the commit see them."""

    def __init__(self, path: str):
        self.files, self.root = FileSystem.from_uri(path.rstrip("/"))

    def _list(self, release: int) -> str:
        return f"{self.root}/releases/{release}.json"

    def _there(self, release: int) -> bool:
        return self.files.get_file_info(self._list(release)).type == FileType.File

    def last(self) -> int:
        """Number of the last release, 0 if there is none; numbers have no gaps, so few of them are tried."""
        high = 1
        while self._there(high):
            high *= 2
        low = high // 2
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self._there(middle) else (low, middle)
        return low

    def batch_of(self, release: int) -> int:
        """The micro-batch of a release; -1 for release 0."""
        if not release:
            return -1
        with self.files.open_input_stream(self._list(release)) as source:
            return json.loads(source.read())["batch"]

    def put(self, path: str, write) -> None:
        """Create a file that readers see only once it is complete."""
        folder, name = path.rsplit("/", 1)
        self.files.create_dir(folder)
        hidden = f"{folder}/_{name}"
        try:
            write(hidden)
            self.files.move(hidden, path)
        except BaseException:
            if self.files.get_file_info(hidden).type == FileType.File:
                self.files.delete_file(hidden)
            raise

    def publish(self, release: int, batch: int, names: list[str]) -> None:
        content = json.dumps({"release": release, "batch": batch, "files": names}).encode()

        def write(path: str) -> None:
            with self.files.open_output_stream(path) as out:
                out.write(content)

        self.put(self._list(release), write)

    def discard(self, turn: int, kept: set[str] = frozenset()) -> None:
        """Delete what attempts at release ``turn`` wrote, but for the files ``kept``."""
        found = self.files.get_file_info(FileSelector(f"{self.root}/data/turn={turn}", allow_not_found=True))
        for file in found:
            if file.base_name not in kept:
                self.files.delete_file(file.path)


@dataclass
class Written(WriterCommitMessage):
    """The data file of one task, or null if the task had no rows."""

    name: str | None


class ReleaseWriter(DataSourceStreamArrowWriter):
    """Tasks call :meth:`write`; then one process calls :meth:`commit` or :meth:`abort`."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, name = ReleaseStore(self.path), f"{uuid.uuid4().hex}.parquet"
        batches = (batch for batch in iterator if batch.num_rows)
        first = next(batches, None)
        if first is None:
            return Written(None)

        def rows(path: str) -> None:
            with pq.ParquetWriter(path, first.schema, filesystem=store.files) as out:
                out.write_batch(first)
                for batch in batches:
                    out.write_batch(batch)

        store.put(f"{store.root}/data/turn={store.last() + 1}/{name}", rows)
        return Written(name)

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        store = ReleaseStore(self.path)
        last, names = store.last(), sorted(m.name for m in messages if m and m.name)
        if batchId <= store.batch_of(last):
            names = []  # published before a failure kept Spark from noting it
        if names:
            store.publish(last + 1, batchId, names)
        store.discard(last + 1, set(names))

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        store = ReleaseStore(self.path)
        store.discard(store.last() + 1)


class ReleaseSink(DataSource):
    """The sink for ``writeStream.format``, with the folder of the store as option ``path``."""

    writer = ReleaseWriter

    @classmethod
    def name(cls) -> str:
        return SINK_NAME

    def streamWriter(self, schema, overwrite: bool) -> ReleaseWriter:
        return self.writer(self.options["path"])


def publish_stream(stream: DataFrame, path: str, checkpoint: str, sink: type[ReleaseSink] = ReleaseSink) -> StreamingQuery:
    """Start a query that publishes each micro-batch of ``stream`` in the store ``path`` and ends with its input."""
    stream.sparkSession.dataSource.register(sink)
    writer = stream.writeStream.format(sink.name()).option("path", qualified(path)).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def read_releases(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All published rows with the number of their ``release``; ``schema`` names the columns of the rows."""
    if not exists(f"{path}/releases"):
        return spark.createDataFrame([], f"release bigint, {schema}")
    lists = spark.read.schema("release bigint, files array<string>").json(f"{path}/releases")
    published = lists.select("release", F.explode("files").alias("__file"))
    rows = spark.read.schema(schema).parquet(f"{path}/data")
    columns = [F.col(name) for name in rows.columns if name != "turn"]
    named = rows.select(*columns, F.col("_metadata.file_name").alias("__file"))
    return named.join(published, "__file").select("release", *columns)
