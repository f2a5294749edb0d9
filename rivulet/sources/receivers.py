"""A custom stream source that reads text receivers in parallel.

Each receiver is an independent input: its lines, in ``line_id`` order, are what a live
receiver would deliver over its connection.  The source keeps one offset per receiver (the
last ``line_id`` delivered) and turns every micro-batch into one input partition per
receiver, so receivers are read in parallel by different tasks.  A task reads its receiver
through a connection; when the connection is lost, it reconnects and resumes right after the
last line it delivered, so a reconnect neither loses nor repeats a line.

Here a receiver's lines are landed as Parquet below ``<path>/receiver=<n>``, sorted by
``line_id``; a "connection" is an open scan of those files restricted to the offset range,
which the Parquet row-group statistics turn into a read of just the needed row groups.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SOURCE_NAME = "receiver_lines"
SCHEMA = "line_id bigint, received_at timestamp, receiver int, line string"


class ReceiverRange(InputPartition):
    """Lines of one receiver with ``start < line_id <= end``."""

    def __init__(self, receiver: int, start: int, end: int):
        self.receiver, self.start, self.end = receiver, start, end


class Connection:
    """An open read of one receiver's lines after a given line id, up to an end line id."""

    def __init__(self, folder: str, after: int, end: int):
        import pyarrow.dataset as ds

        self._dataset = ds.dataset(folder, format="parquet")
        self._filter = (ds.field("line_id") > after) & (ds.field("line_id") <= end)

    def batches(self) -> Iterator:
        """Record batches in the order of line ids; an ``OSError`` means that the connection was lost."""
        columns = ["line_id", "received_at", "line"]
        return self._dataset.scanner(columns=columns, filter=self._filter, batch_size=4096).to_batches()

    def close(self) -> None:
        self._dataset = None


class ReceiverLinesReader(DataSourceStreamReader):
    connect = Connection

    def __init__(self, options: dict[str, str]):
        self.path = options["path"].rstrip("/")
        self.end_offsets = {int(k): int(v) for k, v in json.loads(options["endOffsets"]).items()}
        self.max_reconnects = int(options.get("maxReconnects", "5"))

    def initialOffset(self) -> dict:
        return {str(r): -1 for r in sorted(self.end_offsets)}

    def latestOffset(self) -> dict:
        return {str(r): v for r, v in sorted(self.end_offsets.items())}

    def partitions(self, start: dict, end: dict):
        return [
            ReceiverRange(int(r), int(start.get(r, -1)), int(end[r]))
            for r in sorted(end, key=int)
            if int(end[r]) > int(start.get(r, -1))
        ]

    def read(self, partition: ReceiverRange):
        import pyarrow as pa

        folder = f"{self.path}/receiver={partition.receiver}"
        # Parquet written by Spark may hold nanosecond (INT96) times; Spark reads microseconds.
        arrival_type = pa.timestamp("us", tz="UTC")
        delivered = partition.start
        failures = 0
        while True:
            before, conn = delivered, None
            try:
                conn = self.connect(folder, delivered, partition.end)
                for batch in conn.batches():
                    if batch.num_rows == 0:
                        continue
                    ids = batch.column("line_id")
                    delivered = max(delivered, int(pa.compute.max(ids).as_py()))
                    receiver = pa.array([partition.receiver] * batch.num_rows, type=pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [ids, batch.column("received_at").cast(arrival_type), receiver, batch.column("line")],
                        names=["line_id", "received_at", "receiver", "line"],
                    )
                return
            except OSError:
                # Only attempts that delivered nothing count, so a long input may drop any number of times.
                failures = 0 if delivered > before else failures + 1
                if failures > self.max_reconnects:
                    raise
                time.sleep(min(failures, 10))
            finally:
                if conn:
                    conn.close()

    def commit(self, end: dict) -> None:
        pass

    def stop(self) -> None:
        pass


class ReceiverLinesSource(DataSource):
    reader = ReceiverLinesReader

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return self.reader(self.options)


def land_receiver_lines(lines: DataFrame, target: str) -> dict[int, int]:
    """Land lines per receiver, sorted by line id; return the last line id of each receiver.

    The offsets are one number per receiver, a list as long as the number of receivers.
    """
    (
        lines.repartition("receiver")
        .sortWithinPartitions("receiver", "line_id")
        .write.mode("overwrite")
        .partitionBy("receiver")
        .parquet(target)
    )
    ends = lines.groupBy("receiver").agg(F.max("line_id").alias("last")).collect()
    return {int(r["receiver"]): int(r["last"]) for r in ends}


def read_receivers(spark: SparkSession, path: str, end_offsets: dict[int, int], source: type[ReceiverLinesSource] = ReceiverLinesSource) -> DataFrame:
    """The receivers below ``path`` as a stream (registers the source)."""
    spark.dataSource.register(source)
    return (
        spark.readStream.format(source.name())
        .option("path", path)
        .option("endOffsets", json.dumps({str(k): v for k, v in end_offsets.items()}))
        .load()
    )
