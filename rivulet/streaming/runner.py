"""Running Structured Streaming queries to completion and keeping their output.

Per-batch work runs in ``foreachBatch``.  Every batch writes its output under a folder named
by its batch id and overwrites it, so when Spark replays a batch after a failure (it does,
for the batch whose commit was not logged) the output is replaced rather than duplicated.
The query's offsets and state live in its checkpoint folder below the shared work folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.utils import AnalysisException


def stream_files(spark: SparkSession, folder: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """The Parquet files landing in ``folder`` as a stream; ``files_per_batch`` caps each batch."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(int(files_per_batch)))
    return reader.load(folder)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent per-batch output: a replayed batch replaces its own folder."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All per-batch outputs under ``root`` (no rows when no batch wrote any)."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(empty.schema).parquet(root).select(*empty.columns)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return empty
        raise


def run_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a query whose sink is ``handler(batch_df, batch_id)``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def await_done(query: StreamingQuery) -> StreamingQuery:
    """Block until an available-now query has drained its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


class BatchSizes(StreamingQueryListener):
    """Collects the input row count of every batch of the queries it watches.

    Progress events arrive on the driver after each batch commits, so counting costs no
    extra job and covers every batch (the query's own progress list keeps only recent ones).
    """

    def __init__(self):
        self.sizes: dict[str, dict[int, int]] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        self.sizes.setdefault(str(p.id), {})[int(p.batchId)] = int(p.numInputRows)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def of(self, query: StreamingQuery) -> dict[int, int]:
        return dict(self.sizes.get(str(query.id), {}))
