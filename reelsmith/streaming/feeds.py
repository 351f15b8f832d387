"""Stream Parquet files from an input folder, and replay a table as a file stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelsmith.sources.storage import Folder
from reelsmith.workspace import create_scratch_folder

# Takes a micro-batch and its number. Must be idempotent, as Spark may redeliver the last batch after a restart.
Sink = Callable[[DataFrame, int], None]


def start_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    sink: Sink,
    checkpoint_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start streaming the files under ``input_dir`` to ``sink``, resuming from ``checkpoint_dir``.

    With a trigger ``interval`` such as '1 minute', the query runs until it is stopped. Without one, it processes
    the available files and terminates.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = reader.parquet(input_dir).writeStream.foreachBatch(sink)
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def replay(df: DataFrame, sink_factory: Callable[[], Sink], n_batches: int = 3) -> None:
    """Stream the rows of ``df`` unchanged in consecutive chunks, restarting the query after the first batch.

    This backfills a sink and exercises its recovery: each of the two runs creates a new sink instance, and they
    share only the stored tables and the streaming checkpoint.
    """
    spark = df.sparkSession
    root = Folder(spark, create_scratch_folder(spark, "replay"))
    pending_dir = root / "pending"
    input_dir = root / "inbox"
    indexed_df = df.withColumn("delivery", F.monotonically_increasing_id())
    bounds = indexed_df.approxQuantile(
        "delivery", [i / n_batches for i in range(1, n_batches)], 0.01
    )
    chunked_df = indexed_df.withColumn(
        "delivery",
        sum(((F.col("delivery") > bound).cast("int") for bound in bounds), F.lit(0)),
    )
    chunked_df.write.partitionBy("delivery").parquet(pending_dir.path)
    if not pending_dir.children():
        df.write.parquet((pending_dir / "delivery=0").path)
    chunks = list(enumerate(pending_dir / name for name in pending_dir.children()))
    files_per_batch = len(chunks[0][1].children())

    checkpoint_dir = (root / "progress").path
    for run_chunks in (chunks[:1], chunks[1:]):
        for chunk_no, chunk_dir in run_chunks:
            chunk_dir.move_to(input_dir / f"delivery-{chunk_no}")
        query = start_file_stream(
            spark,
            input_dir.path,
            df.schema,
            sink_factory(),
            checkpoint_dir,
            files_per_batch=files_per_batch,
        )
        query.awaitTermination()
