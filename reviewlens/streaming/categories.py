"""Category blocks assembled from a stream of category dump lines.

A file's lines arrive in order, and a block is complete when the next ID line of its file arrives. Each batch puts the
lines of the blocks still open before its own and assembles them as a whole dump would be, so a large file is spread
over tasks. Under ``output_dir`` each batch writes, by its ID, so that a batch repeated after a failure replaces its
own files only:

* ``complete/batch_id=n`` - the blocks that batch n completed;
* ``open/batch_id=n``     - the lines of each file's unfinished block after batch n, and the file's last line.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.sources.category_dump import category_blocks
from reviewlens.streaming.daily import previous_snapshot

CATEGORY_LINE_SCHEMA = "source_file string, line_no bigint, line string"


def process_category_batch(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    """Add a batch of dump lines to the blocks; lines that a file already had are passed over."""
    root = output_dir.rstrip("/")
    waiting = previous_snapshot(batch.sparkSession, f"{root}/open", batch_id, CATEGORY_LINE_SCHEMA)
    seen = waiting.groupBy("source_file").agg(F.max("line_no").alias("seen"))
    new = batch.join(seen, "source_file", "left").where("seen is null or line_no > seen")
    lines = waiting.unionByName(new.select("source_file", "line_no", "line")).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = category_blocks(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        newest = blocks.groupBy("source_file").agg(F.max("line_no").alias("open_from"))
        complete = blocks.join(newest, "source_file").where("line_no < open_from").drop("open_from")
        complete.write.mode("overwrite").parquet(f"{root}/complete/batch_id={batch_id}")
        ends = lines.groupBy("source_file").agg(F.max("line_no").alias("last_line")).join(newest, "source_file", "left")
        kept = lines.join(ends, "source_file").where("line_no >= open_from or line_no = last_line")
        kept.select("source_file", "line_no", "line").write.mode("overwrite").parquet(f"{root}/open/batch_id={batch_id}")
    finally:
        blocks.unpersist()
        lines.unpersist()


def start_category_blocks(lines: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Assemble blocks from a stream of (source_file, line_no, line)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        process_category_batch(batch, batch_id, output_dir)

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def category_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Category dump lines arriving as Parquet files in ``landing_dir``, oldest file first."""
    return spark.readStream.schema(CATEGORY_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def complete_blocks(spark: SparkSession, output_dir: str) -> DataFrame:
    """(source_file, line_no, product_id, categories) of the blocks that are complete so far."""
    return spark.read.parquet(f"{output_dir.rstrip('/')}/complete").drop("batch_id")


def final_blocks(spark: SparkSession, output_dir: str) -> DataFrame:
    """All blocks once the input has ended, which also completes the last block of each file."""
    rest = previous_snapshot(spark, f"{output_dir.rstrip('/')}/open", 2**62, CATEGORY_LINE_SCHEMA)
    return complete_blocks(spark, output_dir).unionByName(category_blocks(rest))
