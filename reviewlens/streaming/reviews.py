"""Streaming review ingest and running statistics over arriving shard lines.

Shard lines arrive as files in a landing folder (same columns as the raw
review line table). The file source hands them over in file modification
order, ``files_per_batch`` at a time. Each job keeps its progress in a
checkpoint folder, so a stopped job resumes without loss; a line key
(source_file, line_no) delivered again, in the same or a later batch, is
dropped by streaming de-duplication, whose state lives in the checkpoint.
For very large key sets, run the session with the RocksDB state store
provider so that state spills to local disk instead of executor memory.

Results written from ``foreachBatch`` go to one folder per batch id under the
result folder; a batch replayed after a failure rewrites only its own folder,
and readers take the newest batch (or the newest row per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions import fields as fx
from reviewlens.operators.quality import review_field_violations
from reviewlens.sources.catalog import category_column
from reviewlens.sources.reviews import LINE_KEY, REVIEW_LINE_SCHEMA, TYPED_COLUMNS, parse_review_lines

DEFAULT_LATENESS_DAYS = 30


def review_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw review lines arriving as Parquet files in ``landing_dir``, oldest file first."""
    return (
        spark.readStream.schema(REVIEW_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def distinct_typed_stream(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed, category-tagged lines with every line key kept once across all batches."""
    typed = parse_review_lines(lines).withColumn("category", category_column(catalog))
    return typed.dropDuplicates(LINE_KEY)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_review_ingest(
    lines: DataFrame,
    catalog: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each new distinct shard line, typed, to the table partitioned by category.

    The Parquet file sink commits each batch in its own log, so readers of
    ``table_dir`` never see a partial or repeated batch.
    """
    typed = distinct_typed_stream(lines, catalog).select(*TYPED_COLUMNS)
    writer = (
        typed.writeStream.format("parquet")
        .partitionBy("category")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(table_dir)


def start_score_frequency(
    lines: DataFrame,
    catalog: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep (category, score, frequency) over distinct lines, published after every batch.

    The running counts live in the aggregation state; after each batch the
    whole distribution (one row per category and score, so small) is written
    as ``result_dir/batch_id=<n>``; ``latest_score_frequency`` reads the newest.
    """
    counts = (
        distinct_typed_stream(lines, catalog)
        .groupBy("category", "score")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir.rstrip('/')}/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).start()


def latest_score_frequency(spark: SparkSession, result_dir: str) -> DataFrame:
    """The newest published (category, score, frequency) distribution."""
    published = spark.read.parquet(result_dir)
    newest = published.agg(F.max("batch_id").alias("batch_id"))
    return published.join(newest, "batch_id").select("category", "score", "frequency")


def start_product_review_counts(
    lines: DataFrame,
    changes_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain each product's distinct-line count and latest review time.

    After each batch only the products whose values changed are written, as
    upserts into ``changes_dir/batch_id=<n>``; ``latest_product_counts``
    reads the current value of every product.
    """
    typed = parse_review_lines(lines).select("source_file", "line_no", "product_id", "review_time")
    counts = (
        typed.dropDuplicates(LINE_KEY)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("review_count"), F.max("review_time").alias("last_review_time"))
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_dir.rstrip('/')}/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).start()


def latest_product_counts(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The current (product_id, review_count, last_review_time): each product's newest upsert."""
    changes = spark.read.parquet(changes_dir)
    newest = F.max_by(F.struct("review_count", "last_review_time"), "batch_id")
    return changes.groupBy("product_id").agg(newest.alias("v")).select(
        "product_id", "v.review_count", "v.last_review_time"
    )


def start_review_validation(
    lines: DataFrame,
    alerts_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the line-check violations of each new distinct line to the alert table."""
    distinct_lines = lines.select("source_file", "line_no", "line").dropDuplicates(LINE_KEY)
    split = distinct_lines.select("source_file", "line_no", fx.split_tabs(F.col("line")).alias("fields"))
    alerts = review_field_violations(split)
    writer = (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(alerts_dir)
