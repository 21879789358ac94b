"""Daily review counts per category with a per-category lateness watermark.

Each shard's watermark is the largest valid review time among earlier
shards of the same category, minus the allowed lateness (30 days by
default); lines older than their shard's watermark are dropped. A day's
count is emitted once the category's watermark has passed the end of that
day, since no later line can still land on it.

Spark's event-time watermark is global to a query, so the per-category rule
is kept in three small tables under ``output_dir``, each written per batch id
(overwrite, so a replayed batch rewrites the same files):

* ``state/batch_id=n``   - (category, max_time) after batch n;
* ``pending/batch_id=n`` - counts of days not yet passed, after batch n;
* ``emitted/batch_id=n`` - counts finalised by batch n.

Every table holds one row per category or per open (category, day), never
per review, and the stream's checkpoint resumes the batches after a stop.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions import fields as fx
from reviewlens.streaming.reviews import DEFAULT_LATENESS_DAYS, distinct_typed_stream

_STATE_SCHEMA = "category string, max_time bigint"
_COUNT_SCHEMA = "category string, review_day date, reviews bigint"


def previous_snapshot(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The newest snapshot in ``path`` written before ``batch_id`` (empty if none)."""
    try:
        snapshots = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    except Exception as error:  # a missing folder means no earlier batch
        if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
            raise
        return spark.createDataFrame([], schema)
    latest = snapshots.agg(F.max("batch_id").alias("_latest"))
    return snapshots.join(latest, F.col("batch_id") == F.col("_latest")).select(
        *[f.split()[0] for f in schema.split(", ")]
    )


def process_daily_batch(
    batch: DataFrame, batch_id: int, output_dir: str, lateness_days: int = DEFAULT_LATENESS_DAYS
) -> None:
    """Apply one batch of distinct, category-tagged lines to the daily count tables."""
    spark = batch.sparkSession
    root = output_dir.rstrip("/")
    lateness = lateness_days * fx.SECONDS_PER_DAY
    lines = batch.where(fx.valid_epoch(F.col("review_time"))).select(
        "source_file", "file_modified", "category", "review_time"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        state = previous_snapshot(spark, f"{root}/state", batch_id, _STATE_SCHEMA)
        pending = previous_snapshot(spark, f"{root}/pending", batch_id, _COUNT_SCHEMA)

        shards = lines.groupBy("category", "source_file", "file_modified").agg(
            F.max("review_time").alias("shard_max")
        )
        earlier = Window.partitionBy("category").orderBy("file_modified", "source_file").rowsBetween(
            Window.unboundedPreceding, -1
        )
        shard_marks = shards.join(state, "category", "left").select(
            "category",
            "source_file",
            F.greatest(F.col("max_time"), F.max("shard_max").over(earlier)).alias("_horizon"),
        )
        kept = lines.join(F.broadcast(shard_marks), ["category", "source_file"]).where(
            F.col("_horizon").isNull() | (F.col("review_time") >= F.col("_horizon") - F.lit(lateness))
        )
        counts = kept.groupBy("category", fx.epoch_day(F.col("review_time")).alias("review_day")).agg(
            F.count(F.lit(1)).alias("reviews")
        )

        new_state = (
            state.unionByName(shards.select("category", F.col("shard_max").alias("max_time")))
            .groupBy("category")
            .agg(F.max("max_time").alias("max_time"))
        )
        merged = (
            pending.unionByName(counts)
            .groupBy("category", "review_day")
            .agg(F.sum("reviews").cast("bigint").alias("reviews"))
        )
        day_end = (F.unix_date("review_day").cast("bigint") + F.lit(1)) * F.lit(fx.SECONDS_PER_DAY)
        passed = day_end <= F.col("max_time") - F.lit(lateness)
        judged = merged.join(new_state, "category", "left").withColumn("_passed", passed).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            judged.where("_passed").select("category", "review_day", "reviews").write.mode(
                "overwrite"
            ).parquet(f"{root}/emitted/batch_id={batch_id}")
            judged.where("NOT _passed").select("category", "review_day", "reviews").write.mode(
                "overwrite"
            ).parquet(f"{root}/pending/batch_id={batch_id}")
        finally:
            judged.unpersist()
        new_state.write.mode("overwrite").parquet(f"{root}/state/batch_id={batch_id}")
    finally:
        lines.unpersist()


def start_daily_review_counts(
    lines: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    lateness_days: int = DEFAULT_LATENESS_DAYS,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the daily counts over a stream of raw shard lines."""
    typed = distinct_typed_stream(lines, catalog).select(
        "source_file", "line_no", "file_modified", "category", "review_time"
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        process_daily_batch(batch, batch_id, output_dir, lateness_days)

    writer = typed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_review_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Final counts so far: every emitted day plus the days still open in the newest snapshot."""
    root = output_dir.rstrip("/")
    emitted = spark.read.parquet(f"{root}/emitted").select("category", "review_day", "reviews")
    pending = previous_snapshot(spark, f"{root}/pending", 2**62, _COUNT_SCHEMA)
    return emitted.unionByName(pending)
