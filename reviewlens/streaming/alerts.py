"""Alerts for products whose newest reviews score clearly worse than their earlier ones.

A product's reviews are numbered in order of arrival, and each carries the running total of their scores. The means of
the latest ``window`` reviews and of those before them follow from two totals. So between batches a product needs only
its last ``window + 1`` numbered totals. Under ``output_dir`` each batch writes, by its ID, so that a batch repeated
after a failure replaces its own files only:

* ``state/batch_id=n``  - those totals of every product after batch n;
* ``alerts/batch_id=n`` - the alerts that batch n raised.

No group grows with a product's reviews: they are numbered in runs of shard lines and judged in runs of numbers.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.sources.reviews import LINE_KEY, parse_review_lines
from reviewlens.streaming.daily import previous_snapshot

_STATE_SCHEMA = "product_id string, number bigint, total double"
# Lines of a shard, and reviews of a product, that one task handles together.
RUN_LENGTH = 100_000
# A drop that falls short by less than this still counts.
TOLERANCE = 1e-9


def numbered_totals(reviews: DataFrame, state: DataFrame, run_length: int = RUN_LENGTH) -> DataFrame:
    """``reviews`` with their ``number`` within the product and the ``total`` of its scores so far, both going on from ``state``."""
    run = ["product_id", "file_modified", "source_file", "run"]
    rows = reviews.withColumn("run", F.floor(F.col("line_no") / run_length))
    runs = rows.groupBy(*run).agg(F.count("*").alias("n"), F.sum("score").alias("scores"))
    before = Window.partitionBy("product_id").orderBy(*run[1:]).rowsBetween(Window.unboundedPreceding, -1)
    last = state.groupBy("product_id").agg(F.max("number").alias("last_number"), F.max_by("total", "number").alias("last_total"))

    def reached(stored: str, counted: str) -> Column:
        return F.coalesce(stored, F.lit(0)) + F.coalesce(F.sum(counted).over(before), F.lit(0))

    starts = runs.join(last, "product_id", "left").select(*run, reached("last_number", "n").alias("start"), reached("last_total", "scores").alias("start_total"))
    so_far = Window.partitionBy(*run).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(starts, run).select(
        *LINE_KEY, "product_id",
        (F.col("start") + F.count("*").over(so_far)).alias("number"),
        (F.col("start_total") + F.sum("score").over(so_far)).alias("total"),
    )


def score_drops(numbered: DataFrame, state: DataFrame, window: int, drop: float, run_length: int = RUN_LENGTH) -> DataFrame:
    """The reviews at which their product begins to fall: (source_file, line_no, product_id, recent_avg, earlier_avg)."""
    points = numbered.unionByName(state, allowMissingColumns=True)
    run = F.floor(F.col("number") / run_length)
    # The last reviews of a run also stand before those of the next one.
    runs = F.sequence(run, F.floor((F.col("number") + window + 1) / run_length))
    placed = points.withColumn("own_run", run).withColumn("run", F.explode(runs))
    order = Window.partitionBy("product_id", "run").orderBy("number")

    def means(back: int) -> tuple[Column, Column, Column]:
        """Recent mean, earlier mean and whether the product is falling, ``back`` reviews ago."""
        earlier_n = F.col("number") - back - window
        earlier_total = F.lag("total", window + back).over(order)
        recent = (F.lag("total", back).over(order) - earlier_total) / window
        earlier = F.when(earlier_n >= window, earlier_total / earlier_n)
        return recent, earlier, F.coalesce(earlier - recent > drop - TOLERANCE, F.lit(False))

    recent, earlier, falling = means(0)
    judged = placed.select(
        *LINE_KEY, "product_id", recent.alias("recent_avg"), earlier.alias("earlier_avg"),
        (falling & ~means(1)[2] & (F.col("run") == F.col("own_run"))).alias("begins"),
    )
    return judged.where("begins and source_file is not null").drop("begins")


def process_score_batch(
    batch: DataFrame, batch_id: int, output_dir: str, window: int = 10, drop: float = 1.0, run_length: int = RUN_LENGTH
) -> None:
    """Raise the alerts of one batch of distinct scored reviews and store what the next batch needs."""
    root = output_dir.rstrip("/")
    state = previous_snapshot(batch.sparkSession, f"{root}/state", batch_id, _STATE_SCHEMA)
    numbered = numbered_totals(batch, state, run_length).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        score_drops(numbered, state, window, drop, run_length).write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")
        newest = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("number")))
        points = state.unionByName(numbered.select("product_id", "number", "total")).withColumn("place", newest)
        points.where(F.col("place") <= window + 1).drop("place").write.mode("overwrite").parquet(f"{root}/state/batch_id={batch_id}")
    finally:
        numbered.unpersist()


def start_score_drop_alerts(
    lines: DataFrame, output_dir: str, checkpoint_dir: str, window: int = 10, drop: float = 1.0, available_now: bool = True
) -> StreamingQuery:
    """Raise an alert at each review with which its product begins to fall, over a stream of raw shard lines.

    A product is falling while the mean of its latest ``window`` scores is at least ``drop`` below the mean of all
    before them, of which there must be ``window`` too. Reviews count in order of shard time, shard and line; shards
    must arrive in that order. A line delivered again counts once.
    """
    typed = parse_review_lines(lines).select(*LINE_KEY, "file_modified", "product_id", "score")
    scored = typed.where("score is not null").dropDuplicates(LINE_KEY)

    def process(batch: DataFrame, batch_id: int) -> None:
        process_score_batch(batch, batch_id, output_dir, window, drop)

    writer = scored.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def score_drop_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.parquet(f"{output_dir.rstrip('/')}/alerts").drop("batch_id")
