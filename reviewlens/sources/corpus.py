"""The typed review table as a series of loads, each of which counts once.

A load lies in ``<table>/_loads/<number>`` and holds the reviews it accepted, by
category, and the records it quarantined. It counts from the moment its reviews are
complete, so an interrupted load leaves nothing behind that readers see. Rows are
known by (source_file, line_no): what an earlier load has accepted or quarantined is
not loaded again. The table's own folder can hold reviews too, such as those that a
stream appends; Spark's readers of that folder pass over the loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.operators.quality import review_field_violations
from reviewlens.sources.dumps import dump_reviews
from reviewlens.sources.reviews import LINE_KEY, TYPED_COLUMNS, type_fields, write_typed_reviews
from reviewlens.sources.workspace import hadoop_path, stored

QUARANTINED = "source_file string, line_no long, category string, fields array<string>, rules array<string>"


def typed_schema(spark: SparkSession) -> StructType:
    empty = spark.createDataFrame([], "source_file string, line_no long, category string, fields array<string>")
    return empty.select("source_file", "line_no", "category", *type_fields(F.col("fields"))).select(*TYPED_COLUMNS).schema


def finished_loads(spark: SparkSession, table_dir: str, complete: bool = True) -> list[int]:
    """Numbers of the loads of the table; with ``complete=False`` also of interrupted ones."""
    root, files = hadoop_path(spark, f"{table_dir.rstrip('/')}/_loads")
    found = [status.getPath() for status in files.listStatus(root)] if files.exists(root) else []
    return sorted(int(path.getName()) for path in found if not complete or files.exists(path.suffix("/reviews/_SUCCESS")))


def _read_all(spark: SparkSession, paths: list[str], schema: StructType | str) -> DataFrame:
    parts = [spark.read.schema(schema).parquet(path) for path in paths]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def read_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """All reviews of the table: those in its own folder and those of finished loads."""
    table_dir = table_dir.rstrip("/")
    root, files = hadoop_path(spark, table_dir)
    own = files.exists(root) and any(status.getPath().getName().startswith("category=") for status in files.listStatus(root))
    loads = [f"{table_dir}/_loads/{number}/reviews" for number in finished_loads(spark, table_dir)]
    return _read_all(spark, [table_dir] * own + loads, typed_schema(spark)).select(*TYPED_COLUMNS)


def read_quarantined(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records that finished loads did not accept, with the rules they fail."""
    paths = [f"{table_dir.rstrip('/')}/_loads/{number}/quarantined" for number in finished_loads(spark, table_dir)]
    return _read_all(spark, paths, QUARANTINED)


def load_reviews(reviews: DataFrame, table_dir: str, quarantined: DataFrame | None = None) -> int:
    """Add the typed ``reviews`` that the table does not know yet; returns the load's number, 0 if all are known.

    ``quarantined`` (source_file, line_no, category, fields, rules) is kept beside them. Running the same load
    again adds nothing, also when the first run was interrupted.
    """
    spark = reviews.sparkSession
    quarantined = spark.createDataFrame([], QUARANTINED) if quarantined is None else quarantined
    if finished_loads(spark, table_dir) or hadoop_path(spark, table_dir)[1].exists(hadoop_path(spark, table_dir)[0]):
        known = read_reviews(spark, table_dir).select(*LINE_KEY).unionAll(read_quarantined(spark, table_dir).select(*LINE_KEY))
        reviews, quarantined = (stored(rows.join(known, LINE_KEY, "left_anti"), "new-rows") for rows in (reviews, quarantined))
        if reviews.isEmpty() and quarantined.isEmpty():
            return 0
    number = max(finished_loads(spark, table_dir, complete=False), default=0) + 1
    load = f"{table_dir.rstrip('/')}/_loads/{number}"
    quarantined.select("source_file", "line_no", "category", "fields", "rules").write.parquet(f"{load}/quarantined")
    write_typed_reviews(reviews, f"{load}/reviews")
    return number


def load_dump_records(records: DataFrame, table_dir: str) -> int:
    """Load assembled dump records: those that pass every line check as reviews, the others into quarantine."""
    records = stored(records, "dump-records")
    rules = review_field_violations(records).groupBy(*LINE_KEY).agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    judged = stored(records.join(rules, LINE_KEY, "left"), "judged-records")
    return load_reviews(dump_reviews(judged.where("rules is null")), table_dir, judged.where("rules is not null"))


def load_summary(shards: DataFrame, records: DataFrame, table_dir: str) -> DataFrame:
    """Per category: rows offered by shards and dumps, records in quarantine, and the finished table's reviews and mean score."""
    spark = shards.sparkSession
    none = {name: F.lit(0).cast("long") for name in ("shard_reviews", "dump_records", "quarantined", "reviews", "scored")}

    def counted(rows: DataFrame, name: str, **more) -> DataFrame:
        counts = none | {"total": F.lit(0.0), name: F.count("*"), **more}
        return rows.groupBy("category").agg(*[column.alias(label) for label, column in counts.items()])

    finished = counted(read_reviews(spark, table_dir), "reviews", scored=F.count("score"), total=F.coalesce(F.sum("score"), F.lit(0.0)))
    parts = [counted(shards, "shard_reviews"), counted(records, "dump_records"), counted(read_quarantined(spark, table_dir), "quarantined"), finished]
    sums = reduce(DataFrame.unionByName, parts).groupBy("category").agg(*[F.sum(name).alias(name) for name in (*none, "total")])
    average = F.when(F.col("scored") > 0, F.col("total") / F.col("scored"))
    return sums.select("category", "shard_reviews", "dump_records", "quarantined", "reviews", average.alias("avg_score"))
