"""Model jobs meet their held-out quality bars and save what they train."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlens.models import ratings
from reviewlens.plans import jobs


@pytest.fixture(scope="module")
def reviews(spark, data_root):
    return jobs.load_reviews(spark, f"{data_root}/sf0.01").cache()


def test_rating_factorization_beats_mean_rating(spark, reviews, scratch_dir):
    path = os.path.join(scratch_dir, "factors")
    predicted = ratings.factorize_ratings(reviews, path)
    pairs = ratings.rating_pairs(reviews)
    held = pairs.where(F.col("held_out"))
    mean = pairs.where(~F.col("held_out")).agg(F.avg("rating")).first()[0]
    joined = predicted.join(held, ["user_id", "product_id"])
    assert joined.count() == held.count() == predicted.count()
    model_rmse, mean_rmse = joined.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("rating")) ** 2)),
        F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)),
    ).first()
    assert model_rmse < mean_rmse
    assert spark.read.parquet(f"{path}/user_factors").count() > 0
    assert spark.read.parquet(f"{path}/product_factors").count() > 0


def test_dense_ids_are_a_numbering(spark):
    keys = spark.createDataFrame([(f"k{i % 37}",) for i in range(500)], "k string").repartition(5)
    ids = ratings.dense_ids(keys, "k", "id").collect()
    assert len(ids) == 37
    assert sorted(r.id for r in ids) == list(range(37))
