"""The paths taken when lookups are too large to broadcast give the same rows.

Small inputs always take the broadcast paths; here nothing but the catalog may be
broadcast, so the shuffle-join paths run on the sample tables.
"""

import pytest

from reviewlens.operators import graph
from reviewlens.plans import jobs, oracle
from reviewlens.sources import reviews as review_source
from tests.compare import assert_same_rows, duck_connection

JOBS = [
    "load_typed_reviews",
    "score_frequency",
    "trend_by_first_score",
    "late_review_lines",
    "cross_listed_reviews",
    "convert_review_dumps",
    "convert_category_dump",
    "reviews_with_category_paths",
    "score_frequency_by_category_path",
]


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(graph, "BROADCAST_ROW_LIMIT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_many_repeated_shards_are_dealt_by_a_join(spark, data_root, monkeypatch):
    tables_dir = f"{data_root}/odd"
    monkeypatch.setattr(review_source, "NAMED_SHARDS", 0)
    for name in ("score_frequency", "select_review_fields"):
        assert_same_rows(getattr(jobs, name)(spark, tables_dir), duck_connection(tables_dir), oracle.reference_sql(name))
